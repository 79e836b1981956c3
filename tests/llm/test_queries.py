"""Test the exact text queries against their reference SQL, using sample tables and edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tickloom.llm import queries, statements

EXACT_QUERY_CASES = [
    (queries.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS),
    (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
    (queries.repeated_passages, statements.REPEATED_PASSAGES),
    (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS),
]


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("texts")
    edge_case_texts = {
        "documents": [
            None,
            "",
            " \n",
            "Ünï\u00a0CÔDÉ\vShort, ITEM\f",
            "ünï\u00a0côdé short item",
            "A b",
            "a\tB",
        ],
        "benchmark": [None, "", "?!", "short item"],
    }
    for name, texts in edge_case_texts.items():
        table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").select([0, 1])
        edge_cases = pa.table(
            [list(range(10_000, 10_000 + len(texts))), texts], schema=table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), table_dir / f"{name}.parquet"
        )
    return table_dir


@pytest.mark.parametrize(
    "query, statement",
    EXACT_QUERY_CASES,
    ids=[query.__name__ for query, _ in EXACT_QUERY_CASES],
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_same_rows(query(spark, str(tables)), run_sql(statement, tables))
