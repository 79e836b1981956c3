"""Test that each corpus pipeline stage removes exactly the documents it targets."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import replace_random_words, create_docs_df, words
from tickloom.llm.queries import read_table
from tickloom.sources.storage import materialize


@pytest.fixture(autouse=True)
def default_batches_afterwards(spark):
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def test_each_stage_removes_only_targeted_documents(spark, data_dir):
    rng = random.Random(1)
    sf_dir = str(data_dir / "sf0.01")
    duplicate_text = " ".join(words(rng, 80))
    near_dup_words = words(rng, 120)
    clean_text = " ".join(words(rng, 80))
    benchmark_text = read_table(spark, sf_dir, "benchmark").first().text
    # The insults are synthetic, built from words labelled toxic in the sample data.
    rows = [
        (1, "you stupid idiot, you worthless moron"),
        (2, duplicate_text),
        (3, duplicate_text),
        (3, duplicate_text),
    ]
    rows += [
        (4, " ".join(near_dup_words)),
        (5, " ".join(replace_random_words(rng, near_dup_words, 1))),
    ]
    rows += [
        (6, f"{clean_text} {benchmark_text}"),
        (7, clean_text),
        (8, None),
        (None, "no id"),
    ]
    docs = create_docs_df(spark, rows).withColumns(
        dict.fromkeys(["row", "kept", "matches", "toxic_probability"], lit("mine"))
    )

    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, sf_dir))
        assert result_df.dtypes == docs.dtypes
        assert result_df.exceptAll(docs).isEmpty()
        remaining_ids.append(sorted(row.doc_id or 0 for row in result_df.collect()))
        docs = result_df
    assert remaining_ids == [
        [0, 2, 3, 3, 4, 5, 6, 7, 8],
        [0, 3, 4, 5, 6, 7, 8],
        [0, 3, 4, 6, 7, 8],
        [0, 3, 4, 7, 8],
    ]
    assert (
        corpus_pipeline.encode(spark, docs, sf_dir)
        .filter("lossless AND kept = 'mine'")
        .count()
        == 5
    )


def test_each_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, create_docs_df(spark, []), str(data_dir / "sf0.001")
        ).isEmpty()


def test_full_pipeline_keeps_most_sample_documents(spark, data_dir):
    result = (
        corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
        .select("doc_id", "lossless")
        .collect()
    )
    assert 120 < len(result) == len(dict(result)) < 200
    assert all(row.lossless for row in result)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
