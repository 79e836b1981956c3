"""Test bit packing, and check token files against the ``tokenizers`` library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCS, create_docs_df, sort_rows
from tickloom.llm.bit_packing import min_bit_width, pack, unpack
from tickloom.llm.queries import packed_token_ids, resolve_tokenizer_path
from tickloom.llm.token_encoder import TokenEncoder
from tickloom.llm.token_files import read_ids, read_token_files, write_token_files
from tickloom.session import settings as session_settings

FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0\u1680\u2003\u2028\u3000'.,1éí×я漢あ😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_library(request):
    return TokenEncoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_contiguously_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1
    ).astype(np.uint32)
    packed = pack(ids, bits)
    assert packed == sum(
        int(value) << i * bits for i, value in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [min_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_round_trip_in_order_and_support_random_access(
    spark, tmp_path, library, end_id
):
    rows = [*EDGE_CASE_DOCS, (5, LONG_TEXT), (6, LONG_TEXT[:400_000])]
    rows += [(doc_id, f"no. {doc_id}") for doc_id in range(99, 9, -1)]
    output_dir = str(tmp_path / "token files")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            create_docs_df(spark, rows),
            output_dir,
            resolve_tokenizer_path("byte_bpe_50k.json"),
            end_id,
        )

    stored = read_token_files(spark, output_dir).toArrow().sort_by("start").to_pydict()
    expected = [
        (doc_id, [*library.encode(text or "").ids, end_id]) for doc_id, text in rows
    ]
    assert sort_rows(zip(stored["doc_id"], stored["ids"])) == sort_rows(expected)
    assert stored["doc_id"] == [None, *sorted(stored["doc_id"][1:])]
    assert stored["start"] == list(accumulate(map(len, stored["ids"][:-1]), initial=0))

    filtered_rows = read_token_files(
        spark, output_dir, col("doc_id").isin(41, 43)
    ).collect()
    assert {row.doc_id: row.ids for row in filtered_rows} == {
        doc_id: dict(expected)[doc_id] for doc_id in (41, 43)
    }
    (entry,) = pq.read_table(
        f"{output_dir}/index", filters=[("doc_id", "=", 5)]
    ).to_pylist()
    token_slice = read_ids(
        f"{output_dir}/shards/{entry['file']}",
        entry["block_offset"],
        entry["block_start"] + 1_003,
        7,
    )
    assert token_slice.tolist() == dict(expected)[5][1_003:1_010]


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    args = (
        create_docs_df(spark, []).withColumn("start", lit(1)),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_query_checksums_match_reference_tokenizer(spark, data_dir, library):
    expected, start = [], 0
    for doc in (
        pq.read_table(data_dir / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = np.array([*library.encode(doc["text"]).ids, 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sort_rows(
        packed_token_ids(spark, str(data_dir / "sf0.001")).collect()
    ) == sort_rows(expected)
