"""Test n-best segmentations and token counts against exhaustive enumeration and the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, array_prepend, col
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_docs_df,
    sort_rows,
    assign_doc_ids,
)
from tickloom.llm.piece_encoding import decode_pieces, encode_pieces, segmentation
from tickloom.llm.piece_lattice import PieceLattice
from tickloom.llm.piece_model import PieceModel
from tickloom.llm.queries import (
    best_segmentations,
    resolve_tokenizer_path,
    unigram_token_counts,
)
from tickloom.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """Write a synthetic unigram model as a hand-encoded protobuf and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(6)
    vocab = ["▁", "a", "b", "é", "ab", "ba", "aa", "bé", "aba", "▁a", "▁ab", "▁bab"]
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(piece, -rng.uniform(1, 6), 1) for piece in vocab)
    )
    return str(path)


def all_segmentations(processor, text):
    if not text:
        return [[]]
    prefix_ids = {
        size: [processor.piece_to_id(text[:size])] for size in range(1, len(text) + 1)
    }
    if prefix_ids[1] == [processor.unk_id()]:
        prefix_ids[1] = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
        ]
    in_vocab = {
        size: ids for size, ids in prefix_ids.items() if ids != [processor.unk_id()]
    }
    return [
        ids + suffix
        for size, ids in in_vocab.items()
        for suffix in all_segmentations(processor, text[size:])
    ]


def get_n_best_segmentations(spark, texts, model, n_best):
    """Return each text with the scores and token ids of its n-best segmentations."""
    encoded = encode_pieces(create_docs_df(spark, assign_doc_ids(texts)), model, n_best)
    paths = array_compact(array(*map(segmentation, range(n_best))))
    return encoded.select(
        "text", array_prepend("alternatives.score", col("score")), paths
    ).collect()


def test_n_best_segmentations_match_brute_force(spark, piece_model, library):
    texts = [
        "a",
        "7",
        "aaaaaaa",
        "the cat sat on",
        "ab  cd,e",
        "to be\nor",
        "thin re.",
        "a b c d e f g h",
    ]
    texts.append("né 𓀀 in")
    for text, scores, paths in get_n_best_segmentations(spark, texts, piece_model, 6):
        candidates = all_segmentations(library, library.normalize(text))
        assert scores == pytest.approx(
            sorted((piece_model.scores[ids].sum() for ids in candidates), reverse=True)[
                :6
            ]
        )
        assert scores == pytest.approx([piece_model.scores[ids].sum() for ids in paths])
        assert all(ids in candidates for ids in paths)
        assert len(set(map(tuple, paths))) == len(paths)


def test_unigram_n_best_matches_sentencepiece(spark, unigram_file):
    rng = random.Random(7)
    processor = SentencePieceProcessor(model_file=unigram_file)
    texts = [
        "a" + "".join(rng.choices("aabbé ", k=rng.randrange(40))) for _ in range(50)
    ]
    for text, scores, paths in get_n_best_segmentations(
        spark, texts, PieceModel(unigram_file), 5
    ):
        expected = processor.nbest_encode_as_ids(text, 5)
        assert scores == pytest.approx(
            [sum(map(processor.get_score, ids)) for ids in expected]
        )
        assert sorted(paths[0]) == sorted(processor.encode(text))


def test_edge_case_and_long_texts_round_trip_with_correct_counts(
    spark, piece_model, library
):
    rows = [*EDGE_CASE_DOCS, (1, LONG_TEXT), (2, "a" * 30_000), (3, "<s> <unk> <0x41>")]
    encoded = count_tokens(
        encode_pieces(create_docs_df(spark, rows), piece_model), piece_model
    )
    decoded_cols = {
        f"from_{rank}": decode_pieces(segmentation(rank), piece_model)
        for rank in (0, 3)
    }
    result = encoded.withColumns(decoded_cols).toArrow().to_pylist()
    assert sort_rows((row["doc_id"], row["text"]) for row in result) == sort_rows(rows)
    for row in result:
        assert row["lossless"]
        assert row["from_0"] == library.decode(row["ids"]) == (row["text"] or "")
        assert row["from_3"] in (row["text"], None)
        assert (row["n_tokens"], row["log_probability"]) == (
            len(row["ids"]),
            row["score"],
        )


def test_flags_lossy_normalisation_and_decodes_invalid_ids(spark, piece_model):
    assert (
        not encode_pieces(create_docs_df(spark, [(1, "a▁b")]), piece_model)
        .first()
        .lossless
    )
    ids = spark.createDataFrame(
        [(None,), ([],), ([1, 2],), ([-1],), ([None],), ([258],)], "ids array<int>"
    )
    decoded = [
        text for (text,) in ids.select(decode_pieces("ids", piece_model)).collect()
    ]
    assert decoded == [None, "", "", "⁇ ", "⁇ ", "\ufffd"]


def test_lattice_shares_prefix_nodes_without_changing_counts(piece_model):
    pre_tokens = [" there", " the", "ing", " thereabouts", " thin", "i", " t"]
    lattice = PieceLattice(piece_model, pa.array(pre_tokens))
    assert len(lattice.forward) == len(
        {word[:size] for word in pre_tokens for size in range(len(word) + 1)}
    )
    for word, terminal in zip(pre_tokens, lattice.terminals):
        word_lattice = PieceLattice(piece_model, pa.array([word]))
        assert (lattice.counts[terminal], lattice.forward[terminal]) == (
            word_lattice.counts[-1],
            word_lattice.forward[-1],
        )


def test_sample_corpus_encodes_losslessly_with_matching_counts(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    encoded = best_segmentations(spark, sf_dir).filter(
        "lossless AND size(alternatives) = 3"
    )
    token_counts = unigram_token_counts(spark, sf_dir).select("doc_id", "n_tokens")
    assert sorted(encoded.select("doc_id", F.size("ids")).collect()) == sorted(
        token_counts.collect()
    )
