"""Count unigram tokens without materializing them, using dynamic programming over a trie of pre-tokens.

Each task builds a trie from the distinct pre-tokens of a few thousand documents and scores each shared prefix once.
A document's token count is the sum of the counts at its pre-tokens' terminal nodes. No shuffle is required.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.joins import unique_column_name
from tickloom.llm.piece_lattice import PieceLattice
from tickloom.llm.piece_model import PieceModel
from tickloom.llm.portions import make_text_udf
from tickloom.llm.ragged import offsets_to_parent_indices, struct_array, segment_sums

# Larger batches share more prefixes, so they need fewer trie nodes per byte of text.
TRIE_TEXT_BYTES = 4 * 2**20


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_pre_tokens``, plus the ``n_tokens`` and ``log_probability`` of each full text's best segmentation.

    Rows are counted independently, regardless of id. All three values are zero for a null or empty text. Existing
    columns with these names are overwritten, and empty input returns an empty DataFrame.
    """
    schema = "n_pre_tokens long, n_tokens long, log_probability double"
    counts_col = unique_column_name(docs, "counts")
    with_counts = docs.withColumn(
        counts_col,
        make_text_udf(partial(_count_batch_tokens, model), schema, TRIE_TEXT_BYTES)(
            "text"
        ),
    )
    output_columns = {
        name: col(counts_col)[name]
        for name in ("n_pre_tokens", "n_tokens", "log_probability")
    }
    return with_counts.withColumns(output_columns).drop(counts_col)


def _count_batch_tokens(model: PieceModel, texts: pa.Array) -> pa.Array:
    pre_tokens, offsets = model.pre_tokens(texts)
    lattice = PieceLattice(model, pre_tokens.dictionary)
    terminals = lattice.terminals[pre_tokens.indices.to_numpy()]
    return struct_array(
        n_pre_tokens=np.diff(offsets),
        n_tokens=segment_sums(lattice.counts[terminals], offsets),
        log_probability=np.bincount(
            offsets_to_parent_indices(offsets), lattice.forward[terminals], len(texts)
        ).astype(float),
    )
