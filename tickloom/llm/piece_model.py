"""SentencePiece model vocabulary and piece log-probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickloom.llm.ragged import get_string_buffers, string_array

# SentencePiece's whitespace marker, and its decoded form of an unknown piece.
_SPACE_MARK = "▁".encode()
_UNKNOWN = " ⁇ ".encode()


class PieceModel:
    """A SentencePiece model represented as a unigram model over the bytes of normalised text.

    Unigram models provide their own log-probabilities. BPE models only rank their pieces, so probabilities are
    derived from Zipf's law; the best segmentation uses the same vocabulary but may differ from the BPE merge result.
    An out-of-vocabulary character falls back to byte pieces if available, otherwise to one unknown piece per byte.

    The model file is read on construction and serialised with the object, so executors don't need access to it.
    """

    def __init__(self, model_file: str) -> None:
        self._processor = processor = SentencePieceProcessor(model_file=model_file)
        self._adds_space = processor.normalize(b"a").startswith(_SPACE_MARK)
        self.scores = _log_probabilities(processor)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        vocab_bytes = [
            _piece_to_bytes(processor, piece_id) for piece_id in range(len(processor))
        ]
        self._spellings = pa.array(vocab_bytes, pa.large_binary())

        # Build a trie of reversed pieces. State 0 is the root, and transition k leads to state k + 1.
        transitions: dict[int, int] = {}
        piece_by_state: dict[int, int] = {}
        self._may_part = np.ones((256, 256), bool)
        self._may_part[:, 0x80:0xC0] = False
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        for piece_id, piece_bytes in enumerate(vocab_bytes):
            if not any(is_special(piece_id) for is_special in special_checks):
                state = 0
                for byte in reversed(piece_bytes):
                    state = transitions.setdefault(
                        state * 256 + byte, len(transitions) + 1
                    )
                piece_by_state[state] = piece_id
        self.steps = np.array(list(transitions), np.int64)
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(piece_by_state)] = list(piece_by_state.values())
        states, preceding_bytes = np.divmod(self.steps[self.steps >= 256], 256)
        self._may_part[preceding_bytes, self.steps[states - 1] % 256] = False

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split texts, returning the pre-tokens and each text's offset into them.

        Texts are split between characters whose boundary bytes are never adjacent within a piece. No piece can span
        such a boundary, so pre-tokens can be segmented independently. A null text is treated as empty.
        """
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalised = [
            self._processor.normalize(text).replace(_SPACE_MARK, b" ")
            for text in raw_texts
        ]
        data, text_offsets = get_string_buffers(pa.array(normalised, pa.large_binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_part.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return string_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, text_offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to text. Out-of-range ids decode as unknown, and invalid UTF-8 becomes U+FFFD."""
        ids = np.where(
            (ids >= 0) & (ids < len(self.scores)), ids, self._processor.unk_id()
        )
        texts = []
        for row_ids in np.split(ids, offsets[1:-1]):
            text = (
                get_string_buffers(self._spellings.take(row_ids))[0]
                .tobytes()
                .decode(errors="replace")
            )
            texts.append(text.removeprefix(" ") if self._adds_space else text)
        return pa.array(texts, pa.string())


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    if processor.is_control(piece_id):
        return b""
    if processor.is_unknown(piece_id):
        return _UNKNOWN
    piece_text = processor.id_to_piece(piece_id)
    return (
        bytes.fromhex(piece_text[3:5])
        if processor.is_byte(piece_id)
        else piece_text.encode().replace(_SPACE_MARK, b" ")
    )


def _log_probabilities(processor: SentencePieceProcessor) -> np.ndarray:
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(processor))]
    )
    if (scores != np.round(scores)).any():
        return scores
    # Integer scores are BPE ranks, and a BPE model lists its pieces in rank order.
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())
