"""Encode text to token ids with a ``tokenizers`` file, caching results so each distinct word is encoded once."""

from __future__ import annotations

import re
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tickloom.llm.ragged import get_string_buffers, lengths_to_offsets, string_array

_MAX_CACHE_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 150
_WORDS_PER_CALL = 256
# Latin, Greek and Cyrillic characters that are classified as letters in every Unicode version.
_SINGLE_PRE_TOKEN_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-žΑ-ΡΣ-ώА-я]+\z"


class TokenEncoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    The tokenizer file is loaded on construction and serialized with the encoder, so executors don't need access to it.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _is_plain_byte_level(self._tokenizer)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null texts are treated as empty."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            return ids, lengths_to_offsets(list(map(len, encodings)))
        data, text_offsets = get_string_buffers(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = string_array(data, word_offsets).dictionary_encode()
        distinct_words = _as_list(words.dictionary)
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        self._learn([word for word in distinct_words if word not in self._known])
        ids, offsets = get_string_buffers(
            pa.array(
                list(map(self._known.get, distinct_words)), pa.large_binary()
            ).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _learn(self, words: list[str]) -> None:
        """Encode and cache words. Letter-only words are single pre-tokens, so they skip the costly pre-tokenizer."""
        strings = pa.array(words, pa.large_string())
        is_alphabetic = pc.match_substring_regex(strings, _SINGLE_PRE_TOKEN_PATTERN)
        alphabetic_words = strings.filter(is_alphabetic)
        other_words = strings.filter(pc.invert(is_alphabetic))
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = [
            token.id
            for word in _to_byte_level_alphabet(alphabetic_words)
            for token in tokenize(word)
        ]
        for start in range(0, len(other_words), _WORDS_PER_CALL):
            batch = other_words[start : start + _WORDS_PER_CALL].to_pylist()
            ids += encode(batch, is_pretokenized=True, add_special_tokens=False).ids
        ids = np.array(ids, np.uint32)

        # Recover per-word id offsets by aligning the cumulative byte lengths of tokens and words.
        strings = pa.concat_arrays([alphabetic_words, other_words])
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), get_string_buffers(strings)[1]
        )
        encoded = string_array(ids.view(np.uint8), 4 * offsets).view(pa.large_binary())
        self._known.update(zip(_as_list(strings), _as_list(encoded)))
        self._known_bytes += strings.nbytes + ids.nbytes + _BYTES_PER_ENTRY * len(words)


def _as_list(strings: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def _to_byte_level_alphabet(words: pa.Array) -> list[str]:
    """Map words to the byte-level alphabet: visible Latin-1 bytes are unchanged, the rest map to U+0100 and up."""
    is_visible = np.array(
        [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    )
    alphabet = np.where(
        is_visible, np.arange(256), 255 + np.cumsum(~is_visible)
    ).astype("<u2")
    data, offsets = get_string_buffers(words)
    mapped_text = alphabet[data].tobytes().decode("utf-16-le")
    return [mapped_text[start:end] for start, end in pairwise(offsets.tolist())]


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input bytes and never cross a boundary from :func:`_find_word_boundaries`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.end_of_word_suffix or model.continuing_subword_prefix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch(r"[\w<|>\[\]/]+", token.content, re.ASCII)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level regex always splits, regardless of context.

    These are the text boundaries, each space or line feed after a character that is guaranteed not to be
    whitespace, and each period or comma after a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= (
        ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
