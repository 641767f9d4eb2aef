"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import string
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import regex

from clickloom.llm.common.arrays import lengths_to_offsets, mix64, get_parent_indices

_CODE_POINT_BITS = 21


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def spaced_alphabet() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace and lowercases A-Z.

    An alphabet is a lookup table from code point to symbol. Word delimiters map to 0.
    """
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    symbols[to_code_points(string.ascii_uppercase)] = symbols[
        to_code_points(string.ascii_lowercase)
    ]
    symbols[to_code_points(string.whitespace)] = 0
    return symbols


@cache
def caseless_alphabet(digits: bool) -> np.ndarray:
    """Return a case-insensitive alphabet of Unicode letters and marks, plus numbers if ``digits`` is set."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    symbols = np.zeros(len(all_chars), np.uint32)
    for match in regex.finditer(
        r"[\p{L}\p{M}\p{N}]+" if digits else r"[\p{L}\p{M}]+", all_chars
    ):
        symbols[match.start() : match.end()] = [
            ord(char.lower()[0]) for char in match[0]
        ]
    return symbols


def encode_symbols(
    texts: Sequence[str], alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat symbol array and per-text offsets, with each text padded by a delimiter on both sides."""
    text_offsets = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    )
    return (
        alphabet.take(to_code_points(f" {'  '.join(texts)} "))[: text_offsets[-1]],
        text_offsets,
    )


class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray) -> None:
        symbols, self._text_bounds = encode_symbols(texts, alphabet)
        is_word_char = symbols != 0
        word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self._starts = word_boundaries[0::2]
        self._ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_bounds)

        # A word's hash is the sum of its (position, symbol) pair hashes, so hashing any prefix takes one subtraction.
        segment_starts = np.append(0, self._starts)
        packed_pairs = np.arange(len(symbols))
        packed_pairs -= np.repeat(
            segment_starts, np.diff(segment_starts, append=len(symbols))
        )
        packed_pairs <<= _CODE_POINT_BITS
        packed_pairs |= symbols
        self._sums = np.cumulative_sum(mix64(packed_pairs), include_initial=True)

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self._ends
            if prefix_length is None
            else np.minimum(self._ends, self._starts + prefix_length)
        )
        return self._sums.take(ends) - self._sums.take(self._starts)

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and exclusive end within its text, as zero-based code point offsets."""
        text_starts = self._text_bounds[get_parent_indices(self.bounds)] + 1
        return self._starts - text_starts, self._ends - text_starts
