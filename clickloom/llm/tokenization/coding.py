"""Exact BPE encoding by dynamic programming over prefixes, and decoding of token ids.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's text on its own yields the same two tokens. Each prefix of a word therefore has exactly one valid last token:
the token ending there that is compatible with the last token of the preceding prefix. No merges are actually applied.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from clickloom.llm.common.arrays import to_list_array, lengths_to_offsets
from clickloom.llm.common.tasks import (
    Columns,
    prepare_workers,
    sanitize_text,
    with_computed_columns,
)
from clickloom.llm.tokenization.vocabulary import (
    MEMO_WORDS,
    Vocabulary,
    WordCache,
    bytes_to_unicode,
)

# Ratio of a task's word cache size to its token-pair compatibility cache size.
_WORDS_PER_CACHED_PAIR = 5


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``token_ids`` column by encoding ``text`` with the byte-level BPE tokenizer in the given JSON file.

    No special tokens are inserted and there is no truncation or padding. A special token's string in the text is
    encoded as that token. Null or empty text yields an empty list. Runtime is linear in the text length, even for
    text without spaces. Duplicate rows are encoded independently, and an existing ``token_ids`` column is
    overwritten. Does not shuffle.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        PrefixEncoder(Vocabulary(tokenizer_path))
    )
    return with_computed_columns(
        docs,
        [sanitize_text()],
        lambda texts: [encoder_bc.value.encode(texts)],
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column by decoding ``token_ids``, including special tokens. See ``Decoder``."""
    prepare_workers(df.sparkSession)
    decoder_bc = df.sparkSession.sparkContext.broadcast(
        Decoder(Vocabulary(tokenizer_path))
    )

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return decoder_bc.value.decode(token_ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, cache_size: int = MEMO_WORDS
) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single Python pass, showing the text as a model will see it.

    Each task caches the ids of up to ``cache_size`` words. A smaller cache trades speed for memory and does not
    affect the result.
    """
    vocabulary = Vocabulary(tokenizer_path)
    codec_bc = docs.sparkSession.sparkContext.broadcast(
        (PrefixEncoder(vocabulary, cache_size), Decoder(vocabulary))
    )

    def round_trip(texts: list[str]) -> Columns:
        encoder, decoder = codec_bc.value
        token_ids = encoder.encode(texts)
        return token_ids, decoder.decode(token_ids)

    return with_computed_columns(
        docs, [sanitize_text()], round_trip, "token_ids array<int>, decoded string"
    )


class PrefixEncoder:
    """BPE encoder that finds the last token of every prefix of a word, then backtracks from the end of the word."""

    def __init__(self, vocabulary: Vocabulary, cache_size: int = MEMO_WORDS) -> None:
        self._vocabulary = vocabulary
        self._memo_words = cache_size
        self._ranks = vocabulary.ranks

        # With an end-of-word suffix, a word's last byte is a distinct symbol, so map it to a different character.
        has_end_suffix = vocabulary.final_ids != vocabulary.inner_ids
        self._final_letters = [chr(byte + 256 * has_end_suffix) for byte in range(256)]
        token_strings = dict(zip(vocabulary.inner_ids, map(chr, range(256))))
        token_strings |= zip(vocabulary.final_ids, self._final_letters)

        # Rank of the merge that produces each token. Tokens that an earlier merge makes unreachable are skipped.
        self._made_at = [-1] * vocabulary.blank
        defined_ids = set(token_strings)
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if left not in defined_ids or right not in defined_ids:
                raise ValueError(
                    f"unsupported tokenizer: merge {rank} uses a token that only a later merge makes"
                )
            defined_ids.add(merged)
            if (
                left in token_strings
                and right in token_strings
                and self._compatible(left, right, rank)
            ):
                token_strings[merged], self._made_at[merged] = (
                    token_strings[left] + token_strings[right],
                    rank,
                )
        self._spellings = token_strings

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        packed = [
            b"".join(map(b"".join, self._packed_ids.of_text(text))) for text in texts
        ]
        ids = np.frombuffer(b"".join(packed), np.intc)
        return to_list_array(
            ids,
            lengths_to_offsets(np.fromiter(map(len, packed), np.int64)) // ids.itemsize,
        )

    @cached_property
    def _packed_ids(self) -> WordCache[bytes]:
        return WordCache(
            self._vocabulary,
            self._encode_word,
            lambda token_id: array("i", [token_id]).tobytes(),
            self._memo_words,
        )

    @cached_property
    def _known_compatible(self) -> Callable[[int, int], bool]:
        return lru_cache(self._memo_words // _WORDS_PER_CACHED_PAIR)(self._compatible)

    @cached_property
    def _suffixes(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that yields all tokens ending at each position of a word, longest first."""
        automaton = ahocorasick.Automaton()
        for token_id, token_string in self._spellings.items():
            automaton.add_word(token_string, (token_id, len(token_string)))
        automaton.make_automaton()
        return automaton

    def _encode_word(self, word: bytes) -> bytes:
        is_compatible = self._known_compatible
        last_tokens: list[tuple[int, int]] = []
        prefix_length = 0
        for pos, match in self._suffixes.iter(
            word[:-1].decode("latin-1") + self._final_letters[word[-1]]
        ):
            if pos == prefix_length:
                token_id, length = match
                if length > pos or is_compatible(
                    last_tokens[pos - length][0], token_id
                ):
                    last_tokens.append(match)
                    prefix_length += 1
        token_ids = array("i")
        while prefix_length:
            token_id, length = last_tokens[prefix_length - 1]
            token_ids.append(token_id)
            prefix_length -= length
        token_ids.reverse()
        return token_ids.tobytes()

    def _compatible(self, left: int, right: int, rank_limit: int = sys.maxsize) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse order. At each step, the two symbols at the boundary must not have a
        merge that takes precedence over the one just undone.
        """
        ranks = self._ranks
        token_ranks = self._made_at
        merges = self._vocabulary.merges
        while ranks[left].get(right, rank_limit) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = merges[rank_limit][1]
            elif token_ranks[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the one crossing the boundary.
                rank_limit = token_ranks[right] + 1
                right = merges[rank_limit - 1][0]
            else:
                return True
        return False


class Decoder:
    """Decodes lists of token ids to text with a vectorized lookup.

    With a byte-level decoder, token bytes are concatenated and invalid UTF-8 is replaced with U+FFFD. If the
    tokenizer has no decoder, the raw token strings are joined with spaces. Null and unknown ids are skipped, and a
    null list decodes to an empty string.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._joins_bytes = vocabulary.decodes_bytes
        unicode_to_byte = {
            ord(char): byte for byte, char in enumerate(bytes_to_unicode())
        }
        pieces: list[bytes | None] = [None] * (vocabulary.blank + 1)
        for text, token_id in vocabulary.ids.items():
            pieces[token_id] = (
                text.translate(unicode_to_byte).encode("latin-1")
                if self._joins_bytes
                else text.encode()
            )
        for text, token_id in vocabulary.added.items():
            pieces[token_id] = text.encode()
        self._pieces = pa.array(pieces, pa.binary())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        sentinel_id = len(self._pieces) - 1
        ids = token_ids.flatten().fill_null(sentinel_id).to_numpy()
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        pieces = self._pieces.take(
            np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
        )
        if pieces.null_count:
            offsets = lengths_to_offsets(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            pieces = pieces.drop_null()
        if not self._joins_bytes:
            return pc.binary_join(to_list_array(pieces, offsets), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(pieces, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())
