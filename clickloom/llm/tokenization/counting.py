"""Token counting without materializing token ids, using BPE merges on a linked list with a min-heap of pairs."""

from __future__ import annotations

from functools import cached_property
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame

from clickloom.llm.common.tasks import sanitize_text, with_computed_columns
from clickloom.llm.tokenization.vocabulary import Vocabulary, WordCache


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` under the byte-level BPE tokenizer in the given JSON file.

    No special tokens are inserted and there is no truncation or padding. A special token's string in the text counts
    as one token. Null or empty text has 0 tokens. A word of n bytes takes O(n log n) time, even for very long words.
    Duplicate rows are counted independently, and an existing ``n_tokens`` column is overwritten. Broadcasts only the
    vocabulary and does not shuffle.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(Vocabulary(tokenizer_path))
    )
    return with_computed_columns(
        docs,
        [sanitize_text()],
        lambda texts: [list(map(counter_bc.value.count, texts))],
        "n_tokens long",
    )


class TokenCounter:
    """Counts tokens as the number of initial symbols minus the number of merges applied."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        return sum(map(sum, self._counts.of_text(text)))

    @cached_property
    def _counts(self) -> WordCache[int]:
        return WordCache(
            self._vocabulary,
            lambda word: len(word) - self._merge_count(word),
            lambda token_id: 1,
        )

    def _merge_count(self, word: bytes) -> int:
        """Repeatedly merge the lowest-ranked adjacent pair (leftmost on ties) and return the number of merges."""
        vocabulary = self._vocabulary
        ranks = vocabulary.ranks
        merges = vocabulary.merges
        sentinel_id = vocabulary.blank
        symbols = [
            sentinel_id,
            *map(vocabulary.inner_ids.__getitem__, word[:-1]),
            vocabulary.final_ids[word[-1]],
            sentinel_id,
        ]
        size = len(symbols)
        prev_links = list(range(-1, size - 1))
        next_links = list(range(1, size + 1))

        # Entries are packed as rank * size + position of the left symbol. Stale entries are discarded lazily on pop.
        heap = [
            rank * size + pos
            for pos in range(1, size - 2)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, pos = divmod(heappop(heap), size)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            num_merges += 1
            symbols[pos], symbols[right_pos] = merged, sentinel_id
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank * size + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank * size + pos)
        return num_merges
