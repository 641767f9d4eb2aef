"""Vocabulary loading and per-word caching for byte-level BPE tokenizers."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

from clickloom.llm.tokenization.splitting import WordSplitter

# Default capacity of the per-task word cache, and the maximum length in characters of a cached word.
MEMO_WORDS, MEMO_WORD_LENGTH = 650_000, 64


class Vocabulary:
    """Tokens and merges loaded from a ``tokenizers`` JSON file. Anything other than byte-level BPE is rejected.

    ``merges[rank]`` holds the ids ``(left, right, merged)``, and ``ranks[left][right]`` is that merge's rank. A byte
    maps to ``final_ids[byte]`` at the end of a word and to ``inner_ids[byte]`` elsewhere.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        self.splitter = WordSplitter(config)
        self.decodes_bytes = config["decoder"] is not None

        self.ids: dict[str, int] = model["vocab"]
        self.added: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.inner_ids = [self.ids[char] for char in bytes_to_unicode()]
        self.final_ids = [
            self.ids[char + (model.get("end_of_word_suffix") or "")]
            for char in bytes_to_unicode()
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = [
            (self.ids[left], self.ids[right], self.ids[left + right])
            for left, right in pairs
        ]

        # The id after the highest token id is a "no symbol" sentinel that never merges.
        self.blank = max((self.ids | self.added).values()) + 1
        self.ranks: list[dict[int, int]] = [{} for _ in range(self.blank + 1)]
        for rank, (left, right, _) in enumerate(self.merges):
            self.ranks[left][right] = rank


class WordCache[R](dict[str, R]):
    """Applies a function to the UTF-8 bytes of each word in a text and caches recent results."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        word_fn: Callable[[bytes], R],
        added_token_fn: Callable[[int], R],
        capacity: int = MEMO_WORDS,
    ) -> None:
        super().__init__()
        self._splitter = vocabulary.splitter
        self._of_word = word_fn
        self._capacity = capacity
        self._added = {
            content: added_token_fn(token_id)
            for content, token_id in vocabulary.added.items()
        }
        longest_first = map(re.escape, sorted(vocabulary.added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def of_text(self, text: str) -> Iterator[list[R]]:
        """Yield the results for the text's words and added tokens in order, one list per segment."""
        for index, segment in enumerate(self._added_pattern.split(text)):
            yield (
                [self._added[segment]]
                if index % 2
                else list(map(self.__getitem__, self._splitter.words(segment)))
            )

    def __missing__(self, word: str) -> R:
        result = self._of_word(word.encode())
        if len(word) <= MEMO_WORD_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[word] = result
        return result


def bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 bytes to themselves, the rest sequentially from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    violations = {
        "a model other than BPE": model["type"] != "BPE",
        "dropout, a subword prefix or ignored merges": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "added tokens with matching options": any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
        "an unknown decoder": config["decoder"] is not None
        and config["decoder"]["type"] != "ByteLevel",
    }
    if any(violations.values()):
        raise ValueError(
            "unsupported tokenizer: it has "
            + "; ".join(reason for reason in violations if violations[reason])
        )
