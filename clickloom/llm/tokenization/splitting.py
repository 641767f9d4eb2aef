"""Text normalization and pre-tokenization into the words within which BPE merges apply."""

from __future__ import annotations

import re
import unicodedata
from functools import cache, partial

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Pre-tokenization patterns for byte-level tokenizers: the first keeps whitespace, the second drops it.
WORD_WITH_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BARE_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Normalizer type -> (Python implementation, tokenizers library class).
_NORMALIZERS = {
    "NFC": (partial(unicodedata.normalize, "NFC"), normalizers.NFC),
    "Lowercase": (str.lower, normalizers.Lowercase),
}


class WordSplitter:
    """Applies the normalizer and pre-tokenizer from a tokenizer config.

    Python and the ``tokenizers`` library use different Unicode versions. Text containing a character they might
    handle differently falls back to the library for normalization and splitting, which is slower.
    """

    def __init__(self, config: dict) -> None:
        steps = _get_stage_steps(config["normalizer"], "normalizers")
        match _get_stage_steps(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self._pattern = regex.compile(WORD_WITH_SPACE_PATTERN)
            case [
                split,
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                split == _BARE_WORD_PRE_TOKENIZER
            ):
                self._pattern = regex.compile(BARE_WORD_PATTERN)
                steps = [step for step in steps if step != _WHITESPACE_NORMALIZER]
            case unknown:
                raise ValueError(f"unsupported pre-tokenizer: {unknown}")
        if any(step["type"] not in _NORMALIZERS for step in steps):
            raise ValueError(f"unsupported normalizer: {steps}")
        self._normalizers = [_NORMALIZERS[step["type"]][0] for step in steps]
        self._library_normalizer = normalizers.Sequence(
            [_NORMALIZERS[step["type"]][1]() for step in steps]
        )
        self._library_splitter = pre_tokenizers.Split(
            Regex(self._pattern.pattern), "removed", invert=True
        )

    def words(self, text: str) -> list[str]:
        """Normalize ``text`` and split it into words. The text must not contain added tokens."""
        if _build_unstable_unicode_pattern().search(text):
            normalized = self._library_normalizer.normalize_str(text)
            return [
                word for word, _ in self._library_splitter.pre_tokenize_str(normalized)
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text, concurrent=False)


@cache
def _build_unstable_unicode_pattern() -> re.Pattern[str]:
    """Build a regex matching characters that were added or changed major category after Unicode 3.2.

    It also matches capital sigma, because only Python lowercases it based on its position in the word.
    """
    legacy_category = unicodedata.ucd_3_2_0.category
    stable_chars = (
        char
        for char in map(chr, range(0x10000))
        if legacy_category(char) != "Cn"
        and legacy_category(char)[0] == unicodedata.category(char)[0]
        and char != "Σ"
    )
    return re.compile(f"[^{re.escape(''.join(stable_chars))}]")


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return (
        []
        if stage is None
        else stage[steps_key] if stage["type"] == "Sequence" else [stage]
    )
