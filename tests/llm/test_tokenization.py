"""Test that token counts, token IDs and decoded text match the tokenizers library."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm.queries import get_tokenizer_path
from clickloom.llm.tokenization.coding import (
    Decoder,
    PrefixEncoder,
    decode,
    encode,
    encode_and_decode,
)
from clickloom.llm.tokenization.counting import TokenCounter, count_tokens
from clickloom.llm.tokenization.vocabulary import Vocabulary, bytes_to_unicode
from tests.llm.support import documents, generate_text, add_conflicting_columns

TEXT_FRAGMENTS = [*"aaeht sS'\n\t\xa0\x1c.1٣éΣİß😀語\u0301", "  ", "the", "ing", "'ll"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "</w>"]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "No id"),
    (4, "twice"),
    (4, "twice"),
    (5, "ab" * 30_000),
    (6, generate_text(0, 40_000)),
]


def load_tokenizers(path):
    vocabulary = Vocabulary(path)
    components = {
        "counter": TokenCounter(vocabulary),
        "encoder": PrefixEncoder(vocabulary),
        "decoder": Decoder(vocabulary),
    }
    return SimpleNamespace(path=path, library=Tokenizer.from_file(path), **components)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def coders(request):
    return load_tokenizers(get_tokenizer_path(request.param))


def reference_round_trip(coders, text):
    ids = coders.library.encode(text or "", add_special_tokens=False).ids
    return ids, coders.library.decode(ids, skip_special_tokens=False)


def assert_matches_reference(coders, texts):
    ids = coders.encoder.encode(texts)
    assert list(zip(ids.to_pylist(), coders.decoder.decode(ids).to_pylist())) == [
        reference_round_trip(coders, t) for t in texts
    ]
    assert list(map(coders.counter.count, texts)) == ids.value_lengths().to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text()
)
def test_arbitrary_text_matches_reference(coders, text):
    assert_matches_reference(coders, [text])


def test_unicode_characters_match_reference_in_varied_contexts(coders):
    code_points = [
        *range(0x3100),
        *range(0xA600, 0xAC80),
        *range(0xF900, 0x10000),
        *range(0x10000, 0x32000, 37),
    ]
    assert_matches_reference(
        coders, [f"A{c}b {c}{c} 1{c}!{c}  {c}\u0301" for c in map(chr, code_points)]
    )


def write_tokenizer_variant(tmp_path, **model_overrides):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config |= {"added_tokens": [], "model": config["model"] | model_overrides}
    (tmp_path / "variant.json").write_text(json.dumps(config))
    return str(tmp_path / "variant.json")


def test_tokens_unreachable_by_bpe_merges_are_not_emitted(tmp_path):
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["aa", "a"],
        ["a", "aaa"],
    ]
    tokens = bytes_to_unicode() + ["".join(pair) for pair in merges]
    coders = load_tokenizers(
        write_tokenizer_variant(
            tmp_path, merges=merges, vocab={token: n for n, token in enumerate(tokens)}
        )
    )
    assert_matches_reference(
        coders, ["abc", "aabcab", *("a" * length for length in range(12))]
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(write_tokenizer_variant(tmp_path, dropout=0.1))


def test_decoding_unknown_ids_and_truncated_characters_matches_reference(coders):
    id_sequences = [
        [300, 999_999, 301],
        reference_round_trip(coders, "😀語")[0][:-1],
        [],
    ]
    decoded = coders.decoder.decode(
        pa.array([*id_sequences, None, [None, -1]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [
        *(
            coders.library.decode(ids, skip_special_tokens=False)
            for ids in id_sequences
        ),
        "",
        "",
    ]


def test_tokenizes_edge_case_rows_on_spark(spark, coders):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "n_tokens", "token_ids", "decoded", "results"
    )
    rows = count_tokens(
        decode(encode(docs_df, coders.path), coders.path), coders.path
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert [(row.token_ids, row.decoded) for row in rows] == [
        reference_round_trip(coders, text) for _, text in EDGE_CASE_ROWS
    ]
    assert all(
        row.n_tokens == len(row.token_ids) and row.results == "clash" for row in rows
    )


def test_byte_level_round_trip_is_lossless(spark):
    round_trip_df = encode_and_decode(
        documents(spark, ["".join(TEXT_FRAGMENTS), None]),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    assert [row.decoded for row in round_trip_df.collect()] == [
        "".join(TEXT_FRAGMENTS),
        "",
    ]


def test_handles_empty_input(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    assert (
        count_tokens(encode_and_decode(documents(spark, []), path), path).collect()
        == []
    )
