"""Test column functions against Python reference implementations. The malformed URLs, JSON and bytes are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.functions.avro import RecordSchema, encode_message
from clickloom.functions.epoch import floor_div
from clickloom.functions.json_text import with_parsed_json
from clickloom.functions.text import WHITESPACE, lenient_utf8
from clickloom.functions.urls import url_domain
from clickloom.operators.records import VISIT_V2, decode_visit_messages
from clickloom.schemas import BINARY, INT, LONG, STRING, VISIT_RECORD, build_struct
from tests import awkward, plain
from tests.support import make_df

URL_FRAGMENTS = (
    *(
        "http://",
        "https://",
        "httpss://",
        "HTTP://",
        "http:",
        "ftp://",
        "%68ttp:%2F/",
        "//",
    ),
    *("www.", "WWW.", "a", "b.c"),
    *(
        "/",
        "?",
        "#",
        ":80",
        "@",
        "[",
        "+",
        "%",
        "%2",
        "%25",
        "%2F",
        "%09",
        "%20",
        "%C3",
        "%A9",
        "%E2%82",
        "%ed%a0",
    ),
    *(
        "%80",
        "%F0%9F",
        "%F4%90",
        "%C0",
        "я",
        "\U0001f600",
        " ",
        "\t",
        "\n",
        "\r",
        "\0",
        "\x1f",
        "\xa0",
        "\x85",
    ),
)


def apply_column_function(spark, data_type, values, column_fn):
    df = make_df(spark, build_struct(x=data_type), [[value] for value in values])
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_url_domain_handles_typical_urls(spark):
    expected = {
        "https://www.shop.example/cart?item=1": "shop.example",
        "http://https://www.www.shop.example": "www.shop.example",
        "HTTPS://user@Shop.example:8080#top": "user@Shop.example:8080",
        " http%3A%2F%2Fa+b%.example ": "a+b%.example",
        "http:relative": "",
        "http://www.": "",
        "ftp://shop.example": None,
        "shop.example": None,
        None: None,
    }
    assert apply_column_function(spark, STRING, expected, url_domain) == list(
        expected.values()
    )


def test_url_domain_matches_reference_for_random_urls(spark):
    rng = Random(1)
    urls = [
        rng.choice(URL_FRAGMENTS[:8] + ("",))
        + "".join(rng.choices(URL_FRAGMENTS, k=n % 7))
        for n in range(30_000)
    ]
    assert dict(zip(urls, apply_column_function(spark, STRING, urls, url_domain))) == {
        url: plain.domain(url) for url in urls
    }


def test_url_domain_handles_very_long_urls(spark):
    urls = [
        "http://" * 50_000 + "a.example",
        "http://" + "%41" * 100_000,
        "http://a" + " " * 300_000 + "b/",
    ]
    assert apply_column_function(spark, STRING, urls, url_domain) == [
        plain.domain(url) for url in urls
    ]


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITESPACE)
        == {
            chr(code_point)
            for code_point in range(0x110000)
            if chr(code_point).isspace()
        }
        - separators
    )


def test_invalid_utf8_replacement_matches_python(spark):
    rng = Random(2)
    alphabet = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5\xff"
    payloads = [bytes(rng.choices(alphabet, k=n % 7)) for n in range(5000)]
    assert apply_column_function(spark, BINARY, payloads, lenient_utf8) == [
        payload.decode(errors="replace") for payload in payloads
    ]


def test_floor_div_handles_full_int64_range(spark):
    values = [0, 999, 1000, -1, -1000, -1001, 2**63 - 1, -(2**63)]
    assert apply_column_function(spark, LONG, values, lambda x: floor_div(x, 1000)) == [
        value // 1000 for value in values
    ]


def test_parses_only_well_formed_json_objects(spark):
    expected = {
        '{"n": 1, "s": "x", "other": []}': (1, "x"),
        '{"n": "1", "s": 2}': (None, "2"),
        '{"n": 2147483648, "S": "x", "_flaw": "x"}': (None, None),
        '{"n": 1, "s": "raw tab\t}': None,
        '{"n": 1, "s": "bad \\q escape"}': None,
        '{"n": 1, "s": NaN}': None,
        '{"n": 1,}': None,
        '[{"n": 1}]': None,
    }
    json_df = make_df(spark, build_struct(text=STRING), [[text] for text in expected])
    parsed_df = with_parsed_json(
        json_df, "object", col("text"), build_struct(n=INT, s=STRING)
    )
    assert {
        text: parsed and (parsed.n, parsed.s) for text, parsed in parsed_df.collect()
    } == expected


def test_avro_encoding_matches_known_bytes(spark):
    visit_df = make_df(spark, VISIT_RECORD, [("foo", "", -64, "я")])
    assert (
        visit_df.select(F.hex(encode_message(VISIT_V2))).first()[0] == "0000000002"
        "06666F6F"
        "00"
        "7F"
        "04D18F"
    )


def test_avro_round_trip_at_varint_length_boundaries(spark):
    timestamps = [
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    timestamps += [2**63 - 1, -(2**63)]
    visits = [("u", "F", timestamp, "") for timestamp in timestamps]
    visits += [("", "я" * n, 0, "x" * n) for n in (31, 32, 63, 64, 8192, 2**20)]
    encoded_df = make_df(spark, VISIT_RECORD, visits).select(
        encode_message(VISIT_V2).alias("payload")
    )
    assert [row.payload for row in encoded_df.collect()] == [
        plain.encode_avro_message(2, *visit) for visit in visits
    ]
    assert [
        tuple(row)
        for row in decode_visit_messages(encoded_df)
        .select(*VISIT_RECORD.names)
        .collect()
    ] == visits


def test_decoding_malformed_messages_matches_reference(spark):
    rng, header = Random(3), b"\0\0\0\0\2"
    payloads = [awkward.binary_record(rng) for _ in range(4000)]
    payloads += [
        header + bytes(rng.choices(b"\0\0\0\1\2\x80\xff", k=n % 16))
        for n in range(4000)
    ]
    payloads += [
        header + b"\0\0" + b"\xff" * 9 + suffix + b"\0"
        for suffix in (b"\1", b"\2", b"\x81\0")
    ]
    payloads += [
        header + plain.encode_avro_long(length) + b"\0\0\0"
        for length in (-1, 2**31 - 1, 2**32, 2**63 - 1)
    ]
    for row in decode_visit_messages(
        make_df(spark, build_struct(payload=BINARY), [[p] for p in payloads])
    ).collect():
        assert (row[1:] if row.schema_id else None) == plain.decode_visit_message(
            row.payload
        )


def test_schema_json_round_trips_and_rejects_unsupported_types():
    assert RecordSchema.from_json(2, VISIT_V2.to_json()) == VISIT_V2
    with pytest.raises(ValueError, match="price"):
        RecordSchema.from_json(
            1,
            '{"name": "sale", "fields": [{"name": "price", "type": ["null", "double"]}]}',
        )
