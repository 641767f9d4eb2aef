"""A small test dataset made up mostly of edge cases. All data, including the corrupted text, is synthetic."""

import json
from random import Random

from clickloom.functions.epoch import DAY, HOUR
from tests.plain import encode_avro_message
from tests.support import BUY, T0, VIEW, to_datetime

MISSING = object()

IDS = ["a", "a", "A", "b", "c", "d", "", " a", "я", None]
EVENT_TYPES = [BUY, BUY, BUY, VIEW, VIEW, "pageView", BUY.lower(), BUY + " ", None]
PRICES = [10, 250, 0, -30, 2**31 - 1, 2**31 - 1, None]
LABELS = ["F:18-24", "F:18-24", "M:>=55", "M:>=55", "m:>=55", "", None]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "hello",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"uid":"a","timestamp":1}]',
]
MALFORMED_JSON += ["{", '{"uid":"a', "{}"]
URLS = [
    "http://a.example/",
    "https://www.a.example/x?y",
    "http://b.example",
    "http://b.example#top",
    "http://B.example/",
    "https://http://www.www.c.example/",
    "HTTP://WWW.d.example:8080/",
    "http://user@e.example/",
    "http%3A%2F%2Ff.example%2Fpath",
    "http://%D1%8F.example/%",
    "http://я.example/",
    "http://\U0001f600.example/",
    "http://\N{FULLWIDTH TILDE}.example/",
    "http://%FF%E2%82+%zz.example/",
    "\xa0 http://g.example\xa0",
    "http://h.exa\rmple/",
    "http://[::1/",
    "http://www./",
    "http:no-slashes",
    "httpx://i.example/",
    "ftp://j.example/",
    "http://k.example/?q=" + "x" * 5000,
    "",
]


def tables(seed=7):
    random = Random(seed)

    def generate_rows(count, row_factory):
        rows = [row_factory(random) for _ in range(count)]
        return rows + rows[: count // 10]

    def generate_messages(count, payload_factory):
        return [
            (
                n % 3,
                5 * 10**9 + n,
                to_datetime(_random_timestamp(random) + random.choice([0, 0.9996])),
                payload,
            )
            for n, payload in enumerate(generate_rows(count, payload_factory))
        ]

    cells = {
        (
            random.choice([178, -78, 434, 2**63 - 78]),
            _random_cell_timestamp_ms(random),
        ): random.choice(URLS)
        for _ in range(80)
    }
    cells |= {
        (178, (T0 - 9 * DAY) * 1000 + n): "http://a.example/" for n in range(-60, 4085)
    }
    return {
        "raw_events": generate_rows(500, _random_raw_event),
        "hourly_archive": generate_rows(40, _random_archive_row),
        "stats_requests": _build_requests(),
        "shop_topic": generate_messages(500, _random_click),
        "purchase_topic": generate_messages(100, _random_purchase),
        "visit_topic": generate_messages(80, _random_history_payload),
        "record_topic": generate_messages(300, binary_record),
        "visit_log": generate_rows(900, _random_log_line),
        "visit_store": [(*key, url) for key, url in cells.items()],
        "visit_records": generate_rows(400, _random_record_line),
        "labelled_visits": generate_rows(
            80,
            lambda r: (r.choice(IDS), r.choice(LABELS), _random_visits(r, URLS[:14])),
        ),
        "panel_visits": generate_rows(
            30,
            lambda r: (
                r.choice(IDS),
                r.choice(["F", "", None]),
                "18-24",
                _random_visits(r, URLS),
            ),
        ),
        "hourly_ledger": generate_rows(40, _random_archive_row),
    }


def binary_record(random):
    timestamp = random.choice(
        [0, -1, 63, 64, -1001, T0, T0 * 1000 + 999, 2**63 - 1, -(2**63)]
    )
    schema_id = random.choice([1, 1, 2, 2, 3, 258])
    payload = encode_avro_message(
        schema_id, random.choice(IDS[:-1]), "F:18-24", timestamp, random.choice(URLS)
    )
    byte_index = random.randrange(min(len(payload), 40))
    corrupted = payload[:byte_index] + random.randbytes(1) + payload[byte_index + 1 :]
    return random.choice(
        [payload] * 5
        + [corrupted, corrupted, payload[:byte_index], payload + b"\0", None]
    )


def _random_timestamp(random):
    return (
        T0
        + random.randrange(-50, 40) * HOUR
        + random.choice([0, 0, 1, 599, 600, 1799, 1800, 3599])
    )


def _random_cell_timestamp_ms(random):
    return random.choice(
        [-1500, 0, 1500, T0 * 1000, (T0 - 20 * DAY) * 1000]
    ) + random.randrange(3)


def _random_json(random, **choices):
    if random.random() < 0.1:
        return random.choice(MALFORMED_JSON)
    fields = [(key, random.choice(values)) for key, values in choices.items()]
    random.shuffle(fields)
    return json.dumps(
        {k: v for k, v in fields if v is not MISSING},
        ensure_ascii=random.random() < 0.5,
    )


def _random_raw_event(random):
    seconds = _random_timestamp(random)
    flags = [0] * 8 + [1, 2, None]
    return {
        "ts": to_datetime(seconds + random.choice([0, 0, 0.75])),
        "loaded_at": to_datetime(
            seconds + random.choice([0, 0, 5, -HOUR, DAY, 6 * DAY])
        ),
        "referer": random.choice([*URLS, None]),
        **{
            name: random.choice(IDS)
            for name in ("party_id", "session_id", "page_view_id", "item_id")
        },
        "event_type": random.choice(EVENT_TYPES),
        "item_price": random.choice(PRICES),
        "detected_duplicate": random.choice(flags),
        "detected_corruption": random.choice(flags),
        "is_deleted": random.choice([0, 0, 0, 0, 1, 1, 2]),
    }


def _random_archive_row(random):
    start = T0 + random.randrange(-80, -30) * HOUR
    revenue = random.randrange(-10, 999) / 4
    return (
        start,
        start + HOUR,
        revenue,
        1,
        random.randrange(3),
        4,
        0.25,
        random.choice([1.5, None]),
    )


def _build_requests():
    fields = [
        "revenue",
        "aov,revenue,aov",
        "",
        "revenue,",
        "Revenue",
        "a.b",
        "revenue\n",
        "a b",
        "٣",
        "1;drop",
        None,
    ]
    views = [
        "stats_view",
        "stats_view\n",
        "STATS_VIEW",
        "db.stats_view",
        "a,b",
        "",
        None,
    ]
    return [
        (n, *pair)
        for n, pair in enumerate((field, view) for field in fields for view in views)
    ]


def _random_click(random):
    millis = _random_timestamp(random) * 1000 + random.choice([0, 999])
    flags = [False] * 12 + [True, None, 0, "false", MISSING]
    event_type = random.choice(EVENT_TYPES)
    outlier_timestamps = (
        [] if event_type == BUY else [millis // 1000, -1, -(2**63), 2**63 - 1]
    )
    payload = _random_json(
        random,
        timestamp=[millis] * 30
        + [*outlier_timestamps, 2**63, str(millis), millis + 0.5, None, MISSING],
        eventType=[event_type],
        partyId=[*IDS, 7, MISSING],
        sessionId=[*IDS, True],
        PartyId=["wrong case", MISSING],
        item_price=[*PRICES, *PRICES, 2**31, "12", "", 1.5, [1], {"a": 1}, MISSING],
        referer=URLS[:-2],
        basket_price=["", 12, 1.5, [1, 2], {"a": None}],
        detectedDuplicate=flags,
        detectedCorruption=flags,
        firstInSession=flags,
    )
    return payload and random.choice(
        [payload, f" {payload}\n", payload.replace(', "', ',\r\n"')]
    )


def _random_purchase(random):
    payload = _random_json(
        random,
        purchase=[1, 2, 0, -1, 2**31 - 1, 2**31, "1", 1.5, MISSING],
        item_url=[*IDS, 5, MISSING],
    )
    return random.choice([payload] * 9 + [b"\xff\xed\xa0\x80 \xe2\x82"])


def _random_visits(random, urls):
    def make_visit():
        return {
            "timestamp": random.choice([T0 * 1000, 999, -1, None]),
            "url": random.choice([*urls, None]),
        }

    visits = [
        random.choice([make_visit(), make_visit(), make_visit(), None])
        for _ in range(random.randrange(12))
    ]
    return random.choice([visits] * 6 + [[], None])


def _random_history_payload(random):
    malformed_visits = [
        {"timestamp": "soon", "url": URLS[0]},
        {"url": 5, "extra": []},
        {"timestamp": [1], "url": URLS[2]},
        {},
    ]
    visits = [_random_visits(random, URLS)] * 6 + [
        malformed_visits,
        "none",
        {"url": URLS[0]},
        MISSING,
    ]
    return _random_json(random, uid=[*IDS, 7, MISSING], visits=visits)


def _random_log_line(random):
    uids = [
        "178",
        "178",
        "+0178",
        "-78",
        " 434 ",
        "5",
        "0",
        str(2**63 - 78),
        str(-(2**63)),
    ] * 2
    uids += [str(2**63), "-", "- ", "", "1_78", "178.0", "١٧٨", "u1"]
    seconds = [f"{_random_cell_timestamp_ms(random) / 1000:.4f}"] * 12 + [
        "1.",
        ".5",
        " -1.5e0 ",
        "1E3",
        "9.2e15",
        "-9.2e15",
    ]
    seconds += [
        "9223372036854775.808",
        "1e999",
        "nan",
        "inf",
        "1d",
        "0x10",
        ".",
        "",
        "1,5",
    ]
    fields = [random.choice(uids), random.choice(seconds), random.choice(URLS)]
    line = "\t".join(random.choice([fields] * 12 + [fields[:2], [*fields, "x"], []]))
    padding = ["", "", "", " ", "\t", "\r", "\N{IDEOGRAPHIC SPACE}"]
    return random.choice(padding) + line + random.choice(padding), random.choice(
        ["day/a.tsv", "day/b.tsv", ""]
    )


def _random_record_line(random):
    timestamps = [T0, T0, -5, 2**63 - 1, 2**63, "5", 1.0, None, MISSING, MISSING]
    line = _random_json(
        random,
        uid=[*IDS, 7],
        gender_age=[*LABELS, ["F"], MISSING],
        url=[*URLS, False],
        timestamp_s=timestamps,
        timestamp=timestamps,
        extra=[1, MISSING],
    )
    return [random.choice([""] * 12 + [" ", "# "]) + (line or "")]
