"""Tests comparing reports with hand-calculated results on small datasets. All messages are synthetic."""

import json
from datetime import date

import pytest

from clickloom.functions.epoch import DAY, HOUR
from clickloom.plans import histories, rollup, shop, topics, totals
from tests.support import (
    BUY,
    T0,
    VIEW,
    make_click,
    make_event,
    make_history,
    messages,
    collect_sorted,
    write_dataset,
)

BASKET = "itemBasketEvent"
FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)
NEWS_URL = "https://www.news.example/story"
A = "http://a.example/"
B = "http://www.b.example/x"
C = "http://c.example/"

EVENTS = [
    make_event(0, VIEW, 10, "ann", "s1", item_id="hat", referer=NEWS_URL),
    make_event(
        700, BUY, 10, "ann", "s1", item_id="hat", referer=NEWS_URL, is_deleted=1
    ),
    make_event(710, BUY, None, "ann", "s1", item_id="cap"),
    make_event(
        HOUR, BUY, 30, "ann", "s1", item_id="hat", referer="ftp://files.example/"
    ),
    make_event(HOUR, VIEW, 10, "bob", "s2", item_id="hat", referer=NEWS_URL),
    make_event(20, VIEW, 7, None, None, item_id="tie", referer=NEWS_URL),
    make_event(DAY, BUY, -4, "bob", "", item_id="hat", referer=NEWS_URL),
    make_event(30, BUY, 100, "eve", "s3", item_id="hat", detected_duplicate=1),
    make_event(
        40,
        BUY,
        200,
        "eve",
        "s3",
        item_id="hat",
        detected_duplicate=1,
        detected_corruption=1,
    ),
    make_event(HOUR, BUY, 400, "eve", "s3", item_id="hat", detected_corruption=None),
]
HOURLY_ROWS = [
    {"ts_start": T0 - HOUR, "revenue": 8.0, "purchases": 0},
    *[{"ts_start": T0, "revenue": 15.0, "purchases": 1, "aov": 15.0}] * 2,
]

# All clicks arrive at T0, so the first four are 0, 10, 11 and 7200 seconds late and the last is early.
CLICKS = [
    make_click(0),
    make_click(-10, BUY, 1),
    make_click(-11, BUY, 20),
    make_click(-2 * HOUR, BUY, "300"),
    make_click(5, BUY, 4000),
]
MALFORMED_CLICKS = [
    make_click(-DAY, BUY, 9, detectedDuplicate=0),
    '{"timestamp": "soon", "PartyId": "p"}',
    "{cut off",
    None,
]

# Domains a (three visits) and b (two) get vocabulary indices 0 and 1; c appears only in an unlabelled history.
LABELLED_HISTORIES = [
    make_history("u1", A, A, B, "mailto:x", gender_age="F"),
    make_history(None, A, gender_age="M"),
    make_history("u1", B, gender_age="F"),
    make_history("u2", C, gender_age=None),
]
SCORING_MESSAGES = [
    *messages(
        [
            json.dumps(make_history("v", B, C, A, B)),
            json.dumps(make_history("v", C, "mailto:x")),
        ]
    ),
    *messages(["not JSON"], arrived=DAY, first_offset=2),
]

EXPECTED_RESULTS = {
    shop.kpi_by_item: [
        ("cap", 0, 1, 1, 1, 1.0, 0.0),
        ("hat", 36, 2, 2, 2, 1.0, 18.0),
        ("tie", 0, 0, 0, 0, None, None),
    ],
    shop.kpi_by_referer_domain: [
        (FIRST, "news.example", 10, 1, 2, 1, 0.5, 10.0),
        (FIRST, None, 30, 1, 1, 1, 1.0, 30.0),
        (SECOND, "news.example", -4, 1, 1, 1, 1.0, -4.0),
    ],
    shop.session_order_values: [
        ("", 1, 0, -4, T0 + DAY, T0 + DAY, 1),
        ("s1", 3, 1, 40, T0 + 700, T0 + HOUR, 2),
    ],
    shop.distinct_overcount_by_day: [
        (FIRST, 2, 3, 4, 1, 2, 2),
        (SECOND, 1, 1, 1, 1, 1, 1),
    ],
    rollup.event_quality_by_hour: [
        (T0, 4, 1, 1, 0, 300),
        (T0 + HOUR, 2, 0, 0, 1, 400),
        (T0 + DAY, 1, 0, 0, 0, 0),
    ],
    totals.merged_stats_by_day: [
        (date(2025, 2, 28), 8.0, 0, None),
        (FIRST, 60.0, 3, 20.0),
        (SECOND, -4.0, 1, -4.0),
    ],
    topics.event_lateness_profile: [
        (0, 3, 21, 0.6),
        (10, 2, 20, 0.4),
        (600, 1, 0, 0.2),
        (3600, 1, 0, 0.2),
        (21600, 0, 0, 0.0),
        (86400, 0, 0, 0.0),
    ],
    histories.domain_audience_by_class: [
        ("a.example", "F", 2, 1, 2 / 3),
        ("a.example", "M", 1, 0, 1 / 3),
        ("b.example", "F", 2, 1, 1.0),
    ],
    histories.domain_count_vectors: [(0, 0, 0, 1), (0, 0, 1, 2)],
    histories.vocabulary_coverage: [
        (FIRST, 2, 5, 3, 1, 1, 0.6),
        (SECOND, 1, 0, 0, 0, 1, None),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        raw_events=EVENTS,
        hourly_archive=HOURLY_ROWS,
        shop_topic=messages(CLICKS + MALFORMED_CLICKS),
        labelled_visits=LABELLED_HISTORIES,
        visit_topic=SCORING_MESSAGES,
    )


@pytest.mark.parametrize("report", EXPECTED_RESULTS, ids=lambda report: report.__name__)
def test_report_matches_expected_result(spark, data, report):
    assert collect_sorted(report(spark, data)) == EXPECTED_RESULTS[report]


def test_field_audit_distinguishes_missing_fields_from_type_mismatches(spark, data):
    audit = {
        name: tuple(counts)
        for name, *counts in topics.click_field_audit(spark, data).collect()
    }
    assert len(audit) == 16
    assert audit["timestamp"] == (6, 0, 1, 2)
    assert audit["item_price"] == (4, 2, 1, 2)
    assert audit["detectedDuplicate"] == (5, 1, 1, 2)
    assert audit["partyId"] == (6, 1, 0, 2)
    assert audit["referer"] == (0, 7, 0, 2)


def test_funnel_requires_steps_in_order(spark, tmp_path):
    sessions = {
        "all at once": [(0, VIEW), (0, BASKET), (0, BUY)],
        "only the middle basket fits": [
            (1, BASKET),
            (2, VIEW),
            (3, BASKET),
            (4, BUY),
            (DAY, BASKET),
        ],
        "no basket in between": [(1, BASKET), (2, VIEW), (4, BUY), (5, BASKET)],
        "basket too early": [(1, BASKET), (2, VIEW)],
        "never viewed": [(DAY, BASKET), (DAY + 1, BUY)],
        None: [(0, VIEW)],
    }
    events = [
        make_event(second, event_type, session=name)
        for name, steps in sessions.items()
        for second, event_type in steps
    ]
    funnel_df = shop.session_funnel(spark, write_dataset(tmp_path, raw_events=events))
    assert collect_sorted(funnel_df) == [
        (FIRST, 4, 4, 3, 2, 3, 0.5),
        (SECOND, 1, 0, 0, 0, 1, None),
    ]
