"""Test that the Bloom filter cascade is exact and the longest matching rule takes precedence."""

from random import Random

from pyspark.sql.functions import col

from clickloom.llm import url_filter
from clickloom.llm.url_filter import BloomCascade, apply_url_rules
from tests.llm.support import table, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted

RULE_SCHEMA = "host string, path string, action string"


def make_pages_df(spark, urls):
    return table(spark, "url string", [[url] for url in urls])


def test_later_cascade_levels_correct_false_positives(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_LATER_PROBES", 1)
    universe_df = spark.range(0, 6000, 1, 2).select(
        col("id").cast("string").alias("key")
    )
    members_df = universe_df.filter(col("key").endswith("7"))
    cascade = BloomCascade.of(members_df, universe_df)
    assert len(cascade.levels) >= 4
    assert universe_df.filter(cascade.levels[0].accepts(col("key"))).count() > 600
    assert collect_sorted(
        universe_df.filter(cascade.contains(col("key")))
    ) == collect_sorted(members_df)


def test_random_rules_match_linear_search(spark):
    rng = Random(1)

    def generate_address(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randint(0, max_labels - 1))
        )

    rules = [(*generate_address(3), rng.choice(["allow", "block"])) for _ in range(60)]
    addresses = [generate_address(5) for _ in range(500)]

    def find_expected_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "review")
        )

    pages_df = make_pages_df(
        spark, [f"https://{host}{path}?to=/x" for host, path in addresses]
    )
    result_df = apply_url_rules(
        pages_df, table(spark, RULE_SCHEMA, rules), default="review"
    )
    assert [tuple(row[1:]) for row in result_df.collect()] == [
        (*address, *find_expected_match(*address)) for address in addresses
    ]
    assert not [
        operator
        for operator in ("Join", "Exchange", "Python")
        if operator in get_physical_plan(result_df)
    ]


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Bad.example", None, "block"),
        ("org", "/", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    cases = {
        None: ("", "", None, "allow"),
        "bad.example/no-scheme": ("", "", None, "allow"),
        "HTTP://WWW.BAD.example?x": ("www.bad.example", "", "bad.example", "block"),
        "http://notbad.example/": ("notbad.example", "/", None, "allow"),
        "http://a.org#/": ("a.org", "", None, "allow"),
        "http://Ä.org:80/A\nb": ("Ä.org:80", "/A\nb", None, "allow"),
        "http://a.net/go://b.org/": ("a.net", "/go://b.org/", None, "allow"),
        f"x://{'a.' * 50_000}org/{'p' * 50_000}": (
            "a." * 50_000 + "org",
            "/" + "p" * 50_000,
            "org/",
            "block",
        ),
    }
    duplicated_df = add_conflicting_columns(
        make_pages_df(spark, [*cases, *cases]), "host", "rule", "key", "best"
    )
    result_df = apply_url_rules(duplicated_df, table(spark, RULE_SCHEMA, rules)).select(
        "host", "path", "rule", "verdict", "best"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (*case, "clash") for case in cases.values()
    ] * 2


def test_handles_empty_inputs(spark):
    assert collect_sorted(
        apply_url_rules(
            make_pages_df(spark, ["http://a.org/"]), table(spark, RULE_SCHEMA)
        ),
        "verdict",
    ) == [("allow",)]
    assert (
        apply_url_rules(
            make_pages_df(spark, []), table(spark, RULE_SCHEMA, [("org", "/", "block")])
        ).collect()
        == []
    )
