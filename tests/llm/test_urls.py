from __future__ import annotations

import random

from pyspark.sql import functions as F

from starwright.llm.urls import _in_ranges, apply_url_rules
from tests.comparison import assert_rows, collect_tuples
from tests.llm.corpus import with_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_nested_rules_against_brute_force(frame):
    rng = random.Random(0)

    def generate_host_path():
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é", ""], k=rng.randint(1, 4))
        )
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    host_paths = [generate_host_path() for _ in range(2000)]

    def build_expected_row(page_id, host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            page_id,
            host,
            path,
            best_rule and best_rule[0] + best_rule[1],
            best_rule[2] if best_rule else "block",
        )

    pages = frame(
        PAGES,
        [
            (page_id, f"http://{host}{path}?q=/x")
            for page_id, (host, path) in enumerate(host_paths)
        ],
    )
    result_df = apply_url_rules(
        with_conflicting_columns(pages),
        with_conflicting_columns(frame(RULES, rules)),
        default="block",
    )
    assert_rows(
        result_df,
        [
            build_expected_row(page_id, *host_path)
            for page_id, host_path in enumerate(host_paths)
        ],
    )


def test_edge_case_rows(frame):
    long_path = "/" + "x" * 200_000
    cases = [
        (1, None, "", "", None),
        (2, "", "", "", None),
        (3, "example.com/en/", "", "", None),
        (4, "HTTP://WWW.Example.COM/En/#/x", "www.example.com", "/En/", "example.com"),
        (
            5,
            "x://badexample.com/a://example.com",
            "badexample.com",
            "/a://example.com",
            None,
        ),
        (6, "x://example.com:80?/", "example.com:80", "", None),
        (7, "x://É.example.com/a\nb", "É.example.com", "/a\nb", "example.com"),
        (8, f"x://example.com{long_path}", "example.com", long_path, "example.com"),
        *[(None, "x://example.com", "example.com", "", "example.com")] * 2,
    ]
    rules = [
        ("Example.com", None, "allow"),
        ("example.com", "", "block"),
        (None, "", "block"),
        ("com", "", None),
    ]
    result_df = apply_url_rules(
        frame(PAGES, [case[:2] for case in cases]), frame(RULES, rules)
    )
    assert_rows(
        result_df,
        [(case[0], *case[2:], "block" if case[4] else "allow") for case in cases],
    )


def test_empty_tables(frame):
    assert apply_url_rules(
        frame(PAGES), frame(RULES, [("com", "/", "block")])
    ).isEmpty()
    assert_rows(
        apply_url_rules(frame(PAGES, [(1, "x://a/b")]), frame(RULES)),
        [(1, "a", "/b", None, "allow")],
    )


def test_hot_url_does_not_cause_partition_skew(spark, frame):
    pages = spark.range(20_000).select(
        F.col("id").alias("page_id"), F.lit("http://hot.example.com/").alias("url")
    )
    result_df = apply_url_rules(
        pages, frame(RULES, [("hot.example.com", "/", "block")])
    )
    partition_counts = collect_tuples(
        result_df.groupBy(F.spark_partition_id(), "verdict").count()
    )
    assert all(
        verdict == "block" and count < 6000 for _, verdict, count in partition_counts
    )


def test_large_site_path_rules_are_copartitioned_with_pages(frame, monkeypatch):
    rule_copy_counts = []

    def in_ranges_spy(urls, rules):
        combined_df = _in_ranges(urls, rules)
        rule_copy_counts.append(combined_df.filter("verdict IS NOT NULL").count())
        return combined_df

    monkeypatch.setattr("starwright.llm.urls._in_ranges", in_ranges_spy)
    paths = [f"/user{i}/{'deep/' * (i % 3 * 40)}" for i in range(1000)]
    blocked_paths = set(paths[::2])
    host_paths = [*(("site.org", path) for path in paths), ("www.site.org", paths[0])]
    pages = frame(
        PAGES,
        [
            (page_id, f"x://{host}{path}index")
            for page_id, (host, path) in enumerate(host_paths)
        ],
    )
    result_df = apply_url_rules(
        pages, frame(RULES, [("site.org", path, "block") for path in blocked_paths])
    )
    expected = [
        f"site.org{path}" if path in blocked_paths else None for _, path in host_paths
    ]
    assert_rows(result_df.select("page_id", "rule"), list(enumerate(expected)))
    assert rule_copy_counts[0] <= 4 * len(blocked_paths)
