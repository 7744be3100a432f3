"""Tests for URL rules using hand-written cases and brute-force matching. All URLs are synthetic."""

import random
import re

import pytest

from linkflow.llm.url_filter import default_rules, classify_urls, build_rule_index
from tests.compare import collect_sorted_rows
from tests.llm.made_up import get_executed_plan, create_df, with_colliding_columns

PAGE = "page_id long, url string"
RULE = "verdict string, rule string"

# Each case is a URL followed by its expected host, path, site rule, verdict and pattern.
CASES = [
    (
        "http://A.Example.NET/en/X?q#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
        None,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block", None),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block", None),
    ("http://example.net?/en/", "example.net", "", None, "allow", None),
    ("http://example.planet/", "example.planet", "/", None, "allow", None),
    (
        "http://example.com/?to=ftp://example.net/",
        "example.com",
        "/",
        None,
        "allow",
        None,
    ),
    (
        "http://É.example.org/x/a.net/",
        "É.example.org",
        "/x/a.net/",
        None,
        "allow",
        None,
    ),
    (
        "http://spam.example.org/fr/",
        "spam.example.org",
        "/fr/",
        "org/fr/",
        "allow",
        None,
    ),
    ("http://example.org/?SPAM", "example.org", "/", None, "block", "^spam^"),
    ("http://example.org/spammer", "example.org", "/spammer", None, "allow", None),
    ("http://example.org?" + "/cart/" * 20_000, "example.org", "", None, "allow", None),
    ("example.net/", "", "", None, "allow", None),
    ("", "", "", None, "allow", None),
    (None, "", "", None, "allow", None),
]


def test_classifies_each_row_by_longest_matching_rule(spark):
    indexed_cases = [(0, CASES[0]), *enumerate(CASES), (None, CASES[1])]
    pages = with_colliding_columns(
        create_df(spark, [(n, case[0]) for n, case in indexed_cases], PAGE)
    )
    classified = classify_urls(pages, default_rules(spark))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(classified)
    )
    assert collect_sorted_rows(classified) == [
        (n, *case[1:]) for n, case in indexed_cases
    ]


@pytest.mark.parametrize("max_rules", [1_000, 0], ids=["broadcast", "shuffled"])
def test_indexed_lookup_matches_brute_force(spark, max_rules):
    rng = random.Random(2)
    parts = ["ad", "x", "12", "/", ".", "(", "\\"]
    urls = ["".join(rng.choices(parts, k=9)) for _ in range(300)]
    patterns = ["".join(rng.choices([*parts, "*", "^"], k=5)) for _ in range(120)]
    rules = [
        (rng.choice(["allow", "block"]), rule)
        for rule in patterns
        if re.search("[*^]", rule)
    ]

    def find_best_match(url: str) -> tuple:
        wildcard_regexes = {"*": ".*", "^": r"(\A|[^a-z0-9]|\Z)"}
        matches = [
            (len(rule), verdict, rule)
            for verdict, rule in rules
            if re.search(
                "".join(wildcard_regexes.get(char, re.escape(char)) for char in rule),
                url,
            )
        ]
        return max(matches, default=(0, "review", None))[1:]

    invalid_rules = [("block", None), ("block", ""), (None, "*"), ("maybe", "*")]
    pages = create_df(spark, enumerate(urls), PAGE)
    rules_df = create_df(spark, rules + invalid_rules, RULE)
    classified = classify_urls(
        pages, rules_df, default="review", max_broadcast_rules=max_rules
    )
    expected = [(n, *find_best_match(url)) for n, url in enumerate(urls)]
    assert collect_sorted_rows(classified, "page_id", "verdict", "pattern") == expected
    assert {row[1] for row in expected} == {"allow", "block", "review"}


def test_indexes_each_rule_by_rarest_complete_token(spark):
    urls = create_df(
        spark, enumerate(["http://example.com/news/", "http://a.com/ads/"] * 2), PAGE
    )
    urls = urls.where("page_id < 3")
    rules = [("block", rule) for rule in ("example.com/ads/", "/news/rare*", "a*b")]
    index = build_rule_index(create_df(spark, rules, RULE), urls)
    expected = [("/news/rare*", "news"), ("a*b", ""), ("example.com/ads/", "ads")]
    assert collect_sorted_rows(index, "rule", "token") == expected


def test_empty_tables(spark):
    pages = create_df(spark, [(1, CASES[1][0])], PAGE)
    rules = default_rules(spark)
    assert classify_urls(pages.limit(0), rules).isEmpty()
    assert collect_sorted_rows(classify_urls(pages, rules.limit(0)), "verdict") == [
        ("allow",)
    ]
