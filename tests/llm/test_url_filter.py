"""All URLs in this module are synthetic test data."""

from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from martwright.llm.jobs import URL_RULES
from martwright.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    MINED_RULES_SCHEMA,
    classify_urls,
    mine_rules,
    url_tokens,
)
from martwright.sources.tables import create_local_df
from tests.llm import plain
from tests.llm.texts import documents, collect_by_doc_id
from tests.support import evaluate

LABELLED_DDL = "url string, blocked boolean"


def test_applies_longest_listed_rule_and_falls_back_to_mined_rules(spark):
    urls = [
        None,
        "",
        "a.net/x",
        "://net/",
        "http://a.net",
        "http://planet/",
        "x://WWW.Example.NET/en/1?q#f",
    ]
    urls += [
        "http://example.net/EN/",
        "http://myexample.com/de/",
        "http://É.org/fr/\nx",
        "http://a.net:80/",
    ]
    urls += [
        "a?b=http://c.net/d://e",
        "http://example.com?/de/",
        "http://win.example.org/fr/big",
    ] * 2
    mined_rules_df = create_local_df(
        spark, [(["host:win", "path:big"], "path:big", 0.1, 1.0)], MINED_RULES_SCHEMA
    )
    pages_df = documents(
        spark, [*urls, "http://win.example.com/small", "http://Win.example.com/a/big"]
    )
    classified_df = classify_urls(
        pages_df,
        create_local_df(spark, URL_RULES, LISTED_RULES_SCHEMA),
        mined_rules_df,
        url="text",
    )
    *actual, partial_match, full_match = (
        tuple(row.values()) for row in collect_by_doc_id(classified_df, "judgement")
    )
    expected = [plain.match_url_rules(url, URL_RULES) for url in urls]
    assert [row[:4] for row in actual] == [
        (*row[:3], row[3] or "allow") for row in expected
    ]
    assert (partial_match[2:], full_match[2:]) == (
        (None, "allow", None, None),
        (None, "block", "host:win & path:big", 1.0),
    )


def test_mined_rules_match_brute_force_search(spark):
    url_parts = product(
        ["shop", "news", "win"],
        ["com", "org"],
        ["cheap", "world"],
        ["pills", "maps"],
        range(3),
    )
    rows = [
        (
            f"http://{site}.{tld}/{first}/{second}/{n}",
            site == "win" and n < 2 or (first, second) == ("cheap", "pills"),
        )
        for site, tld, first, second, n in url_parts
    ]
    baskets = list(
        map(set, evaluate(spark, LABELLED_DDL, rows, url_tokens(col("url"))))
    )
    rules = {}
    for tokens in {
        itemset
        for basket in baskets
        for n in range(1, 5)
        for itemset in combinations(sorted(basket), n)
    }:
        labels = [
            blocked
            for basket, (_, blocked) in zip(baskets, rows)
            if basket.issuperset(tokens)
        ]
        if sum(labels) >= 5 and sum(labels) / len(labels) >= 0.8:
            rules[tokens] = pytest.approx(
                (sum(labels) / len(rows), sum(labels) / len(labels))
            )
    minimal_rules = {
        itemset: rule
        for itemset, rule in rules.items()
        if rules.keys().isdisjoint(combinations(itemset, len(itemset) - 1))
    }
    labelled_df = create_local_df(
        spark, [*rows, *rows[:9] * 20, (None, True), ("http://x/", None)], LABELLED_DDL
    )
    actual = mine_rules(labelled_df, min_confidence=0.8).collect()
    assert (
        len(minimal_rules) == 3
        and {tuple(row.tokens): row[2:] for row in actual} == minimal_rules
    )


def test_long_url_template_avoids_combinatorial_explosion(spark):
    template = "/".join(map("".join, product("abcdefgh", repeat=2)))
    rows = [(f"http://spam.com/{template}/{n}", True) for n in range(9)] + [
        ("http://fine.com/", False)
    ]
    (rule,) = mine_rules(create_local_df(spark, rows, LABELLED_DDL)).collect()
    assert len(rule.tokens) == 65


def test_keyword_stuffing_avoids_combinatorial_explosion(spark):
    keywords = list(map("".join, product("abcdefg", repeat=2)))
    stuffed_paths = (
        "/".join(subset) for subset in combinations(keywords, len(keywords) - 1)
    )
    rows = [(f"http://blog.com/{path}", True) for path in stuffed_paths]
    rows += [(f"http://blog.com/post/{n}", False) for n in range(49)]
    rules = mine_rules(create_local_df(spark, rows, LABELLED_DDL)).collect()
    assert sorted(rule.tokens for rule in rules) == [
        [f"path:{keyword}"] for keyword in keywords
    ]
    assert all(
        (rule.support, rule.confidence) == pytest.approx((48 / 98, 1)) for rule in rules
    )
