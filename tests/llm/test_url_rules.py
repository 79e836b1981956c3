"""Test URL matching with a rules DataFrame against a brute-force reference. All hosts are synthetic."""

import random

import pytest

from tests.llm.corpora import sort_rows
from tickloom.llm.url_filter import UrlModel, classify_urls

ALLOW_ALL_MODEL = UrlModel({}, [])
RULE_SCHEMA = "verdict string, host string, path string"


def find_longest_matching_rule(rules, host, path):
    valid_rules = [
        (verdict, domain, "/" if prefix is None else prefix)
        for verdict, domain, prefix in rules
        if domain
    ]
    matches = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in valid_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches, default=(0, "allow", None))[1:]


def test_longest_matching_rule_in_table_takes_precedence(spark):
    rng = random.Random(4)

    def generate_host_and_path():
        host = ".".join(
            [
                *rng.choices(["a", "b", "ab", "www"], k=rng.randrange(4)),
                rng.choice(["test", "example"]),
            ]
        )
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(6)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(1_500)
    ]
    rules += [
        ("block", None, "/"),
        ("block", "whole.invalid", None),
        ("block", "bare.invalid", ""),
    ]
    urls = ["https://" + "".join(generate_host_and_path()) for _ in range(600)] + [
        "http://WWW.a.test/x?hot"
    ] * 300
    urls += [
        None,
        "",
        "no scheme",
        "http://whole.invalid/x",
        "http://whole.invalid",
        "http://bare.invalid",
    ]
    urls.append("http://" + "a." * 20_000 + "test/" + "x" * 50_000)
    rows = [(url, "mine", 1, 2) for url in urls]
    pages_df = spark.createDataFrame(
        rows, "url string, salt string, rule int, domain int"
    )

    result = classify_urls(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), ALLOW_ALL_MODEL
    ).collect()
    assert sort_rows((row.url, row.salt, row.domain) for row in result) == sort_rows(
        (url, "mine", 2) for url in urls
    )
    assert [(row.verdict, row.rule) for row in result] == [
        find_longest_matching_rule(rules, row.host, row.path) for row in result
    ]


def test_handles_empty_tables_and_rejects_invalid_verdict(spark):
    pages_df = spark.createDataFrame([("http://a.test/",)], "url string")
    rules_df = spark.createDataFrame(
        [("block", "test", "/"), (None, "a.test", "/")], RULE_SCHEMA
    )
    assert classify_urls(pages_df, rules_df.limit(0), ALLOW_ALL_MODEL).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
    assert classify_urls(
        pages_df.limit(0), rules_df.dropna(), ALLOW_ALL_MODEL
    ).isEmpty()
    with pytest.raises(ValueError, match="not None"):
        classify_urls(pages_df, rules_df, ALLOW_ALL_MODEL)
