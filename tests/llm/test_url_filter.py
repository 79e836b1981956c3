"""Test URL rules on examples and the tree model's accuracy on held-out data. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

from tickloom.llm.url_filter import UrlModel, fit_url_model, classify_urls
from tickloom.llm.url_rules import Rule

RULES = [
    Rule("allow", "test"),
    Rule("block", "shop.test", "/en/"),
    Rule("allow", "www.shop.test", "/en/"),
    Rule("block", "test", "/en/long/paths/"),
]
BLOCK_ALL_MODEL = UrlModel({}, [5.0])


def generate_labelled_urls(spark, seed):
    """Generate labelled URLs with three kinds of blocked URL, each detectable by only one feature group."""
    rng, rows = random.Random(seed), []
    for _ in range(1_500):
        name = "".join(
            rng.choices(["ka", "lo", "mi", "ne", "ru"], k=rng.randrange(3, 7))
        )
        suffix = rng.choice(["test", "example"])
        query = rng.choice(["", "?page=2", "?q=something+rather+long"])
        kind = rng.randrange(6)
        if kind == 0:
            name = f"{rng.getrandbits(4 * len(name)):x}"
        elif kind == 1:
            suffix = "invalid"
        elif kind == 2:
            query = "?" + "&".join(f"{key}=a" for key in "klmn")
        rows.append(
            (
                f"https://{name}.{suffix}/{'news/' * rng.randrange(3)}{rng.randrange(999)}.html{query}",
                kind < 3,
            )
        )
    rows += [(None, False), ("https://unlabelled.test/", None)]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_longest_matching_rule_overrides_model(spark):
    expected = [
        ("https://shop.test/en/1", "shop.test", "/en/1", "shop.test/en/", "block"),
        ("https://shop.test/en/1", "shop.test", "/en/1", "shop.test/en/", "block"),
        (
            "http://A.WWW.Shop.test/en/?x=/#y",
            "a.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
        ),
        ("http://workshop.test/en/", "workshop.test", "/en/", "test/", "allow"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
        (
            "http://www.shop.test/en/long/paths/",
            "www.shop.test",
            "/en/long/paths/",
            "test/en/long/paths/",
            "block",
        ),
        ("http://shop.test?to=http://b.test/", "shop.test", "", None, "block"),
        (
            "x://É.test:80/\n" + "a" * 100_000,
            "É.test:80",
            "/\n" + "a" * 100_000,
            None,
            "block",
        ),
        ("shop.test/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    classified_df = classify_urls(
        spark.createDataFrame([row[:1] for row in expected], "url string"),
        RULES,
        BLOCK_ALL_MODEL,
    )
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == expected
    )


def test_entropy_is_in_bits_per_character(spark):
    url = "https://é😀.test/aab"
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    entropy_model = UrlModel(
        {}, [("entropy", entropy - 1e-9, -5.0, ("entropy", entropy + 1e-9, 5.0, -5.0))]
    )
    assert (
        classify_urls(spark.createDataFrame([(url,)], "url string"), [], entropy_model)
        .first()
        .verdict
        == "block"
    )


def test_model_classifies_held_out_urls_without_udfs_or_shuffles(spark, capsys):
    model = fit_url_model(generate_labelled_urls(spark, 1), max_urls=1_000, trees=6)
    classified_df = classify_urls(generate_labelled_urls(spark, 2), [], model)
    assert classified_df.filter("blocked = (verdict = 'block')").count() > 0.98 * 1_500
    classified_df.explain()
    assert not re.search("UDF|Python|Exchange", capsys.readouterr().out)


def test_only_rules_block_when_trained_without_labels(spark):
    model = fit_url_model(
        spark.createDataFrame(
            [("https://a.test/", None)], "url string, blocked boolean"
        )
    )
    pages_df = spark.createDataFrame(
        [("https://shop.test/en/",), ("https://a.example/",)], "url string"
    )
    assert [row.verdict for row in classify_urls(pages_df, RULES, model).collect()] == [
        "block",
        "allow",
    ]
