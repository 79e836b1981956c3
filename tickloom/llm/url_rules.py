"""URL allow/block rules on host and path, applied as one expression (short lists) or with joins (tables of any size)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    left,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
)

from tickloom.llm.joins import BloomFilter, salted_join
from tickloom.sources.storage import materialize, materialize_with_cleanup

_VERDICTS = ("allow", "block")
_URL_KEYS = ["host", "path"]


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule that matches the prefix ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        _validate_verdict(self.verdict)


def with_listed_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest ``rule`` matching each row's ``host`` and ``path``, and its ``verdict``.

    Both columns are null if no rule matches. Ties go to the first rule listed. The rules are compiled into a single
    expression, which is suitable for up to a few hundred rules.
    """
    matched_rule = when(lit(False), lit(None).cast("string"))
    verdicts: dict[str, str] = {}
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        matched_rule = matched_rule.when(
            host_matches & col("path").startswith(rule.path), rule.host + rule.path
        )
        verdicts.setdefault(rule.host + rule.path, rule.verdict)
    is_blocked = col("rule").isin(
        [name for name, verdict in verdicts.items() if verdict == "block"]
    )
    verdict = when(is_blocked, "block").when(isnotnull("rule"), "allow")
    return urls.withColumn("rule", matched_rule).withColumn("verdict", verdict)


def with_rule_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Like :func:`with_listed_rules`, for a table of ``verdict``, ``host`` and ``path``, such as a public blocklist.

    Rules with a null host are ignored, and a null path defaults to ``/``. Among rules of equal length, ``block`` takes
    precedence. Rules are joined only to distinct host/path pairs, and a Bloom filter lets rows that cannot match skip
    the shuffle. The join for the remaining rows is salted by ``url``.
    """
    urls = urls.drop("rule", "verdict")
    matches = materialize_with_cleanup(
        urls.sparkSession, lambda: _match_longest_rules(urls.select(_URL_KEYS), rules)
    )
    candidates, unmatched = BloomFilter(matches.select(_URL_KEYS)).split(
        urls, *_URL_KEYS
    )
    return unmatched.unionByName(
        salted_join(candidates, matches, _URL_KEYS, ["url"], "left"),
        allowMissingColumns=True,
    )


def _match_longest_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest matching rule for each distinct host and path.

    Paths are truncated to the prefix lengths of their domains' rules, so they can be equi-joined on the prefix
    instead of being compared with every rule for the domain.
    """
    prefix = coalesce("path", lit("/")).alias("prefix")
    rules = rules.filter(isnotnull("host")).select(
        col("host").alias("domain"), prefix, "verdict"
    )
    for invalid_rule in rules.filter(
        ~col("verdict").isin(*_VERDICTS).eqNullSafe(True)
    ).take(1):
        _validate_verdict(invalid_rule.verdict)
    rules = materialize(
        rules.groupBy("domain", "prefix").agg(F.max("verdict").alias("verdict"))
    )
    max_labels = (
        rules.agg(F.max(regexp_count("domain", lit(r"\.")) + 1)).first()[0] or 1
    )

    label_counts = sequence(lit(1), lit(max_labels))
    domains = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    domain_paths = materialize(host_paths.distinct()).withColumn(
        "domain", explode(array_distinct(domains))
    )
    lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = explode(
        array_distinct(transform("lengths", lambda length: left("path", length)))
    )
    candidates = salted_join(domain_paths, lengths, ["domain"], _URL_KEYS).select(
        *_URL_KEYS, "domain", prefixes.alias("prefix")
    )

    matches = salted_join(
        materialize(candidates), rules, ["domain", "prefix"], _URL_KEYS
    )
    rule_name = concat("domain", "prefix")
    longest = F.max(
        struct(F.length(rule_name), "verdict", rule_name.alias("rule"))
    ).alias("longest")
    return (
        matches.groupBy(_URL_KEYS)
        .agg(longest)
        .select(*_URL_KEYS, "longest.rule", "longest.verdict")
    )


def _validate_verdict(verdict: str | None) -> None:
    if verdict not in _VERDICTS:
        raise ValueError(f"a verdict is 'allow' or 'block', not {verdict!r}")
