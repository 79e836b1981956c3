"""Extract the main text of web pages using a per-host consensus on the content's DOM path.

Each page scores its containers and votes for the path of the highest-scoring one. Votes are aggregated per host,
and a second pass extracts the text at the consensus paths. This corrects pages where a long teaser outscores a
short article.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
)

from tickloom.llm.html_page import Page
from tickloom.llm.joins import (
    explode_salt_mask,
    compute_salt,
    aggregate_salt_mask,
    unique_column_name,
    with_group_aggregates,
)
from tickloom.llm.portions import make_text_udf
from tickloom.llm.urls import extract_host
from tickloom.sources.storage import materialize

MIN_VOTES = 3
MIN_SHARE = 0.25

_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "content_path": pa.string(), "by_consensus": pa.bool_()}
)


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Replace ``html`` with ``text``, ``content_path`` and ``by_consensus``. Requires a ``url`` column.

    The text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts and comments. Character
    references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Each page uses the first of its host's consensus paths that has content. If there is none, or the URL is null
    or has no host, it falls back to its own highest-scoring container.

    Pages with no content or null HTML get empty text and a null path. Duplicate rows each cast a vote and are all
    returned. Output columns replace existing columns with the same names. Empty input produces empty output.
    """
    host_col, salt_col, paths_col = (
        unique_column_name(pages, name) for name in ("host", "salt", "paths")
    )
    winners = find_consensus_paths(pages, min_votes, min_share).select(
        "host", explode_salt_mask(col("salts")), "paths"
    )
    # Spark broadcasts the materialized paths if they are small enough. Otherwise, salting handles skew from large hosts.
    winners = materialize(winners.toDF(host_col, salt_col, paths_col))
    salted = pages.withColumns(
        {host_col: extract_host("url"), salt_col: compute_salt("url")}
    )
    extract_udf = make_text_udf(
        _extract_content, "text string, content_path string, by_consensus boolean"
    )
    extracted = salted.join(winners, [host_col, salt_col], "left").withColumn(
        paths_col, extract_udf("html", paths_col)
    )
    return extracted.withColumns(
        {name: col(paths_col)[name] for name in _EXTRACTION_TYPE.names}
    ).drop(host_col, salt_col, paths_col, "html")


def find_consensus_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the consensus ``paths`` for each ``host``, with a bitmask of its pages' ``salts``.

    A path needs at least ``min_votes`` votes and ``min_share`` of the host's total, so a host has at most
    ``1 / min_share`` paths. They are sorted by vote count descending, then by path.
    """
    page_votes = pages.select(extract_host("url").alias("host"), "url", "html").filter(
        "host != ''"
    )
    page_votes = page_votes.withColumn(
        "path", make_text_udf(_select_content_paths, "string")("html")
    ).groupBy("host", "path")
    vote_counts = page_votes.agg(
        count("path").alias("votes"),
        aggregate_salt_mask(compute_salt("url")).alias("used"),
    )
    aggregates = {"cast": F.sum("votes"), "salts": bit_or("used")}
    vote_counts = with_group_aggregates(
        materialize(vote_counts), ["host"], aggregates, spread_by=["path"]
    )
    winners = vote_counts.filter(
        col("votes") >= greatest(lit(min_votes), min_share * col("cast"))
    )
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    return winners.groupBy("host", "salts").agg(ranked.path.alias("paths"))


def _select_content_paths(htmls: pa.Array) -> pa.Array:
    best_containers = (Page(html or "").best() for html in htmls.to_pylist())
    return pa.array(
        [container and container.path() for container in best_containers], pa.string()
    )


def _extract_content(htmls: pa.Array, winners: pa.Array) -> pa.Array:
    results = []
    for html, paths in zip(htmls.to_pylist(), winners.to_pylist()):
        page = Page(html or "")
        consensus_match = next(filter(None, map(page.best, paths or ())), None)
        container = consensus_match or page.best()
        results.append(
            (page.text(container), container.path(), consensus_match is not None)
            if container
            else ("", None, False)
        )
    return pa.array(results, _EXTRACTION_TYPE)
