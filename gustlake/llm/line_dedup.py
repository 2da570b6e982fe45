"""Remove boilerplate lines repeated across a site's pages, such as menus, banners and footers.

Lines are counted as 64-bit hashes, per host and at most once per page. The joins on the host and
on its frequent lines are salted, and the results are joined back to the texts by page, so even a
host with a third of all pages is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gustlake.llm.common.columns import (
    columns_except,
    named,
    unpack_input_columns,
    text_or_empty,
)
from gustlake.llm.common.skew import SkewedKeys
from gustlake.llm.common.workspace import Workspace
from gustlake.sources.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
# An optional scheme and user, then a bracketed IPv6 address or a hostname up to the port or path.
URL_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#\s]*)"
)


def url_host(url: Column) -> Column:
    """Return the URL's lowercase host without a trailing dot, or null if it has no host."""
    host = rtrim(lower(regexp_extract(url, URL_HOST_PATTERN, 1)), lit("."))
    return nullif(host, lit(""))


def drop_site_boilerplate(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """Remove boilerplate from ``text`` and add ``host_pages``, ``n_lines`` and ``n_dropped``.

    The input needs ``host`` and ``text`` columns. Every occurrence of a line is dropped if it
    appears on more than ``max_ratio`` of its host's pages and on at least ``min_pages`` of them.
    The minimum prevents a host's only page from being emptied. Lines are trimmed for comparison.
    Blank lines are kept and not counted.

    Every row counts as a page, including duplicates. Pages without text count toward
    ``host_pages`` and are returned with empty text. Pages with a null host have no site to compare
    against, so they keep all lines and their ``host_pages`` is null.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError(f"the ratio must lie between 0 and 1, got {max_ratio}")
    passthrough_cols = struct(*map(named, columns_except(pages, ["text"]))).alias("row")
    # Materialize so that the generated page ids stay stable across task retries.
    indexed_pages = materialize(
        pages.select(
            monotonically_increasing_id().alias("page"),
            col("host").cast("string"),
            split(text_or_empty(), "\n").alias("lines"),
            passthrough_cols,
        )
    )
    page_boilerplate = _find_boilerplate_lines(indexed_pages, max_ratio, min_pages)
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    kept_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    # The right side has a row per page, so never broadcast it. A hash join avoids sorting the texts.
    cleaned = indexed_pages.join(
        page_boilerplate.hint("shuffle_hash"), "page", "left"
    ).withColumns(
        {
            "text": array_join(
                transform(kept_positions, lambda pos: get("lines", pos)), "\n"
            ),
            "n_lines": size(
                F.filter("lines", lambda line: _trim_whitespace(line) != "")
            ).cast("bigint"),
            "n_dropped": size(dropped_positions).cast("bigint"),
        }
    )
    return unpack_input_columns(cleaned, "text", "host_pages", "n_lines", "n_dropped")


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE))


def _find_boilerplate_lines(
    indexed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``host_pages`` and the ``dropped`` line positions for each page with a host."""
    trimmed_lines = transform("lines", _trim_whitespace)
    hashes = transform(
        trimmed_lines, lambda line: when(line != "", xxhash64(line))
    ).alias("hashes")
    with Workspace(indexed_pages.sparkSession) as scratch:
        hashed_pages = scratch.store(
            indexed_pages.filter("host IS NOT NULL").select("page", "host", hashes)
        )
        skewed_hosts = SkewedKeys.of(hashed_pages, ["host"])
        page_counts = hashed_pages.groupBy("host").agg(count("*").alias("host_pages"))
        with_page_counts = scratch.store(
            skewed_hosts.join(hashed_pages, page_counts, "page")
        )

        distinct_hashes = explode(array_distinct(array_compact("hashes"))).alias("line")
        line_counts = (
            with_page_counts.select("host", "host_pages", distinct_hashes)
            .groupBy("host", "host_pages", "line")
            .count()
        )
        is_frequent = col("count") / col("host_pages") > max_ratio
        boilerplate = line_counts.filter(is_frequent & (col("count") >= min_pages))

        lines = with_page_counts.select(
            "page", "host", "host_pages", posexplode("hashes").alias("position", "line")
        )
        flagged_lines = skewed_hosts.join(
            lines, boilerplate.drop("host_pages"), "page", "left", also=["line"]
        )
        dropped_positions = collect_list(
            when(col("count").isNotNull(), col("position"))
        )
        return materialize(
            flagged_lines.groupBy("page", "host_pages").agg(
                dropped_positions.alias("dropped")
            )
        )
