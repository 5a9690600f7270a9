"""Removing boilerplate lines by how many of a site's pages carry them.

Lines are counted per host, once for each page; a line found on more than a given ratio of
the host's pages is boilerplate there and is dropped from all of them. Lines are compared by
a 64-bit hash, so only hashes are shuffled, never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.shared import bounded_lookup

#: A line on more than this share of a host's pages is boilerplate.
MAX_RATIO = 0.1
#: A line must also be on at least this many pages, or on both pages of a site of two: on a site of
#: three pages every line is frequent.
MIN_PAGES = 3
#: Most host rows that are sent to every executor; more are joined by a shuffle.
BROADCAST_HOSTS = 10_000


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and path; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def visible_lines(html: Column) -> Column:
    """The text between tags as an array of trimmed lines; scripts, styles and comments are left out."""
    markup = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>|\n"
    return F.filter(F.transform(F.split(html, markup), lambda x: F.btrim(x)), lambda x: x != "")


def drop_site_boilerplate(pages: DataFrame, lines: str = "lines", host: str = "host", max_ratio: float = MAX_RATIO,
                          min_pages: int = MIN_PAGES) -> DataFrame:
    """Replace the array column ``lines`` by the lines that aren't boilerplate on their host, and add
    ``n_lines`` and ``n_dropped``.

    Pages without a host (null) form a site of their own. Null or empty ``lines`` count as a page
    without lines. A line repeated on one page counts once there. Rows that repeat a page are
    pages of their own.
    """
    rows = pages.drop("n_lines", "n_dropped")
    totals = bounded_lookup(
        rows.groupBy(F.col(host).alias("_site")).agg(F.count(F.lit(1)).alias("_all")), BROADCAST_HOSTS
    )
    counted = (
        rows.select(F.col(host).alias("_host"), F.explode(F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x)))).alias("_key"))
        .groupBy("_host", "_key").agg(F.count(F.lit(1)).alias("_pages"))
        .where(F.col("_pages") >= min(min_pages, 2))
    )
    # A page has few lines, so few can be on more than the given share of a host's pages.
    frequent = (
        counted.join(totals, F.col("_host").eqNullSafe(F.col("_site")))
        .where((F.col("_pages") >= min_pages) | (F.col("_all") == 2))
        .where(F.col("_pages") > F.col("_all") * F.lit(max_ratio))
        .groupBy("_host").agg(F.collect_list("_key").alias("_boilerplate"))
    )
    dropped = bounded_lookup(frequent, BROADCAST_HOSTS)
    kept = F.when(F.col("_boilerplate").isNull(), F.col("_found")).otherwise(
        F.filter("_found", lambda x: ~F.array_contains("_boilerplate", F.xxhash64(x)))
    )
    names = [c for c in rows.columns if c != lines]
    return (
        rows.withColumn("_found", F.coalesce(F.col(lines), F.array().cast("array<string>")))
        .join(dropped, F.col(host).eqNullSafe(F.col("_host")), "left")
        .withColumn("_kept", kept)
        .select(*names, F.col("_kept").alias(lines), F.size("_found").alias("n_lines"),
                (F.size("_found") - F.size("_kept")).alias("n_dropped"))
    )
