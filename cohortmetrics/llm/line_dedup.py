"""Site-relative line deduplication: drop the lines that a site repeats on its pages.

A line's frequency is the share of its site's pages that contain it.  Pages
with the same text count as one, so copies of a page don't turn its own
sentences into boilerplate.  A line on one page only always stays.  On a site
so small that one page exceeds the ratio, a line goes if half of the pages
have it.  Lines are compared without outer white space.

Rows without a host form one site, together with those of an empty host name.
Null texts stay null.  A page that consists of boilerplate only is left empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmetrics.llm.storage import stored


def _line_keys(text) -> F.Column:
    return F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(F.trim(line)))


def boilerplate(pages: DataFrame, host: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """One row per site with boilerplate: ``site`` and the hashes of its lines, ``repeated``.

    A site has at most (mean distinct lines per page) / ``ratio`` such lines, so a row stays small.
    """
    site = F.coalesce(F.col(host), F.lit("")).alias("site")
    texts = pages.where(F.col(text).isNotNull()).select(site, F.xxhash64(text).alias("page"), F.col(text).alias("body"))
    totals = texts.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    lines = texts.select("site", "page", F.explode(F.array_distinct(_line_keys(F.col("body")))).alias("line"))
    holding = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("holding"))
    return (
        holding.where((F.col("holding") > 1) & (F.col("line") != F.xxhash64(F.lit(""))))
        .join(totals, "site")
        .where(F.col("holding") > ratio * F.col("pages"))
        .where((ratio * F.col("pages") >= 1) | (F.col("holding") >= least_pages) | (2 * F.col("holding") >= F.col("pages")))
        .groupBy("site")
        .agg(F.collect_set("line").alias("repeated"))
    )


def drop_boilerplate(
    pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.05, least_pages: int = 5,
    dropped: str | None = None,
) -> DataFrame:
    """``pages`` with the same columns and rows, ``text`` without lines on more than ``ratio`` of the site's pages.

    On sites of fewer than 1 / ``ratio`` pages, a line must also be on half of them or on ``least_pages``.
    With ``least_pages`` 2 the ratio alone decides.  ``dropped`` names a column for the number of lines removed.
    """
    # Stored first: Spark then knows the size of this table and broadcasts it only if it is small.
    repeated = stored(boilerplate(pages, host, text, ratio, least_pages), "boilerplate")
    site = F.coalesce(F.col(host), F.lit(""))
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"), site.alias("site"), F.split(text, "\n", -1).alias("lines"))
    kept = F.filter("lines", lambda line: ~F.array_contains("repeated", F.xxhash64(F.trim(line))))
    joined = rows.join(repeated, "site", "left").withColumn("kept", F.when(F.col("repeated").isNotNull(), kept))
    gone = F.coalesce(F.size("lines") - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0)).cast("long")
    clean = F.when(gone > 0, F.array_join("kept", "\n")).otherwise(F.col("row")[text])
    columns = [(clean if c == text else F.col("row")[c]).alias(c) for c in pages.columns if c != dropped]
    return joined.select(*columns, *([gone.alias(dropped)] if dropped else []))
