"""Boilerplate lines by how many of a site's pages hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved

BLOCK_TAGS = "address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"


def html_lines(html: Column) -> Column:
    """Visible text of an HTML page, one line per block element."""
    text = F.regexp_replace(html, r"(?is)<(?:!--.*?--|(script|style)\b.*?</\1\s*)>", " ")
    text = F.regexp_replace(text, r"\s+", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(text, r" *\n[ \n]*", "\n")


def url_host(url: Column) -> Column:
    """Host of a URL in lower case; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(host, F.lit(""))


def _line_keys(text: Column) -> Column:
    """Hashes of the lines of a text without white space around them."""
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line, F.lit(" \t\n\x0b\f\r"))))


def drop_boilerplate_lines(
    pages: DataFrame, site_col: str, text_col: str, max_ratio: float = 0.08, min_pages: int = 5, count_copies: bool = False
) -> DataFrame:
    """Remove lines that more than ``max_ratio`` of a site's pages hold.

    A line counts once per page, white space around it aside. Pages of one
    site with the same lines count as one page, so that copies of a document do
    not turn its text into boilerplate, unless ``count_copies`` is set: then each
    page counts, and an error page that a site serves often goes. A line also
    has to be on ``min_pages`` such pages, which keeps small sites whole. Blank
    lines always stay.

    Returns one row per input row: ``page`` (struct of the input's columns with
    the text replaced, so no name can clash) and ``lines_dropped``. Null texts
    stay null with 0 lines dropped. Pages with a null site form a site of
    their own. An empty table gives an empty result.

    Only hashes of lines are shuffled. Counts are combined before the shuffle,
    so neither a large site nor a frequent line meets in one task. What joins
    the pages is one short list per site: at most ``1 / max_ratio`` times the
    lines of an average page.
    """
    site, text = F.col(f"`{site_col}`"), F.col(f"`{text_col}`")
    blank = F.xxhash64(F.lit(""))
    keys = F.array_sort(F.array_remove(F.array_distinct(_line_keys(text)), blank))
    lines = pages.where(text.isNotNull()).select(site.alias("site"), keys.alias("keys"))
    if not count_copies:
        lines = lines.select("site", "keys", F.xxhash64("keys").alias("content")).dropDuplicates(["site", "content"])
    counted = saved(lines.select("site", "keys"), "page-lines")
    sizes = counted.groupBy("site").agg(F.count("*").alias("pages"))
    counts = counted.select("site", F.explode("keys").alias("key")).groupBy("site", "key").agg(F.count("*").alias("n"))
    frequent = counts.where(F.col("n") >= min_pages).join(sizes.withColumnRenamed("site", "s"), F.col("site").eqNullSafe(F.col("s")))
    frequent = frequent.where(F.col("n") > max_ratio * F.col("pages"))
    listed = saved(frequent.groupBy("site").agg(F.collect_list("key").alias("frequent")), "boilerplate")

    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"))
    rows = rows.join(listed, F.col(f"page.`{site_col}`").eqNullSafe(F.col("site")), "left")
    old = F.col(f"page.`{text_col}`")
    numbered = F.arrays_zip(F.split(old, "\n").alias("line"), _line_keys(old).alias("key"))
    stay = F.filter(numbered, lambda x: ~F.array_contains(F.col("frequent"), x["key"]))
    rows = rows.withColumn("stay", F.when(F.col("frequent").isNotNull(), stay))
    new = F.when(F.col("stay").isNull(), old).otherwise(F.array_join(F.transform("stay", lambda x: x["line"]), "\n"))
    dropped = F.when(F.col("stay").isNull(), 0).otherwise(F.size(F.split(old, "\n")) - F.size("stay"))
    return rows.select(F.col("page").withField(f"`{text_col}`", new).alias("page"), dropped.alias("lines_dropped"))
