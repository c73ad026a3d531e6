"""Dropping lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.graph import components
from keyflow.llm.storage import kept

#: Lines on more than this share of a site's pages are boilerplate...
BOILERPLATE_RATIO = 0.02
#: ...if they are on at least so many pages.
LEAST_PAGES = 5
#: Boilerplate line hashes, 8 bytes each, that are broadcast at most; more are joined by site.
BROADCAST_LINES = 1 << 20
#: Pages are near copies if the lines they share hold more than this share of either one's text.
NEAR_SHARE = 0.5
#: Lines on more than this share of a site's pages are its template, which does not make pages near copies.
TEMPLATE_RATIO = 0.5
#: Lines drawn from each page to find its near copies by.
DRAWS = 8
#: Low bits that hold a line's length where lines of two pages are compared; the others hold its hash.
_LENGTH = (1 << 16) - 1


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n", -1)


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _drawn(marks: Column, draw: int) -> Column:
    """One line of a page, the longer the likelier. Two pages draw the same line as often as their texts overlap."""

    def place(mark: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(mark["line"], F.lit(draw)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(even) / mark["length"]).alias("at"), mark["line"].alias("line"))

    return F.array_min(F.transform(marks, place))["line"]


def _near_copies(pages: DataFrame) -> DataFrame:
    """Pages (``node``) that near copies connect with a smaller one, and the smallest they reach (``component``).

    Pages of a site that drew the same line are compared with the smallest of them only, so a large group forms few pairs.
    """
    keys = F.array(*(F.xxhash64("site", F.lit(draw), _drawn(F.col("marks"), draw)) for draw in range(DRAWS)))
    rows = pages.where(F.size("marks") > 0).select("page", F.explode(keys).alias("key"))
    heads = rows.groupBy("key").agg(F.min("page").alias("head"), F.count("*").alias("members")).where("members > 1")
    pairs = kept(rows.join(heads, "key").where("page != head").select("page", "head").distinct())

    def text(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line.bitwiseAND(F.lit(_LENGTH)))

    packed = F.transform("marks", lambda mark: mark["line"].bitwiseAND(F.lit(~_LENGTH)).bitwiseOR(F.least(mark["length"], F.lit(_LENGTH)).cast("long")))
    lines = pages.select("page", packed.alias("lines"))
    both = pairs.join(lines, "page").join(lines.select(F.col("page").alias("head"), F.col("lines").alias("others")), "head")
    near = text(F.array_intersect("lines", "others")) > NEAR_SHARE * F.greatest(text(F.col("lines")), text(F.col("others")))
    return components(both.where(near).select(F.col("page").alias("a"), F.col("head").alias("b")))


def _without_template(pages: DataFrame) -> DataFrame:
    """The pages with only those ``marks`` whose lines are not on most pages of their site."""
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = pages.select("site", F.explode("marks").alias("mark")).groupBy("site", "mark").agg(F.count("*").alias("on")).where("on > 1")
    template = kept(counts.join(totals, "site").where(F.col("on") > TEMPLATE_RATIO * F.col("pages")).groupBy("site").agg(F.collect_list("mark").alias("template")))
    held = template.agg(F.sum(F.size("template"))).first()[0] or 0
    rest = F.when(F.col("template").isNull(), F.col("marks")).otherwise(F.array_except("marks", "template"))
    return pages.join(F.broadcast(template) if held <= BROADCAST_LINES else template, "site", "left").select("site", "page", rest.alias("marks"))


def boilerplate_lines(docs: DataFrame, host: Column, text_col: str = "text", ratio: float = BOILERPLATE_RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per site (``host``), the hashes of its boilerplate lines (``common``).

    Copies and near copies of a page count as one page, so that a page crawled or republished many times keeps
    its lines. A site has at most (lines per page / ratio) such lines, however large it is.
    """
    lines = F.array_distinct(F.transform(_lines(text_col), lambda line: F.trim(line)))
    marks = F.transform(F.array_remove(lines, ""), lambda line: F.struct(_hash(line).alias("line"), F.length(line).alias("length")))
    site = F.xxhash64(host, F.isnull(host))
    pages = kept(docs.where(F.col(text_col).isNotNull())
                 .select(host.alias("host"), site.alias("site"), F.xxhash64(site, text_col).alias("page"), marks.alias("marks"))
                 .groupBy("host", "site", "page").agg(F.first("marks").alias("marks")))
    pages = pages.join(_near_copies(_without_template(pages)), F.col("page") == F.col("node"), "left").withColumn("page", F.coalesce("component", "page"))
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    lines = pages.select("host", "page", F.explode("marks.line").alias("line")).distinct()
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("on")).where(F.col("on") >= least_pages)
    often = (counts.join(totals.withColumnRenamed("host", "site"), F.col("host").eqNullSafe(F.col("site")))
             .where(F.col("on") > F.col("pages") * ratio))
    return often.groupBy("host").agg(F.collect_list("line").alias("common"))


def drop_boilerplate(docs: DataFrame, host: Column, text_col: str = "text", ratio: float = BOILERPLATE_RATIO,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` with the lines removed from their text that are on more than ``ratio`` of their site's pages.

    Adds ``dropped_lines``. Lines compare without surrounding spaces; blank lines stay. A null text stays null and
    drops nothing; a text of nothing but boilerplate becomes empty. Documents with a null site form a site
    of their own. All columns are kept, one row per input row; a column ``dropped_lines`` is replaced.
    """
    common = kept(boilerplate_lines(docs, host, text_col, ratio, least_pages))
    held = common.agg(F.sum(F.size("common"))).first()[0] or 0
    common = common.select(F.struct("host", "common").alias("site"))
    # The document is one column until the end, so that no name of its own can clash.
    joined = docs.select(host.alias("host"), F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    joined = joined.join(F.broadcast(common) if held <= BROADCAST_LINES else common, F.col("host").eqNullSafe(F.col("site.host")), "left")
    text = F.col("doc")[text_col]
    lines = F.split(text, "\n", -1)
    clean = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(F.col("site.common"), _hash(line)))
    cleaned = joined.withColumn("clean", F.when(F.col("site").isNotNull() & text.isNotNull(), clean))
    dropped = F.when(F.col("clean").isNotNull(), F.size(lines) - F.size("clean")).otherwise(0)
    changed = F.when(dropped > 0, F.array_join("clean", "\n")).otherwise(text)
    return cleaned.select(*(changed.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c != "dropped_lines"), dropped.alias("dropped_lines"))
