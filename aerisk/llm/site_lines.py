"""Line deduplication by site: lines that stand on a large share of a site's pages are boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerisk.llm.tables import Workspace, column

#: Share of a site's pages from which a line on them counts as boilerplate, and the fewest such pages.
#: Lines that repeat by chance stay below it.
RATIO, LEAST_PAGES = 0.01, 3
#: Boilerplate lines of all sites up to which they are broadcast.
BROADCAST_LINES = 1_000_000


def line_hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def filled_lines(lines: Column) -> Column:
    """The distinct hashes of the lines that aren't blank."""
    return F.array_distinct(line_hashes(F.filter(lines, lambda line: F.trim(line) != "")))


def boilerplate(docs: DataFrame, site: str, text: str, doc_id: str, ratio: float, least_pages: int) -> DataFrame:
    """(site, line, first): hash of each boilerplate line and the smallest id of its pages, at most a site's lines per page / ``ratio``."""
    pages = docs.select(column(docs, site).alias("site"), column(docs, doc_id).alias("id"), column(docs, text).alias("text")).where("site is not null and text is not null")
    pages = pages.select("site", "id", F.xxhash64("text").alias("page"), F.split("text", "\n").alias("lines"))
    total = pages.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    seen = pages.select("site", "id", "page", F.explode(filled_lines(F.col("lines"))).alias("line")).groupBy("site", "line").agg(F.count_distinct("page").alias("on"), F.min("id").alias("first"))
    often = (F.col("on") >= F.least(F.lit(least_pages), "pages")) & (F.col("on") > ratio * F.col("pages"))
    return seen.where("on > 1").join(total, "site").where(often).select("site", "line", "first")


def surplus_of_pages(pages: DataFrame, common: DataFrame) -> DataFrame:
    """(site, id, page, surplus): the boilerplate of each page that stays on another one, found by site and line.

    ``pages`` has (site, id, page, text). Only hashes are shuffled, and a large
    site spreads over as many tasks as it has lines.
    """
    lines = pages.select("site", "id", "page", F.explode(filled_lines(F.split("text", "\n"))).alias("line"))
    surplus = lines.join(common, ["site", "line"]).where(~F.col("first").eqNullSafe(F.col("id")))
    return surplus.groupBy("site", "id", "page").agg(F.collect_set("line").alias("surplus"))


def drop_site_lines(
    docs: DataFrame, *, site: str = "source", text: str = "text", doc_id: str = "doc_id", ratio: float = RATIO, least_pages: int = LEAST_PAGES, broadcast: int = BROADCAST_LINES,
) -> DataFrame:
    """The documents with their own columns, less the lines that more than ``ratio`` of their site's pages hold.

    Such a line stays on the page with the smallest ``doc_id`` that holds it,
    so no line is lost to its site. Pages with the same text count as one, and
    a page counts once however often it repeats a line. Lines differ if any
    character does; blank lines stay. A line on fewer than ``least_pages``
    pages stays unless all pages of its site hold it, so small sites lose
    nothing by chance. A null text stays null, one whose lines all stand on
    earlier pages becomes empty, and documents without a site stay as they are.

    Up to ``broadcast`` boilerplate lines are sent to every task. Beyond that,
    lines are joined by site and line, and the result by page, so that no task
    gets a whole site.
    """
    work = Workspace(docs.sparkSession, "site-lines")
    common = work.save(boilerplate(docs, site, text, doc_id, ratio, least_pages), "boilerplate")
    own, number, place = column(docs, text), column(docs, doc_id), column(docs, site)
    if common.count() <= broadcast:
        lists = common.groupBy("site").agg(F.collect_list(F.struct("line", "first")).alias("__lines"))
        joined = docs.join(F.broadcast(lists.withColumnRenamed("site", "__site")), place == F.col("__site"), "left")
        elsewhere = F.transform(F.filter("__lines", lambda line: ~line["first"].eqNullSafe(number)), lambda line: line["line"])
        known, surplus = F.col("__lines"), F.array_intersect(line_hashes(F.split(own, "\n")), elsewhere)
    else:
        pages = docs.select(place.alias("site"), number.alias("id"), F.xxhash64(own).alias("page"), own.alias("text"))
        found = work.save(surplus_of_pages(pages, common), "surplus").select(*[F.col(c).alias(f"__{c}") for c in ("site", "id", "page", "surplus")])
        joined = docs.join(found, (place == F.col("__site")) & number.eqNullSafe(F.col("__id")) & (F.xxhash64(own) == F.col("__page")), "left")
        known = surplus = F.col("__surplus")
    # as the element of an array, the page's few common lines are looked up once and not again for each line
    kept = F.transform(F.array(surplus), lambda hashes: F.array_join(F.filter(F.split(own, "\n"), lambda line: ~F.array_contains(hashes, F.xxhash64(line))), "\n"))
    cleaned = F.when(known.isNull(), own).otherwise(F.get(kept, F.lit(0)))
    return joined.select(*[cleaned.alias(c) if c == text else column(docs, c) for c in docs.columns])
