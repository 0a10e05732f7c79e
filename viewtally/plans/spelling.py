"""Rarely viewed titles that are one typing error away from a popular page.

Titles are never compared pair by pair. Each popular title offers itself under the
keys of what one error can turn it into, only the most viewed offer of a key is
kept, and every title looks up its own keys. The work grows with the length of the
titles, however many of them are alike:

- a character replaced: the place and the text around it;
- a character left out: the popular title without one character is the title;
- a character added: the title without one character is the popular title;
- two neighbours swapped: the title with them swapped is the popular title.

Most titles are like no other, so those are told first by a few coarser keys: an
error lies in one part of a title and leaves the text around that part as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.plans.reports import page_totals_table

LEAST_LENGTH = 5
#: How many times the hits of a misspelling the meant page has at least.
FACTOR = 10
REPLACED, LEFT_OUT, WHOLE = 0, 1, 2
#: Parts of a title, one of which holds the error.
PARTS = 4


def _keys(kind: int, change, start: int = 1, end: int = 0) -> Column:
    """A key for each place of the title, from ``start`` to ``end`` places before its last, by what ``change`` makes of it there."""
    length = F.length("title")
    return F.transform(F.sequence(F.lit(start), length - end), lambda i: _key(kind, change(i), i if kind == REPLACED else F.lit(0)))


def _key(kind: int, text: Column, place: Column) -> Column:
    # Years and numbers differ on purpose, so titles with other digits never meet.
    return F.xxhash64(F.lit(kind), place, "lang", "digits", text)


def _without(i: Column) -> Column:
    return F.concat(F.substring("title", F.lit(1), i - 1), F.substring("title", i + 1, F.length("title")))


def _swapped(i: Column) -> Column:
    one = F.lit(1)
    parts = [(one, i - 1), (i + 1, one), (i, one), (i + 2, F.length("title"))]
    return F.concat(*[F.substring("title", start, size) for start, size in parts])


def _frames(length: Column) -> Column:
    """Keys of the text around each part, with the parts of a title of ``length``."""

    def frame(part: int) -> Column:
        start, end = (F.floor(length * n / PARTS).cast("int") for n in (part, part + 1))
        # One more character is left out after the part: it can have changed places with the last one in it.
        around = F.substring("title", F.lit(1), start), F.right("title", length - end - 1)
        return F.xxhash64(F.lit(part), length, "lang", "digits", *around)

    return F.array(*[frame(part) for part in range(PARTS)])


def pages_that_may_meet(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages that may be misspellings, and those that they may have meant: both have the same text around some part."""
    length, page = F.length("title"), F.xxhash64("lang", "title").alias("page")
    asked = pages.select(page, "hits", F.explode(_frames(length)).alias("frame"))
    lengths = F.concat(*[_frames(length + more) for more in (-1, 0, 1)])
    offered = pages.where(F.col("hits") >= FACTOR).select(page, "hits", F.explode(lengths).alias("frame"))
    least, most = asked.groupBy("frame").agg(F.min("hits").alias("least")), offered.groupBy("frame").agg(F.max("hits").alias("most"))
    asking = asked.join(most, "frame").where(f"most DIV {FACTOR} >= hits")
    meant = offered.join(least, "frame").where(f"hits DIV {FACTOR} >= least")
    return tuple(pages.withColumn("page", page).join(found.select("page").distinct(), "page", "left_semi") for found in (asking, meant))


def likely_misspellings(totals: DataFrame) -> DataFrame:
    """``lang, title, hits, meant, meant_hits`` from page totals: the most viewed page that a title may have meant.

    The meant page has at least ``FACTOR`` times the hits. Of several, the most viewed is taken, then the first by code points.
    """
    pages = totals.where((F.col("hits") > 0) & (F.length("title") >= LEAST_LENGTH))
    pages = pages.select("lang", "title", "hits", F.regexp_replace("title", "[^0-9]", "").alias("digits"))
    asking, popular = pages_that_may_meet(pages)
    itself = F.array(_key(WHOLE, F.col("title"), F.lit(0)))
    offered = F.concat(_keys(REPLACED, _without), _keys(LEFT_OUT, _without), itself)
    # Highest hits first, then the first title, as the least of the pairs.
    offer = F.struct((-F.col("hits")).alias("less"), F.col("title").alias("meant"))
    offers = popular.select(F.explode(offered).alias("key"), offer.alias("offer"))
    best = offers.groupBy("key").agg(F.min("offer").alias("offer"))
    asked = F.concat(
        _keys(REPLACED, _without), F.array(_key(LEFT_OUT, F.col("title"), F.lit(0))), _keys(WHOLE, _without), _keys(WHOLE, _swapped, end=1)
    )
    asks = asking.select("lang", "title", "hits", F.explode(asked).alias("key"))
    # Keys are hashes; a chance meeting of two is told by the distance of the titles.
    close = F.levenshtein("title", "offer.meant", 2).between(1, 2)
    met = asks.join(best, "key").where(F.expr(f"-offer.less DIV {FACTOR} >= hits") & close)
    found = met.groupBy("lang", "title", "hits").agg(F.min("offer").alias("offer"))
    return found.select("lang", "title", "hits", "offer.meant", (-F.col("offer.less")).alias("meant_hits"))


def misspelt_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return likely_misspellings(page_totals_table(spark, tables_dir))
