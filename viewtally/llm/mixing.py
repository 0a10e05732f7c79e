"""Mixing documents of several sources into one training order with changing weights.

Each source has a schedule: its weight at moments between 0 (start of training)
and 1 (end), linear in between. The integral of the schedule is the source's
mean weight, and sets its share of all words. No source is read more than
``most_repeats`` times: what it cannot supply goes to the others by weight.

Within a source, documents are dealt in a fixed random order, again and again
until the source's target is met. A document's cumulative word count then
gives its moment of training, by inverting the integrated schedule, and
sorting all uses by moment gives the curriculum.

Words are runs without ASCII white space; null texts have none, and documents
without words are never used. A null source is a source of its own, the last
in order. Every input row counts as a document, repeated ids included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from viewtally.llm.textkernel import SPACED, text_slices
from viewtally.operators.ranking import with_position
from viewtally.sources.storage import Workspace, materialize
from viewtally.sources.tables import read_table

MOST_REPEATS = 3
#: A source's documents are summed in 2**BUCKET_BITS runs, so that no task holds a whole source.
BUCKET_BITS = 12


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    counts = [part.words(SPACED).counts for part in text_slices(texts)]
    return pa.array(np.concatenate([np.empty(0, dtype=np.int64), *counts]), pa.int64())


def source_sizes(sized: DataFrame) -> DataFrame:
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def rotating_schedule(sources: DataFrame) -> DataFrame:
    """``source, at, weight``: mean weights 1, 2, 3, repeating over the sources in code point order.

    Of each three sources, the first fades out, the second stays level and
    the third grows.
    """
    ranked = with_position(sources.select("source"), [F.col("source").asc_nulls_last()], "rank")
    shapes = [((0.0, 1.5), (1.0, 0.5)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 2.0), (1.0, 4.0))]
    knots = F.array(*[
        F.array(*[F.struct(F.lit(at).alias("at"), F.lit(weight).alias("weight")) for at, weight in shape])
        for shape in shapes
    ])
    turn = ((F.col("rank") - 1) % len(shapes)).cast("int")
    return ranked.select("source", F.inline(knots[turn]))


def integrate(schedule: DataFrame) -> DataFrame:
    """``source, weight, pieces``: each schedule's integral, and its linear pieces with the area before them."""
    knots = Window.partitionBy("source").orderBy("at")
    piece = schedule.select(
        "source", "at", F.col("weight").alias("from"),
        (F.lead("at").over(knots) - F.col("at")).alias("width"), F.lead("weight").over(knots).alias("to"),
    ).where("width > 0")
    area = F.col("width") * (F.col("from") + F.col("to")) / 2
    before = F.coalesce(F.sum(area).over(knots.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return piece.withColumns({"area": area, "before": before}).groupBy("source").agg(
        F.sum("area").alias("weight"),
        F.array_sort(F.collect_list(F.struct("before", "at", "width", "from", "to"))).alias("pieces"),
    )


def moment(pieces: Column, area: Column) -> Column:
    """When the integrated schedule reaches ``area``: the inverse of a piecewise quadratic."""
    piece = F.element_at(F.filter(pieces, lambda p: p.before <= area), -1)
    rest = area - piece.before
    slope = (piece["to"] - piece["from"]) / piece.width
    speed = piece["from"] + F.sqrt(F.greatest(piece["from"] * piece["from"] + 2 * slope * rest, F.lit(0.0)))
    return piece["at"] + F.least(F.coalesce(F.try_divide(2 * rest, speed), F.lit(0.0)), piece.width)


def share_out(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``: each source's words by weight, capped at ``most_repeats`` times its size.

    A capped source's excess raises the level of the others until none is
    above its cap. Only totals reach the driver.
    """
    cap, weight = F.col("source_size") * F.lit(float(most_repeats)), F.col("weight")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, settled = 0.0, False
    while not settled:
        full = cap <= weight * F.lit(level)
        held, open_weight = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(weight))
        ).first()
        raised = (total - held) / open_weight if open_weight else level
        settled = raised <= level * (1 + 1e-12)
        level = max(raised, level)
    return sources.withColumn("target", F.least(cap, weight * F.lit(level)))


def plan_uses(sized: DataFrame, sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``source_size, target`` and ``uses``: the moments at which a document is read, and the words taken then.

    ``sized`` has ``doc_id, source, size`` and ``turn``, a hash to deal by; ``sources`` has each source's
    ``source_size, target, weight, pieces``.
    """
    dealt = sized.withColumn("run", F.shiftrightunsigned("turn", 64 - BUCKET_BITS))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy("source", "run").agg(F.sum("size").alias("words"))
    runs = runs.select(
        F.col("source").alias("run_source"), F.col("run").alias("run_number"), F.sum("words").over(earlier).alias("offset")
    )
    in_run = Window.partitionBy("source", "run").orderBy("turn", "doc_id", "size")
    dealt = dealt.withColumn("within", F.sum("size").over(in_run.rowsBetween(Window.unboundedPreceding, -1)))
    placed = dealt.join(runs, F.col("source").eqNullSafe(F.col("run_source")) & (F.col("run") == F.col("run_number")))
    supply = sources.withColumnRenamed("source", "name")
    placed = placed.join(supply, F.col("source").eqNullSafe(F.col("name")))
    before = F.coalesce("offset", F.lit(0)) + F.coalesce("within", F.lit(0))
    goal = F.round("target").cast("bigint")

    def use(reached: Column) -> Column:
        area = reached / goal * F.col("weight")
        return F.struct(moment(F.col("pieces"), area).alias("moment"), F.least("size", goal - reached).alias("words"))

    passes = F.array(*[F.lit(i).cast("bigint") * F.col("source_size") + before for i in range(most_repeats)])
    due = F.filter(passes, lambda reached: (reached < goal) & (F.col("size") > 0))
    return placed.select("doc_id", "source", "size", "source_size", "target", F.transform(due, use).alias("uses"))


def mix(documents: DataFrame, work: Workspace, turn: Column | None = None) -> DataFrame:
    """Plan the uses of every document under the rotating schedule; intermediate tables go to ``work``.

    Documents are dealt in the order of ``turn``, by default a hash of their id.
    """
    turn = F.xxhash64("doc_id") if turn is None else turn
    sized = work.table(documents.select("doc_id", "source", word_count("text").alias("size"), turn.alias("turn")), "sizes")
    sources = work.table(source_sizes(sized), "sources")
    schedule = integrate(rotating_schedule(sources)).withColumnRenamed("source", "planned")
    weighed = sources.join(schedule, F.col("source").eqNullSafe(F.col("planned"))).drop("planned")
    return plan_uses(sized, share_out(work.table(weighed, "weighed")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training order takes, when, and at which places.

    Also each document's size, and the size and target of its source. Places number all uses from 1 in order of training.
    """
    with Workspace(spark, "mix") as work:
        # Written, so that every row keeps its number.
        plan = mix(read_table(spark, tables_dir, "documents"), work).withColumn("row", F.monotonically_increasing_id())
        plan = work.table(plan, "plan")
        uses = plan.select("row", "doc_id", "source", "size", F.inline("uses"))
        order = [F.col(name) for name in ("moment", "doc_id", "source", "size", "row")]
        placed = with_position(uses, order, "place").groupBy("row").agg(
            F.sum("words").alias("taken"),
            F.min("moment").alias("first_moment"), F.max("moment").alias("last_moment"),
            F.min("place").alias("first_place"), F.max("place").alias("last_place"),
        )
        times = "first_moment", "last_moment", "first_place", "last_place"
        taken = F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
        return plan.join(placed, "row", "left").select("doc_id", "size", "source_size", "target", taken, *times).checkpoint()


def training_order(documents: DataFrame) -> DataFrame:
    """Every use of every document in order of training: its columns, then ``moment`` and ``words``.

    A document with ``words`` below its size is read only that far. Columns
    of the input named ``moment`` or ``words`` are replaced. Rows without an
    id, and rows that share one, are documents of their own.
    """
    spark = documents.sparkSession
    # Written, so that every row keeps its number. The result reads this table, which stays where checkpoints do.
    numbered = documents.drop("moment", "words").select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    numbered = materialize(numbered, "mix-rows")
    # Dealt by content, so that the order does not depend on how the rows were stored.
    text, own_id = F.col("document.text"), F.col("document.doc_id")
    rows = numbered.select(F.col("row").alias("doc_id"), "document.source", "document.text", F.xxhash64(own_id, text).alias("turn"))
    with Workspace(spark, "mix") as work:
        uses = mix(rows, work, F.col("turn")).select(F.col("doc_id").alias("row"), F.inline("uses")).checkpoint()
    ordered = numbered.join(uses, "row").orderBy("moment", own_id, F.xxhash64(text))
    return ordered.select("document.*", "moment", "words")
