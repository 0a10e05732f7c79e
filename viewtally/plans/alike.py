"""Pages whose traffic rises and falls together, found without comparing every two pages.

A page's curve is its hits in every hour with data, moved to mean 0 and scaled to
length 1, so that the correlation of two pages is the product of their curves. Each
curve is cut by random planes, and the sides on which it lies make up its
signatures: curves that point the same way share one of them almost surely. Only
pages that share a signature are compared: first by a sketch, the sides of some more
planes, and if it is close enough, exactly. Signatures get longer with the number of
pages, so that chance meetings grow in proportion to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.lines import page_key
from viewtally.plans.history import hourly_page_totals, hours_with_data
from viewtally.sources.storage import Workspace
from viewtally.sources.tables import dump_files, view_lines

LEAST_CORRELATION = 0.9
#: Hours with hits that a page needs to take part.
LEAST_HOURS = 12
#: The share of pairs at the least correlation that may be missed.
MISSED = 0.005
#: Planes of a sketch, and by how many standard deviations more of them than expected may part two pages at the least correlation.
SKETCH, SPARE = 256, 5
#: Pages worked on at a time.
BLOCK = 512


def signature_sizes(pages: int, least: float, missed: float = MISSED) -> tuple[int, int]:
    """How many planes make up a signature, and how many signatures a page gets."""
    planes = max(8, pages.bit_length())
    same_side = 1 - math.acos(least) / math.pi
    return planes, math.ceil(math.log(missed) / math.log(1 - same_side**planes))


def most_parted(least: float) -> int:
    """How many planes of a sketch may part two pages that correlate by at least ``least``."""
    parted = math.acos(least) / math.pi
    return math.ceil(SKETCH * parted + SPARE * math.sqrt(SKETCH * parted * (1 - parted)))


def page_curves(hourly: DataFrame, hours: DataFrame, least_hours: int = LEAST_HOURS) -> DataFrame:
    """``page, places, hits``: the hours in which each page has lines, numbered from 0, and its hits there."""
    # One row per hour.
    numbered = hours.select("hour_start", (F.row_number().over(Window.orderBy("hour_start")) - 1).alias("place"))
    placed = hourly.join(F.broadcast(numbered), "hour_start").groupBy(page_key("lang", "title").alias("page"))
    curves = placed.agg(F.collect_list("place").alias("places"), F.collect_list("hits").alias("hits"), F.count_if(F.col("hits") > 0).alias("busy"))
    return curves.where(F.col("busy") >= least_hours).drop("busy")


def _curves(rows: pa.RecordBatch, hours: int) -> np.ndarray:
    places, hits = (rows.column(name) for name in ("places", "hits"))
    curves = np.zeros((len(rows), hours))
    curves[np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy()), places.flatten().to_numpy()] = hits.flatten().to_numpy()
    # Of equal values, the mean can be off by a rounding error.
    flat = curves.min(axis=1) == curves.max(axis=1)
    curves -= curves.mean(axis=1, keepdims=True)
    curves[flat] = 0
    length = np.linalg.norm(curves, axis=1, keepdims=True)
    return np.divide(curves, length, out=np.zeros_like(curves), where=length > 0)


def correlated_pages(curves: DataFrame, hours: int, least: float = LEAST_CORRELATION) -> DataFrame:
    """``page_a, page_b, r``: pairs of pages whose curves over ``hours`` hours correlate by at least ``least``."""
    with Workspace(curves.sparkSession, "curves") as work:
        curves = work.table(curves, "sparse")
        planes, number = signature_sizes(curves.count(), least)

        def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            planes_of = np.random.default_rng(1).standard_normal
            cuts, sketch_cuts = (planes_of((hours, size), dtype=np.float32) for size in (planes * number, SKETCH))
            for batch in batches:
                for first in range(0, len(batch), BLOCK):
                    rows = batch.slice(first, BLOCK)
                    curve = _curves(rows, hours)
                    moving = curve.any(axis=1)
                    curve = curve[moving].astype(np.float32)
                    signatures = (curve @ cuts > 0).reshape(-1, number, planes) @ (1 << np.arange(planes, dtype=np.int64))
                    sketches = np.packbits(curve @ sketch_cuts > 0, axis=1).view(np.int64)
                    lists = [pa.array(list(x), pa.list_(pa.int64())) for x in (signatures, sketches)]
                    page = rows.column("page").filter(pa.array(moving))
                    yield pa.RecordBatch.from_arrays([page, *lists], ["page", "signatures", "sketch"])

        signed = work.table(curves.mapInArrow(sign, "page string, signatures array<bigint>, sketch array<bigint>"), "signed")
        one, other = (
            signed.select(F.col("page").alias(f"page_{side}"), F.col("sketch").alias(side), F.posexplode("signatures").alias("turn", "signature"))
            for side in ("a", "b")
        )
        parted = sum(F.bit_count(F.col("a")[i].bitwiseXOR(F.col("b")[i])) for i in range(SKETCH // 64))
        met = one.join(other, ["turn", "signature"]).where((F.col("page_a") < F.col("page_b")) & (parted <= most_parted(least)))
        pairs = met.select("page_a", "page_b").distinct()
        # Hits travel as they are, without the hours that have none: whole curves would be many times larger.
        for side in ("a", "b"):
            pairs = pairs.join(curves.select(F.col("page").alias(f"page_{side}"), F.struct("places", "hits").alias(side)), f"page_{side}")

        def products(a: pa.Array, b: pa.Array) -> pa.Array:
            sides = [pa.RecordBatch.from_struct_array(x) for x in (a, b)]
            blocks = [[_curves(side.slice(first, BLOCK), hours) for side in sides] for first in range(0, len(a), BLOCK)]
            return pa.array(np.concatenate([np.zeros(0), *[np.einsum("ij,ij->i", *block) for block in blocks]]))

        r = F.arrow_udf(products, "double")("a", "b")
        return pairs.select("page_a", "page_b", r.alias("r")).where(F.col("r") >= least).checkpoint()


def pages_viewed_alike(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = dump_files(spark, tables_dir)
    hours = hours_with_data(manifest)
    hourly = hourly_page_totals(view_lines(spark, tables_dir, ["file_path", "value"]), manifest)
    return correlated_pages(page_curves(hourly, hours), hours.count())
