"""Near-duplicate embeddings by cosine, with small-world graphs per shard.

Distinct vectors are dealt into shards, and each shard builds a hierarchical
navigable small-world graph. There are as many shards as tasks can run at once, and
more only where they would outgrow a task's memory, since every vector then queries
every shard. A beam widens while all it holds is similar enough, and each task
audits a sample of its queries against brute force, widening all beams until these
find at least ``RECALL`` of their links to other vectors, on average over the queries
that have any. Cosines are computed in double precision, so no link below the
threshold is reported.

Tasks return each vector's number of links and one link per vector and group, not
all pairs; groups are then joined across shards. Equal vectors are searched once.
Vectors that are null, zero, empty, or hold null or non-finite components link
with nothing; vectors of different lengths do not link. Rows without an id are
left out, and of rows that repeat an id one is used.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.components import connected_components
from viewtally.llm.smallworld import SmallWorld
from viewtally.sources.storage import Workspace
from viewtally.sources.tables import read_table

LEAST_COSINE = 0.95
#: Vectors that make a shard worthwhile, and the most that one holds.
LEAST_SHARD, MOST_SHARD = 1_000, 100_000
#: Most queries searched by one task in one shard.
TASK_QUERIES = 50_000
BEAM = 16
AUDITED = 2_048
RECALL = 0.99


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision, one per row."""
    values = column.combine_chunks()
    vectors = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(rows: pa.Table) -> pa.Table:
    order = np.random.default_rng(0).permutation(len(rows))
    rows = rows.take(np.argsort(rows.column("first_id").to_numpy())).take(order)
    world = SmallWorld(_matrix(rows.column("embedding")))
    graph = pickle.dumps((world, rows.column("first_id").to_numpy(), rows.column("copies").to_numpy()))
    keys = {name: rows.column(name)[:1] for name in ("length", "shard")}
    return pa.table({**keys, "graph": pa.array([graph], pa.binary())})


def links_found(world: SmallWorld, queries: np.ndarray, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of at least the cosine ``least``, with beams wide enough to pass the audit.

    ``own`` is the place of each query itself among the vectors, or -1; no query links with itself.
    """
    audited = np.random.default_rng(len(queries)).permutation(len(queries))[:AUDITED]
    true = np.zeros(len(queries), dtype=np.int64)
    for part in np.array_split(audited, -(-len(audited) * len(world.vectors) // 2**22)):
        linked = queries[part] @ world.vectors.T >= least
        inside = own[part] >= 0
        linked[np.flatnonzero(inside), own[part][inside]] = False
        true[part] = linked.sum(axis=1)
    sought = np.flatnonzero(true)
    beam = BEAM
    while True:
        query, vector = world.above(queries, least, beam)
        apart = own[query] != vector
        query, vector = query[apart], vector[apart]
        found = np.bincount(query, minlength=len(queries))
        if not len(sought) or (found[sought] / true[sought]).mean() >= RECALL or beam >= len(world.vectors):
            return query, vector
        beam *= 2


def group_links(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each node to the least node they connect it with."""
    nodes, at = np.unique(np.concatenate([one, other]), return_inverse=True)
    left, right = at[: len(one)], at[len(one) :]
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
    far = label != np.arange(len(nodes))
    return nodes[far], nodes[label[far]]


def near_duplicate_vectors(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id``: how many vectors each links with, and the least id that links reach."""

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(index) or not len(queries):
            return pa.table({n: pa.array([], pa.int64()) for n in ("node", "other", "links")})
        world, ids, copies = pickle.loads(index.column("graph")[0].as_py())
        own = queries.column("first_id").to_numpy()
        order = np.argsort(ids)
        place = order[np.minimum(np.searchsorted(ids[order], own), len(ids) - 1)]
        query, vector = links_found(world, _matrix(queries.column("embedding")), np.where(ids[place] == own, place, -1), least)
        count = np.bincount(query, copies[vector], minlength=len(own)).astype(np.int64)
        node, other = group_links(own[query], ids[vector])
        linked = count > 0
        return pa.table({
            "node": np.concatenate([own[linked], node]),
            "other": np.concatenate([own[linked], other]),
            "links": np.concatenate([count[linked], np.zeros(len(node), dtype=np.int64)]),
        })

    rows = embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    rows = rows.dropDuplicates(["vec_id"])
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(~odd & F.exists("embedding", lambda x: x != 0))
    with Workspace(embeddings.sparkSession, "embeddings") as work:
        same = usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        same = work.table(same.withColumn("length", F.size("embedding")), "distinct")
        members = usable.join(same.select("embedding", "first_id", "copies"), "embedding").drop("embedding")
        number = same.count()
        at_once = embeddings.sparkSession.sparkContext.defaultParallelism
        shards = max(1, min(at_once, number // LEAST_SHARD), -(-number // MOST_SHARD))
        turns = -(-number // TASK_QUERIES) or 1
        index = work.table(
            same.withColumn("shard", F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("int"))
            .groupBy("length", "shard").applyInArrow(_build, "length int, shard int, graph binary"),
            "graphs",
        )
        # Every group of queries meets every shard.
        dealt = index.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
        queries = same.withColumn("turn", F.pmod(F.xxhash64("first_id", F.lit(1)), F.lit(turns)).cast("int"))
        queries = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        key = ["length", "shard", "turn"]
        found = dealt.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(search, "node bigint, other bigint, links bigint")
        found = work.table(found, "found")
        groups = connected_components(found.select("node", "other"), work)
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        linked = members.join(counts.withColumnRenamed("node", "first_id"), "first_id", "left").join(
            groups.withColumnRenamed("node", "first_id"), "first_id", "left"
        ).select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
        return rows.select("vec_id").join(linked, "vec_id", "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
        ).checkpoint()


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.95, its group, and whether it stands for the group."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))
