"""Near-duplicate documents by MinHash, with odd sketches to screen candidates.

A document is the set of its shingles (runs of consecutive words). Bands of
MinHash values find candidates. A second family of MinHash samples, the least
shingle of each of BINS ranges of hashes, is folded into a bitmap that keeps
the parity of each bit. The number of bits in which two such bitmaps differ
estimates how many samples the sets do not share, most precisely where they
are alike. Candidates that pass are then confirmed on their full sets.

Documents with equal sets are represented by one of them. Within a band's
bucket, every member is first compared with the bucket's first document only.
Where a bucket's members then still belong to several components, those
outside the first document's component are compared with the rest. So no link
between components is lost, and groups that hang together are never expanded
into all pairs.

Words are runs without ASCII white space; upper-case ASCII letters count as
lower case. A text with fewer words than a shingle is one shingle; without
words, or null, it has none and is like nothing. Rows without an id are left
out, and of rows that repeat an id one is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.components import connected_components
from viewtally.llm.textkernel import SPACED, Rolling, Texts, list_column, mix, ranges, text_slices
from viewtally.sources.storage import Workspace
from viewtally.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 30, 5
BINS = 1024
SKETCH_BITS = 2048
#: How far below the wanted similarity an estimate may lie, and bits allowed on top for small sets.
MARGIN, SLACK = 0.06, 4
SIGNATURE = "doc_id bigint, n_shingles bigint, set_key array<bigint>, bands array<bigint>, sketch array<bigint>"

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: Texts, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, end to end, and where each text's begin."""
    words = texts.words(SPACED)
    counts = np.where(words.counts < words_each, np.minimum(words.counts, 1), words.counts - words_each + 1)
    begin = np.repeat(words.bounds[:-1], counts) + ranges(counts)
    end = begin + np.repeat(np.minimum(words.counts, words_each), counts)
    shingles = Rolling(words.hashes(lower=True), 1)(begin, end)
    owner = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def odd_sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, SKETCH_BITS bits in 64-bit words: the parity of the samples that fall on each.

    Each text's shingles are in order, so the first of each range of hashes is its least.
    """
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bin_ = owner * BINS + (shingles // np.uint64(2**64 // BINS)).astype(np.int64)
    least = np.append(True, bin_[1:] != bin_[:-1])[: len(shingles)]
    bit = mix(shingles[least]) % np.uint64(SKETCH_BITS)
    word = owner[least] * (SKETCH_BITS // 64) + (bit // np.uint64(64)).astype(np.int64)
    order = np.argsort(word, kind="stable")
    word, flag = word[order], (np.uint64(1) << (bit % np.uint64(64)))[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    out = np.zeros((len(bounds) - 1) * (SKETCH_BITS // 64), dtype=np.uint64)
    if len(first):
        out[word[first]] = np.bitwise_xor.reduceat(flag, first)
    return out.reshape(-1, SKETCH_BITS // 64)


def may_be_alike(one: str, other: str, similarity: float) -> Column:
    """Whether the sketches in structs ``one`` and ``other`` differ in no more bits than sets that alike would."""
    differ = sum(
        F.bit_count(F.col(f"{one}.bits")[i].bitwiseXOR(F.col(f"{other}.bits")[i])) for i in range(SKETCH_BITS // 64)
    )

    def samples(size: Column) -> Column:
        return BINS * (1 - F.exp(-size / BINS))

    sizes = F.col(f"{one}.size"), F.col(f"{other}.size")
    unshared = samples(sizes[0]) + samples(sizes[1]) - 2 * similarity * samples((sizes[0] + sizes[1]) / (1 + similarity))
    return differ <= SLACK + SKETCH_BITS / 2 * (1 - F.pow(F.lit(1 - 2 / SKETCH_BITS), unshared))


def signatures(documents: DataFrame, words_each: int) -> DataFrame:
    """Each document's number of shingles, the key of its set, its band keys and its odd sketch."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                shingles, bounds = shingle_sets(texts, words_each)
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                first = bounds[:-1][some]
                samples = np.empty((len(some), BANDS * ROWS), dtype=np.uint64)
                keys = np.empty((len(some), 2), dtype=np.uint64)
                if len(some):
                    for i, seed in enumerate(_SEEDS):
                        samples[:, i] = np.minimum.reduceat(shingles * seed, first)
                    keys[:, 0] = np.add.reduceat(mix(shingles), first)
                    keys[:, 1] = np.add.reduceat(mix(shingles ^ _SEEDS[0]), first)
                # Each band hashes its rows and its number.
                weighed = (samples * _SEEDS).reshape(len(some), BANDS, ROWS).sum(axis=2, dtype=np.uint64)
                bands = mix(weighed + np.arange(BANDS, dtype=np.uint64))

                def lists(values: np.ndarray) -> pa.Array:
                    ends = np.cumsum(np.where(sizes > 0, values.shape[1], 0))
                    return list_column(values.reshape(-1).view(np.int64), np.append(0, ends))

                sketches = lists(odd_sketches(shingles, bounds)[some])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[texts.rows], pa.array(sizes), lists(keys), lists(bands), sketches],
                    ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
                )

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(signed, SIGNATURE).dropDuplicates(["doc_id"])


def _full_sets(documents: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """``doc_id, shingles`` of the documents named in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                shingles, bounds = shingle_sets(texts, words_each)
                found = list_column(shingles.view(np.int64), bounds)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[texts.rows], found], ["doc_id", "shingles"])

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
    return rows.mapInArrow(sets, "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are at least ``percent`` % alike."""
    one = sets.select(F.col("doc_id").alias("node"), F.col("shingles").alias("left"))
    two = sets.select(F.col("doc_id").alias("other"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right")).cast("bigint")
    both = pairs.join(one, "node").join(two, "other").select("node", "other", shared.alias("shared"), (F.size("left") + F.size("right")).alias("sum"))
    return both.where(F.col("shared") * 100 >= percent * (F.col("sum") - F.col("shared"))).select("node", "other")


def near_copy_groups(documents: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups linked by similarities of at least ``percent`` %.

    ``component_id`` is the least document id of the group.
    """
    with Workspace(documents.sparkSession, "near-copies") as work:
        signed = work.table(signatures(documents, words_each), "signatures")
        first = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
        same = signed.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left")
        same = work.table(same.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "same")
        distinct = signed.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

        banded = distinct.select("doc_id", F.explode("bands").alias("band"))
        shared = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("members"))
        members = banded.join(shared.where("members > 1").drop("members"), "band")
        sketch = F.struct(F.col("sketch").alias("bits"), F.col("n_shingles").alias("size"), "bands").alias("sketch")
        members = work.table(members.join(signed.select("doc_id", sketch), "doc_id"), "members")
        sets = work.table(_full_sets(documents, members.select("doc_id").distinct(), words_each), "sets")

        likeness = percent / 100 - MARGIN
        sketches = members.select("doc_id", "sketch").dropDuplicates(["doc_id"])
        leaders = sketches.select(F.col("doc_id").alias("leader"), F.col("sketch").alias("leader_sketch"))
        to_leader = members.where("doc_id <> leader").dropDuplicates(["doc_id", "leader"]).join(leaders, "leader")
        to_leader = to_leader.where(may_be_alike("sketch", "leader_sketch", likeness))
        to_leader = to_leader.select(F.col("doc_id").alias("node"), F.col("leader").alias("other"))
        links = work.table(_confirmed(to_leader, sets, percent), "links")
        groups = connected_components(links, work, "first")

        of_node = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("own_group"))
        of_leader = groups.select(F.col("node").alias("leader"), F.col("component").alias("leader_group"))
        placed = members.join(of_node, "doc_id", "left").join(of_leader, "leader", "left").select(
            "band", "doc_id", "sketch",
            F.coalesce("own_group", "doc_id").alias("own_group"),
            F.coalesce("leader_group", "leader").alias("leader_group"),
        )
        placed = work.table(placed.withColumn("outside", F.col("own_group") != F.col("leader_group")), "placed")
        outside = placed.where("outside").select(
            "band", F.col("doc_id").alias("node"), F.col("sketch").alias("node_sketch"), F.col("own_group").alias("node_group")
        )
        # Each pair once: of two outsiders by id, and of several shared bands in the first.
        shared_band = F.array_min(F.array_intersect("sketch.bands", "node_sketch.bands"))
        across = outside.join(placed, "band").where(
            (F.col("own_group") != F.col("node_group"))
            & (~F.col("outside") | (F.col("node") > F.col("doc_id")))
            & may_be_alike("sketch", "node_sketch", likeness)
            & (shared_band == F.col("band"))
        )
        pairs = across.select("node", F.col("doc_id").alias("other")).distinct()
        links = links.unionAll(_confirmed(pairs, sets, percent))
        groups = connected_components(links, work, "second")

        found = same.join(groups.select(F.col("node").alias("first_id"), "component"), "first_id", "left")
        return found.select(
            "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
        ).checkpoint()


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one to keep."""
    groups = near_copy_groups(read_table(spark, tables_dir, "documents"), words_each=3, percent=85)
    return groups.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies (that with the least id), with all its columns."""
    groups = near_copy_groups(documents)
    return documents.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(documents.columns)
