"""Exact copies of texts, found with counting quotient filters and confirmed byte by byte.

Every task folds the fingerprints of its texts into counting quotient filters. A
filter holds one range of fingerprints: the high bits of a fingerprint (its
quotient) name a run, and the runs keep the remaining bits in order, each with a
count. Filters of one range merge without loss by putting their remainders in
order and adding the counts, so they can also be stored and merged with those of
later texts. Only texts whose fingerprint counts above one are compared byte by
byte; all others are unique.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space; null counts as empty. Of equal texts, the row with the
least id stays. Rows without an id stay only where no equal text has one, and
rows that repeat the least id stay together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.textkernel import list_column
from viewtally.sources.storage import Workspace
from viewtally.sources.tables import read_table

FILTER_SCHEMA = "part bigint, quotient_bits int, runs array<int>, remainders array<bigint>, counts array<bigint>"
#: Fingerprints that one merged filter holds, about.
FILTER_SIZE = 1 << 20
#: Fingerprints folded into filters at a time.
FOLDED = 1 << 21


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _counted(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with their counts added up."""
    order = np.argsort(prints)
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.empty(0, dtype=np.int64)
    return prints[first], np.add.reduceat(counts, first) if len(first) else counts


def _filters(prints: np.ndarray, counts: np.ndarray, part_bits: int) -> pa.RecordBatch:
    """One filter for each range that the fingerprints, distinct and in order, fall into."""
    rest = 64 - part_bits
    part = (prints >> np.uint64(rest)).astype(np.int64) if part_bits else np.zeros(len(prints), dtype=np.int64)
    begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    rows: dict[str, list] = {name: [] for name in ("part", "quotient_bits", "runs", "remainders", "counts")}
    for low, high in zip(begins, np.append(begins[1:], len(prints)), strict=True):
        # As many runs as fingerprints, so that runs stay short.
        bits = min(rest, max(0, int(high - low - 1).bit_length()))
        inside = prints[low:high] & np.uint64(2**rest - 1)
        quotient = (inside >> np.uint64(rest - bits)).astype(np.int64) if bits else np.zeros(high - low, dtype=np.int64)
        rows["part"].append(part[low])
        rows["quotient_bits"].append(bits)
        rows["runs"].append(np.bincount(quotient, minlength=1 << bits).astype(np.int32))
        rows["remainders"].append((inside & np.uint64(2 ** (rest - bits) - 1)).view(np.int64))
        rows["counts"].append(counts[low:high])
    lists = {name: list_column(np.concatenate(rows[name]), np.cumsum([0, *map(len, rows[name])])) for name in ("runs", "remainders", "counts")}
    scalars = [pa.array(rows["part"], pa.int64()), pa.array(rows["quotient_bits"], pa.int32())]
    return pa.RecordBatch.from_arrays([*scalars, *lists.values()], [*rows])


def _fingerprints(filters: pa.RecordBatch, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints that filters hold, and their counts."""
    rest = 64 - part_bits
    part, bits = (filters.column(name).to_numpy().astype(np.uint64) for name in ("part", "quotient_bits"))
    runs, size = filters.column("runs").flatten().to_numpy(), filters.column("runs").value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(filters)), size)
    quotient = np.arange(len(runs)) - np.repeat(np.cumsum(size) - size, size)
    high = (quotient.astype(np.uint64) << np.uint64(1)) << (np.uint64(rest - 1) - bits[owner])
    if part_bits:
        high |= part[owner] << np.uint64(rest)
    remainders = filters.column("remainders").flatten().to_numpy().view(np.uint64)
    return np.repeat(high, runs) | remainders, filters.column("counts").flatten().to_numpy()


def build_filters(prints: DataFrame, part_bits: int) -> DataFrame:
    """Counting quotient filters of a ``fingerprint`` column: one row per task and range of fingerprints."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column("fingerprint").to_numpy().view(np.uint64))
            if sum(map(len, held)) >= FOLDED:
                yield _filters(*np.unique(np.concatenate(held), return_counts=True), part_bits)
                held = []
        if any(map(len, held)):
            yield _filters(*np.unique(np.concatenate(held), return_counts=True), part_bits)

    return prints.select("fingerprint").mapInArrow(fold, FILTER_SCHEMA)


def merge_filters(filters: DataFrame, part_bits: int) -> DataFrame:
    """One filter per range of fingerprints, counting what all given filters of that range count."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        for batch in batches:
            more = _fingerprints(batch, part_bits)
            prints, counts = _counted(np.append(prints, more[0]), np.append(counts, more[1]))
        if len(prints):
            yield _filters(prints, counts, part_bits)

    return filters.repartition("part").mapInArrow(merge, FILTER_SCHEMA)


def repeated_fingerprints(filters: DataFrame, part_bits: int) -> DataFrame:
    """``fingerprint``: those that merged filters count more than once."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, counts = _fingerprints(batch, part_bits)
            yield pa.RecordBatch.from_pydict({"fingerprint": prints[counts > 1].view(np.int64)})

    return filters.mapInArrow(repeated, "fingerprint bigint")


def exact_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents`` (``doc_id``, ``text``)."""
    texts = documents.select("doc_id", normalised(F.col("text")).alias("text"))
    printed = texts.withColumn("fingerprint", F.xxhash64("text"))
    with Workspace(documents.sparkSession, "exact-copies") as work:
        digests = work.table(printed.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256")), "digests")
        part_bits = (digests.count() // FILTER_SIZE).bit_length()
        filters = merge_filters(build_filters(digests, part_bits), part_bits)
        repeated = work.table(repeated_fingerprints(filters, part_bits), "repeated")
        # Copies are counted within each task before their text travels, so a large group is no burden.
        same = printed.join(repeated, "fingerprint").groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        groups = same.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
        return digests.join(groups, "text_sha256", "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.equal_null("doc_id", keep_id).alias("kept"),
            "text_sha256",
        ).checkpoint()


def copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and how many there are."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
