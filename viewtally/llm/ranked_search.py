"""Ranked lexical search turned around: the queries are indexed and the documents stream past.

Few queries meet very many documents, so the inverted index covers the terms of
the queries (items). It is sent to all tasks, and each document's term counts run
through it once. A task keeps the best documents of every item in a heap of
bounded size, and the heaps are merged at the end. Items are searched in blocks,
so that the index never exceeds ``BLOCK_ENTRIES`` entries by much.

A term's weight grows with its rarity, its frequency in a document counts less
the more often it occurs, and long documents are scaled down (BM25 in integers,
so that results do not depend on how the work is split)::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    scale  = 100 - 75 + 75 * n * N div L
    score  = sum of weight * (1000000000 * tf div (1000 * tf + 8 * scale))

with N documents that have terms, L terms in them, n in one document, df
documents that hold the term, and tf occurrences. Terms are runs of digits, ASCII
letters (upper case counts as lower) and characters beyond ASCII, and are told
apart by 64-bit hashes.

Null and empty texts have no terms. Items without an id or terms find nothing;
rows that repeat an item's id add their terms to it, and equal rows count once.
Documents without an id count towards N, L and df but are never found; each row
that repeats a document id is a document of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.llm.textkernel import ALNUM, list_column, ranges, text_slices
from viewtally.sources.storage import Workspace
from viewtally.sources.tables import read_table

RESULTS = 10
#: Pairs of an item and one of its terms in one index, about; more take more passes.
BLOCK_ENTRIES = 500_000
#: Sums held at a time by a task.
SUMMED = 1 << 21
TERMS_SCHEMA = "item_id bigint, term bigint, times bigint"
COUNTS_SCHEMA = "doc_id bigint, length bigint, terms array<int>, times array<int>"
FOUND_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


def _term_counts(batches: Iterator[pa.RecordBatch], known: np.ndarray | None = None) -> Iterator[tuple]:
    """For runs of whole texts: their rows, lengths, and each distinct (text, term) with its count.

    With ``known`` (hashes in order), only those terms are counted, by their place in it.
    """
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = texts.words(ALNUM)
            term, owner = words.hashes(lower=True), words.owner()
            if known is not None:
                place = np.searchsorted(known, term)
                found = np.append(known, np.uint64(0))[place] == term
                found &= place < len(known)
                term, owner = place[found], owner[found]
            order = np.lexsort((term, owner))
            term, owner = term[order], owner[order]
            new = np.ones(len(term), dtype=bool)
            new[1:] = (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            yield batch.slice(texts.first, len(texts)), words.counts, owner[first], term[first], np.diff(np.append(first, len(term)))


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, times``: the distinct terms of each item."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, owner, term, times in _term_counts(batches):
            yield pa.RecordBatch.from_arrays([rows.column("item_id").take(pa.array(owner)), pa.array(term.view(np.int64)), pa.array(times)], ["item_id", "term", "times"])

    rows = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    return rows.mapInArrow(count, TERMS_SCHEMA).groupBy("item_id", "term").agg(F.sum("times").alias("times"))


class ItemIndex(NamedTuple):
    """For each term in order of its hash, the items that hold it: a range of ``item`` and ``times``."""

    terms: np.ndarray
    bounds: np.ndarray
    item: np.ndarray
    times: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> ItemIndex:
        term = entries.column("term").to_numpy().view(np.uint64)
        order = np.argsort(term)
        terms, first = np.unique(term[order], return_index=True)
        item_ids, item = np.unique(entries.column("item_id").to_numpy()[order], return_inverse=True)
        return cls(terms, np.append(first, len(term)), item, entries.column("times").to_numpy()[order], item_ids)


class Heaps:
    """The best documents of every item so far: highest score first, then least id."""

    def __init__(self, size: int, results: int):
        self.item = self.doc = self.score = np.empty(0, dtype=np.int64)
        self.least = np.ones(size, dtype=np.int64)
        self.results = results

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Offer a score of every item (column) for each document (row)."""
        row, item = np.nonzero(scores >= self.least)
        item, doc, score = np.append(self.item, item), np.append(self.doc, docs[row]), np.append(self.score, scores[row, item])
        order = np.lexsort((doc, -score, item))
        first = np.searchsorted(item[order], item[order])
        order = order[np.arange(len(order)) - first < self.results]
        self.item, self.doc, self.score = item[order], doc[order], score[order]
        full = np.bincount(self.item, minlength=len(self.least)) == self.results
        last = np.searchsorted(self.item, np.flatnonzero(full), side="right") - 1
        self.least[full] = self.score[last]


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact sums of 64-bit values by place; halves keep within what doubles hold."""
    high, low = (np.bincount(at, part, size).astype(np.int64) for part in (values >> 26, values & (2**26 - 1)))
    return (high << 26) + low


def _search_block(documents: DataFrame, index: ItemIndex, results: int, work: Workspace, name: str) -> DataFrame:
    """The best documents of one block of items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, length, owner, term, times in _term_counts(batches, index.terms):
            bounds = np.searchsorted(owner, np.arange(len(rows) + 1))
            lists = [list_column(x.astype(np.int32), bounds) for x in (term, times)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(length), *lists], ["doc_id", "length", "terms", "times"])

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(index.terms), dtype=np.int64)
        for batch in batches:
            seen += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(seen))
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(seen), "df": seen[seen > 0]})

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = work.table(rows.mapInArrow(count, COUNTS_SCHEMA).where("length > 0"), name)
    number, total = counts.agg(F.count(F.lit(1)), F.sum("length")).first()
    df = np.zeros(len(index.terms), dtype=np.int64)
    # At most one row for each term of the index.
    seen = counts.select("terms").mapInArrow(held, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df[seen.column("term").to_numpy()] = seen.column("df").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    holders = np.diff(index.bounds)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = len(index.item_ids)
        best = Heaps(items, results)
        for batch in batches:
            docs, term, tf = (batch.column(0).to_numpy(), *(batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times")))
            bounds = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy()))
            scale = np.array([25 + 75 * n * number // total for n in batch.column("length").to_pylist()])
            work_before = np.append(0, np.cumsum(holders[term]))[bounds] + items * np.arange(len(bounds))
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(work_before, work_before[first] + SUMMED, side="right")) - 1)
                part = slice(bounds[first], bounds[last])
                doc = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
                score = weight[term[part]] * (1_000_000_000 * tf[part] // (1000 * tf[part] + 8 * scale[first:last][doc]))
                times = holders[term[part]]
                entry = np.repeat(index.bounds[term[part]], times) + ranges(times)
                sums = _sums(np.repeat(doc * items, times) + index.item[entry], np.repeat(score, times) * index.times[entry], (last - first) * items)
                best.add(docs[first:last], sums.reshape(-1, items))
                first = last
        yield pa.RecordBatch.from_pydict({"item_id": index.item_ids[best.item], "doc_id": best.doc, "score": best.score})

    return counts.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, FOUND_SCHEMA)


def best_documents(documents: DataFrame, items: DataFrame, results: int = RESULTS, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``results`` best documents for each item, fewer if fewer score above 0.

    ``documents`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Equal scores go by ascending id.
    """
    spark = documents.sparkSession
    with Workspace(spark, "search") as work:
        terms = work.table(item_terms(items), "items")
        blocks = -(-terms.count() // block_entries)
        found = [spark.createDataFrame([], FOUND_SCHEMA)]
        for block in range(blocks):
            mine = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
            if len(mine):
                found.append(work.table(_search_block(documents, ItemIndex.of(mine), results, work, f"counts-{block}"), f"found-{block}"))
        together = found[0]
        for more in found[1:]:
            together = together.unionAll(more)
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked = together.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
        return ranked.select("item_id", "rank", "doc_id", "score").checkpoint()


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
