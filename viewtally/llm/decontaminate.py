"""Finding benchmark passages in training text with a positional inverted index.

The index stores, for each segment of training text (a run of whole documents
of about a megabyte), the positions of every word by word. It is built once and
serves any number of benchmarks. A search takes the benchmark's windows of
consecutive words, starts from the rarest word of each window in the segment,
shifts its positions by the word's offset in the window, and keeps those that
the lists of the other words confirm. With ``slop`` above 0, every other word
may stand up to that many places from where the phrase would have it.

Words are runs of ASCII letters (upper case counts as lower), digits and
characters beyond ASCII. Null and empty texts have no words. A benchmark row
without an id or without words is never found, and rows that repeat an item's id
are searched each by its own windows. Rows that repeat a document id
count as one document: the longest text gives its length, and hits are united.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.textkernel import ALNUM, list_column, ranges, text_slices
from viewtally.sources.storage import Workspace, checkpoint_root
from viewtally.sources.tables import read_table

INDEX_SCHEMA = (
    "doc_ids array<bigint>, doc_ends array<int>, terms array<bigint>, term_ends array<int>, steps array<int>"
)
MATCH_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, end_word bigint"
WINDOW = 10
#: Benchmark words searched per pass over the index; more words take more passes.
BLOCK_WORDS = 200_000


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for texts in text_slices(batch.column("text")):
            words = texts.words(ALNUM)
            terms = words.hashes(lower=True)
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            last = np.flatnonzero(np.append(terms[1:] != terms[:-1], len(terms) > 0))
            columns = {
                "doc_ids": ids[texts.rows],
                "doc_ends": words.bounds[1:].astype(np.int32),
                "terms": terms[last].view(np.int64),
                "term_ends": (last + 1).astype(np.int32),
                "steps": np.diff(order, prepend=0).astype(np.int32),
            }
            yield pa.RecordBatch.from_pydict({k: list_column(v, [0, len(v)]) for k, v in columns.items()})


def build_index(documents: DataFrame) -> DataFrame:
    """One row per segment: its documents, its distinct words, and each word's positions (as steps)."""
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(_index_segments, INDEX_SCHEMA)


class Windows:
    """Windows of benchmark words: one row of term numbers per window, -1 past a short item's end."""

    def __init__(self, items: list[tuple[int, np.ndarray]], size: int):
        lengths = np.array([len(terms) for _, terms in items])
        count = np.maximum(lengths - size, 0) + 1
        begin = np.repeat(np.cumsum(lengths) - lengths, count) + ranges(count)
        self.item = np.repeat(np.array([i for i, _ in items], dtype=np.int64), count)
        self.length = np.repeat(np.minimum(lengths, size), count)
        self.terms, numbers = np.unique(np.concatenate([t for _, t in items]), return_inverse=True)
        at = begin[:, None] + np.arange(size)
        inside = np.arange(size) < self.length[:, None]
        self.grid = np.where(inside, numbers[np.minimum(at, len(numbers) - 1)], -1)

    def find(self, segment: dict[str, np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows found in a segment, the document each lies in, and its first word there."""
        terms, ends = segment["terms"].view(np.uint64), segment["term_ends"].astype(np.int64)
        places = np.cumsum(segment["steps"], dtype=np.int64)
        sizes = np.diff(ends, prepend=0)
        row = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        known = terms[row] == self.terms
        # How often each window's words occur here; places past a short window's end never decide.
        often = np.where(self.grid >= 0, np.where(known, sizes[row], 0)[self.grid], np.iinfo(np.int64).max)
        alive = np.flatnonzero(often.min(axis=1) > 0)
        by_rarity = np.argsort(often[alive], axis=1, kind="stable")
        rarest = by_rarity[:, 0]
        first = row[self.grid[alive, rarest]]
        hit = np.repeat(np.arange(len(alive)), sizes[first])
        anchor = places[(ends - sizes)[first][hit] + ranges(sizes[first])]
        doc_ends = segment["doc_ends"].astype(np.int64)
        doc = np.searchsorted(doc_ends, anchor, side="right")
        low, high = np.append(0, doc_ends)[doc], doc_ends[doc]
        begin = anchor - rarest[hit]
        # Word number and position in one sorted key, so that a lookup is one binary search.
        postings = (np.repeat(np.arange(len(terms)), sizes) << 32) | places
        fits = (begin + slop >= low) & (begin + self.length[alive][hit] - slop <= high)
        for k in range(1, self.grid.shape[1]):
            hit, begin, doc, low, high = (x[fits] for x in (hit, begin, doc, low, high))
            offset = by_rarity[hit, k]
            term = self.grid[alive[hit], offset]
            word = row[term] << 32
            nearest = np.searchsorted(postings, word | np.maximum(begin + offset - slop, low))
            limit = word | np.minimum(begin + offset + slop, high - 1)
            fits = (term < 0) | (postings[np.minimum(nearest, len(postings) - 1)] <= limit) & (nearest < len(postings))
        hit, begin, doc, low = (x[fits] for x in (hit, begin, doc, low))
        return alive[hit], doc, np.maximum(begin - low, 0)


def _search(windows: Windows, slop: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = {
                    name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in batch.schema.names
                }
                if not len(segment["terms"]):
                    continue
                window, doc, begin = windows.find(segment, slop)
                item, end = windows.item[window], begin + windows.length[window]
                order = np.lexsort((begin, item, doc))
                item, doc, begin, end = (x[order] for x in (item, doc, begin, end))
                # Overlapping windows of one item in one document are one passage.
                fresh = np.ones(len(order), dtype=bool)
                fresh[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1])
                # Rows of one item can have windows of different lengths: the furthest end so far counts.
                group = np.cumsum(fresh) << 40
                end = np.maximum.accumulate(group + end) - group
                fresh[1:] |= begin[1:] > end[:-1]
                last = np.append(np.flatnonzero(fresh)[1:], len(order))[: fresh.sum()] - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": segment["doc_ids"][doc[fresh]],
                    "item_id": item[fresh],
                    "first_word": begin[fresh],
                    "end_word": end[last],
                })

    return matches


def _benchmark_blocks(benchmark: DataFrame, size: int, block_words: int) -> Iterator[Windows]:
    """The benchmark's windows, a bounded number of words at a time."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = texts.words(ALNUM)
                found = list_column(words.hashes(lower=True).view(np.int64), words.bounds)
                yield pa.RecordBatch.from_arrays([batch.column("item_id")[texts.rows], found], ["item_id", "terms"])

    rows = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    block, held = [], 0
    for row in rows.mapInArrow(terms, "item_id bigint, terms array<bigint>").toLocalIterator():
        if row.terms:
            block.append((row.item_id, np.array(row.terms, dtype=np.int64).view(np.uint64)))
            held += len(row.terms)
        if held >= block_words:
            yield Windows(block, size)
            block, held = [], 0
    if block:
        yield Windows(block, size)


def find_passages(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``doc_id, item_id, first_word, end_word``: every passage of a document that repeats a benchmark item.

    A passage joins overlapping windows of one item; ``end_word`` is exclusive.
    An item shorter than ``window`` words is sought as a whole.
    """
    checkpoint_root(index.sparkSession)
    # Searched at once, so that the driver holds one block of the benchmark at a time.
    found = [
        index.mapInArrow(_search(w, slop), MATCH_SCHEMA).checkpoint()
        for w in _benchmark_blocks(benchmark, window, block_words)
    ]
    if not found:
        return index.sparkSession.createDataFrame([], MATCH_SCHEMA)
    return reduce(DataFrame.unionAll, found)


def contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Per indexed document: its words, how many lie in benchmark passages, and the items found."""
    ends = F.transform("doc_ends", lambda end, i: end - F.when(i > 0, F.col("doc_ends")[i - 1]).otherwise(0))
    documents = (
        index.select(F.inline(F.arrays_zip(F.col("doc_ids").alias("doc_id"), ends.alias("n_words"))))
        .groupBy("doc_id")
        .agg(F.max("n_words").cast("bigint").alias("n_words"))
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("reach")),
        lambda done, s: F.struct(
            (done.words + F.greatest(F.lit(0), s.end_word - F.greatest(s.first_word, done.reach))).alias("words"),
            F.greatest(done.reach, s.end_word).alias("reach"),
        ),
        lambda done: done.words,
    )
    hits = (
        passages.groupBy("doc_id")
        .agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"), F.collect_set("item_id").alias("items"))
        .select("doc_id", covered.alias("n_hit"), "items")
    )
    return documents.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark passage, with all their columns."""
    with Workspace(documents.sparkSession, "word-index") as work:
        index = work.table(build_index(documents.select("doc_id", "text")), "segments", compression="zstd")
        found = find_passages(index, benchmark).select("doc_id").distinct().checkpoint()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items: the table a cleaning run reviews."""
    with Workspace(spark, "word-index") as work:
        index = work.table(build_index(read_table(spark, tables_dir, "documents")), "segments", compression="zstd")
        found = contamination(index, find_passages(index, read_table(spark, tables_dir, "benchmark")))
        names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
        return found.select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(names, 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        ).checkpoint()
