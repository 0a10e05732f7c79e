"""Removing passages of many words that occur more than once in the corpus.

A count-min prefilter first finds the windows of consecutive words that may
repeat; it overstates counts and so loses none. A second pass groups exactly
those windows by 128-bit hashes of their word sequences, and every word of a
window that occurs again, in another document or the same one, is removed.
Windows are judged on the input, so all copies of a passage go.

Words are runs without ASCII white space, compared as they are. Null, empty and
short texts hold no window and stay whole. Rows without an id are left out, and
of rows that repeat an id one text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import repeats
from viewtally.llm.textkernel import SPACED, Rolling, Texts, ranges
from viewtally.sources.storage import checkpoint_root
from viewtally.sources.tables import read_table

WINDOW = 35
ANCHOR = 8


def _words(texts: Texts) -> tuple[Rolling, np.ndarray]:
    words = texts.words(SPACED)
    return Rolling(words.hashes()), words.bounds


def repeated_windows(documents: DataFrame, texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, first, end``: runs of window starts whose word sequence occurs again somewhere."""
    maybe = repeats.possible_repeats(documents, _words, window, ANCHOR)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray], bool]]:
        for rows, part_texts in repeats.unpacked(batches):
            words = part_texts.words(SPACED)
            hashes = words.hashes()
            found = repeats.windows(Rolling(hashes), words.bounds, window, ANCHOR)
            place, row = repeats.flat_list(rows.column("places"))
            listed = np.zeros(len(found.grams) + 1, dtype=bool)
            listed[words.bounds[row] + place.to_numpy()] = True
            chosen = listed[found.anchor]
            start, anchor = found.start[chosen], found.anchor[chosen]
            key = Rolling(hashes, 1).windows(window)[start]
            more = Rolling(words.hashes(seed=2), 2).windows(window)[start]
            order = np.lexsort((more, key))
            start, anchor, key, more = start[order], anchor[order], key[order], more[order]
            new = np.append(True, (key[1:] != key[:-1]) | (more[1:] != more[:-1]))[: len(key)]
            several = ~new | ~np.append(new[1:], True)[: len(key)]
            text = np.searchsorted(words.bounds, start, side="right") - 1
            columns = {
                "keys": key.view(np.int64),
                "more": more.view(np.int64),
                "doc_ids": rows.column("doc_id").to_numpy()[text],
                "places": (start - words.bounds[text]).astype(np.int32),
            }
            # Windows with one anchor stay together, so that runs come back whole.
            part = (found.grams[anchor] % np.uint64(parts)).astype(np.int32)
            for chosen, sure, part in ((new, False, part), (several, True, repeats.together(columns["doc_ids"], parts))):
                taken = np.flatnonzero(chosen)
                taken = taken[np.argsort(start[taken])]
                yield part[taken], {n: v[taken] for n, v in columns.items()}, sure

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return repeats.dealt(judged(batches))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sure = repeats.gathered(batches, ["keys", "more", "doc_ids", "places"])
        order = np.lexsort((held["more"], held["keys"]))
        key, more = held["keys"][order], held["more"][order]
        same = (key[1:] == key[:-1]) & (more[1:] == more[:-1])
        again = order[np.append(same, False)[: len(order)] | np.append(False, same)[: len(order)]]
        yield repeats.runs(held["doc_ids"][again], held["places"][again])
        yield repeats.runs(sure["doc_ids"], sure["places"])

    candidates = texts.join(maybe, "doc_id").mapInArrow(entries, repeats.ENTRY_SCHEMA).repartition("part")
    return candidates.mapInArrow(group, repeats.RUN_SCHEMA)


def without_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without its repeated passages, words joined by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in repeats.unpacked(batches):
            words = texts.words(SPACED)
            keep = ~repeats.covered(words.bounds, rows.column("runs"), window)
            owner = words.owner()
            start, size, owner_kept = words.start[keep], (words.end - words.start)[keep], owner[keep]
            # A space follows every kept word but the last of its text.
            gap = np.append(owner_kept[1:] == owner_kept[:-1], False)[: len(size)].astype(np.int64)
            begin = np.cumsum(size + gap) - size - gap
            out = np.full(int((size + gap).sum()), 0x20, dtype=np.uint8)
            out[np.repeat(begin, size) + ranges(size)] = texts.data[np.repeat(start, size) + ranges(size)]
            ends = np.cumsum(np.bincount(owner_kept, size + gap, minlength=len(texts)).astype(np.int64))
            kept = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.append(0, ends)), pa.py_buffer(out))
            removed = np.bincount(owner[~keep], minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(words.counts), pa.array(removed), kept.cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    checkpoint_root(documents.sparkSession)
    texts = repeats.packed_texts(documents)
    found = repeats.run_lists(repeated_windows(documents, texts, window)).checkpoint()
    return texts.join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go as repeated passages, and a digest of what stays."""
    cleaned = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
