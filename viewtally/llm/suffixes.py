"""Removing byte strings that an earlier document already holds, with a distributed suffix array.

A string of ``window`` bytes is sought by the suffix that begins at its anchor
(the run of 16 bytes inside it with the least hash). Suffixes are
range-partitioned by their leading bytes between sampled splitters; each
carries the bytes before it that its strings need. Buckets sort the suffixes, and
the bytes before them read backwards, and note how much neighbours share. Strings
that begin as far before their anchors are the same if they share enough on both
sides, and those in a later document than the first are removed. A splitter never parts
suffixes that begin alike, so equal strings cannot lie across two buckets.

Only anchors that may occur twice (by a count-min prefilter that loses none)
send suffixes. A stretch that several documents of one slice of text share is
sent once, for the first of them.

Texts count as UTF-8 bytes; null and short texts hold no string and stay whole.
Strings are judged on the input, not on what is left. Rows without an id are
left out, and of rows that repeat an id one text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import repeats
from viewtally.llm.textkernel import Rolling, Texts, byte_hashes, ranges, text_slices
from viewtally.sources.tables import read_table

WINDOW = 50
ANCHOR = 16
#: Splitters come from about this many documents, whatever the size of the corpus.
SAMPLED_DOCUMENTS = 5_000
#: Suffixes sorted at a time within a bucket; those that begin alike stay together.
SORTED_TOGETHER = 1 << 17

#: Bytes of text whose suffixes are sent together.
SENT_TOGETHER = 1 << 22

SUFFIX_SCHEMA = f"{repeats.ENTRY_SCHEMA}, text binary"


def _bytes(texts: Texts) -> tuple[Rolling, np.ndarray]:
    return byte_hashes(texts.data), texts.bounds


def leading(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number that sorts like them."""
    lead = np.zeros(len(place), dtype=np.uint64)
    for i in range(8):
        lead = (lead << np.uint64(8)) | data[place + i]
    return lead


def sampled_splitters(documents: DataFrame, parts: int, window: int) -> np.ndarray:
    """Leading bytes that deal the corpus's suffixes into ``parts`` buckets of like size."""

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found = repeats.windows(*_bytes(texts), window, ANCHOR)
                lead = leading(texts.data, np.unique(found.anchor)) >> np.uint64(1)
                yield pa.RecordBatch.from_pydict({"lead": lead.view(np.int64)})

    share = min(1.0, SAMPLED_DOCUMENTS / max(documents.count(), 1))
    sample = documents.sample(share, seed=1).select("text").mapInArrow(leads, "lead bigint")
    cuts = sample.agg(F.percentile_approx("lead", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    return np.unique(np.array(cuts or [], dtype=np.uint64))


def first_anchors(grams: np.ndarray, start: np.ndarray, anchor: np.ndarray, reach: int) -> np.ndarray:
    """The first place of each string's anchor within it, so that equal strings have it at the same place.

    ``anchor`` is any of the places, at most ``reach`` after ``start``.
    """
    keys = grams >> np.uint64(6)
    used, again = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    used[anchor] = True
    places = np.flatnonzero(used)
    for back in range(1, reach + 1):
        again[places] |= keys[np.maximum(places - back, 0)] == keys[places]
    several = np.flatnonzero(again[anchor])
    first = anchor.copy()
    for back in range(1, reach + 1):
        place = anchor[several] - back
        same = (place >= start[several]) & (keys[np.maximum(place, 0)] == keys[anchor[several]])
        first[several[same]] = place[same]
    return first


def sorted_texts(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of equally long texts, one a row, and how many leading bytes each shares with the one before it."""
    length = texts.shape[1]
    keys = np.pad(texts, ((0, 0), (0, -length % 8))).view(">u8").astype(np.uint64)
    order = np.lexsort(keys.T[::-1])
    differs = texts[order[1:]] != texts[order[:-1]]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    return order, np.append(0, shared)[: len(order)]


def later_strings(
    data: np.ndarray, anchor: np.ndarray, before: np.ndarray, count: np.ndarray, doc: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that a stretch of an earlier document holds too: the stretch, its first such string, and how many.

    A stretch has ``count`` strings, the first of which begins ``before`` bytes before the anchor. ``data`` has
    ``window`` bytes more at both ends.
    """
    reach = window - ANCHOR
    suffix, shared = sorted_texts(data[anchor[:, None] + np.arange(window)])
    prefix, shared_before = sorted_texts(data[anchor[:, None] - 1 - np.arange(reach)])
    group, group_before = np.empty_like(anchor), np.empty_like(anchor)
    later = np.zeros((len(anchor), reach + 3), dtype=bool)
    for back in range(reach + 1):
        # Strings that begin as far before their anchors are equal if both sides of the anchors are.
        group[suffix], group_before[prefix] = np.cumsum(shared < window - back), np.cumsum(shared_before < back)
        has = np.flatnonzero((before >= back) & (before - count < back))
        key = group[has] * (len(anchor) + 1) + group_before[has]
        order = np.argsort(key)
        has, key = has[order], key[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        if len(new) < len(key):
            least = np.repeat(np.minimum.reduceat(doc[has], new), np.diff(np.append(new, len(key))))
            later[has, reach + 1 - back] = doc[has] > least
    stretch, edge = np.nonzero(later[:, 1:] != later[:, :-1])
    stretch, first, end = stretch[::2], edge[::2], edge[1::2]
    return stretch, first - reach + before[stretch], end - first


def repeated_strings(documents: DataFrame, texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, first, end``: runs of byte offsets at which a string begins that an earlier document holds too."""
    maybe = repeats.possible_repeats(documents, _bytes, window, ANCHOR)
    splitters = sampled_splitters(documents, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), window)

    def stretches(rows: pa.RecordBatch, texts: Texts) -> dict[str, np.ndarray]:
        """Neighbouring strings with one anchor travel as one stretch."""
        bounds = texts.bounds
        rolling, _ = _bytes(texts)
        found = repeats.windows(rolling, bounds, window, ANCHOR)
        place, row = repeats.flat_list(rows.column("places"))
        listed = np.zeros(len(found.grams) + 1, dtype=bool)
        listed[bounds[row] + place.to_numpy()] = True
        chosen = listed[found.anchor]
        start, anchor = found.start[chosen], first_anchors(found.grams, found.start[chosen], found.anchor[chosen], window - ANCHOR)
        new = np.append(True, (start[1:] != start[:-1] + 1) | (anchor[1:] != anchor[:-1]))[: len(start)]
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(start)))
        start, anchor = start[first], anchor[first]
        text = np.searchsorted(bounds, start, side="right") - 1
        return {
            "start": start, "anchors": anchor - start, "doc_ids": rows.column("doc_id").to_numpy()[text],
            "firsts": start - bounds[text], "counts": count, "content": rolling(start, start + count + window - 1),
        }

    def send(texts: list[np.ndarray], found: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        data, begin = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
        columns = {name: np.concatenate([f[name] for f in found]) for name in found[0]}
        start = columns.pop("start") + np.repeat(begin[:-1], [len(f["start"]) for f in found])
        content, doc, count = columns.pop("content"), columns["doc_ids"], columns["counts"]
        order = np.lexsort((doc, count, content))
        same = np.append(False, (content[order][1:] == content[order][:-1]) & (count[order][1:] == count[order][:-1]))
        least = doc[order][np.maximum.accumulate(np.where(same[: len(order)], 0, np.arange(len(order))))]
        later = np.zeros(len(order), dtype=bool)
        later[order] = doc[order] > least
        lead = leading(data, start + columns["anchors"])
        part = np.searchsorted(splitters, lead >> np.uint64(1), side="right").astype(np.int32)
        for chosen, sure, part in ((~later, False, part), (later, True, repeats.together(doc, len(splitters) + 1))):
            taken = np.flatnonzero(chosen)
            taken = taken[np.argsort(part[taken], kind="stable")]
            out = repeats.by_part(part[taken], {name: v[taken] for name, v in columns.items()}, sure)
            size = np.where(sure, 0, count[taken] + window - 1)
            sent = data[np.repeat(start[taken], size) + ranges(size)]
            cuts = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(out.column("size")))].tolist()
            packed = [press.compress(sent[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            yield out.append_column("text", pa.array(packed, pa.binary()))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[np.ndarray] = []
        found: list[dict[str, np.ndarray]] = []
        for rows, part_texts in repeats.unpacked(batches):
            texts.append(part_texts.data)
            found.append(stretches(rows, part_texts))
            if sum(map(len, texts)) >= SENT_TOGETHER:
                yield from send(texts, found)
                texts, found = [], []
        if texts:
            yield from send(texts, found)

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        press = zstandard.ZstdDecompressor()

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept.extend(np.frombuffer(press.decompress(t.as_py()), dtype=np.uint8) for t in batch.column("text"))
                yield batch

        held, sure = repeats.gathered(noted(), ["anchors", "doc_ids", "firsts", "counts"])
        yield repeats.runs(sure["doc_ids"], sure["firsts"], sure["counts"])
        if not len(held["counts"]):
            return
        margin = np.zeros(window, dtype=np.uint8)
        data, size = np.concatenate([margin, *kept, margin]), held["counts"] + window - 1
        anchor = window + np.cumsum(size) - size + held["anchors"]
        lead = leading(data, anchor)
        order = np.argsort(lead, kind="stable")
        lead, at = lead[order], 0
        while at < len(order):
            end = int(np.searchsorted(lead, lead[min(at + SORTED_TOGETHER, len(order)) - 1], side="right"))
            some = order[at:end]
            before, count, doc = (held[name][some].astype(np.int64) for name in ("anchors", "counts", "doc_ids"))
            stretch, first, number = later_strings(data, anchor[some], before, count, doc, window)
            yield repeats.runs(doc[stretch], held["firsts"][some][stretch] + first, number)
            at = end

    sent = texts.join(maybe, "doc_id").mapInArrow(suffixes, SUFFIX_SCHEMA).repartition("part")
    return sent.mapInArrow(sort_bucket, repeats.RUN_SCHEMA)


def without_repeated_strings(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text's bytes without strings of earlier documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in repeats.unpacked(batches):
            gone = repeats.covered(texts.bounds, rows.column("runs"), window)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            first = texts.bounds[:-1][np.diff(texts.bounds) > 0]
            begins[first] = gone[first]
            removed, spans = (np.append(0, np.cumsum(x))[texts.bounds] for x in (gone, begins))
            ends = texts.bounds - removed
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(texts.data[~gone])]
            )
            counts = [pa.array(np.diff(x).astype(np.int64)) for x in (texts.bounds, removed, spans)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *counts, kept.cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Both joins with the texts are in one plan, so Spark shuffles them once.
    texts = repeats.packed_texts(documents)
    found = repeats.run_lists(repeated_strings(documents, texts, window))
    return texts.join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier documents, and a digest of what stays."""
    cleaned = without_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
