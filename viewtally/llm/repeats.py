"""Where text may repeat: a count-min prefilter shared by the exact searches for repeated passages.

A window of consecutive tokens (words or bytes) is represented by its anchor:
the run of fewer tokens inside it whose hash is least. Equal windows have equal
anchors, and neighbouring windows mostly share one, so there are far fewer
anchors than windows, and a window cannot occur more often than its anchor.

Anchors are dealt by ranges of their hashes. The task of a range counts its anchors
in hashed cells and looks each one up there. Cells can only overstate a count, so
an anchor that is not reported occurs once, and none of its windows repeats. An
anchor that one slice of text holds several times is known to repeat: it is counted
once, and its places travel with the rest of their slice, not to the anchor's task,
so a passage found in very many documents does not pile up there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.textkernel import Rolling, Texts, sliding_min, text_slices

ENTRY_SCHEMA = "part int, sure boolean, size int, entries binary"
#: The columns that entries may have.
TYPES = {"cells": "i4", "keys": "i8", "more": "i8", "anchors": "i1", "doc_ids": "i8", "places": "i4", "firsts": "i4", "counts": "i4"}
#: Entries that a task deals to the parts at a time.
DEALT_TOGETHER = 1 << 20
#: Sketch cells per anchor, in each of the two rows.
CELLS_EACH = 4


class Windows(NamedTuple):
    """The windows of a slice of texts: where each begins, and where its anchor does.

    ``last_anchor`` differs from ``anchor`` where a window holds its least gram more than once.
    """

    start: np.ndarray
    anchor: np.ndarray
    last_anchor: np.ndarray
    grams: np.ndarray


def windows(tokens: Rolling, bounds: np.ndarray, size: int, gram: int, last: bool = False) -> Windows:
    """Windows of ``size`` tokens that lie within one text; anchors have ``gram`` tokens, at most 63 fewer.

    ``last_anchor`` is sought only if ``last`` is set.
    """
    grams = tokens.windows(gram)
    low = np.uint64(63)
    # The low bits tell the least gram's place in its text; equal grams count as equal whichever is taken.
    place = (np.arange(len(grams)) - np.repeat(bounds[:-1], np.diff(bounds))[: len(grams)]).astype(np.uint64)
    start = np.arange(max(0, len(grams) - (size - gram)))
    anchors = []
    for turned in (np.uint64(0), low)[: 1 + last]:
        least = sliding_min((grams & ~low) | ((place ^ turned) & low), size - gram + 1) ^ turned
        anchors.append(start + ((least - place[: len(start)]) & low).astype(np.int64))
    inside = start + size <= np.repeat(bounds[1:], np.diff(bounds))[: len(start)]
    return Windows(start[inside], anchors[0][inside], anchors[-1][inside], grams)


def together(doc_ids: np.ndarray, parts: int) -> np.ndarray:
    """One part for all of a slice's entries that need no comparison with those of other slices."""
    return np.full(len(doc_ids), doc_ids.sum() % parts, dtype=np.int32)


def by_part(part: np.ndarray, columns: dict[str, np.ndarray], sure: bool) -> pa.RecordBatch:
    """One row of compressed columns for each part; ``columns`` are in the order of ``part``, their types in ``TYPES``."""
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    bounds = np.append(first, len(part))
    # Documents mostly come in the order of their ids, so steps between ids take less room.
    ids = columns["doc_ids"].astype(np.int64)
    steps = np.diff(ids, prepend=0)
    steps[first] = ids[first]
    press = zstandard.ZstdCompressor(level=1)
    # The first bytes of all values, then the second ones, and so on: high bytes are mostly equal.
    flat = [v.astype(TYPES[n]).view(np.uint8).reshape(len(part), -1) for n, v in {**columns, "doc_ids": steps}.items()]
    packed = [press.compress(b"".join(v[a:b].T.tobytes() for v in flat)) for a, b in zip(bounds, bounds[1:], strict=False)]
    return pa.RecordBatch.from_pydict({
        "part": pa.array(part[first], pa.int32()),
        "sure": pa.array([sure] * len(first), pa.bool_()),
        "size": pa.array(np.diff(bounds), pa.int32()),
        "entries": pa.array(packed, pa.binary()),
    })


def dealt(slices: Iterator[tuple[np.ndarray, dict[str, np.ndarray], bool]]) -> Iterator[pa.RecordBatch]:
    """Rows ``by_part`` for the entries (part, columns, sure) of many slices together, so that many parts need not mean small rows."""
    waiting: dict[bool, list[dict[str, np.ndarray]]] = {False: [], True: []}

    def rows(sure: bool) -> pa.RecordBatch:
        columns = {n: np.concatenate([w[n] for w in waiting[sure]]) for n in waiting[sure][0]}
        waiting[sure].clear()
        order = np.argsort(columns["part"], kind="stable")
        part = columns.pop("part")[order]
        return by_part(part, {n: v[order] for n, v in columns.items()}, sure)

    for part, columns, sure in slices:
        waiting[sure].append({"part": part, **columns})
        if sum(len(w["part"]) for w in waiting[sure]) >= DEALT_TOGETHER:
            yield rows(sure)
    for sure in waiting:
        if waiting[sure]:
            yield rows(sure)


def gathered(batches: Iterator[pa.RecordBatch], names: list[str]) -> tuple[dict, dict]:
    """All values of a task's columns end to end: those still to be judged, and the sure ones."""
    found: tuple[dict, dict] = ({n: [] for n in [*names, "part"]}, {n: [] for n in [*names, "part"]})
    press = zstandard.ZstdDecompressor()
    for batch in batches:
        for part, sure, size, entries in zip(*(batch.column(n).to_pylist() for n in ("part", "sure", "size", "entries")), strict=True):
            data, at, into = np.frombuffer(press.decompress(entries), dtype=np.uint8), 0, found[sure]
            for name in names:
                width = np.dtype(TYPES[name]).itemsize
                values = np.ascontiguousarray(data[at : at + width * size].reshape(width, size).T).view(TYPES[name]).ravel()
                into[name].append(np.cumsum(values) if name == "doc_ids" else values)
                at += width * size
            into["part"].append(np.full(size, part))
    held, sure = ({n: np.concatenate(v or [np.empty(0, dtype=TYPES.get(n, "i8"))]) for n, v in values.items()} for values in found)
    return held, sure


def possible_repeats(
    documents: DataFrame, tokens: Callable[[Texts], tuple[Rolling, np.ndarray]], size: int, gram: int
) -> DataFrame:
    """``doc_id, places``: the anchors of each document that may occur elsewhere, by their first token."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray], bool]]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for texts in text_slices(batch.column("text")):
                rolling, bounds = tokens(texts)
                found = windows(rolling, bounds, size, gram, last=True)
                used = np.zeros(len(found.grams), dtype=bool)
                used[found.anchor] = used[found.last_anchor] = True
                place = np.flatnonzero(used)
                key = found.grams[place] >> np.uint64(6)
                order = np.argsort(key, kind="stable")
                key, place = key[order], place[order]
                text = np.searchsorted(bounds, place, side="right") - 1
                new = np.append(True, key[1:] != key[:-1])[: len(key)]
                several = ~new | ~np.append(new[1:], True)[: len(key)]
                columns = {
                    "cells": (key & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32),
                    "doc_ids": ids[texts.rows][text],
                    "places": (place - bounds[text]).astype(np.int32),
                }
                part = ((key >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
                for chosen, sure, part in ((new, False, part), (several, True, together(columns["doc_ids"], parts))):
                    rows = np.flatnonzero(chosen)
                    rows = rows[np.argsort(place[rows])]
                    yield part[rows], {n: v[rows] for n, v in columns.items()}, sure

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return dealt(anchors(batches))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sure = gathered(batches, ["cells", "doc_ids", "places"])
        code = held["cells"].astype(np.int64) * parts + held["part"]
        width = 1 << max(8, int(CELLS_EACH * len(code)).bit_length())
        count = np.full(len(code), 2)
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
            cell = (code.astype(np.uint64) * np.uint64(factor)) >> np.uint64(65 - width.bit_length())
            count = np.minimum(count, np.bincount(cell.astype(np.int64), minlength=width)[cell.astype(np.int64)])
        again = count > 1
        for rows, keep in ((held, again), (sure, slice(None))):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows["doc_ids"][keep].astype(np.int64), "place": rows["places"][keep].astype(np.int32)}
            )

    found = documents.select("doc_id", "text").mapInArrow(sketch, ENTRY_SCHEMA).repartition("part")
    return found.mapInArrow(look_up, "doc_id bigint, place int").groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def packed_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, packed``: texts compressed for the shuffle; of rows that repeat an id, one text counts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [press.compress(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "packed"])

    packed = documents.select("doc_id", "text").mapInArrow(pack, "doc_id bigint, packed binary")
    # Joins on the id imply this filter; stated here, it keeps all uses of the texts alike, and Spark shuffles them once.
    return packed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("packed").alias("packed"))


def unpacked(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the texts of packed rows, each with its rows."""
    press = zstandard.ZstdDecompressor()
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            texts = pa.array([press.decompress(p.as_py()) for p in part.column("packed")], pa.large_binary())
            for found in text_slices(texts):
                yield part.slice(found.first, len(found)), found


def flat_list(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values of a list column end to end, and the row of each; null lists are empty."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten(), np.repeat(np.arange(len(column)), sizes)


def runs(doc: np.ndarray, place: np.ndarray, count: np.ndarray | int = 1) -> pa.RecordBatch:
    """``doc_id, first, end`` of runs of consecutive places, given as stretches of ``count`` places from ``place`` on."""
    order = np.lexsort((place, doc))
    doc, place, end = doc[order], place[order], (place + count)[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] > end[:-1]))[: len(doc)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return pa.RecordBatch.from_pydict({
        "doc_id": doc[first].astype(np.int64), "first": place[first].astype(np.int32), "end": end[last].astype(np.int32)
    })


def covered(bounds: np.ndarray, lists: pa.Array, reach: int) -> np.ndarray:
    """Which tokens lie in a window of ``reach`` tokens that begins in one of their text's runs."""
    found, row = flat_list(lists)
    first, end = (found.field(n).to_numpy(zero_copy_only=False) for n in ("first", "end"))
    change = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(change, bounds[row] + first, 1)
    np.add.at(change, bounds[row] + end - 1 + reach, -1)
    return np.cumsum(change[:-1]) > 0


RUN_SCHEMA = "doc_id bigint, first int, end int"


def run_lists(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("runs"))
