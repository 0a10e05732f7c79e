"""The prefix trie of conversations: which openings they share, and what storing those once would save.

Every distinct run of first turns is a node of the trie. The nodes are found by
truncation peeling: from the deepest level up, conversations that end there join
the nodes that survived from below, the last turn is stripped, and what became
equal is grouped. All figures of a node are summed up on the way, so every level
is visited once.

Conversations are dealt out in the order of their turns, and each task peels runs
of neighbours, so that neither many copies of one conversation nor an opening
that most conversations share meets in one task. Only the nodes on the first and
last path of a run can reach into the next one. These few per run are added up,
and one more task peels them: they are twice the depth of a conversation for
every ``RUN_TURNS`` turns of input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.textkernel import Rolling, ranges
from viewtally.sources.storage import Workspace
from viewtally.sources.tables import read_table

#: Turns, and conversations, that are peeled together.
RUN_TURNS = 500_000
TURNS = "array<struct<a:bigint,b:bigint,bytes:bigint>>"
FIGURES = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = (
    "edge boolean, key binary, parent_key binary, depth bigint, parent_conv_id bigint, bytes bigint, ends string, "
    + ", ".join(f"{name} bigint" for name in FIGURES)
)


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as hashes of role and text and the text's bytes.

    Turns without a number come first; turns that share one are put in the order of their hashes.
    A null role or text counts as empty.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed = F.struct(
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), text, role).alias("b"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    turns = rows.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), hashed.alias("turn"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.bytes.alias("bytes"))).alias("turns"))


def with_shared_openings(conversations: DataFrame, opener: Column, length: Column) -> DataFrame:
    """Each conversation with its first ``length`` turns replaced by those of the conversation ``opener``.

    An opener that is absent gives no turns, and one that is shorter gives all it has.
    """
    asked = conversations.select("conv_id", "turns", opener.alias("opener"), length.cast("int").alias("length"))
    openers = conversations.select(F.col("conv_id").alias("opener"), F.col("turns").alias("opening"))
    opening = F.coalesce(F.slice("opening", F.lit(1), F.col("length")), F.array().cast(TURNS))
    own = F.slice("turns", F.col("length") + 1, F.size("turns"))
    return asked.join(openers, "opener", "left").select("conv_id", F.concat(opening, own).alias("turns"))


class _Run:
    """Neighbouring conversations in the order of their turns, then of their ids."""

    def __init__(self, rows: pa.Table):
        self.conv = rows.column("conv_id").to_numpy()
        turns = rows.column("turns").combine_chunks()
        self.size = turns.value_lengths().to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        a, b, self.bytes = (pc.struct_field(turns.flatten(), i).to_numpy() for i in range(3))
        self.hashes = [Rolling(x.view(np.uint64), seed) for seed, x in enumerate((a, b))]
        # How many first turns each conversation shares with the one before.
        both = np.minimum(self.size[1:], self.size[:-1])
        later, turn = np.repeat(np.arange(1, len(self.size)), both), ranges(both)
        here, before = self.start[later] + turn, self.start[later - 1] + turn
        differ = (a[here] != a[before]) | (b[here] != b[before])
        self.shared = np.append(-1, both)
        np.minimum.at(self.shared, later[differ], turn[differ])

    def keys(self, row: np.ndarray, depth: int) -> pa.Array:
        """What tells the first ``depth`` turns of the given rows apart from all others, as 16 bytes and their number."""
        parts = [h(self.start[row], self.start[row] + depth) for h in self.hashes]
        return pa.array([b"%d:" % depth + x.tobytes() for x in np.stack(parts, axis=1)], pa.binary())

    def peel(self) -> Iterator[pa.RecordBatch]:
        """All nodes under the run; those on its first and last path are edges, whose figures leave out other edges."""
        order = np.argsort(-self.size, kind="stable")
        ended = np.searchsorted(-self.size[order], -np.arange(self.size.max() + 2), side="left")
        last_row = len(self.size) - 1
        alive: dict[str, np.ndarray] = {}
        for depth in range(int(self.size.max()), -1, -1):
            # Conversations of this very length; copies become one node.
            rows = order[ended[depth] : ended[depth - 1] if depth else None]
            copy = (self.shared[rows] == depth) & (self.size[rows - 1] == depth) & (rows > 0)
            first = rows[~copy]
            number = np.diff(np.append(np.flatnonzero(~copy), len(rows)))
            new = {"row": first, "stop": first + number - 1, "n": number, "conv": self.conv[first], "ended": number}
            new |= {name: np.zeros(len(first), dtype=np.int64) for name in ("children", "leaves", "saved", "depth")}
            new["depth"] += depth
            old = alive or {name: x[:0] for name, x in new.items()}
            both = {name: np.append(old[name], new[name]) for name in new}
            place = np.argsort(both["row"], kind="stable")
            both = {name: x[place] for name, x in both.items()}
            # Rows in between belong to the node before, so the shared turns of a node's first row tell whether it is a new parent.
            begins = np.flatnonzero((self.shared[both["row"]] < depth) | (np.arange(len(place)) == 0))
            below = both["depth"] > depth
            edge = (both["row"] == 0) | (both["stop"] == last_row)
            inner = below & ~edge
            alive = {name: np.add.reduceat(np.where(inner, both[name], 0), begins) for name in ("leaves", "saved")}
            alive["children"] = np.add.reduceat(inner.astype(np.int64), begins)
            alive |= {"row": both["row"][begins], "stop": np.maximum.reduceat(both["stop"], begins)}
            alive |= {"n": np.add.reduceat(both["n"], begins), "conv": np.minimum.reduceat(both["conv"], begins)}
            alive["ended"] = np.add.reduceat(np.where(below, 0, both["ended"]), begins)
            alive["depth"] = np.full(len(begins), depth)
            whole = (alive["row"] != 0) & (alive["stop"] != last_row)
            alive["leaves"] += whole & (alive["children"] == 0)
            if depth:
                alive["saved"] += whole * (alive["n"] - 1) * self.bytes[self.start[alive["row"]] + depth - 1]
            if below.any():
                parent = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(place))))[below]
                yield self._nodes({name: x[below] for name, x in both.items()}, alive, parent)
        yield self._nodes(alive, None, None)

    def _nodes(self, nodes: dict, parents: dict | None, parent: np.ndarray | None) -> pa.RecordBatch:
        depth, last_row = int(nodes["depth"][0]), len(self.size) - 1
        edge = (nodes["row"] == 0) | (nodes["stop"] == last_row)
        empty = pa.nulls(len(edge), pa.binary())
        key, parent_key, above = pa.array([None] * len(edge), pa.binary()), empty, pa.nulls(len(edge), pa.int64())
        if edge.any():
            key = pc.replace_with_mask(key, pa.array(edge), self.keys(nodes["row"][edge], depth))
        if parents is not None:
            open_ = ((parents["row"] == 0) | (parents["stop"] == last_row))[parent]
            above = pa.array(parents["conv"][parent], mask=open_)
            if open_.any():
                parent_key = pc.replace_with_mask(parent_key, pa.array(open_), self.keys(nodes["row"][open_], depth - 1))
        # A node's own conversations are its first rows.
        ids = pa.array(self.conv[np.repeat(nodes["row"], nodes["ended"]) + ranges(nodes["ended"])]).cast(pa.string())
        ends = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(nodes["ended"])), pa.int32()), ids), ",")
        size = self.bytes[self.start[nodes["row"]] + depth - 1] if depth else np.zeros(len(edge), dtype=np.int64)
        figures = [nodes[name] for name in ("conv", "n", "children", "leaves", "saved")]
        columns = [pa.array(edge), key, parent_key, pa.array(nodes["depth"]), above, pa.array(size), ends, *map(pa.array, figures)]
        return pa.RecordBatch.from_arrays(columns, ["edge", "key", "parent_key", "depth", "parent_conv_id", "bytes", "ends", *FIGURES])


def _peel(batches: Iterator[pa.RecordBatch], run_turns: int) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch) + len(batch.column("turns").flatten())
        if turns >= run_turns:
            yield from _Run(pa.Table.from_batches(held)).peel()
            held, turns = [], 0
    if turns:
        yield from _Run(pa.Table.from_batches(held)).peel()


def _peel_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the figures of edge nodes, which come deepest first, each with the sums of all inner nodes below it."""
    from_below: dict[bytes, list[int]] = {}
    firsts: dict[bytes, int] = {}
    rows = [row for batch in batches for row in batch.to_pylist()]
    for row in rows:
        children, leaves, saved = from_below.pop(row["key"], (0, 0, 0))
        row["n_children"] += children
        row["n_leaves"] = row["n_leaves"] + leaves or 1
        row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["bytes"]
        firsts[row["key"]] = row["conv_id"]
        if row["depth"]:
            above = from_below.setdefault(row["parent_key"], [0, 0, 0])
            for i, more in enumerate((1, row["n_leaves"], row["saved_tokens"])):
                above[i] += more
    for row in rows:
        row["parent_conv_id"] = firsts.get(row["parent_key"])
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.binary()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in FIGURES)]))


def _digest_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's ids, which come in order and in pieces."""
    key, digest = None, None
    for batch in batches:
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if own != key:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = own, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame, run_turns: int = RUN_TURNS) -> DataFrame:
    """One row for each node of the trie over ``conversations`` (``conv_id, turns``), the root among them.

    ``conv_id`` is the least conversation that begins with the node's ``depth`` turns, and
    ``n_convs`` their number; ``parent_conv_id`` is the parent's ``conv_id``. ``n_leaves`` and
    ``saved_tokens`` (the bytes of turns that are stored more than once) cover all nodes
    below and the node itself. ``ends_sha256`` is the digest of the ids of the conversations
    that end here. Without conversations there are no nodes.
    """
    with Workspace(conversations.sparkSession, "trie") as work:
        # Ids are part of the range, so that many copies spread over tasks.
        ordered = conversations.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
        nodes = work.table(ordered.mapInArrow(lambda batches: _peel(batches, run_turns), NODE_SCHEMA), "nodes")
        edges = nodes.where("edge")
        pieces = edges.where("ends <> ''").select("key", "conv_id", "ends").withColumn("first", F.split_part("ends", F.lit(","), F.lit(1)).cast("bigint"))
        digests = pieces.repartition("key").sortWithinPartitions("key", "first").select("key", "ends").mapInArrow(_digest_edges, "key binary, ends_sha256 string")
        sums = [F.sum(name).alias(name) for name in FIGURES if name != "conv_id"]
        united = edges.groupBy("key", "parent_key", "depth", "bytes").agg(F.min("conv_id").alias("conv_id"), *sums)
        figures = ", ".join(f"{name} bigint" for name in FIGURES)
        peeled = united.coalesce(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_peel_edges, f"key binary, depth bigint, parent_conv_id bigint, {figures}")
        peeled = work.table(peeled, "edges")
        nothing = F.sha2(F.lit(""), 256)
        columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
        whole = peeled.join(digests, "key", "left").select(*columns, F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
        parents = peeled.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
        inner = nodes.where("NOT edge").join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
        return inner.select(*columns, F.sha2("ends", 256).alias("ends_sha256")).unionAll(whole).checkpoint()


def shared_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each opening with up to eight turns of the first in its group of five ids."""
    turns = conversation_turns(read_table(spark, tables_dir, "conversations"))
    opening = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    return prefix_trie(with_shared_openings(turns, F.col("conv_id") - F.col("conv_id") % 5, opening))
