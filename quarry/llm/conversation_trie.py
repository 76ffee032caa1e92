"""The trie of conversations: every distinct beginning, and which conversations share it.

Conversations are sorted by the digests of their turns, so those with a common beginning lie
side by side. A task goes through a range of the sorted list in blocks and notes how many turns
neighbours have in common. The members of a beginning are an interval of the list: from any of
its conversations, a table of range minima over the common turns shows by bisection how far it
reaches to the left and to the right, without looking at other beginnings.

All figures of a node are sums or minima over its interval, also those about the nodes below
it. Nodes that reach beyond a block are therefore added up from their parts; only these few
pass through a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.session import checkpoint_dir

#: Bytes of a turn's digest.
DIGEST = 16
#: Turns that a block holds, apart from a single longer conversation.
BLOCK_TURNS = 1 << 18
#: Nodes below a node that reaches beyond a block are dealt over so many shares to find it.
SHARES = 32
#: The first turns of every hundredth conversation are shared by the ninety-nine after it.
SHARED_EVERY, SHARED_TURNS = 100, 6

_PARTS = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_from long, ends string")


def order_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: a digest of each turn's role and
    text, and the ``size`` of the text in characters.

    Turns without a number come first. Those that share a number follow by role and digest, so
    their order doesn't depend on the order of the rows. A null role or text counts as empty,
    repeated rows are turns of their own, and rows without a ``conv_id`` are left out. Only the
    digests are moved, not the texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return (turns.where("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long"), F.struct(
                F.col("turn").cast("long"), role.alias("role"), digest.alias("digest"), F.length(text).alias("size")).alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size")))))


def with_shared_openings(conversations: DataFrame, every: int = SHARED_EVERY, turns: int = SHARED_TURNS) -> DataFrame:
    """Replace the first turns of each conversation by those of the one that opens its run of
    ``every`` ids. How many, from 0 to ``turns - 1``, follows from the checksum of the id. A
    conversation may be left without turns."""
    count = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % turns).cast("int")
    opener = F.col("conv_id") - F.col("conv_id") % every
    openings = conversations.where(F.col("conv_id") == opener).select(
        F.col("conv_id").alias("opener"), F.slice("turns", 1, turns - 1).alias("opening"))
    joined = conversations.withColumns({"opener": opener, "count": count}).join(openings, "opener", "left")
    first = F.coalesce(F.slice("opening", F.lit(1), F.col("count")), F.slice("turns", 1, 0))
    rest = F.slice("turns", F.col("count") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return joined.select("conv_id", F.concat(first, rest).alias("turns"))


class RangeMinimum:
    """Answers the minimum of any range from a table of minima over powers of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            last, half = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def lowest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum from each ``start`` to before each ``end``; ranges must not be empty."""
        level = np.frexp((end - start).astype(float))[1] - 1
        out = np.empty(len(start), dtype=self.rows[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.rows[k][start[at]], self.rows[k][end[at] - (1 << k)])
        return out

    def reach(self, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row are at least ``least``: from ``at`` on, or with ``step`` -1
        those before it. Each is found by bisection with falling powers of two."""
        spot = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            row, size = self.rows[k], 1 << k
            start = spot if step > 0 else spot - size
            inside = (start >= 0) & (start < len(row))
            if len(row):
                inside &= row[np.where(inside, start, 0)] >= least
            spot = np.where(inside, spot + step * size, spot)
        return np.abs(spot - at)


@dataclass
class Block:
    """Sorted conversations: their ids, how many turns each has, and the digests and sizes of
    all turns. ``before`` and ``after`` say how many turns the first and the last have in common
    with their neighbours outside the block; -1 stands for no neighbour."""

    conv_id: np.ndarray
    turns: np.ndarray
    digests: np.ndarray
    sizes: np.ndarray
    before: int = -1
    after: int = -1

    def common(self) -> np.ndarray:
        """The turns that each conversation shares with the one before it, then ``after``."""
        first = np.cumsum(self.turns) - self.turns
        shared = np.minimum(self.turns[1:], self.turns[:-1])
        row = np.repeat(np.arange(len(shared)), shared)
        depth = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
        other = np.flatnonzero(self.digests[first[1:][row] + depth] != self.digests[first[:-1][row] + depth])
        rows, at = np.unique(row[other], return_index=True)
        shared[rows] = depth[other[at]]
        return np.concatenate([[self.before], shared, [self.after]])


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations, given by their digests, share from their start."""
    size = min(len(a), len(b)) // DIGEST
    other = np.flatnonzero(np.frombuffer(a, f"S{DIGEST}", size) != np.frombuffer(b, f"S{DIGEST}", size))
    return int(other[0]) if len(other) else size


def block_nodes(block: Block) -> pa.RecordBatch:
    """The nodes of one block, each with its figures over the members in the block.

    ``node`` is null for nodes that lie whole in the block. Others have a key, as has the
    ``parent`` of a node if it reaches beyond the block; else ``parent_conv_id`` is known.
    ``ends`` lists the conversations that end at the node, ascending, the first being ``ends_from``.
    """
    n, turns, common = len(block.conv_id), block.turns, block.common()
    # One position for every beginning of every conversation, from the empty one on.
    first = np.cumsum(turns + 1) - turns - 1
    row = np.repeat(np.arange(n), turns + 1)
    depth = np.arange(len(row)) - first[row]
    length = np.zeros(len(row), dtype=np.int64)
    length[depth > 0] = block.sizes
    sums = np.cumsum(length)
    upto = sums - sums[first][row]
    total = upto[first + turns]

    inner = RangeMinimum(common[1:-1])
    left = row - inner.reach(row, depth, -1)
    right = row + inner.reach(row, depth, 1) + 1
    here = first[left] + depth
    node = np.flatnonzero(here == np.arange(len(row)))
    start, end, deep = left[node], right[node], depth[node]

    opened = np.flatnonzero((common[:-1][row] < depth) & (depth > 0))
    children = np.bincount(here[opened - 1], minlength=len(row))[node]
    leaves = np.concatenate([[0], np.cumsum(common[1:] < turns)])
    # Characters of all turns below the node's parent, less those of each distinct turn once.
    totals = np.concatenate([[0], np.cumsum(total)])
    fresh = total - upto[first + np.maximum(common[:-1], 0)]
    distinct = np.concatenate([[0], np.cumsum(fresh)])
    above = np.where(deep > 0, upto[np.maximum(node - 1, 0)], 0)
    begins = common[start] < deep
    once = np.where(begins, total[start] - above, fresh[start]) + distinct[end] - distinct[start + 1]
    saved = totals[end] - totals[start] - (end - start) * above - once

    whole = begins & (common[end] < deep)
    place = np.zeros(len(row), dtype=np.int64)
    place[node] = np.arange(len(node))
    parent = place[here[np.maximum(node - 1, 0)]]
    far = (deep > 0) & ~whole[parent]
    raw, begin = block.digests.tobytes(), DIGEST * (np.cumsum(turns) - turns)
    keys: dict[int, bytes] = {
        k: hashlib.sha256(raw[begin[start[k]]:begin[start[k]] + DIGEST * deep[k]]).digest() for k in np.flatnonzero(~whole).tolist()}

    ending = np.bincount(here[first + turns], minlength=len(row))[node]
    names = [str(c) for c in block.conv_id.tolist()]
    ends = [",".join(names[a:a + count]) for a, count in zip(start.tolist(), ending.tolist(), strict=True)]
    smallest = RangeMinimum(block.conv_id).lowest(start, end)
    return pa.RecordBatch.from_arrays(
        [pa.array([keys.get(k) for k in range(len(node))], pa.binary()),
         pa.array([keys[p] if f else None for p, f in zip(parent.tolist(), far.tolist(), strict=True)], pa.binary()),
         pa.array(smallest), pa.array(deep), pa.array(smallest[parent], mask=far | (deep == 0)), pa.array(end - start),
         pa.array(children), pa.array(leaves[end] - leaves[start]), pa.array(saved), pa.array(block.conv_id[start]), pa.array(ends)],
        [field.split()[0] for field in _PARTS.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch], before: int, after: int, size: int) -> Iterator[Block]:
    """Cut a sorted range of conversations (conv_id, key, sizes) into blocks of about ``size``
    turns, a conversation without turns counting as one."""
    held: list[tuple[int, bytes, np.ndarray]] = []
    room = size

    def block(after: int) -> Block:
        ids, keys, sizes = zip(*held, strict=True)
        return Block(np.array(ids, dtype=np.int64), np.array([len(s) for s in sizes], dtype=np.int64),
                     np.frombuffer(b"".join(keys), dtype=f"S{DIGEST}"), np.concatenate(sizes).astype(np.int64), before, after)

    for batch in batches:
        lists = batch.column(2)
        flat, offsets = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        flat, offsets = np.asarray(flat, dtype=np.int64), offsets - offsets[0]
        for i, (conv_id, key) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
            if room <= 0:
                shared = common_turns(held[-1][1], key)
                yield block(shared)
                held, before, room = [], shared, size
            held.append((conv_id, key, flat[offsets[i]:offsets[i + 1]]))
            room -= max(1, len(key) // DIGEST)
    if held:
        yield block(after)


def _neighbours(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each task's range: the turns that its first and last conversations share with those
    of the ranges beside it. The driver receives three numbers per task."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch.column(0)[0].as_py() if first is None else first
                last = batch.column(0)[batch.num_rows - 1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_pydict({"range": [TaskContext.get().partitionId()], "first": [first], "last": [last]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for row in (r for batch in batches for r in batch.to_pylist()):
            yield pa.RecordBatch.from_pydict({
                "range": [row["range"]], "common": [-1 if last is None else common_turns(last, row["first"])]})
            last = row["last"]

    found = (ordered.select("key").mapInArrow(edges, "range long, first binary, last binary")
             .repartition(1).sortWithinPartitions("range").mapInArrow(compare, "range long, common long").collect())
    ranges = sorted((r["range"], r["common"]) for r in found)
    after = [common for _, common in ranges[1:]]
    return {number: (common, then) for (number, common), then in zip_longest(ranges, after, fillvalue=-1)} if ranges else {}


def _join_ends(parts: DataFrame) -> DataFrame:
    """The digest of each node's list of ended conversations, from its pieces in order. A task
    holds one piece at a time, however long the list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "digest"])

        for batch in batches:
            for key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if key != node:
                    if state is not None:
                        yield done()
                    node, state = key, hashlib.sha256(piece.encode())
                else:
                    state.update(f",{piece}".encode())
        if state is not None:
            yield done()

    pieces = parts.where("ends <> ''").repartition("node").sortWithinPartitions("node", "ends_from").select("node", "ends")
    return pieces.mapInArrow(run, "node binary, digest string")


def conversation_nodes(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The trie over ``conversations`` (conv_id, turns as :func:`order_turns` gives them).

    One row per distinct beginning, the empty one included: the smallest member's ``conv_id``,
    ``depth`` in turns, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children from here down), ``saved_tokens`` (characters that needn't be stored
    again when members share their turns from here down) and ``ends_sha256``, the digest of the
    ids of the members that end here. No conversations give no rows. Equal conversations may be
    spread over many tasks; a single conversation is held as one row of about 24 bytes a turn.
    """
    key = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    checkpoint_dir(conversations.sparkSession)
    ordered = (conversations.select("conv_id", key.alias("key"), F.transform("turns", lambda t: t["size"]).alias("sizes"))
               .repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint())
    edges = _neighbours(ordered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = edges.get(TaskContext.get().partitionId(), (-1, -1))
        for block in _blocks(batches, before, after, block_turns):
            yield block_nodes(block)

    nodes = stored(ordered.mapInArrow(run, _PARTS).withColumn(
        "ends_sha256", F.when(F.col("node").isNull(), F.sha2("ends", 256)))
        .withColumn("ends", F.when(F.col("node").isNotNull(), F.col("ends"))))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.where("node IS NOT NULL")
    wide = (parts.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                      *(F.sum(c).alias(c) for c in figures))
            .join(_join_ends(parts), "node", "left")
            .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))))
    names = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    # Most of these nodes may have the same parent, so its row is laid out once for each share of them.
    above = wide.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                        F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    columns = ["parent", "conv_id", "depth", *figures, "ends_sha256"]
    below = nodes.where("node IS NULL AND parent IS NOT NULL").select(columns).unionByName(wide.select(columns))
    near = nodes.where("node IS NULL AND parent IS NULL")
    return near.select(names).unionByName(
        below.withColumn("share", F.pmod(F.hash("conv_id", "depth"), F.lit(SHARES))).join(above, ["parent", "share"], "left").select(names))


def shared_conversation_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations after they got their shared openings."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return conversation_nodes(with_shared_openings(order_turns(turns)))
