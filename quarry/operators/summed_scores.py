"""The best new items per member, by the summed scores of the items that the member has.

The sums of all members and items are far more rows than either input, so they are never
made as rows. Members are dealt over a few groups; each group sees every score once, a
block of ``BLOCK_ITEMS`` items after the other, and keeps only its best ones so far. As
every group gets a copy of the scores, they are packed first; Jaccard scores travel as the
counts that they come from, about a byte each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import dense_index

BLOCK_ITEMS = 256
# Most (member, item) pairs in one group, about 100 bytes each in its task.
GROUP_PAIRS = 4_000_000
# (member, item) pairs whose scores are added up at once.
STEP_PAIRS = 4096


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each block, from batches in the order of their blocks."""
    block, held = None, []
    for batch in batches:
        of = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and of[start] != block:
                yield block, pa.Table.from_batches(held)
                held = []
            block = int(of[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield block, pa.Table.from_batches(held)


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A list column as the lengths of its lists and all their values."""
    column = table.column(name).combine_chunks()
    return column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), column.flatten().to_numpy(zero_copy_only=False)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the lists of each row: the steps between its items, then the bytes of all values by their place."""
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        lengths, rights = _lists(table, "items")
        values = _lists(table, "values")[1]
        order = np.lexsort((rights, np.repeat(np.arange(len(lengths)), lengths)))
        steps, planes = (rights[order] % BLOCK_ITEMS).astype(np.uint8), values[order].view(np.uint8).reshape(-1, 8)
        ends = np.cumsum(lengths).tolist()
        packed = [zlib.compress(np.diff(steps[a:b], prepend=np.uint8(0)).tobytes() + planes[a:b].T.tobytes())
                  for a, b in zip([0, *ends], ends)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(packed, pa.binary())],
                                         ["block", "item", "size", "packed"])


def _unpack(table: pa.Table, first: int) -> tuple[np.ndarray, np.ndarray]:
    """The items of one block of packed rows, and their scores for the items from ``first`` on."""
    lefts, sizes = table.column("item").to_numpy(), table.column("size").combine_chunks()
    counted = sizes.null_count == 0
    block = np.zeros((len(lefts), BLOCK_ITEMS), np.int64 if counted else np.float64)
    for row, packed in enumerate(table.column("packed").to_pylist()):
        data = np.frombuffer(zlib.decompress(packed), np.uint8)
        n = len(data) // 9
        block[row, np.cumsum(data[:n], dtype=np.uint8)] = np.ascontiguousarray(data[n:].reshape(8, n).T).view(block.dtype)[:, 0]
    if not counted:
        return lefts, block
    size, right_size = sizes.to_numpy(), np.ones(BLOCK_ITEMS, np.int64)
    inside = (lefts >= first) & (lefts < first + BLOCK_ITEMS)
    right_size[lefts[inside] - first] = size[inside]
    return lefts, block / (size[:, None] + right_size - block)


def _keep_best(scores: np.ndarray, first: int, best: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best of ``best`` and of the new ``scores``, whose columns are the items from ``first`` on.

    Only members with a score above their worst of ``best`` are looked at again. ``argmax`` takes the
    first of equal scores, which is the smaller item.
    """
    best, items, left = best.copy(), items.copy(), np.arange(len(best))
    while len(left):
        at = scores.argmax(axis=1)
        score = scores[np.arange(len(left)), at]
        better = score > best[left, -1]
        left, scores, at = left[better], scores[better], at[better]
        every = np.hstack([best[left], score[better, None]])
        order = np.argsort(-every, axis=1, kind="stable")[:, :-1]
        best[left] = np.take_along_axis(every, order, axis=1)
        items[left] = np.take_along_axis(np.hstack([items[left], (first + at)[:, None]]), order, axis=1)
        scores[np.arange(len(left)), at] = 0.0
    return best, items


def _rank_group(k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _blocks(batches)
        number, members = next(blocks)
        if number != -1:  # no member was dealt to this group
            for _ in blocks:
                pass
            return
        n_items, owned = _lists(members, "items")
        owner = np.repeat(np.arange(len(n_items)), n_items)
        best, items = np.zeros((len(n_items), k)), np.zeros((len(n_items), k), np.int32)
        for number, table in blocks:
            first = number * BLOCK_ITEMS
            lefts, block = _unpack(table, first)
            row_of = np.full(max(lefts.max(), owned.max()) + 1, -1)
            row_of[lefts] = np.arange(len(lefts))
            row = row_of[owned]
            scored = row >= 0
            row, row_owner = row[scored], owner[scored]
            starts = np.flatnonzero(np.diff(row_owner, prepend=-1))
            own = (owned >= first) & (owned < first + BLOCK_ITEMS)
            own_by, own_at = owner[own], owned[own] - first
            begin = 0
            while begin < len(starts):
                end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + STEP_PAIRS)))
                stop = starts[end] if end < len(starts) else len(row)
                who = row_owner[starts[begin:end]]
                sums = np.add.reduceat(block[row[starts[begin]:stop]], starts[begin:end] - starts[begin], axis=0)
                had = slice(*np.searchsorted(own_by, [who[0], who[-1] + 1]))
                at = np.searchsorted(who, own_by[had])
                same = who[at] == own_by[had]
                sums[at[same], own_at[had][same]] = 0.0
                best[who], items[who] = _keep_best(sums, first, best[who], items[who])
                begin = end
        found = best > 0
        who, ranks = np.nonzero(found)
        for part in np.array_split(np.arange(len(who)), len(who) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [members.column("member").combine_chunks().take(pa.array(who[part])), pa.array((ranks[part] + 1).astype(np.int32)),
                 pa.array(items[found][part]), pa.array(best[found][part])], names=["member", "rank", "item", "score"])
    return rank


def rank_lists(lists: DataFrame, scores: DataFrame, k: int, sizes: DataFrame | None = None) -> DataFrame:
    """For each row of ``lists`` (``member``, any text, and ``items``, an ascending list) up to ``k`` items outside
    the list, ``member, rank, item, score``: those with the largest sum of ``scores`` (``left_id, right_id, value``)
    over the list, if above 0. Equal scores rank by item.

    Items are numbered from 0 on. With ``sizes`` (``item, size``), a value is the number of members that two items
    share, and their score is the Jaccard similarity. Every group reads all scores, so there are only as many groups
    as tasks run at once, or as the lists need.
    """
    total = lists.agg(F.coalesce(F.sum(F.size("items")), F.lit(0))).first()[0]
    groups = max(lists.sparkSession.sparkContext.defaultParallelism, total // GROUP_PAIRS + 1)
    members = lists.select(F.pmod(F.xxhash64("member", "items"), F.lit(groups)).cast("int").alias("group"), F.lit(-1).alias("block"),
                           "member", "items", F.lit(None).cast("int").alias("item"), F.lit(None).cast("long").alias("size"),
                           F.lit(None).cast("binary").alias("packed"))
    if sizes is not None:  # an item's own row tells its block how large it is
        scores = scores.union(sizes.select("item", "item", "size"))
    rows = (scores.groupBy(F.floor(F.col("right_id") / BLOCK_ITEMS).cast("int").alias("block"), F.col("left_id").alias("item"))
            .agg(F.collect_list(F.struct("right_id", "value")).alias("_s")))
    rows = rows.withColumn("size", F.lit(None).cast("long")) if sizes is None else rows.join(F.broadcast(sizes), "item")
    packed = (rows.select("block", "item", "size", F.col("_s.right_id").alias("items"), F.col("_s.value").alias("values"))
              .mapInArrow(_pack, "block int, item int, size long, packed binary")
              .select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "block", F.lit(None).cast("string").alias("member"),
                      F.lit(None).cast("array<int>").alias("items"), "item", "size", "packed"))
    # Many more partitions than groups, so that hardly any two groups share a task.
    dealt = members.unionByName(packed).repartition(16 * groups, "group").sortWithinPartitions("group", "block")
    return dealt.groupBy("group").applyInArrow(_rank_group(k), "member string, rank int, item int, score double")


def best_new_items(pairs: DataFrame, scores: DataFrame, item: str, member: str, k: int) -> DataFrame:
    """Per member up to ``k`` items that it does not have, ``member, rank, item, score``: those with the
    largest sum of ``scores`` (``left_id, right_id, jaccard``) over the items it has, if above 0.

    ``pairs`` holds distinct (item, member) pairs. Equal scores rank by item.
    """
    index = dense_index(pairs, item, "_index")
    lists = (pairs.join(F.broadcast(index), item).groupBy(F.col(member).alias("member"))
             .agg(F.sort_array(F.collect_list("_index")).alias("items")))
    left = index.select(F.col(item).alias("left"), F.col("_index").alias("_left"))
    right = index.select(F.col(item).alias("right"), F.col("_index").alias("_right"))
    numbered = (scores.join(F.broadcast(left), F.col("left_id") == F.col("left")).join(F.broadcast(right), F.col("right_id") == F.col("right"))
                .select(F.col("_left").alias("left_id"), F.col("_right").alias("right_id"), F.col("jaccard").alias("value")))
    ranked = rank_lists(lists, numbered, k)
    return ranked.join(F.broadcast(index), F.col("item") == F.col("_index")).select(F.col("member").alias(member), "rank", item, "score")
