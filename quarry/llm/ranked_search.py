"""Rank all documents for each of many search texts by weighted shared terms, exactly.

Rare terms weigh more, repeated ones help less and less, and long documents need more of them.
All scores are whole numbers, so ranks don't depend on how the documents are divided.

A task keeps, for a block of documents, where each search term occurs and how often. For one
search text, every document gets a bit mask of the terms it holds, and documents with the same
mask form a group. The largest score that a mask allows follows from the mask alone. Groups are
scored in descending order of it, until no other can reach the lowest rank asked for.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import portions
from quarry.llm.words import PUNCTUATION, scan, text_slices
from quarry.session import checkpoint_dir

TOP = 10
#: How far a document's length, relative to the mean, counts against it.
LENGTH_PERCENT = 75
#: Search texts and their bytes that one pass over the documents serves.
ITEMS_AT_ONCE, BYTES_AT_ONCE = 5_000, 16 << 20
#: Documents and term occurrences of a block.
BLOCK_DOCS, BLOCK_POSTINGS = 1 << 15, 1 << 22
#: Groups that are scored first; each further step takes twice as many.
FIRST_GROUPS = 64

#: Bit ``k`` of every byte value.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass
class Postings:
    """Where the search terms occur in a block: term ``t`` in ``doc[first[t]:first[t + 1]]``,
    ascending, ``tf`` times. ``size`` counts all terms of each document."""

    ids: np.ndarray
    has_id: np.ndarray
    size: np.ndarray
    doc: np.ndarray
    tf: np.ndarray
    first: np.ndarray


def postings(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[Postings]:
    """Find ``terms`` (ascending hashes) in documents (doc_id, text), block by block."""
    held: list[tuple[np.ndarray, ...]] = []
    docs = found = 0

    def block() -> Postings:
        ids, has_id, size, term, doc, tf = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.argsort(term, kind="stable")
        return Postings(ids, has_id, size, doc[order], tf[order], np.searchsorted(term[order], np.arange(len(terms) + 1)))

    for part, texts in text_slices(batches):
        words = scan(texts, PUNCTUATION)
        place = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
        hit = np.flatnonzero(terms[place] == words.hash)
        owner = np.searchsorted(words.first, hit, "right") - 1
        pairs, tf = np.unique(place[hit] * len(texts) + owner, return_counts=True)
        ids = part.column(0)
        held.append((ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), np.diff(words.first),
                     pairs // len(texts), pairs % len(texts) + docs, tf))
        docs, found = docs + len(texts), found + len(pairs)
        if docs >= BLOCK_DOCS or found >= BLOCK_POSTINGS:
            yield block()
            held, docs, found = [], 0, 0
    if held:
        yield block()


class Best:
    """The best documents of one search text so far: highest scores first, equal scores by id,
    documents without an id last."""

    def __init__(self, top: int):
        self.top = top
        self.score = self.ids = np.zeros(0, np.int64)
        self.has_id = np.zeros(0, bool)

    def floor(self) -> int:
        """The least score that still gets in."""
        return int(self.score[-1]) if len(self.score) == self.top else 1

    def add(self, score: np.ndarray, ids: np.ndarray, has_id: np.ndarray) -> None:
        good = score >= self.floor()
        score, ids, has_id = (np.concatenate([a, b[good]]) for a, b in (
            (self.score, score), (self.ids, ids), (self.has_id, has_id)))
        order = np.lexsort([ids, ~has_id, -score])[:self.top]
        self.score, self.ids, self.has_id = score[order], ids[order], has_id[order]


def search(block: Postings, gain: np.ndarray, most: np.ndarray, terms: np.ndarray, weight: np.ndarray, best: Best) -> None:
    """Rank the documents of a block for one search text. ``gain`` is what each occurrence in
    ``block`` counts per unit of weight, ``most`` the largest gain of each term."""
    used = most[terms] * weight > 0
    terms, weight = terms[used], weight[used]
    if not len(terms):
        return
    spans = [slice(block.first[t], block.first[t + 1]) for t in terms.tolist()]
    width = -(-len(terms) // 64) * 8
    masks = np.zeros((len(block.ids), width), dtype=np.uint8)
    for k, span in enumerate(spans):
        masks[block.doc[span], k // 8] |= np.uint8(1 << k % 8)
    flat = masks.view(np.uint64 if width == 8 else f"S{width}")[:, 0]
    order = np.argsort(flat, kind="stable")
    start = np.flatnonzero(np.concatenate([[True], flat[order][1:] != flat[order][:-1]]))
    size = np.diff(np.append(start, len(order)))

    limits = np.zeros(width * 8, dtype=np.int64)
    limits[:len(terms)] = most[terms] * weight
    groups = masks[order[start]]
    bound = sum((_BITS @ limits[8 * b:8 * b + 8])[groups[:, b]] for b in range(-(-len(terms) // 8)))
    ranked = np.argsort(-bound, kind="stable")
    at, step = 0, FIRST_GROUPS
    while at < len(ranked) and bound[ranked[at]] >= best.floor():
        now = ranked[at:at + step]
        now = now[bound[now] >= best.floor()]
        ends = np.cumsum(size[now])
        docs = np.sort(order[np.arange(ends[-1]) + np.repeat(start[now] - ends + size[now], size[now])])
        score = np.zeros(len(docs), dtype=np.int64)
        for span, w in zip(spans, weight.tolist(), strict=True):
            own = block.doc[span]
            place = np.minimum(np.searchsorted(own, docs), len(own) - 1)
            score += np.where(own[place] == docs, gain[span][place] * w, 0)
        best.add(score, block.ids[docs], block.has_id[docs])
        at, step = at + step, step * 2


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents that have any terms, all their terms, and how many hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms) + 2, dtype=np.int64)
        for block in postings(batches, terms):
            held += np.concatenate([np.diff(block.first), [np.count_nonzero(block.size), block.size.sum()]])
        kept = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(held[kept])], ["term", "n"])

    counts = np.zeros(len(terms) + 2, dtype=np.int64)
    for row in docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _rank(docs: DataFrame, items: list[tuple[int, bytes]], top: int) -> DataFrame:
    """The best documents for a bounded number of search texts."""
    words = scan([text for _, text in items], PUNCTUATION)
    terms = np.unique(words.hash)
    held = [Counter(np.searchsorted(terms, words.hash[a:b]).tolist()) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    n_docs, n_terms, df = _statistics(docs, terms) if len(terms) else (0, 0, terms)
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    wanted = [(np.array(list(own), dtype=np.int64), np.array(list(own.values()), dtype=np.int64)) for own in held]
    item_ids = [item_id for item_id, _ in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in wanted]
        for block in postings(batches, terms) if n_terms else ():
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * block.size * n_docs // n_terms
            gain = 1_000_000_000 * block.tf // (1000 * block.tf + 8 * length[block.doc])
            most = np.zeros(len(terms), dtype=np.int64)
            np.maximum.at(most, np.repeat(np.arange(len(terms)), np.diff(block.first)), gain)
            for (own, repeats), found in zip(wanted, best, strict=True):
                search(block, gain, most, own, rarity[own] * repeats, found)
        for number, found in enumerate(best):
            if len(found.score):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(found.score), pa.int64()), pa.array([item_ids[number]] * len(found.score), pa.int64()),
                     pa.array(found.ids, mask=~found.has_id), pa.array(found.score)], ["number", "item_id", "doc_id", "score"])

    ranked = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (docs.mapInArrow(run, "number long, item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents (doc_id, text) for each item (item_id, text).

    Terms are runs of letters, digits and any non-ASCII characters, whatever the case of A-Z.
    Documents that share no term of any weight don't appear, so null and empty texts neither
    find nor are found. Rows that repeat a document's id are documents of their own; equal
    scores go by ascending id, rows without one last. Equal items count once. The result is
    written to the checkpoint folder, one part for every few thousand items.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.where("text <> ''").select(F.col("item_id").cast("long"), "text").distinct()
    folder, schema = f"{checkpoint_dir(spark)}/ranked-{uuid4()}", "item_id long, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for portion in portions(items, ITEMS_AT_ONCE, BYTES_AT_ONCE):
        _rank(docs, portion, top).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
