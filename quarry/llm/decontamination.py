"""Find benchmark passages in documents, allowing for edits.

An item of ``m`` words may differ from a passage by ``k`` word edits. Cut the item into
``k + 1`` pieces: ``k`` edits can't touch them all, so at least one piece stands unchanged in
every passage within the budget. Documents are scanned for the first words of each piece,
all items at once; each hit says where the passage would lie, and the bit-parallel edit
distance of Myers, over words, decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import portions, stored
from quarry.llm.words import PUNCTUATION, grams, scan, text_slices

#: Edits allowed per hundred words of an item, rounded down.
ERROR_PERCENT = 20
#: Words of a piece that are looked up, or all words of shorter pieces.
ANCHOR_WORDS = 4
#: Items and their bytes searched in one pass over the documents, which bounds what each task holds.
ITEMS_PER_PASS, BYTES_PER_PASS = 20_000, 64 << 20


def best_match(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The smallest number of word edits that turns ``item`` into a run of words of
    ``passage``, and where the first such run ends (exclusive)."""
    size = len(item)
    last, full = 1 << (size - 1), (1 << size) - 1
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | (1 << i)
    up, down, score, best, end = full, 0, size, size, 0
    for j, word in enumerate(passage.tolist()):
        equal = masks.get(word, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal
        score += bool(plus & last) - bool(minus & last)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = (minus | ~(diagonal | plus)) & full, plus & diagonal
        if score < best:
            best, end = score, j + 1
    return best, end


class Benchmark:
    """Items as word hashes, with every piece's anchor pointing to its items."""

    def __init__(self, items: list[tuple[int, bytes]], error_percent: int = ERROR_PERCENT):
        words = scan([text for _, text in items], PUNCTUATION)
        self.items: list[tuple[int, np.ndarray, int]] = []
        anchors: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for t, (key, _) in enumerate(items):
            own = words.hash[words.first[t]:words.first[t + 1]]
            if not len(own):
                continue
            edits = min(len(own) * error_percent // 100, len(own) - 1)
            size = min(ANCHOR_WORDS, len(own) // (edits + 1))
            self.items.append((key, own, edits))
            runs = grams(own, size)
            for piece in range(edits + 1):
                at = piece * len(own) // (edits + 1)
                anchors.setdefault(size, {}).setdefault(int(runs[at]), []).append((len(self.items) - 1, at))
        self.anchors = {size: (np.array(sorted(own), dtype=np.uint64), own) for size, own in anchors.items()}

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, edits, first word, word after the last) of the best match of every
        item that some text holds within its budget."""
        words = scan(texts, PUNCTUATION)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried: set[tuple[int, int, int]] = set()
        for size, (keys, places) in self.anchors.items():
            runs = grams(words.hash, size)
            near = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            for hit in np.flatnonzero(keys[near] == runs).tolist():
                t = int(np.searchsorted(words.first, hit, side="right")) - 1
                low, high = int(words.first[t]), int(words.first[t + 1])
                if hit + size > high:
                    continue
                for item, at in places[int(runs[hit])]:
                    _, own, edits = self.items[item]
                    begin = hit - at
                    if (t, item, begin) in tried:
                        continue
                    tried.add((t, item, begin))
                    a, b = max(low, begin - edits), min(high, begin + len(own) + edits)
                    score, end = best_match(own, words.hash[a:b])
                    if score <= edits:
                        length = best_match(own[::-1], words.hash[a:a + end][::-1])[1]
                        found = (score, a + end - length - low, a + end - low)
                        best[t, item] = min(best.get((t, item), found), found)
        for (t, item), (score, start, end) in sorted(best.items()):
            yield t, self.items[item][0], score, start, end


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text <> ''").distinct()
    return portions(items, ITEMS_PER_PASS, BYTES_PER_PASS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT,
               id_column: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item that it contains: ``item_id``, ``edits``, and
    the words it covers, ``first_word`` to ``end_word`` (exclusive).

    Case (A-Z), punctuation and white space don't count. An item may differ in ``error_percent``
    of its words, rounded down, but never in all of them. Empty and null texts match nothing, on
    either side. Items that share an id are all searched. The benchmark is taken in passes of
    bounded size, so the driver and the tasks hold only a part of it however large it is.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(id_column, "text")

    def search(items: list[tuple[int, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(items, error_percent)
            for part, texts in text_slices(batches):
                found = list(known.search(texts))
                if found:
                    rows, *columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in columns)],
                        ["id", "item_id", "edits", "first_word", "end_word"])

        return texts.mapInArrow(run, f"id {kind}, item_id long, edits long, first_word long, end_word long")

    passes = _passes(benchmark)
    found = search(next(passes, []))
    for more in passes:
        found = found.union(stored(search(more)))
    return found.withColumnRenamed("id", id_column)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with their edits and positions."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT) -> DataFrame:
    """Remove the documents that contain a benchmark item; the rest keep all columns.

    Every row is judged by its own text where it is read, so no document is shuffled, and ids
    may be missing or repeated.
    """
    def clean(docs: DataFrame, items: list[tuple[int, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(items, error_percent)
            for part, texts in text_slices(batches):
                kept = np.ones(len(texts), bool)
                kept[[found[0] for found in known.search(texts)]] = False
                yield part.filter(pa.array(kept))

        return docs.mapInArrow(run, docs.schema)

    passes = _passes(benchmark)
    docs = clean(docs, next(passes, []))
    for more in passes:
        docs = clean(stored(docs), more)
    return docs
