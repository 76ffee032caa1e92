"""Group documents whose sets of word shingles are nearly equal, exactly and without pairs.

Jaccard distance (one minus intersection over union) is a metric, so distances to a pivot
bound distances between documents. Two documents within distance ``e`` can differ in
distance to any pivot by at most ``e``. The join uses this in steps that each grow with the
number of documents, not of pairs:

1. Equal sets become one. A set also needs most of its shingles to occur in some other set;
   unrelated documents fail this at once. This matters because unrelated texts all lie at
   distance one from each other, where no pivot could tell them apart.
2. Close sets must share one of their first few shingles in hash order. The sets that share
   a shingle elect the most central of them as pivot, so close sets always meet in the
   region of some pivot. A set near a border is in several regions.
3. Sets within ``e`` of their pivot are linked to it, and thereby to each other. Only sets
   further out are compared again, with those members of the region whose distance to the
   pivot lies in their window. Large regions do this in blocks of bounded size.
4. Linked sets are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import grams, mix, scan, text_slices
from quarry.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Outer sets and region members that one task compares at a time.
OUTER_BLOCK, MEMBER_BLOCK = 500, 2_000
#: Bits of the fixed-size filter that spares most texts a second reading.
FILTER_BITS = 1 << 23


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer than ``size`` words
    has its whole word sequence as the only shingle; one without words has none."""
    words = scan(texts)
    runs = grams(words.hash, size).view(np.int64)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        own = runs[a:b - size + 1] if b - a >= size else grams(words.hash[a:b], max(1, b - a)).view(np.int64)
        sets.append(np.unique(own))
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.empty(0, np.int64)]))


def _set_ids(sets: list[np.ndarray]) -> list[int]:
    return [int((mix(s.view(np.uint64)).sum() + np.uint64(len(s))).view(np.int64)) for s in sets]


def _probe_limit(percent: int) -> int:
    """The end of the hash range whose shingles are compared first."""
    return min(int(min(1.0, 1.5 * (100 - percent) / 100) * 2**64) - 2**63, 2**63 - 1)


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """Per document: ``n`` (set size) and ``set_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            sets = shingle_sets(texts, size)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(_set_ids(sets), pa.int64())], ["doc_id", "n", "set_id"])

    return docs.mapInArrow(run, "doc_id long, n long, set_id long")


def _probes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The shingles of each set in a fixed part of the hash range, half as large again as the
    share that close sets may differ in. Reading the texts anew takes less room than keeping them."""
    limit = _probe_limit(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            sets = shingle_sets(texts, size)
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(sets), pa.int64()), _lists([s[:np.searchsorted(s, limit)] for s in sets])],
                                             ["set_id", "probes"])

    return docs.select("text").mapInArrow(run, "set_id long, probes array<long>").select("set_id", F.explode("probes").alias("shingle"))


def _slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _bit_filter(table: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size with a bit for every value of ``column``; see :func:`_held`."""
    bits = (table.select(_slot(column).alias("slot"))
            .groupBy(F.floor(F.col("slot") / 63).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 63 as int))")).alias("bits")).collect())
    words = np.zeros(FILTER_BITS // 63 + 1, dtype=np.int64)
    for row in bits:
        words[row["word"]] = row["bits"]
    return words


def _held(words: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (words[slots // 63] >> (slots % 63)) & 1 == 1


def _candidates(prints: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """The distinct sets that may have a close partner: ``set_id``, ``n``, one document with
    the set, and ``lonely``, the number of probes that no other set has."""
    shared = probes.groupBy("shingle").agg(
        F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    lonely = shared.where("low = high").groupBy(F.col("low").alias("set_id")).agg(F.count("*").alias("lonely"))
    sets = (prints.where(F.col("n") * (100 - percent) >= percent)
            .groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")))
    return (sets.join(lonely, "set_id", "left").withColumn("lonely", F.coalesce("lonely", F.lit(0)))
            .where(F.col("lonely") * 100 <= F.col("n") * (100 - percent)))


def _member_sets(docs: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the candidates. A bit filter of fixed size skips the texts of
    most other documents; the join removes what it lets through."""
    words = _bit_filter(candidates, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(1).to_numpy(zero_copy_only=False)
            for _, texts in text_slices(iter([batch.filter(pa.array(_held(words, slots)))])):
                sets = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(sets), pa.int64()), _lists(sets)],
                                                 ["set_id", "shingles"])

    found = docs.select("text", _slot("doc_id").alias("slot")).mapInArrow(run, "set_id long, shingles array<long>")
    return candidates.select("set_id", "n", "lonely").join(found, "set_id").dropDuplicates(["set_id"])


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and the pivots in whose regions it lies (``set_id``, ``pivot``).

    Any fixed order of all shingles serves to pick each set's first few. Here the shingles of
    the lower hash range come first, the rarest of them leading, so that passages common to
    many texts rarely bring unrelated sets together.
    """
    window = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    probes = F.size(F.filter("shingles", lambda s: s < F.lit(_probe_limit(percent))))
    spread = sets.select("set_id", (F.col("lonely") / F.col("n")).alias("off"), window.alias("window"),
                         F.explode(F.slice("shingles", F.lit(1), F.greatest(window, probes))).alias("shingle"))
    rarest = Window.partitionBy("set_id").orderBy("held", "shingle")
    held = spread.groupBy("shingle").agg(F.count("*").alias("held"))
    keys = (spread.join(held, "shingle").withColumn("place", F.row_number().over(rarest))
            .where("place <= window AND held > 1").select("set_id", "off", "shingle"))
    pivots = keys.groupBy("shingle").agg(F.min(F.struct("off", "set_id")).alias("best"), F.count("*").alias("m"))
    return (keys.join(pivots.where("m > 1").select("shingle", F.col("best.set_id").alias("pivot")), "shingle")
            .select("set_id", "pivot").distinct())


def _common(left: pa.Array, right: pa.Array) -> list[int]:
    """Sizes of the intersections of two columns of sorted sets, row by row."""
    a, b = left.values.to_numpy(), right.values.to_numpy()
    i, j = left.offsets.to_numpy(), right.offsets.to_numpy()
    out = []
    for k in range(len(left)):
        x, y = a[i[k]:i[k + 1]], b[j[k]:j[k + 1]]
        x, y = (x, y) if len(x) <= len(y) else (y, x)
        out.append(int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()))
    return out


def _distances(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``n``, the pivot's size ``pivot_n`` and their ``common`` shingles to each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(_common(batch.column(4), batch.column(5)), pa.int64())],
                ["set_id", "pivot", "n", "pivot_n", "common"])

    members = regions.join(sets.select("set_id", "n", "shingles"), "set_id")
    centres = sets.select(F.col("set_id").alias("pivot"), F.col("n").alias("pivot_n"), F.col("shingles").alias("centre"))
    return members.join(centres, "pivot").select("set_id", "pivot", "n", "pivot_n", "shingles", "centre").mapInArrow(
        run, "set_id long, pivot long, n long, pivot_n long, common long")


def _linked(common, n, other_n, percent: int):
    """Whether two sets are close, in whole numbers."""
    return common * 100 >= (n + other_n - common) * percent


def link_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the outer sets and the members of one block, as a spanning forest.

    ``rows`` has ``set_id``, ``outer``, ``off`` (distance to the pivot) and ``shingles``.
    """
    members = rows.drop_duplicates("set_id")
    ids, off = members["set_id"].to_numpy(), members["off"].to_numpy()
    sizes = members["shingles"].map(len).to_numpy()
    flat = np.concatenate(members["shingles"].to_list())
    _, codes = np.unique(flat, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    root = np.arange(len(ids))
    links = []
    place = {s: i for i, s in enumerate(ids.tolist())}
    for a in (place[s] for s in rows.loc[rows["outer"], "set_id"].unique().tolist()):
        near = np.abs(off - off[a]) <= 1 - percent / 100 + 1e-9
        near &= (np.minimum(sizes, sizes[a]) * 100 >= np.maximum(sizes, sizes[a]) * percent) & (root != root[a])
        if not near.any():
            continue
        held = np.zeros(codes.max() + 1, dtype=np.int64)
        held[codes[starts[a]:starts[a] + sizes[a]]] = 1
        common = np.add.reduceat(held[codes], starts)
        for b in np.flatnonzero(near & _linked(common, sizes, sizes[a], percent)).tolist():
            if root[a] != root[b]:
                links.append((ids[a], ids[b]))
                root[root == root[b]] = root[a]
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def _outer_links(distances: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the sets that are not close to their pivot, found inside each region."""
    reach = 1 - percent / 100 + 1e-9
    off = 1 - F.col("common") / (F.col("n") + F.col("pivot_n") - F.col("common"))
    members = distances.select("set_id", "pivot", off.alias("off"),
                               (~_linked(F.col("common"), F.col("n"), F.col("pivot_n"), percent)).alias("outer"))
    outer = members.where("outer").groupBy("pivot").agg(
        F.count("*").alias("outer_n"), F.min("off").alias("from"), F.max("off").alias("to"))
    counts = members.groupBy("pivot").agg(F.count("*").alias("member_n"))
    # Only members that some outer set can reach take part.
    inside = (members.join(outer, "pivot").join(counts.where("member_n > 1"), "pivot")
              .where(F.col("off").between(F.col("from") - reach, F.col("to") + reach))
              .withColumns({"rows": F.ceil(F.col("outer_n") / OUTER_BLOCK).cast("int"),
                            "columns": F.ceil(F.col("member_n") / MEMBER_BLOCK).cast("int")}))
    spot = lambda n, seed: F.pmod(F.xxhash64("set_id", F.lit(seed)), F.col(n)).cast("int")
    as_member = inside.select("pivot", "set_id", "off", F.lit(False).alias("outer"), spot("columns", 1).alias("column"),
                              F.explode(F.expr("sequence(0, rows - 1)")).alias("row"))
    as_outer = inside.where("outer").select(
        "pivot", "set_id", "off", F.lit(True).alias("outer"),
        F.explode(F.expr("sequence(0, columns - 1)")).alias("column"), spot("rows", 2).alias("row"))
    blocks = as_member.unionByName(as_outer).join(sets.select("set_id", "shingles"), "set_id")
    return blocks.groupBy("pivot", "row", "column").applyInPandas(
        lambda rows: link_block(rows, percent), "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that can be reached over links of at least ``percent`` per cent Jaccard similarity.

    Words are separated by white space and compared with A-Z in lower case. Documents with
    equal sets are linked; null texts and texts without words are linked with nothing. Rows
    that repeat an id are kept and fall into the same groups as their texts. Sets are told
    apart by 64-bit fingerprints.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = stored(_fingerprints(docs, shingle_words))
    candidates = stored(_candidates(prints, _probes(docs, shingle_words, percent), percent))
    sets = stored(_member_sets(docs, candidates, shingle_words))
    distances = stored(_distances(_regions(sets, percent).where("set_id != pivot"), sets))
    direct = distances.where(_linked(F.col("common"), F.col("n"), F.col("pivot_n"), percent)).select(
        F.col("set_id").alias("src"), F.col("pivot").alias("dst"))
    links = stored(direct.union(_outer_links(distances, sets, percent)))
    nodes = links.select(F.col("src").alias("set_id")).union(links.select("dst")).distinct()
    labels = connected_components(nodes, links, node="set_id")
    labelled = prints.join(labels, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    first = labelled.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is not among ``keys``. A bit filter of fixed size lets most of them
    stay where they are; only those that it holds are shuffled for the join."""
    words = _bit_filter(keys, "key")
    held = F.pandas_udf(lambda slots: pd.Series(_held(words, slots.to_numpy())), "boolean")(_slot("key"))
    return rows.where(~held).union(rows.where(held).join(keys, "key", "left_anti").select(rows.columns))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Keep one row of every group, with all its columns: the one with the smallest id, or one
    without an id if no other is left. Rows that repeat an id are copies like any others, so
    each row gets a key of its own, written once so that every later step sees the same."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, percent)
    members = stored(groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key"))
    kept = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")).select("first.key")
    extra = stored(members.select("key").join(kept, "key", "left_anti"))
    return without(rows, extra).select("row.*")


def document_shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, percent=85)
