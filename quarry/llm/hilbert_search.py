"""Nearest neighbours by inner product over several shifted Hilbert orderings.

A Hilbert curve visits the cells of a grid so that neighbours along the curve are neighbours
in space. Vectors are projected onto a few random directions, shifted, and ordered by their
place on the curve; each ordering misses some neighbours, and different projections and
shifts miss different ones. Every ordering is cut into ranges of equal size. A query is
compared with the vectors of its own and the two adjoining ranges of every ordering, and the
best of all orderings are merged by their exact inner products.

The ranges are a fixed share of the table. Embeddings with many independent dimensions need
that: their neighbours are spread over a share of any ordering, not over a number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

CURVES, RANGES = 32, 48
DIRECTIONS, BITS = 8, 6
#: Vectors and queries that one task compares at a time.
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 5_000
#: Inner products held at a time while a block is compared.
PRODUCTS = 1 << 18
QUERY_STEP, NEIGHBOURS = 20, 20


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of grid coordinates below ``2 ** bits``.

    Starting from the largest bit, each coordinate either flips the lower bits of the first
    one or swaps them with it, which turns the sub-cube into the curve's orientation; a Gray
    code then numbers the sub-cubes along the curve.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            flip = (axis >> bit) & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axis ^= swap
            axes[0] ^= np.where(flip, low, swap)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turn
    index = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


class Curves:
    """Random projections and shifts, one per ordering, the same in every process."""

    def __init__(self, dimension: int, longest: float, curves: int = CURVES):
        random = np.random.default_rng(17)
        self.longest = longest
        self.spread = 3 / np.sqrt(dimension + 1)
        self.directions = [np.linalg.qr(random.normal(size=(dimension + 1, min(DIRECTIONS, dimension))))[0]
                           for _ in range(curves)]
        self.shifts = [random.uniform(0, 1 / 3, d.shape[1]) for d in self.directions]

    def keys(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """One column of places per curve. Vectors get a further component that makes all of
        them equally long, so that the nearest by angle has the largest inner product."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = norms if query else self.longest
        rest = np.zeros_like(norms) if query else np.sqrt(np.maximum(0, 1 - (norms / scale) ** 2))
        points = np.hstack([vectors / scale, rest])
        columns = []
        for directions, shift in zip(self.directions, self.shifts, strict=True):
            unit = np.clip((points @ directions / self.spread + 1) / 2, 0, 1) * (2 / 3) + shift
            columns.append(hilbert_index(np.minimum(unit * (1 << BITS), (1 << BITS) - 1), BITS))
        return np.stack(columns, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(table: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (double precision) of the rows that can be compared: not
    null or zero, all components finite, and as many of them as most vectors have."""
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    rows = rows.where("vec_id IS NOT NULL AND size(vector) > 0").where(
        "forall(vector, x -> coalesce(abs(x) < double('infinity'), false)) AND exists(vector, x -> x != 0)")
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(size if size is not None else 0))


def compare_block(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each of its queries, ties to the smaller id."""
    is_query = rows["query"].to_numpy()
    if is_query.all() or not is_query.any():
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    ids = rows["vec_id"].to_numpy()
    vectors = np.stack(rows["vector"].to_list())
    others, other_ids = vectors[~is_query], ids[~is_query]
    asked, asked_ids = vectors[is_query], ids[is_query]
    step = max(1, PRODUCTS // len(others))
    found = [_best(asked[i:i + step], asked_ids[i:i + step], others, other_ids, k) for i in range(0, len(asked), step)]
    query_id, vec_id, score = (np.concatenate(c) for c in zip(*found, strict=True))
    return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})


def _best(asked: np.ndarray, asked_ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and exact score of the ``k`` best of ``others`` for each query."""
    rough = asked @ others.T
    rough[asked_ids[:, None] == other_ids] = -np.inf
    usable = np.isfinite(rough)
    if len(others) > k:
        # The last bits of a matrix product depend on the position, so ties are kept here.
        slack = 1e-9 * np.maximum(1.0, np.abs(rough).max(axis=1, initial=0, where=usable))
        usable &= rough >= (np.partition(rough, -k, axis=1)[:, -k] - slack)[:, None]
    query, other = np.nonzero(usable)
    exact = np.empty(len(query))
    for i in range(0, len(query), VECTOR_BLOCK):  # nearly equal scores may leave very many
        part = slice(i, i + VECTOR_BLOCK)
        exact[part] = (others[other[part]] * asked[query[part]]).sum(axis=1)
    order = np.lexsort((other_ids[other], -exact, query))
    place = np.arange(len(order)) - np.searchsorted(query, query)
    best = order[place < k]
    return asked_ids[query[best]], other_ids[other[best]], exact[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, curves: int = CURVES) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, as ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.

    Both inputs come from :func:`usable_vectors`. A vector is never its own neighbour. Of
    equal vectors only the ``k + 1`` smallest ids can be among the nearest, so only those are
    compared. Found neighbours have exact scores; which are found is approximate.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("vector").orderBy("vec_id")
    checkpoint_dir(spark)
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    facts = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(F.expr(
        "sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))"))).first()
    asked = queries.count()
    if not facts[0] or not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shape = Curves(facts[1], facts[2], curves)
    blocks, query_blocks = -(-facts[0] // (RANGES * VECTOR_BLOCK)), -(-3 * asked // (RANGES * QUERY_BLOCK))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = shape.keys(_matrix(batch.column(1)), False)
                yield pa.RecordBatch.from_arrays([pa.array(list(keys), pa.list_(pa.int64()))], ["keys"])

    shares = [i / RANGES for i in range(1, RANGES)]
    keys = vectors.select("vec_id", "vector").mapInArrow(order, "keys array<long>")
    borders = [np.array(b) for b in keys.agg(*[F.percentile_approx(F.col("keys")[c], shares, 1000)
                                               for c in range(curves)]).first()]

    def place(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                keys = shape.keys(_matrix(batch.column(1)), query)
                spot = np.arange(batch.num_rows) % (query_blocks if query else blocks)
                for c in range(curves):
                    home = np.searchsorted(borders[c], keys[:, c])
                    for step in (-1, 0, 1) if query else (0,):
                        for other in range(blocks if query else query_blocks):
                            kept = np.flatnonzero((home + step >= 0) & (home + step < RANGES))
                            own, their = spot[kept], np.full(len(kept), other)
                            part = batch.take(pa.array(kept))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(kept), c, np.int32)), pa.array((home[kept] + step).astype(np.int32)),
                                 pa.array((their if query else own).astype(np.int32)),
                                 pa.array((own if query else their).astype(np.int32)),
                                 pa.array(np.full(len(kept), query)), part.column(0), part.column(1)],
                                ["curve", "range", "block", "query_block", "query", "vec_id", "vector"])
        return run

    schema = "curve int, range int, block int, query_block int, query boolean, vec_id long, vector array<double>"
    placed = (vectors.select("vec_id", "vector").mapInArrow(place(False), schema)
              .union(queries.select("vec_id", "vector").mapInArrow(place(True), schema)))
    found = (placed.groupBy("curve", "range", "block", "query_block")
             .applyInPandas(lambda rows: compare_block(rows, k), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector, searched among all vectors."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
