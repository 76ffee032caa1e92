"""MinHash signatures and banded locality-sensitive hashing for set similarity joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BANDS = 51
ROWS_PER_BAND = 5
#: Hash functions in one row of the grouped minima. Spark compiles so few of them into one short loop;
#: a single row with all of them runs three times as long.
HASHES_AT_ONCE = 17


def minhash_signatures(members: DataFrame, item: str, member: str,
                       num_hashes: int = NUM_BANDS * ROWS_PER_BAND, seed: int = 0) -> DataFrame:
    """One signature per item: for each of ``num_hashes`` seeded hash functions, the
    minimum hash over the item's members.

    Hash function ``i`` is ``xxhash64(seed, i, member)``. Each task pre-aggregates the minima of
    its own rows before the shuffle, so a popular item never needs its members in one place.
    """
    starts = F.array(*[F.lit(i) for i in range(0, num_hashes, HASHES_AT_ONCE)])
    rows = members.select(item, member, F.explode(starts).alias("_from"))
    hashes = [F.min(F.xxhash64(F.lit(seed), F.col("_from") + i, F.col(member))).alias(f"_{i}") for i in range(HASHES_AT_ONCE)]
    parts = rows.groupBy(item, "_from").agg(*hashes).select(
        item, F.struct("_from", F.array(*[f"_{i}" for i in range(HASHES_AT_ONCE)]).alias("minima")).alias("_part"))
    whole = F.flatten(F.array_sort(F.collect_list("_part"))["minima"])
    return parts.groupBy(item).agg(whole.alias("signature")).select(item, F.slice("signature", 1, num_hashes).alias("signature"))


def lsh_candidates(signatures: DataFrame, item: str, bands: int = NUM_BANDS,
                   rows: int = ROWS_PER_BAND) -> DataFrame:
    """Unordered item pairs (``left_id < right_id``) that agree on every row of at least
    one band. A pair with Jaccard ``J`` becomes a candidate with probability
    ``1 - (1 - J**rows)**bands``."""
    banded = signatures.select(item, F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                    lambda b: F.xxhash64(F.slice("signature", b * rows + 1, rows)))).alias("_band", "_key"))
    left = banded.select(F.col(item).alias("left_id"), "_band", "_key")
    right = banded.select(F.col(item).alias("right_id"), "_band", "_key")
    return (left.join(right, ["_band", "_key"]).where(F.col("left_id") < F.col("right_id"))
            .select("left_id", "right_id").distinct())


def estimate_similarity(candidates: DataFrame, signatures: DataFrame, item: str) -> DataFrame:
    """The share of hash functions on which both signatures agree, an unbiased estimate
    of the pair's Jaccard similarity.

    Each signature is tagged once per item as an array of ``(position, minimum)``
    structs, so the per-pair agreement is a native ``array_intersect``.
    """
    tagged = signatures.select(item, F.arrays_zip(
        F.sequence(F.lit(0), F.size("signature") - 1).alias("p"), F.col("signature").alias("h")).alias("_t"))
    left = tagged.select(F.col(item).alias("left_id"), F.col("_t").alias("_ls"))
    right = tagged.select(F.col(item).alias("right_id"), F.col("_t").alias("_rs"))
    agree = F.size(F.array_intersect("_ls", "_rs"))
    return (candidates.join(left, "left_id").join(right, "right_id")
            .select("left_id", "right_id", (agree / F.size("_ls")).alias("jaccard_est")))
