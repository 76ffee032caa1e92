"""Set similarity between items (sites) over their members (visitors).

There is no pivot and no cross product. Candidate pairs come from the list of items of each
member, so their cost is the sum of squared list lengths; very long lists are cut so that
their pairs spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pairs of a member with more items than this are made in several tasks, each for so many items.
HOT_MEMBER_DEGREE = 1000
SALT_BUCKETS = 32


def member_counts(df: DataFrame, item: str, member: str) -> DataFrame:
    """Long-form count matrix: one row per ``(item, member)`` with its number of rows."""
    return df.groupBy(item, member).agg(F.count(F.lit(1)).alias("n"))


def memberships(counts: DataFrame, item: str, member: str, membership: str = "any") -> DataFrame:
    """Distinct ``(item, member)`` pairs in each item's set.

    ``membership="any"`` keeps every member with a row; ``"once"`` keeps only members
    with exactly one row at the item.
    """
    kept = counts if membership == "any" else counts.where(F.col("n") == 1)
    return kept.select(item, member)


def set_sizes(counts: DataFrame, item: str, membership: str = "any") -> DataFrame:
    """Size of each item's set; items whose set is empty keep a size of 0."""
    cond = F.lit(True) if membership == "any" else (F.col("n") == 1)
    return counts.groupBy(item).agg(F.count(F.when(cond, F.lit(1))).alias("size"))


def shared_members(lists: DataFrame, items: str, hot_degree: int = HOT_MEMBER_DEGREE,
                   salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Pairs of items that stand in one list together, ``left_id < right_id``, with the number
    ``n_shared`` of such lists.

    ``items`` holds ascending lists of distinct values. The pairs are made where the list is, so
    only their counts are shuffled. Lists of more than ``hot_degree`` items are dealt over
    ``salt_buckets`` tasks, in parts of that many left items.
    """
    lists = lists.select(F.col(items).alias("_items"))
    length = F.size("_items")
    short = lists.where(length.between(2, hot_degree)).select("_items", F.lit(0).alias("_from"))
    long = lists.where(length > hot_degree).select(
        "_items", F.explode(F.sequence(F.lit(0), length - 1, F.lit(hot_degree))).alias("_from")).repartition(salt_buckets)
    lefts = short.union(long).select("_items", "_from", F.posexplode(F.slice("_items", F.col("_from") + 1, hot_degree)).alias("_at", "left_id"))
    pairs = lefts.select("left_id", F.explode(F.slice("_items", F.col("_from") + F.col("_at") + 2, F.size("_items"))).alias("right_id"))
    return pairs.groupBy("left_id", "right_id").agg(F.count(F.lit(1)).alias("n_shared"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair of :func:`shared_members` in both orders."""
    ends = F.array(F.struct(F.col("left_id").alias("_a"), F.col("right_id").alias("_b")),
                   F.struct(F.col("right_id").alias("_a"), F.col("left_id").alias("_b")))
    return pairs.select(F.explode(ends).alias("_e"), "n_shared").select(
        F.col("_e._a").alias("left_id"), F.col("_e._b").alias("right_id"), "n_shared")


def candidate_pairs(members: DataFrame, item: str, member: str,
                    hot_degree: int = HOT_MEMBER_DEGREE, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Ordered pairs of distinct items sharing a member, with the number shared.

    ``members`` holds distinct ``(item, member)`` pairs; see :func:`shared_members` for members
    with very many items.
    """
    lists = members.where(F.col(member).isNotNull()).groupBy(member).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return both_ways(shared_members(lists, "_items", hot_degree, salt_buckets))


def jaccard_scores(pairs: DataFrame, sizes: DataFrame, item: str) -> DataFrame:
    """Add ``jaccard = shared / (left size + right size - shared)`` to candidate pairs."""
    left = sizes.select(F.col(item).alias("left_id"), F.col("size").alias("left_size"))
    right = sizes.select(F.col(item).alias("right_id"), F.col("size").alias("right_size"))
    scored = pairs.join(left, "left_id").join(right, "right_id")
    union = F.col("left_size") + F.col("right_size") - F.col("n_shared")
    return scored.select("left_id", "right_id", "n_shared", "left_size", "right_size",
                         (F.col("n_shared") / union).alias("jaccard"))


def all_ordered_pairs(items: DataFrame, item: str) -> DataFrame:
    """Every ordered pair of distinct items, ``n * (n - 1)`` rows, without a cross join.

    Items get a dense index; each item emits the indices of its partners with
    ``sequence``, and an equi-join on the index names the partner. The work is spread by
    left item, and the output is quadratic by definition.
    """
    from quarry.operators.ranking import dense_index

    indexed = dense_index(items, item, "_idx")
    n = indexed.count()
    if n < 2:
        return indexed.sparkSession.createDataFrame([], "left_id bigint, right_id bigint")
    partners = indexed.select(F.col(item).alias("left_id"), "_idx",
                              F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_ridx"))
    partners = partners.where(F.col("_ridx") != F.col("_idx"))
    named = indexed.select(F.col(item).alias("right_id"), F.col("_idx").alias("_ridx"))
    return partners.join(named, "_ridx").select("left_id", "right_id")
