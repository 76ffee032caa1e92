"""Site visit analysis: validation, visit counts, site-to-site similarity and
recommendations.

Sites are compared by the sets of users who visited them (Jaccard similarity). Two set
definitions exist: every user with a visit (``membership="any"``), and only users who
came exactly once (``membership="once"``), which is how the original similarity job
built its binary vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_long
from quarry.operators import similarity as S
from quarry.operators.graph import connected_components, core_numbers
from quarry.operators.minhash import estimate_similarity, lsh_candidates, minhash_signatures
from quarry.operators.ranking import dense_index
from quarry.operators.summed_scores import rank_lists
from quarry.session import checkpoint_dir, stored
from quarry.sources.delimited import csv_scan
from quarry.sources.tables import read_table

TABLE = "site_visits"
ITEM, MEMBER = "site_id", "user_id"
TOP_K = 10
STRONG_OVERLAP = 0.5
# Sites are neighbours from this similarity on when cores are sought.
CORE_OVERLAP = 0.1


# --------------------------------------------------------------------------- validation

def read_visit_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a delimited visit file with a header; every column a string."""
    return csv_scan(spark, path, sep=sep)


def _site_value():
    return parse_long(F.col("site_id"))


def clean_visits(raw: DataFrame) -> DataFrame:
    """Rows with an integer site id (optional sign, ASCII digits, 64-bit) and a user.

    ``0103`` and ``103`` are one site; user ids are kept exactly, the empty string too.
    Times read as text become timestamps, NULL where they can't be read.
    """
    site = _site_value()
    cols = [site.alias("site_id"), F.col("user_id")]
    kinds = dict(raw.dtypes)
    cols += [F.col(c).try_cast("timestamp").alias(c) if kinds[c] == "string" else F.col(c)
             for c in ("visited_at", "logged_at") if c in kinds]
    return raw.where(site.isNotNull() & F.col("user_id").isNotNull()).select(*cols)


def quarantined_visits(raw: DataFrame) -> DataFrame:
    """The rows :func:`clean_visits` leaves out, raw, with what is at fault: ``site``, ``user``
    or both."""
    reason = F.concat_ws(",", F.when(_site_value().isNull(), F.lit("site")), F.when(F.col("user_id").isNull(), F.lit("user")))
    return raw.select("*", reason.alias("reason")).where(F.col("reason") != "")


# --------------------------------------------------------------------------- counts

def site_user_counts(visits: DataFrame) -> DataFrame:
    """The long-form (site, user, n) count table, checkpointed.

    Most similarity jobs read it several times (set sizes, memberships on both sides of
    the self-join, the user index); computing it once and reading the checkpoint keeps
    the visit log to a single scan and a single shuffle.
    """
    checkpoint_dir(visits.sparkSession)
    return S.member_counts(visits, ITEM, MEMBER).checkpoint(eager=True)


def user_visit_counts(visits: DataFrame) -> DataFrame:
    """One row per (site, user) with its number of visits."""
    return S.member_counts(visits, ITEM, MEMBER).withColumnRenamed("n", "n_visits")


def visitor_counts(visits: DataFrame) -> DataFrame:
    """Per site: visits, distinct visitors and visitors who came exactly once."""
    counts = S.member_counts(visits, ITEM, MEMBER)
    return counts.groupBy(ITEM).agg(
        F.sum("n").alias("n_visits"), F.count(F.lit(1)).alias("n_users"),
        F.count(F.when(F.col("n") == 1, F.lit(1))).alias("n_once_users"))


def distinct_visitors_approx(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per site: exact visits and a HyperLogLog++ estimate of distinct visitors.

    The sketch is a fixed-size register array per site and per task, merged in the
    shuffle, so a site with millions of visitors costs no more memory than a small one.
    The hash is fixed, so reruns give the same estimates.
    """
    return visits.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.approx_count_distinct(MEMBER, rsd).cast("double").alias("n_users_approx"))


# --------------------------------------------------------------------------- vectors

def user_index(visits_or_counts: DataFrame) -> DataFrame:
    """Every distinct user with its 0-based index in binary string order."""
    return dense_index(visits_or_counts, MEMBER, "user_index")


def feature_vectors(visits: DataFrame) -> DataFrame:
    """One binary sparse vector per site marking the users who visited it exactly once.

    ``size`` is the number of distinct users; ``indices`` ascend. Sites whose users all
    came twice or more keep an empty vector.
    """
    counts = site_user_counts(visits)
    index = user_index(counts)
    n_users = index.count()
    once = counts.where(F.col("n") == 1).join(index, MEMBER)
    vectors = once.groupBy(ITEM).agg(F.array_sort(F.collect_list("user_index")).alias("indices"))
    sites = counts.select(ITEM).distinct()
    indices = F.coalesce(F.col("indices"), F.array().cast("array<int>"))
    return sites.join(vectors, ITEM, "left").select(
        ITEM, F.lit(n_users).cast("int").alias("size"), indices.alias("indices"),
        F.transform(indices, lambda _: F.lit(1.0)).alias("values"))


# Users in one block of the count matrix.
MATRIX_BLOCK_USERS = 1 << 16


def user_postings(visits: DataFrame) -> DataFrame:
    """Inverted index of the site vectors: one row per site and set user index."""
    counts = site_user_counts(visits)
    index = user_index(counts)
    return (counts.where(F.col("n") == 1).join(index, MEMBER)
            .select(ITEM, "user_index", MEMBER))


def count_matrix(visits: DataFrame, block_users: int = MATRIX_BLOCK_USERS) -> DataFrame:
    """Site by user count matrix in sparse blocks: per site and block of ``block_users``
    user indexes (binary order of user ids), the users who came and how often.

    ``counts[k]`` belongs to ``user_index[k]``; every other cell is zero. The size follows the
    visits, not sites times users, and a busy site's row is split over many blocks.
    """
    counts = site_user_counts(visits)
    cells = counts.join(user_index(counts), MEMBER)
    rows = cells.groupBy(ITEM, F.floor(F.col("user_index") / block_users).cast("int").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("user_index", "n"))).alias("_c"))
    return rows.select(ITEM, "block", F.col("_c.user_index").alias("user_index"), F.col("_c.n").alias("counts"))


def pivot_counts(visits: DataFrame, users: list[str]) -> DataFrame:
    """Wide form for a known, small list of users: one zero-filled column per user.

    Columns follow ``users``; pass them sorted as strings to reproduce a discovered
    pivot. The list must be given, so no distinct values are collected on the driver.
    """
    return visits.groupBy(ITEM).pivot(MEMBER, users).count().na.fill(0)


# --------------------------------------------------------------------------- similarity

def overlap_scores(visits: DataFrame, counts: DataFrame | None = None, membership: str = "any") -> DataFrame:
    """Jaccard for ordered pairs of sites whose sets share a visitor: all visitors, or with
    ``membership="once"`` those who came exactly once."""
    counts = site_user_counts(visits) if counts is None else counts
    pairs = S.candidate_pairs(S.memberships(counts, ITEM, MEMBER, membership), ITEM, MEMBER)
    return S.jaccard_scores(pairs, S.set_sizes(counts, ITEM, membership), ITEM)


def candidate_pairs(visits: DataFrame) -> DataFrame:
    """Ordered site pairs sharing at least one visitor, with the number shared."""
    counts = site_user_counts(visits)
    return S.candidate_pairs(S.memberships(counts, ITEM, MEMBER), ITEM, MEMBER)


def similarity_all_pairs(visits: DataFrame, membership: str = "once",
                         empty: float | None = float("nan")) -> DataFrame:
    """Jaccard for every ordered pair of distinct sites, zero scores included.

    Overlapping pairs are scored from shared counts; the rest are 0.0, or ``empty`` when
    both sets are empty: NaN by default, or NULL with ``empty=None``, which keeps such
    pairs out of threshold filters (Spark orders NaN above every number).
    """
    counts = site_user_counts(visits)
    sizes = S.set_sizes(counts, ITEM, membership)
    shared = S.candidate_pairs(S.memberships(counts, ITEM, MEMBER, membership), ITEM, MEMBER)
    everything = S.all_ordered_pairs(sizes.select(ITEM), ITEM)
    left = sizes.select(F.col(ITEM).alias("left_id"), F.col("size").alias("_ls"))
    right = sizes.select(F.col(ITEM).alias("right_id"), F.col("size").alias("_rs"))
    k = F.coalesce(F.col("n_shared"), F.lit(0))
    union = F.col("_ls") + F.col("_rs") - k
    scored = (everything.join(shared, ["left_id", "right_id"], "left")
              .join(left, "left_id").join(right, "right_id"))
    return scored.select("left_id", "right_id",
                         F.when(union == 0, F.lit(empty).cast("double")).otherwise(k / union).alias("jaccard"))


def top_similar(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each site, its ``k`` most similar sites (jaccard descending, id ascending).

    The window partitions by site over scored pairs, at most one row per other site.
    """
    order = Window.partitionBy("left_id").orderBy(F.col("jaccard").desc(), F.col("right_id").asc())
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("left_id").alias("site_id"), F.col("rank").cast("int").alias("rank"),
                    F.col("right_id").alias("similar_id"), "jaccard"))


def pairs_above(scores: DataFrame, threshold: float = STRONG_OVERLAP) -> DataFrame:
    """Unordered pairs with Jaccard of at least ``threshold``, compared exactly on counts."""
    from fractions import Fraction
    frac = Fraction(threshold).limit_denominator(1_000_000)
    union = F.col("left_size") + F.col("right_size") - F.col("n_shared")
    exact = F.col("n_shared") * F.lit(frac.denominator) >= union * F.lit(frac.numerator)
    return (scores.where((F.col("left_id") < F.col("right_id")) & exact)
            .select("left_id", "right_id", "jaccard"))


def similarity_clusters(visits: DataFrame, threshold: float = STRONG_OVERLAP) -> DataFrame:
    """Connected components of sites linked by Jaccard of at least ``threshold``."""
    edges = pairs_above(overlap_scores(visits), threshold)
    nodes = visits.select(F.col(ITEM).alias("id")).distinct()
    labels = connected_components(nodes, edges, "id", "left_id", "right_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("site_id"), F.col("component").alias("cluster_id"), "cluster_size")


def similarity_cores(visits: DataFrame, threshold: float = CORE_OVERLAP) -> DataFrame:
    """How deeply each site sits among similar ones: ``site_id, n_similar, core``.

    A site in core ``k`` belongs to a group where every site has at least ``k`` similar ones. That
    tells the heart of an audience from sites that are similar to many others by chance.
    """
    checkpoint_dir(visits.sparkSession)
    edges = pairs_above(overlap_scores(visits), threshold).select("left_id", "right_id").checkpoint()
    cores = core_numbers(visits.select(ITEM), edges, ITEM, "left_id", "right_id")
    similar = edges.select(F.explode(F.array("left_id", "right_id")).alias(ITEM)).groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_similar"))
    return cores.join(similar, ITEM, "left").select(ITEM, F.coalesce("n_similar", F.lit(0)).alias("n_similar"), "core")


def _ranked(lists: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Rank new sites for the site lists ``ranked``, by the visitors that sites share in all ``lists``."""
    sizes = stored(lists.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("size")))
    shared = S.both_ways(S.shared_members(lists, "items")).select("left_id", "right_id", F.col("n_shared").alias("value"))
    return rank_lists(ranked, shared, k, sizes)


def recommendations(visits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Up to ``k`` unvisited sites per user, scored by the summed similarity to the sites
    the user visited.

    The sums are ranked where they are made (see :mod:`quarry.operators.summed_scores`): as rows,
    one per user and candidate site, they would be thousands of times the visit log. The log is
    shuffled once, into one list of numbered sites per user.
    """
    index = dense_index(visits, ITEM, "_index")
    lists = stored(visits.join(F.broadcast(index), ITEM).groupBy(F.col(MEMBER).alias("member")).agg(
        F.sort_array(F.collect_set("_index")).alias("items")))
    return _ranked(lists, lists, k).join(F.broadcast(index), F.col("item") == F.col("_index")).select(
        F.col("member").alias(MEMBER), "rank", ITEM, "score")


def recommendation_holdout(visits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Hide the site that each user found last, recommend from the remaining visits, and count
    per hidden site how many users got it back among their ``k`` recommendations.

    The log is shuffled once, by user. From then on a list of sites is known by the site hidden
    from it, so nothing has to be matched with users again.
    """
    dated = visits.where(F.col("visited_at").isNotNull())
    index = dense_index(dated, ITEM, "_index")
    first = (dated.join(F.broadcast(index), ITEM).select(MEMBER, "_index", "visited_at").repartition(MEMBER)
             .groupBy(MEMBER, "_index").agg(F.min("visited_at").alias("_first")))
    users = first.groupBy(MEMBER).agg(F.sort_array(F.collect_list("_index")).alias("_all"), F.max(F.struct("_first", "_index")).alias("_last"))
    hidden = F.when(F.size("_all") >= 2, F.col("_last._index"))
    lists = stored(users.select(hidden.alias("hidden"), "_all").select(
        F.col("hidden").cast("string").alias("member"),
        F.when(F.col("hidden").isNull(), F.col("_all")).otherwise(F.array_remove("_all", F.col("hidden"))).alias("items")))
    tested = lists.where("member IS NOT NULL")
    hits = _ranked(lists, tested, k).where(F.col("item") == F.col("member").cast("int")).select("item", F.lit(0).alias("_user"), F.lit(1).alias("_hit"))
    counts = (tested.select(F.col("member").cast("int").alias("item"), F.lit(1).alias("_user"), F.lit(0).alias("_hit")).union(hits)
              .groupBy("item").agg(F.sum("_user").alias("n_users"), F.sum("_hit").alias("n_hits")))
    return counts.join(F.broadcast(index), F.col("item") == F.col("_index")).select(
        ITEM, "n_users", "n_hits", (F.col("n_hits") / F.col("n_users")).alias("hit_rate"))


def transitions(visits: DataFrame) -> DataFrame:
    """How often visitors move from one site to the next, and the share of all moves out of it.

    A user's visits are ordered by time, then site. The order is built per week, and each week
    starts from the last site of the user's week before, so a very busy user is never sorted
    in one task.
    """
    rows = (visits.where(F.col("visited_at").isNotNull()).select(MEMBER, ITEM, "visited_at").distinct()
            .withColumn("_week", F.date_trunc("week", "visited_at")))
    inside = Window.partitionBy(MEMBER, "_week").orderBy("visited_at", ITEM)
    weeks = rows.groupBy(MEMBER, "_week").agg(F.max(F.struct("visited_at", ITEM)).alias("_end"))
    carried = F.lag(f"_end.{ITEM}").over(Window.partitionBy(MEMBER).orderBy("_week"))
    weeks = weeks.select(MEMBER, "_week", carried.alias("_carried"))
    steps = rows.withColumn("_before", F.lag(ITEM).over(inside)).join(weeks, [MEMBER, "_week"]).select(
        MEMBER, F.coalesce("_before", "_carried").alias("from_id"), F.col(ITEM).alias("to_id"))
    moves = (steps.where(F.col("from_id") != F.col("to_id")).groupBy("from_id", "to_id", MEMBER)
             .agg(F.count(F.lit(1)).alias("_n")).groupBy("from_id", "to_id")
             .agg(F.sum("_n").alias("n_moves"), F.count(F.lit(1)).alias("n_users")))
    return moves.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_id")))


def similarity_minhash(visits: DataFrame, threshold: float = STRONG_OVERLAP, seed: int = 0) -> DataFrame:
    """Approximate similarity join: pairs whose MinHash estimate reaches ``threshold``.

    Only pairs that collide in some LSH band are estimated, so the cost follows the
    number of similar pairs rather than the number of overlapping ones. The signatures are
    read four times, so they are checkpointed.
    """
    checkpoint_dir(visits.sparkSession)
    members = S.memberships(S.member_counts(visits, ITEM, MEMBER), ITEM, MEMBER)
    signatures = minhash_signatures(members, ITEM, MEMBER, seed=seed).checkpoint()
    estimated = estimate_similarity(lsh_candidates(signatures, ITEM), signatures, ITEM)
    return estimated.where(F.col("jaccard_est") >= threshold)


# --------------------------------------------------------------------------- table jobs

def _visits(spark: SparkSession, data_dir: str, balance: bool = True) -> DataFrame:
    return clean_visits(read_table(spark, data_dir, TABLE, balance))


def site_visits_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows with an integer site id and a user, typed."""
    return _visits(spark, data_dir)


def site_visits_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows without a usable site id or user, raw, with the reason."""
    return quarantined_visits(read_table(spark, data_dir, TABLE))


def site_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the visitors of each site go next."""
    return transitions(_visits(spark, data_dir))


def site_recommendations_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the recommender brings back each visitor's newest site."""
    return recommendation_holdout(_visits(spark, data_dir, balance=False))


def site_similarity_once_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard over one-time visitor sets for the ordered site pairs that overlap."""
    return overlap_scores(_visits(spark, data_dir), membership="once").select("left_id", "right_id", "jaccard")


def site_user_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per (site, user)."""
    return user_visit_counts(_visits(spark, data_dir))


def site_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: visits, distinct visitors, one-time visitors."""
    return visitor_counts(_visits(spark, data_dir))


def site_distinct_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: exact visits and approximate distinct visitors."""
    return distinct_visitors_approx(_visits(spark, data_dir))


def site_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One binary sparse vector of one-time visitors per site."""
    return feature_vectors(_visits(spark, data_dir))


def site_user_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index of the site vectors: site, user index, user id."""
    return user_postings(_visits(spark, data_dir))


def site_user_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site-by-user visit count matrix, in sparse blocks."""
    return count_matrix(_visits(spark, data_dir))


def site_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered site pairs sharing visitors, with the number shared."""
    return candidate_pairs(_visits(spark, data_dir))


def site_similarity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard of visitor sets for the ordered site pairs that overlap."""
    return overlap_scores(_visits(spark, data_dir)).select("left_id", "right_id", "jaccard")


def site_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard over one-time visitor sets for every ordered pair of sites."""
    return similarity_all_pairs(_visits(spark, data_dir), membership="once")


def site_top_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar sites of each site."""
    return top_similar(overlap_scores(_visits(spark, data_dir)))


def site_pairs_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered site pairs with Jaccard of at least one half."""
    return pairs_above(overlap_scores(_visits(spark, data_dir)))


def site_similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of sites linked by Jaccard of at least one half."""
    return similarity_clusters(_visits(spark, data_dir))


def site_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten unvisited sites per user, scored by similarity to visited sites."""
    return recommendations(_visits(spark, data_dir, balance=False))


def site_similarity_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site pairs with high visitor-set Jaccard, found by MinHash LSH."""
    return similarity_minhash(_visits(spark, data_dir))


def site_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deeply each site sits among the sites with a similar audience."""
    return similarity_cores(_visits(spark, data_dir))
