"""How visitors move: sessions, the importance of sites, sites visited together, and who
comes back. Input: cleaned visits (see :func:`quarry.plans.sites.clean_visits`)."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.sites import ITEM, MEMBER, TABLE, clean_visits, transitions
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

SESSION_GAP_MINUTES = 30
FOLLOW = 0.85
#: Steps of the rank iteration between two checkpoints.
STEPS = 12


# --------------------------------------------------------------------------- sessions

def _merge(pieces: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join the pieces of a user's sessions that lie at most the gap apart."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.unix_micros("session_start") - F.unix_micros(reach) > gap_minutes * 60_000_000, F.lit(True))
    numbered = pieces.withColumn("_fresh", fresh.cast("int")).withColumn("_session", F.sum("_fresh").over(order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_visits").alias("n_visits"),
        F.array_distinct(F.flatten(F.collect_set("sites"))).alias("sites")).drop("_session")


def merge_within_days(pieces: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Pieces of sessions, joined where they start on the same day; input for :func:`merge_sessions`."""
    return _merge(pieces.withColumn("_day", F.to_date("session_start")), [MEMBER, "_day"], gap_minutes).drop("_day")


def merge_sessions(pieces: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Whole sessions from pieces of them: ``user_id, session_start, session_end, n_visits,
    sites``. Pieces may overlap, and may themselves come from this function.

    Pieces are first joined within the day they start on, then over the days, so that a very
    busy user is never sorted in one task.
    """
    return _merge(merge_within_days(pieces, gap_minutes), [MEMBER], gap_minutes)


def visit_pieces(visits: DataFrame) -> DataFrame:
    """Each visit as a session of its own, for :func:`merge_sessions`."""
    return visits.where("visited_at IS NOT NULL").select(
        MEMBER, F.col("visited_at").alias("session_start"), F.col("visited_at").alias("session_end"),
        F.lit(1).cast("long").alias("n_visits"), F.array(ITEM).alias("sites"))


# --------------------------------------------------------------------------- importance

def site_importance(visits: DataFrame, follow: float = FOLLOW, error: float = 1e-8) -> DataFrame:
    """The share of steps that an endless visitor spends at each site, who follows the moves of
    real visitors with probability ``follow`` and else jumps to any site.

    Up to a common factor this is the visits that start at every site alike and fade by
    ``follow`` with each move. They are added up step by step until what is still to come can't
    change any site by more than ``error``, relative to its importance.
    """
    checkpoint_dir(visits.sparkSession)
    sites = visits.select(ITEM).distinct().checkpoint()
    moves = transitions(visits).select("from_id", "to_id", (F.col("share") * follow).alias("_p"), F.lit(0.0).alias("_keep"))
    # A site also hands its sum on to itself, so that a step reads the one before it only once.
    moves = moves.union(sites.select(ITEM, ITEM, F.lit(0.0), F.lit(1.0))).checkpoint()
    # ``_sum`` holds what arrived up to the step before, ``_last`` what arrived with the latest.
    state = sites.select(F.col(ITEM).alias("from_id"), F.lit(0.0).alias("_sum"), F.lit(1.0).alias("_last"))
    while True:
        for _ in range(STEPS):
            state = (state.join(moves, "from_id").groupBy(F.col("to_id").alias("from_id"))
                     .agg(F.sum((F.col("_sum") + F.col("_last")) * F.col("_keep")).alias("_sum"), F.sum(F.col("_last") * F.col("_p")).alias("_last")))
        state = state.checkpoint()
        left, total = state.agg(F.sum("_last"), F.sum(F.col("_sum") + F.col("_last"))).first()
        if not left or left * follow / (1 - follow) < error:
            return state.select(F.col("from_id").alias(ITEM), ((F.col("_sum") + F.col("_last")) / F.lit(total)).alias("importance"))


# --------------------------------------------------------------------------- bundles

def site_bundles(visits: DataFrame, percent: int = 2) -> DataFrame:
    """Every set of two or more sites that at least ``percent`` % of all visitors have visited,
    with its visitors, their share, and how much larger it is than by chance (``lift``).

    Sets are grown from frequent sites by pattern growth, with the work divided by site.
    """
    baskets = visits.groupBy(MEMBER).agg(F.collect_set(ITEM).alias("items"))
    checkpoint_dir(visits.sparkSession)
    baskets = baskets.select("items").checkpoint()
    n_users = baskets.count()
    if not n_users:
        return visits.sparkSession.createDataFrame([], "sites array<bigint>, n_users bigint, share double, lift double")
    least = -(-percent * n_users // 100)
    model = FPGrowth(minSupport=(least - 0.5) / n_users, minConfidence=1.0).fit(baskets)
    frequent = model.freqItemsets.select(F.array_sort("items").alias("sites"), F.col("freq").alias("n_users")).checkpoint()
    alone = frequent.where(F.size("sites") == 1).select(F.col("sites")[0].alias("site"), (F.col("n_users") / n_users).alias("_one"))
    sets = frequent.where(F.size("sites") > 1)
    chance = (sets.select("sites", F.explode("sites").alias("site")).join(alone, "site")
              .groupBy("sites").agg(F.product("_one").alias("_chance")))
    share = F.col("n_users") / n_users
    return sets.join(chance, "sites").select("sites", "n_users", share.alias("share"), (share / F.col("_chance")).alias("lift"))


# --------------------------------------------------------------------------- retention

def retention(visits: DataFrame) -> DataFrame:
    """Per site and month of first visit: the visitors seen there in each later month, and their
    share of all who were new there in the first."""
    month = F.trunc("visited_at", "month")
    months = visits.where("visited_at IS NOT NULL").select(ITEM, MEMBER, month.alias("_month")).distinct()
    first = F.min("_month").over(Window.partitionBy(ITEM, MEMBER))
    later = F.months_between("_month", "first_month").cast("int")
    counts = (months.withColumn("first_month", first).groupBy(ITEM, "first_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("n_users")))
    new = F.max(F.when(F.col("months_later") == 0, F.col("n_users"))).over(Window.partitionBy(ITEM, "first_month"))
    return counts.withColumn("share", F.col("n_users") / new)


# --------------------------------------------------------------------------- table jobs

def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_visits(read_table(spark, data_dir, TABLE))


def site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance of each site, judged by the moves between sites."""
    return site_importance(_visits(spark, data_dir))


def shared_site_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of sites that at least 2% of all visitors share."""
    return site_bundles(_visits(spark, data_dir))


def site_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many new visitors of each site come back in later months."""
    return retention(_visits(spark, data_dir))
