"""Visit-log streams: site similarity kept current, and hourly visit counts.

The landing folder receives Parquet files of visit rows in the order the log received
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import similarity as S
from quarry.plans.sites import ITEM, MEMBER, clean_visits
from quarry.plans.traffic import merge_sessions, merge_within_days, visit_pieces
from quarry.sources import changelog
from quarry.streaming.common import file_stream, run_batches

VISITS_SCHEMA = "site_id string, user_id string, visited_at timestamp, logged_at timestamp"
MEMBERS_SCHEMA = "site_id bigint, user_id string"
SHARED_SCHEMA = "left_id bigint, right_id bigint, n_shared bigint"
SESSIONS_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, n_visits bigint, sites array<bigint>"
COUNTS_SCHEMA = "site_id bigint, window_start timestamp, user_id string, n bigint"


def _new_shares(before: DataFrame, added: DataFrame) -> DataFrame:
    """How many more users each ordered pair of sites shares once ``added`` joins ``before``."""
    known = before.join(added.select(MEMBER).distinct(), MEMBER, "left_semi")
    others = known.select(MEMBER, F.col(ITEM).alias("right_id"), F.lit(False).alias("_new")).union(
        added.select(MEMBER, ITEM, F.lit(True)))
    pairs = added.select(MEMBER, F.col(ITEM).alias("left_id")).join(others, MEMBER).where(F.col("left_id") != F.col("right_id"))
    # Two new members meet in both directions, a new and a known one only in one.
    turned = F.struct(F.col("right_id").alias("left_id"), F.col("left_id").alias("right_id"))
    both = F.when(F.col("_new"), F.array(F.struct("left_id", "right_id"))).otherwise(F.array(F.struct("left_id", "right_id"), turned))
    return pairs.select(F.explode(both).alias("_p")).groupBy("_p.left_id", "_p.right_id").agg(F.count(F.lit(1)).alias("n_shared"))


def run_similarity_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                          checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Keep overlap Jaccard scores current as visit rows arrive.

    A batch writes the (site, user) memberships it adds and how many more users each pair of
    sites shares through them; only users with a new membership are looked up. Set sizes,
    shared counts and scores are added up from all batches on reading.
    """
    members_dir, shared_dir = f"{output_dir}/members", f"{output_dir}/shared"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = clean_visits(batch).select(ITEM, MEMBER).distinct()
        before = changelog.read_batches(spark, members_dir, MEMBERS_SCHEMA, before=batch_id).drop("_batch")
        added = fresh.join(before, [ITEM, MEMBER], "left_anti")
        changelog.write_batch(added, members_dir, batch_id)
        added = spark.read.schema(MEMBERS_SCHEMA).parquet(changelog.batch_folder(members_dir, batch_id))
        changelog.write_batch(_new_shares(before, added), shared_dir, batch_id)
    stream = file_stream(spark, landing_dir, "parquet", VISITS_SCHEMA)
    return run_batches(stream, handle, checkpoint, until_done)


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    shared = (changelog.read_batches(spark, f"{output_dir}/shared", SHARED_SCHEMA)
              .groupBy("left_id", "right_id").agg(F.sum("n_shared").alias("n_shared")))
    sizes = S.set_sizes(changelog.read_batches(spark, f"{output_dir}/members", MEMBERS_SCHEMA), ITEM)
    return S.jaccard_scores(shared, sizes, ITEM).select("left_id", "right_id", "jaccard")


def run_hourly_counts_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                             checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Append each batch's visits per site, hour and user as that batch's rows.

    No state is held between batches and no row is ever too late: a visit counts whenever it
    arrives, and one with a wrong time far ahead harms no other. A replayed batch overwrites
    its own rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = clean_visits(batch).where(F.col("visited_at").isNotNull())
        counts = valid.groupBy(ITEM, F.date_trunc("hour", "visited_at").alias("window_start"), MEMBER).agg(
            F.count(F.lit(1)).alias("n"))
        changelog.write_batch(counts, output_dir, batch_id)
    return run_batches(file_stream(spark, landing_dir, "parquet", VISITS_SCHEMA), handle, checkpoint, until_done)


def read_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Visits and distinct visitors per site and hour, over all batches so far."""
    users = (changelog.read_batches(spark, output_dir, COUNTS_SCHEMA)
             .groupBy(ITEM, "window_start", MEMBER).agg(F.sum("n").alias("n")))
    return users.groupBy(ITEM, "window_start").agg(
        F.sum("n").alias("n_visits"), F.count(F.lit(1)).alias("n_users"))


def run_sessions_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                        checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Write the sessions that each batch's visits form among themselves within a day.

    A session may go on past midnight, and a late visit may lengthen a session of an earlier batch
    or join two of them. That is settled on reading, so no visit is ever too late and a batch costs only its own rows. A replayed
    batch overwrites its own sessions.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(merge_within_days(visit_pieces(clean_visits(batch))), output_dir, batch_id)
    return run_batches(file_stream(spark, landing_dir, "parquet", VISITS_SCHEMA, max_files=None), handle, checkpoint, until_done)


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every user's sessions over all batches so far."""
    pieces = changelog.read_batches(spark, output_dir, SESSIONS_SCHEMA).drop("_batch")
    return merge_sessions(pieces).select(MEMBER, "session_start", "session_end", "n_visits", F.size("sites").cast("long").alias("n_sites"))
