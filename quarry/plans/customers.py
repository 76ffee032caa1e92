"""Reports that need both exports, or the whole history of a subscriber: one customer list,
what support knew when a ticket was opened, and SIM cards assigned twice."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import fold_accents, java_trim
from quarry.operators.graph import connected_components
from quarry.operators.intervals import covering
from quarry.plans.subscribers import subscriber_records
from quarry.plans.tickets import opening_time, ticket_records
from quarry.session import checkpoint_dir


def card_holdings(history: DataFrame) -> DataFrame:
    """The unbroken periods in which each record held each SIM card: ``iccid, record_id,
    starts_at, ends_at``, the last being NULL while it still does.

    ``history`` has a row per version, as :func:`quarry.plans.subscribers.version_history` gives
    it. A new version that still lists the card continues the period.
    """
    listed = history.select("record_id", "valid_from", "valid_to", F.explode(F.array_distinct("simcards")).alias("iccid"))
    order = Window.partitionBy("iccid", "record_id").orderBy("valid_from")
    fresh = ~F.lag("valid_to").over(order).eqNullSafe(F.col("valid_from"))
    period = F.sum(fresh.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    last = F.max(F.struct("valid_from", "valid_to"))
    return (listed.withColumn("_period", period).groupBy("iccid", "record_id", "_period")
            .agg(F.min("valid_from").alias("starts_at"), last.alias("_last"))
            .select("iccid", "record_id", "starts_at", F.col("_last.valid_to").alias("ends_at")))


def sim_overlaps(history: DataFrame) -> DataFrame:
    """The periods in which two subscribers held the same SIM card.

    Each period is found once, from the holding that began later: at that moment the other one
    must have been going on.
    """
    held = card_holdings(history)
    later = held.select("iccid", F.col("record_id").alias("_late"), F.col("starts_at").alias("_at"), F.col("ends_at").alias("_until"))
    pairs = covering(later, held, ["iccid"], "_at", "starts_at", "ends_at").where(
        (F.col("record_id") != F.col("_late")) & ((F.col("starts_at") < F.col("_at")) | (F.col("record_id") < F.col("_late"))))
    return pairs.select("iccid", F.least("record_id", "_late").alias("left_id"), F.greatest("record_id", "_late").alias("right_id"),
                        F.col("_at").alias("starts_at"), F.least("ends_at", "_until").alias("ends_at"))


def ticket_states(tickets: DataFrame, versions: DataFrame) -> DataFrame:
    """Each ticket with the subscriber version that was valid when it was opened.

    ``versions`` are history rows with an ``email``. If several records share the e-mail, the
    version that began last counts, then the smallest record id. Tickets without an e-mail, a
    readable opening time or a valid version stay, with NULLs.
    """
    opened = tickets.select("file_name", "line_no", "protocolo", "email", opening_time(F.col("abertura")).alias("opened_at"))
    known = versions.select("email", "record_id", "valid_from", "valid_to", "status", "plan")
    found = covering(opened, known, ["email"], "opened_at", "valid_from", "valid_to", "left")
    # The smallest struct is the version with the latest start.
    best = F.min(F.struct((-F.unix_micros("valid_from")).alias("_age"), "record_id", "valid_from", "status", "plan")).alias("_v")
    return (found.groupBy("file_name", "line_no", "protocolo", "opened_at").agg(best)
            .select("file_name", "line_no", "protocolo", "opened_at", "_v.record_id", "_v.valid_from", "_v.status", "_v.plan"))


def _same_email(c: Column) -> Column:
    return F.lower(java_trim(F.upper(fold_accents(c))))


def customer_identities(records: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every record id, ticket number, tax id and e-mail with the customer it belongs to.

    Identifiers that stand in one row belong together, and so do chains of them. ``customer_id``
    is the smallest ``kind:value`` of the customer and ``customer_size`` how many there are.
    """
    def named(**values: Column) -> Column:
        parts = [F.when(v != "", F.concat(F.lit(f"{kind}:"), v)) for kind, v in values.items()]
        return F.array_compact(F.array(*parts)).alias("_ids")

    cpf = F.col("cpf")
    padded = F.when(F.length(cpf) < 11, F.lpad(cpf, 11, "0")).otherwise(cpf)
    rows = records.select(named(record=F.col("record_id"), tax_id=F.col("tax_id"), email=_same_email(F.col("email")))).union(
        tickets.select(named(ticket=F.col("protocolo"), tax_id=F.when(cpf != "", padded), email=F.col("email"))))
    rows = rows.where(F.size("_ids") > 0).distinct()
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    links = rows.select(F.col("_ids")[0].alias("src"), F.explode("_ids").alias("dst")).where("src <> dst")
    found = connected_components(rows.select(F.explode("_ids").alias("id")), links)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("customer_size"))
    colon = F.instr("id", ":")
    return found.join(sizes, "component").select(
        F.expr("left(id, instr(id, ':') - 1)").alias("kind"), F.col("id").substr(colon + 1, F.length("id")).alias("value"),
        F.col("component").alias("customer_id"), "customer_size")


def write_customer_identities(records: DataFrame, tickets: DataFrame, path: str) -> DataFrame:
    """Write the customer table to a new folder and return what it holds."""
    customer_identities(records, tickets).write.parquet(path)
    return records.sparkSession.read.parquet(path)


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer list out of both exports, written below the checkpoint folder."""
    return write_customer_identities(subscriber_records(spark, data_dir), ticket_records(spark, data_dir),
                                     f"{checkpoint_dir(spark)}/customers-{uuid4()}")
