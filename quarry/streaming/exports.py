"""Subscriber and ticket exports cleaned as their files land.

The landing folder receives the export files as plain text, or, with ``landed="parquet"``,
as Parquet files of numbered lines (``file_name, line_no, line``). Each batch reads whole
files, ``files_per_batch`` at most or as many as fit by size, so a ticket record, which never spans files, is complete
within its batch and can be repaired there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import subscribers, tickets
from quarry.session import use_utc
from quarry.sources import changelog
from quarry.sources.text import mark_lines, number_lines
from quarry.streaming.common import batch_path, file_stream, run_batches

LINES_SCHEMA = "file_name string, line_no bigint, line string"
VALUES_SCHEMA = "file_name string, line_no bigint, value string"


def _run_exports(spark: SparkSession, landing_dir: str, handle: Callable[[DataFrame, int], None], checkpoint: str,
                 until_done: bool, landed: str, files_per_batch: int | None) -> StreamingQuery:
    """Give ``handle`` the numbered lines of each batch of export files."""
    if landed == "parquet":
        stream = file_stream(spark, landing_dir, "parquet", LINES_SCHEMA, files_per_batch)
        return run_batches(stream, handle, checkpoint, until_done)
    stream = mark_lines(file_stream(spark, landing_dir, "text", "value string", files_per_batch))
    return run_batches(stream, lambda batch, batch_id: handle(number_lines(batch), batch_id), checkpoint, until_done)


def _write_outputs(accepted: DataFrame, rejects: DataFrame, output_dir: str, batch_id: int) -> None:
    accepted = accepted.persist()
    accepted.write.mode("overwrite").parquet(batch_path(f"{output_dir}/records", batch_id))
    accepted.select("value").write.mode("overwrite").text(batch_path(f"{output_dir}/text", batch_id))
    rejects.write.mode("overwrite").parquet(batch_path(f"{output_dir}/rejects", batch_id))
    accepted.unpersist()


def run_subscriber_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                          checkpoint: str, until_done: bool = True, landed: str = "text",
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Clean subscriber export files as they land: accepted lines go to ``records`` (keyed)
    and ``text`` (the 30-field lines), rejected lines with their reason to ``rejects``."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_outputs(subscribers.clean_export(batch), subscribers.export_rejects(batch),
                       output_dir, batch_id)
    return _run_exports(spark, landing_dir, handle, checkpoint, until_done, landed, files_per_batch)


def run_ticket_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                      checkpoint: str, until_done: bool = True, landed: str = "text",
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Repair and clean ticket export files as they land; unfinished groups and records
    with fewer than 28 fields go to ``rejects``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        groups = tickets.repaired_groups(batch).persist()
        records = groups.where("is_record").select("file_name", "line_no", "n_lines", "value")
        accepted = tickets.clean_values(records, col="value")
        unfinished = groups.where(~F.col("is_record")).select(
            "file_name", "line_no", "value", F.lit("unfinished").alias("reason"))
        short = tickets.short_records(records, col="value").select(
            "file_name", "line_no", "value", F.lit("fields").alias("reason"))
        _write_outputs(accepted, unfinished.unionByName(short), output_dir, batch_id)
        groups.unpersist()
    return _run_exports(spark, landing_dir, handle, checkpoint, until_done, landed, files_per_batch)


def read_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every accepted row of the finished batches, each once."""
    return changelog.read_batches(spark, f"{output_dir}/records", VALUES_SCHEMA).drop("_batch")


def run_ticket_lines_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                            until_done: bool = True, landed: str = "text", files_per_batch: int | None = None) -> StreamingQuery:
    """Clean ticket export files line by line, without repair: cleaned lines go to ``records``
    and ``text``, lines with fewer than 28 fields to ``rejects``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = tickets.data_lines(batch)
        short = tickets.short_records(lines).select("file_name", "line_no", F.col("line").alias("value"),
                                                    F.lit("fields").alias("reason"))
        _write_outputs(tickets.clean_values(lines), short, output_dir, batch_id)
    return _run_exports(spark, landing_dir, handle, checkpoint, until_done, landed, files_per_batch)


def read_ticket_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every line of the finished batches: the cleaned text, or the raw line if not accepted."""
    rejects = changelog.read_batches(spark, f"{output_dir}/rejects", f"{VALUES_SCHEMA}, reason string")
    return (read_records(spark, output_dir).select("file_name", F.lit(True).alias("accepted"), "value")
            .union(rejects.select("file_name", F.lit(False), "value")))


SNAPSHOT_SCHEMA = ("record_id string, file_name string, line_no bigint, updated_at timestamp, "
                   "status string, plan string, simcards array<string>, area_code string, "
                   "msisdn string, tax_kind string, tax_id string, last_event timestamp")


def run_snapshot_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                        checkpoint: str, until_done: bool = True, landed: str = "text",
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Upsert each daily export file into the current subscriber snapshot.

    A batch writes, per record id, the latest version found in its own files. The current
    snapshot is the same grouped ``max`` over every batch's versions (see
    :func:`quarry.plans.subscribers.latest_versions`), so late lines never replace newer
    versions, file order does not matter, and each batch writes only its own records. A
    replayed batch overwrites its folder, so no file is applied twice.
    """
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = subscribers.typed_records(batch).select(*subscribers.SNAPSHOT_COLUMNS)
        changelog.write_batch(subscribers.latest_versions(fresh), output_dir, batch_id)
    return _run_exports(spark, landing_dir, handle, checkpoint, until_done, landed, files_per_batch)


def read_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    versions = changelog.read_batches(spark, output_dir, SNAPSHOT_SCHEMA).drop("_batch")
    return subscribers.latest_versions(versions)


VERSIONS_SCHEMA = ("record_id string, updated_at timestamp, file_name string, line_no bigint, status string, "
                   "plan string, simcards array<string>, tax_kind string, tax_id string, last_event timestamp")


def run_history_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                       until_done: bool = True, landed: str = "text", files_per_batch: int | None = None) -> StreamingQuery:
    """Add each export file's subscriber versions to the history. A batch writes only its own
    versions; when each was valid follows from all of them on reading."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(subscribers.record_versions(subscribers.typed_records(batch)), output_dir, batch_id)
    return _run_exports(spark, landing_dir, handle, checkpoint, until_done, landed, files_per_batch)


def read_history(spark: SparkSession, output_dir: str) -> DataFrame:
    return subscribers.version_history(changelog.read_batches(spark, output_dir, VERSIONS_SCHEMA).drop("_batch"))
