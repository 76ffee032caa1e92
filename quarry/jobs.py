"""Command-line entry points that read raw files, run a job and write its outputs.

Usage::

    python -m quarry.jobs transfers  --input DIR --output DIR
    python -m quarry.jobs subscribers --input DIR --output DIR
    python -m quarry.jobs tickets    --input DIR --output DIR
    python -m quarry.jobs sites      --input FILE_OR_DIR --output DIR
    python -m quarry.jobs stream-transfers   --input DIR --output DIR --checkpoint DIR
    python -m quarry.jobs stream-subscribers --input DIR --output DIR --checkpoint DIR
    python -m quarry.jobs stream-tickets     --input DIR --output DIR --checkpoint DIR
    python -m quarry.jobs stream-visits      --input DIR --output DIR --checkpoint DIR
    python -m quarry.jobs stream-snapshot    --input DIR --output DIR --checkpoint DIR
    python -m quarry.jobs stream-similarity  --input DIR --output DIR --checkpoint DIR
    python -m quarry.jobs stream-ticket-lines --input DIR --output DIR --checkpoint DIR
    python -m quarry.jobs stream-history     --input DIR --output DIR --checkpoint DIR

Batch outputs are Parquet tables (and text folders for the cleaned exports), one folder
per table under ``--output``; an existing folder makes the job fail rather than mix runs.
The streaming jobs run until every file present has been processed (``--follow`` keeps
them running).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import sites, subscribers, tickets, transfers
from quarry.session import build_session, use_utc
from quarry.sources.text import text_scan, write_text, write_text_per_file
from quarry.streaming import exports
from quarry.streaming import sites as site_streams
from quarry.streaming import transfers as transfer_streams


def run_transfers(spark: SparkSession, source: str, out: str) -> None:
    """Clean the transfer files and write the clean table, the quarantine and reports."""
    raw = transfers.read_transfer_files(spark, source).persist()
    transfers.clean_transfers(raw).write.mode("errorifexists").parquet(f"{out}/clean")
    transfers.invalid_rows(raw).write.mode("errorifexists").parquet(f"{out}/invalid")
    transfers.row_count(raw).write.mode("errorifexists").parquet(f"{out}/row_count")
    transfers.monthly_totals(raw).write.mode("errorifexists").parquet(f"{out}/monthly_totals")
    transfers.state_monthly_report(raw).coalesce(1).write.mode("errorifexists").parquet(f"{out}/rj_monthly")
    transfers.yearly_summary(raw).write.mode("errorifexists").parquet(f"{out}/yearly_summary")
    transfers.top_state_years(raw).coalesce(1).write.mode("errorifexists").parquet(f"{out}/top_state_years")
    transfers.file_audit(raw).write.mode("errorifexists").parquet(f"{out}/file_audit")
    raw.unpersist()


def run_subscribers(spark: SparkSession, source: str, out: str) -> None:
    use_utc(spark)
    lines = text_scan(spark, source)
    accepted = subscribers.clean_export(lines)
    write_text(accepted, f"{out}/clean_text")
    accepted.write.mode("errorifexists").parquet(f"{out}/clean")
    subscribers.export_rejects(lines).write.mode("errorifexists").parquet(f"{out}/rejects")
    records = subscribers.typed_records(lines)
    records.write.mode("errorifexists").parquet(f"{out}/records")
    subscribers.latest_versions(records).write.mode("errorifexists").parquet(f"{out}/snapshot")


def _named(rows: DataFrame) -> DataFrame:
    """Turn the path in ``file_name`` into the file's name, and keep it as ``file_path``."""
    return rows.withColumns({"file_path": F.col("file_name"), "file_name": F.element_at(F.split("file_name", "/"), -1)})


def run_tickets(spark: SparkSession, source: str, out: str) -> None:
    """Clean the ticket files twice: line by line, with short lines set apart, and as records
    repaired across line breaks. Files of one name in different folders stay apart."""
    lines = text_scan(spark, source, file_value="path")
    plain = tickets.data_lines(lines)
    _named(tickets.clean_values(plain)).write.mode("errorifexists").parquet(f"{out}/clean_lines")
    _named(tickets.short_records(plain)).write.mode("errorifexists").parquet(f"{out}/short_lines")
    groups = tickets.repaired_groups(lines).persist()
    records = groups.where("is_record").select("file_name", "line_no", "n_lines", "value")
    write_text_per_file(records, f"{out}/repaired")
    _named(groups.where("not is_record").drop("is_record")).write.mode("errorifexists").parquet(f"{out}/repair_rejects")
    cleaned = tickets.clean_values(records, col="value")
    write_text(cleaned, f"{out}/clean_text")
    _named(tickets.typed_values(records)).write.mode("errorifexists").parquet(f"{out}/records")
    groups.unpersist()


def run_sites(spark: SparkSession, source: str, out: str) -> None:
    raw = sites.read_visit_file(spark, source)
    visits = sites.clean_visits(raw).persist()
    visits.write.mode("errorifexists").parquet(f"{out}/visits")
    sites.quarantined_visits(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    scores = sites.overlap_scores(visits).persist()
    scores.select("left_id", "right_id", "jaccard").write.mode("errorifexists").parquet(f"{out}/similarity")
    once = sites.overlap_scores(visits, membership="once").select("left_id", "right_id", "jaccard")
    once.write.mode("errorifexists").parquet(f"{out}/similarity_once")
    sites.top_similar(scores).write.mode("errorifexists").parquet(f"{out}/top_similar")
    sites.recommendations(visits).write.mode("errorifexists").parquet(f"{out}/recommendations")
    scores.unpersist()
    visits.unpersist()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry.jobs")
    parser.add_argument("job", choices=["transfers", "subscribers", "tickets", "sites",
                                        "stream-transfers", "stream-subscribers",
                                        "stream-tickets", "stream-visits", "stream-snapshot",
                                        "stream-similarity", "stream-ticket-lines", "stream-history"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint")
    parser.add_argument("--follow", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"quarry-{args.job}")
    batch = {"transfers": run_transfers, "subscribers": run_subscribers,
             "tickets": run_tickets, "sites": run_sites}
    if args.job in batch:
        batch[args.job](spark, args.input, args.output)
        return
    if not args.checkpoint:
        parser.error("streaming jobs need --checkpoint")
    streams = {"stream-transfers": transfer_streams.run_monthly_totals_stream,
               "stream-subscribers": exports.run_subscriber_stream,
               "stream-tickets": exports.run_ticket_stream,
               "stream-ticket-lines": exports.run_ticket_lines_stream,
               "stream-history": exports.run_history_stream,
               "stream-visits": site_streams.run_hourly_counts_stream,
               "stream-snapshot": exports.run_snapshot_stream,
               "stream-similarity": site_streams.run_similarity_stream}
    query = streams[args.job](spark, args.input, args.output, args.checkpoint, until_done=not args.follow)
    if args.follow:
        query.awaitTermination()


if __name__ == "__main__":
    main()
