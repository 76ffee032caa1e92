"""Monthly state totals kept current as transfer files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from quarry.plans.transfers import (
    FILE_ENCODING, FILE_SEPARATOR, HEADER_NAMES, clean_transfers, monthly_totals_exact,
)
from quarry.sources import changelog, versioned
from quarry.streaming.common import file_stream, run_batches

TOTALS_SCHEMA = "state string, year int, month int, total_exact decimal(38,2), n_rows bigint"
FILES_SCHEMA = f"source_file string, {TOTALS_SCHEMA}"
KEYS = ["state", "year", "month"]


def _file_schema() -> StructType:
    return StructType([StructField(h, StringType()) for h in HEADER_NAMES])


def transfer_file_stream(spark: SparkSession, landing_dir: str, multiline: bool = False) -> DataFrame:
    """Transfer files (``;``-separated ISO-8859-1 with a header) as they land, whole files in
    each batch, with the file name as ``source_file``."""
    raw = file_stream(spark, landing_dir, "csv", _file_schema(), max_files=None, header="true",
                      sep=FILE_SEPARATOR, encoding=FILE_ENCODING, multiLine=str(multiline).lower(), escape='"',
                      ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                      # As in batch reads, a quoted empty value is no missing one.
                      nullValue="\0")
    return raw.select(F.col("_metadata.file_name").alias("source_file"),
                      *[F.col(f"`{h}`").alias(c) for h, c in HEADER_NAMES.items()])


def merge_monthly(previous: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Upsert: months present in the batch get their totals added; others stay as they
    are. Exact decimal sums make the merge independent of file order."""
    both = previous.unionByName(batch_totals)
    return both.groupBy(*KEYS).agg(F.sum("total_exact").alias("total_exact"),
                                   F.sum("n_rows").alias("n_rows"))


def run_monthly_totals_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                              checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Keep ``output_dir`` (a versioned table of monthly totals) current as files land.

    What each file adds is kept too, so the totals after any one file can be read even when
    several files waited and were taken together.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        added = monthly_totals_exact(clean_transfers(batch), ["source_file"]).select(
            "source_file", *KEYS, F.col("total_exact").cast("decimal(38,2)").alias("total_exact"), "n_rows")
        changelog.write_batch(added, f"{output_dir}/files", batch_id)
        totals = spark.read.schema(FILES_SCHEMA).parquet(changelog.batch_folder(f"{output_dir}/files", batch_id)).drop("source_file")
        previous = versioned.read_before(spark, output_dir, batch_id, TOTALS_SCHEMA)
        versioned.write_version(merge_monthly(previous, totals).coalesce(1), output_dir, batch_id)
    return run_batches(transfer_file_stream(spark, landing_dir), handle, checkpoint, until_done)


def read_monthly_totals(spark: SparkSession, output_dir: str, after_file: str | None = None) -> DataFrame:
    """The current totals, or those after ``after_file``, as files arrive in the order of their names."""
    if after_file is None:
        current = versioned.read_latest(spark, output_dir, TOTALS_SCHEMA)
    else:
        files = changelog.read_batches(spark, f"{output_dir}/files", FILES_SCHEMA).where(F.col("source_file") <= after_file)
        current = merge_monthly(spark.createDataFrame([], TOTALS_SCHEMA), files.select(*KEYS, "total_exact", "n_rows"))
    return current.select(*KEYS, F.col("total_exact").cast("double").alias("total"), "n_rows")
