"""Distinct subscribers over any range of export days, from small stored summaries.

Each export day is kept as a sketch of its record ids, a few dozen kilobytes however many lines
it had. Sketches of several days merge without counting anyone twice, so every range is
answered from them alone, and a new day is added without reading earlier ones again.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.subscribers import subscriber_records
from quarry.session import checkpoint_dir

#: The power of two of a sketch's registers; 14 gives a standard error below one per cent.
SKETCH_BITS = 14
SKETCHES = "export_day date, sketch binary"


def write_day_sketches(records: DataFrame, path: str, bits: int = SKETCH_BITS) -> None:
    """Store one sketch for each export day in ``records``, replacing those of the same days.

    The day is the date between the first two ``_`` of the file name. Rows without one, or
    without a record id, are left out.
    """
    day = F.try_to_timestamp(F.regexp_extract("file_name", "^[^_]*_([0-9]{8})_", 1), F.lit("yyyyMMdd")).cast("date")
    days = (records.select(day.alias("export_day"), "record_id").where("export_day IS NOT NULL AND record_id IS NOT NULL")
            .groupBy("export_day").agg(F.hll_sketch_agg("record_id", F.lit(bits)).alias("sketch")))
    (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export_day").parquet(path))


def period_counts(sketches: DataFrame) -> DataFrame:
    """The estimated distinct subscribers of every range from one stored day to another."""
    firsts = sketches.select(F.col("export_day").alias("first_day"))
    ranges = firsts.join(sketches, F.col("first_day") <= F.col("export_day"))
    upto = Window.partitionBy("first_day").orderBy("export_day").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("first_day", F.col("export_day").alias("last_day"),
                         F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto)).cast("double").alias("n_subscribers"))


def subscriber_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribers in every range of export days, from sketches stored for the run."""
    path = f"{checkpoint_dir(spark)}/subscriber-days-{uuid4()}"
    write_day_sketches(subscriber_records(spark, data_dir), path)
    return period_counts(spark.read.schema(SKETCHES).parquet(path))
