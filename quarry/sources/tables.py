"""Named Parquet tables inside a data folder."""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its input has fewer.

    A small input stored as one row group is read by one task, which then does all the
    row-wise work alone. Large inputs already have many more splits than cores, so for
    them this is a no-op and adds no shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        # Sessions without access to the context (remote clients) keep the input as read.
        return df
    return df if splits >= target else df.repartition(target)


def read_table(spark: SparkSession, data_dir: str, name: str, balance: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; with ``balance``, spread a small input over the
    available cores (see :func:`spread`)."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if balance else df
