"""Global ordering helpers that never funnel all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def dense_index(df: DataFrame, col: str, index_col: str = "index",
                num_partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``col`` with their 0-based rank in ascending order.

    Strings rank in binary (code point) order. The values are range-partitioned and
    sorted within partitions, so each task ranks its own slice; the slices are then
    offset by the sizes of the slices before them. The slice table has one row per
    partition, a bound the caller sets, so it is broadcast. The ranked slices are
    checkpointed to the shared checkpoint folder before the sizes are taken: range
    boundaries come from sampling, and the checkpoint guarantees both passes see the
    same slices.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = (values.repartitionByRange(parts, F.col(col)).sortWithinPartitions(col)
              .select(col, F.spark_partition_id().alias("_slice"),
                      F.monotonically_increasing_id().alias("_mid")))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_slice").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_slice")
            .select(col, (F.col("_offset") + local).cast("int").alias(index_col)))
