"""A table kept as one folder of rows per micro-batch, merged when read.

Each batch writes only what it changed, under ``batch=<id>``; a replayed batch
overwrites its own folder, so nothing is applied twice. Readers take the union of all
committed batches and reduce it as their table needs. Writes cost the size of the change,
not of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "batch="


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose write completed (``_SUCCESS`` present), ascending."""
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    path = Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and fs.exists(Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The union of committed batches (older than ``before`` when given), with the batch
    id in ``_batch``."""
    ids = [b for b in committed_batches(spark, root) if before is None or b < before]
    if not ids:
        return spark.createDataFrame([], f"{schema}, _batch bigint")
    # One scan over all committed folders; the folder name supplies the batch id.
    paths = [batch_folder(root, b) for b in ids]
    rows = spark.read.schema(f"{schema}, batch bigint").option("basePath", root).parquet(*paths)
    return rows.withColumnRenamed("batch", "_batch")
