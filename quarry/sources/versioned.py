"""A table kept as numbered versions, for idempotent upserts from micro-batches.

Each micro-batch ``b`` reads the newest committed version older than ``b``, merges its
changes and writes version ``b`` in full. A batch replayed after a failure therefore
rebuilds exactly the same version, so no change is lost or applied twice, without a
transactional table format. A version is committed once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write completed, ascending."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:012d}"


def read_before(spark: SparkSession, path: str, version: int, schema: str) -> DataFrame:
    """The newest committed version older than ``version``; empty if there is none."""
    older = [v for v in committed_versions(spark, path) if v < version]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, older[-1]))


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    versions = committed_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, versions[-1]))


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(path, version))
