"""Session helpers: the settings the jobs rely on and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects. Timestamps are rendered and parsed in UTC; adaptive query
# execution coalesces small shuffles and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoints are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Epoch and ISO timestamps are rendered as UTC wall-clock text; Spark formats timestamps
    in the session zone, so every job that renders or parses timestamps calls this first.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, taken from the session.

    ``spark.checkpoint.dir`` names a folder every executor can reach. When the context has
    no checkpoint folder yet but the setting is present, it is applied to the context. A
    local session without the setting gets a scratch folder; a cluster session without it
    is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured and sc.master.startswith("local"):
        # A local session runs on one machine, so a folder of its own is shared by all tasks.
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder that all executors can "
            "reach, for example --conf spark.checkpoint.dir=hdfs:///checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet under the checkpoint folder and read it back.

    Like a checkpoint it is computed once and survives lost executors, but it takes less room
    and later steps read only the columns they need.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid4()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
