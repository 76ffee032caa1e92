"""Shared pieces of the file-stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


# Whole files taken into one batch when no number of files is given.
BATCH_BYTES = 512 << 20


def file_stream(spark: SparkSession, path: str, fmt: str, schema, max_files: int | None = 1,
                **options: str) -> DataFrame:
    """A stream over the files landing in ``path``, oldest first, ``max_files`` per batch.

    With ``None`` a batch takes the whole files that fit into ``BATCH_BYTES``, at least one. A
    batch has a fixed cost, so many small files that wait are then not paid for one by one.
    """
    limit = ("maxBytesPerTrigger", str(BATCH_BYTES)) if max_files is None else ("maxFilesPerTrigger", str(max_files))
    reader = spark.readStream.format(fmt).schema(schema).option(*limit)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def run_batches(stream: DataFrame, handler, checkpoint: str, until_done: bool = True,
                output_mode: str = "append") -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` over the stream with a checkpoint.

    With ``until_done`` the query processes every file present now and returns when done
    (an ``availableNow`` trigger); otherwise it keeps running and the caller stops it.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"
