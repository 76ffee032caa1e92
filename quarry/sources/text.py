"""Text lines in and out.

Exports arrive as plain text; their line order matters for record repair, so the reader
can attach each line's 0-based position within its file. Positions come from the scan's
own file splits, not from a window over the file, so a large file is still read by many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str, with_position: bool = True,
              file_col: str = "file_name", pos_col: str = "line_no", line_col: str = "line",
              file_value: str = "name") -> DataFrame:
    """Read UTF-8 text files, one row per line, with the file's name (or, with
    ``file_value="path"``, its full path) and, optionally, the line's position in it.

    Within a split, lines keep their read order, which ``monotonically_increasing_id``
    records; a split starts at ``_metadata.file_block_start``. The line count of each
    split (one row per split) gives the offset of the splits after it, so a line's
    position is its split's offset plus its rank within the split. Positions are kept
    per full path, since files in different folders may share a name; pass
    ``file_value="path"`` when such files must also stay apart downstream.
    """
    raw = mark_lines(spark.read.text(path), file_col, line_col, file_value)
    return number_lines(raw, file_col, pos_col, line_col) if with_position else raw.drop("_block", "_path")


def mark_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line",
               file_value: str = "name") -> DataFrame:
    """Lines read as text, batch or stream, with their file and what :func:`number_lines` needs."""
    label = F.col("_metadata.file_path") if file_value == "path" else F.col("_metadata.file_name")
    return lines.select(label.alias(file_col), F.col("value").alias(line_col),
                        F.col("_metadata.file_path").alias("_path"),
                        F.col("_metadata.file_block_start").alias("_block"))


def number_lines(raw: DataFrame, file_col: str = "file_name", pos_col: str = "line_no",
                 line_col: str = "line") -> DataFrame:
    """Replace the marks of :func:`mark_lines` by each line's 0-based position in its file."""
    tagged = raw.withColumn("_mid", F.monotonically_increasing_id())
    splits = tagged.groupBy("_path", "_block").agg(F.min("_mid").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (tagged.join(offsets, ["_path", "_block"])
            .select(file_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).alias(pos_col), line_col))


def write_text(df: DataFrame, path: str, col: str = "value", mode: str = "errorifexists") -> None:
    """Write one column as text lines with no header, quoting or escaping; by default the
    write fails if ``path`` exists."""
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)


def write_text_per_file(df: DataFrame, path: str, file_col: str = "file_name",
                        order_col: str = "line_no", col: str = "value",
                        mode: str = "errorifexists") -> None:
    """Write each source file's rows as one text file, in ``order_col`` order, under
    ``path/<file_col>=<name>/``.

    Rows are clustered by file and sorted within each task, so every file is written by
    one task as one sorted run; the sort spills to disk when a file is large.
    """
    ordered = df.repartition(file_col).sortWithinPartitions(file_col, order_col)
    ordered.select(F.col(file_col), F.col(col).alias("value")).write.mode(mode).partitionBy(file_col).text(path)


def write_ordered_text(df: DataFrame, path: str, order_by: list[str], num_files: int = 1,
                       col: str = "value", mode: str = "errorifexists") -> None:
    """Write lines in ``order_by`` order into ``num_files`` range-partitioned part files;
    part file ``i`` holds the ``i``-th range, so reading the parts in name order gives
    the global order."""
    ordered = df.repartitionByRange(num_files, *order_by).sortWithinPartitions(*order_by)
    ordered.select(F.col(col).alias("value")).write.mode(mode).text(path)
