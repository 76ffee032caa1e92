"""Delimited text files with a header line, such as the monthly transfer files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_scan(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8",
             columns: Mapping[str, str] | None = None, file_name_col: str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a file or a folder of delimited files with headers; every column a string.

    No type inference takes place and values keep their spaces. Empty fields are NULL, unless
    they are quoted (``""``), which is an empty string.
    ``columns`` renames header names (which may hold spaces, slashes and accents) to
    column names and fixes their order. ``file_name_col`` adds the name of the file each
    row came from.

    A quote inside a quoted value is written twice; a backslash is an ordinary character.
    Files are split over tasks unless ``multiline`` is set, which values with line breaks
    need.
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("encoding", encoding).option("inferSchema", "false")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("multiLine", "true" if multiline else "false")
              .option("escape", '"')
              # Any value that no file holds: the default, an empty one, would match "" as well.
              .option("nullValue", "\0")
              .option("mode", "PERMISSIVE"))
    df = reader.csv(path)
    selected = []
    if file_name_col:
        selected.append(F.col("_metadata.file_name").alias(file_name_col))
    if columns:
        selected += [F.col(f"`{header}`").alias(name) for header, name in columns.items()]
    else:
        selected += [F.col(f"`{c}`") for c in df.columns]
    return df.select(*selected)


def write_delimited(df: DataFrame, path: str, sep: str = ";", encoding: str = "UTF-8",
                    header: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text with a header, keeping spaces and quoting only where
    a value holds the separator, a quote or a line break."""
    (df.write.mode(mode).option("header", "true" if header else "false").option("sep", sep)
     .option("encoding", encoding).option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("escape", '"').csv(path))
