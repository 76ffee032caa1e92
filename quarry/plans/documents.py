"""Free-text standardisation over a large text column (``documents.text``).

The same field rules the exports use, applied to whole texts: accent folding by canonical
decomposition, and the full normalisation of the transfer cleaner. Both are single
``translate`` / ``regexp_replace`` chains, so texts of any length are processed whole and
inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import fold_accents, normalize_text
from quarry.sources.tables import read_table

TABLE = "documents"


def accent_fold(docs: DataFrame, col: str = "text") -> DataFrame:
    """Texts with accents folded out by canonical decomposition."""
    return docs.select("doc_id", fold_accents(F.col(col)).alias("text_folded"))


def text_normalize(docs: DataFrame, col: str = "text") -> DataFrame:
    """Texts cleaned by the transfer field rule."""
    return docs.select("doc_id", normalize_text(F.col(col)).alias("text_norm"))


def document_accent_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts with accents folded out."""
    return accent_fold(read_table(spark, data_dir, TABLE))


def document_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts normalised by the transfer field rule."""
    return text_normalize(read_table(spark, data_dir, TABLE))
