"""Joins between points in time and the intervals that cover them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_DAYS = 30


def covering(points: DataFrame, intervals: DataFrame, keys: list[str], at: str, start: str, end: str,
             how: str = "inner", bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Join each point with the intervals of the same ``keys`` that hold it: from ``start`` until
    just before ``end``, or without end where that is NULL.

    Time is cut into buckets. A point lies in one of them and an interval in all that it meets,
    so the rows of a frequent key are spread over its buckets and only rows close in time are
    compared. An interval is laid out only as far as its keys have points. With ``how="left"``
    points without an interval stay, also those without a time.
    """
    width = bucket_days * 86_400

    def bucket(c):
        return F.floor(F.unix_seconds(c) / width)

    span = points.where(F.col(at).isNotNull()).groupBy(*keys).agg(F.min(at).alias("_low"), F.max(at).alias("_high"))
    near = intervals.join(span, keys).where((F.col(start) <= F.col("_high")) & (F.col(end).isNull() | (F.col(end) > F.col("_low"))))
    laid_out = near.withColumn("_bucket", F.explode(F.sequence(
        bucket(F.greatest(start, "_low")), bucket(F.least(end, "_high"))))).drop("_low", "_high")
    left, right = points.withColumn("_bucket", bucket(F.col(at))).alias("p"), laid_out.alias("i")
    same = [F.col(f"p.{k}") == F.col(f"i.{k}") for k in [*keys, "_bucket"]]
    inside = (F.col(f"i.{start}") <= F.col(f"p.{at}")) & (F.col(f"i.{end}").isNull() | (F.col(f"p.{at}") < F.col(f"i.{end}")))
    kept = [F.col(f"i.{c}") for c in intervals.columns if c not in keys]
    return left.join(right, [*same, inside], how).select(*[F.col(f"p.{c}") for c in points.columns], *kept)
