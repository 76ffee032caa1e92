"""Ordering of report rows: by period, and the top ``k`` overall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_by_period(df: DataFrame, year: str = "year", month: str = "month",
                   tie_break: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """Year and month ascending with NULL first, then the tie-break columns."""
    ordered = df.orderBy(F.col(year).asc_nulls_first(), F.col(month).asc_nulls_first(),
                         *[F.col(c).asc() for c in (tie_break or [])])
    return ordered.limit(limit) if limit else ordered


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``; ``orderBy`` then ``limit`` plans as a single
    top-k operator, so the rows are never fully sorted."""
    return df.orderBy(*order).limit(k)
