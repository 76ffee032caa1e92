"""Reports about single municipalities: names that are easily confused, and lasting changes of
the money they receive. Input: transfer rows (see :mod:`quarry.plans.transfers`)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import MISSING
from quarry.plans.transfers import TABLE, clean_transfers, monthly_totals_exact
from quarry.sources.tables import read_table

#: Longer names are compared by their thirds, as leaving out letters would give too many forms.
SHORT_NAME = 40
#: Months that a level lasts at least, and the share of the whole variation that a change must save.
LEAST_MONTHS, CUT_SHARE = 6, 0.2


# --------------------------------------------------------------------------- names

def _left_out(name: Column) -> Column:
    """A name and all that is left of it without one or two of its letters."""
    size = F.length(name)
    one = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
                      lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)))
    two = F.transform(one, lambda s: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))))
    return F.array_distinct(F.concat(F.array(name), one, F.flatten(two)))


def _third(name: Column, size: Column, k: int, shift: int = 0) -> Column:
    """The ``k``-th third that a name of ``size`` letters would have, read ``shift`` letters on."""
    start, end = F.floor(size * k / 3), F.floor(size * (k + 1) / 3)
    text = F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int"))
    return F.when(start + shift >= 0, F.concat_ws(":", size.cast("string"), F.lit(str(k)), text))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of distinct ``name`` values at most two edits apart: ``name_a, name_b, distance``.

    Two such names become equal when each loses at most two letters, so they meet under one of
    these shorter forms. Of longer names, one of three parts must be untouched and at most two
    letters off its place. Only names that meet are compared.
    """
    name, size = F.col("name"), F.length("name")
    short, long = size <= SHORT_NAME + 2, size > SHORT_NAME
    own = F.when(long, F.array(*[_third(name, size, k) for k in range(3)])).otherwise(F.array().cast("array<string>"))
    others = F.when(long, F.array_compact(F.array(*[
        _third(name, size + more, k, shift) for more in range(-2, 3) for k in range(3) for shift in range(-2, 3)])))
    forms = F.when(short, _left_out(name)).otherwise(F.array().cast("array<string>"))
    left = names.select(name.alias("left"), F.explode(F.concat(forms, own)).alias("form"))
    right = names.select(name.alias("right"), F.explode(F.concat(forms, F.coalesce(others, F.array().cast("array<string>")))).alias("form"))
    met = left.join(right, "form").where("left <> right").select(
        F.least("left", "right").alias("name_a"), F.greatest("left", "right").alias("name_b")).distinct()
    return met.withColumn("distance", F.levenshtein("name_a", "name_b", 2)).where("distance BETWEEN 1 AND 2")


def name_typos(raw: DataFrame) -> DataFrame:
    """Municipality names at most two edits apart, how often each occurs, and whether they share
    a municipality code, which points to a misspelling."""
    code = F.when(~F.col("code").isin(MISSING, ""), F.col("code"))
    names = (clean_transfers(raw).select(F.col("nome_municipio").alias("name"), F.col("codigo_siafi_municipio").alias("code"))
             .where(~F.col("name").isin(MISSING, "")).groupBy("name", "code").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("name").agg(F.sum("n").alias("n_rows"), F.collect_set(code).alias("codes")))
    a, b = (names.select(*[F.col(c).alias(f"{c}_{side}") for c in names.columns]) for side in "ab")
    return (close_names(names.select("name")).join(a, "name_a").join(b, "name_b")
            .select("name_a", "name_b", "distance", "n_rows_a", "n_rows_b", F.arrays_overlap("codes_a", "codes_b").alias("same_code")))


# --------------------------------------------------------------------------- levels

def level_cuts(series: np.ndarray, least: int = LEAST_MONTHS, share: float = CUT_SHARE) -> list[int]:
    """Where the cheapest division of a series begins new stretches of at least ``least`` values.

    A division costs the squared differences from each stretch's mean, and for each cut
    ``share`` of those from the mean of all. Of equally cheap ones, the fewest cuts count, then
    the earliest.
    """
    n = len(series)
    x = series - series.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    whole = squares[-1]
    if n < 2 * least or whole <= 0:
        return []

    def cost(start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        return np.maximum(squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / np.maximum(end - start, 1), 0)

    # rest[k][s]: the least cost of the series from s on with k cuts. More than 1 / share cuts never pay.
    rest = [np.where(np.arange(n + 1) <= n - least, cost(np.arange(n + 1), n), np.inf)]
    while len(rest) * share < 1 and (len(rest) + 1) * least <= n:
        below, level = rest[-1], np.full(n + 1, np.inf)
        for s in range(n - 2 * least + 1):
            level[s] = (cost(s, np.arange(s + least, n + 1)) + below[s + least:]).min() + share * whole
        rest.append(level)
    cheapest = min(level[0] for level in rest)
    limit = cheapest + 1e-9 * max(cheapest, 1e-3 * whole)
    cuts, paid, start = [], 0.0, 0
    for left in range(next(k for k, level in enumerate(rest) if level[0] <= limit), 0, -1):
        ends = np.arange(start + least, n + 1)
        totals = paid + cost(start, ends) + share * whole + rest[left - 1][ends]
        cut = int(ends[np.flatnonzero(totals <= limit)[0]])
        paid, start = paid + float(cost(start, cut)) + share * whole, cut
        cuts.append(cut)
    return cuts


def level_shifts(raw: DataFrame) -> DataFrame:
    """The months in which a municipality's monthly total settles at a new level, with the means
    before and after. Months without a readable total count as 0."""
    clean = clean_transfers(raw).withColumnRenamed("codigo_siafi_municipio", "municipality_code").where("periodo IS NOT NULL")
    monthly = monthly_totals_exact(clean, ["municipality_code"]).select(
        "state", "municipality_code", (F.col("year") * 12 + F.col("month") - 1).alias("at"),
        F.coalesce(F.col("total_exact").cast("double"), F.lit(0.0)).alias("total"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["at"].min()
        series = np.zeros(rows["at"].max() - first + 1)
        series[rows["at"] - first] = rows["total"]
        edges = [0, *level_cuts(series), len(series)]
        means = [series[a:b].mean() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pd.DataFrame({"state": rows["state"].iloc[0], "municipality_code": rows["municipality_code"].iloc[0],
                             "at": [int(first) + c for c in edges[1:-1]], "level_before": means[:-1], "level_after": means[1:]})

    found = monthly.groupBy("state", "municipality_code").applyInPandas(
        shifts, "state string, municipality_code string, at long, level_before double, level_after double")
    month = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    return found.select("state", "municipality_code", month.alias("month"), "level_before", "level_after")


# --------------------------------------------------------------------------- table jobs

def transfers_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality names that are at most two typing errors apart."""
    return name_typos(read_table(spark, data_dir, TABLE))


def transfers_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting changes of the money that municipalities receive."""
    return level_shifts(read_table(spark, data_dir, TABLE))
