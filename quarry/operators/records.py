"""Positional records held in text lines: header removal, splitting, field access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_header_lines(lines: DataFrame, token: str, match: str = "contains",
                      col: str = "line") -> DataFrame:
    """Drop header lines.

    ``match="contains"`` drops every line holding ``token`` anywhere (case-sensitive), data
    lines included, as the exports' own readers did; ``"prefix"`` only lines starting
    with it.
    """
    c = F.col(col)
    hit = c.contains(token) if match == "contains" else c.startswith(token)
    return lines.where(~hit)


def split_fields(lines: DataFrame, pattern: str, col: str = "line", out: str = "fields") -> DataFrame:
    """Split each line on the regular expression ``pattern``, keeping trailing empty
    fields and ignoring quotes.

    The split array comes out of a one-element ``explode`` (exactly one row per line):
    a generator's output is a new attribute, so the optimizer cannot substitute the
    split into each of the many field references and filters, and every line is split
    once instead of once per field.
    """
    return lines.select("*", F.explode(F.array(F.split(F.col(col), pattern, -1))).alias(out))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based); NULL past the end of the line."""
    return F.get(fields, i)


def count_separators(c: Column, sep: str) -> Column:
    """Occurrences of the single character ``sep``."""
    return (F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit("")))).cast("int")


def apply_column_rules(df: DataFrame, rules: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """Select ``keep`` columns unchanged, then one output column per rule, in one
    projection (one input may feed several outputs)."""
    return df.select(*[F.col(c) for c in (keep or [])], *[expr.alias(name) for name, expr in rules.items()])


def serialize_records(cols: list[Column], sep: str = ";", sep_after: dict[int, str] | None = None) -> Column:
    """Join fields into one line with no quoting or escaping.

    ``sep_after`` overrides the separator that follows the field at a position. NULL
    fields would be skipped by ``concat_ws`` and shift the rest, so they must be filled
    first; with ``concat`` a NULL field makes the whole line NULL, which exposes it.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        parts.append(c)
        if i < len(cols) - 1:
            parts.append(F.lit((sep_after or {}).get(i, sep)))
    return F.concat(*parts)


def fill_nulls(df: DataFrame, value, cols: list[str] | None = None) -> DataFrame:
    """NULL strings (or numbers, for a numeric ``value``) become ``value``; empty strings
    stay as they are."""
    return df.na.fill(value, subset=cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value``."""
    return df.where(F.col(col) == value)
