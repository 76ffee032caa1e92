"""Reassembly of delimited records broken across lines.

A record holds ``width`` fields, so ``width - 1`` separators. A free-text field with a line
break splits its record over several lines; each piece is "short". Lines are reassembled
within each file, in line order:

* a line is complete when it holds at least ``width - 1`` separators;
* a segment is a run of short lines plus the complete line that ends it, so damage never
  spreads past the next complete line;
* with ``s`` the separators of the earlier lines of the same segment, a short line joins
  group ``floor(s / d)`` and the complete line group ``ceil(s / d)`` (``d = width - 1``);
* each group's lines are concatenated with nothing between them. A group holding the
  complete line, or with exactly ``d`` separators, is a record; others are rejected.

The running values come from the chunked scan of :mod:`quarry.operators.scans`, so no
file is ever gathered in one task, and the lines are read and sorted once. The segment base (the separators up to the last
complete line before a line) is a running maximum, which also decomposes by chunk because
the running separator count never decreases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.records import count_separators
from quarry.operators.scans import (
    DEFAULT_CHUNK_ROWS, chunk_offsets, chunk_windows, chunked_running_sums, local_pass,
)

QUOTE = '"'


def audit_lines(lines: DataFrame, sep: str = QUOTE, width: int = 28, header_token: str | None = None,
                col: str = "line") -> DataFrame:
    """Each line's field count (separators + 1), whether it is complete (over-wide lines
    count as complete), and whether it holds the header token."""
    n_fields = count_separators(F.col(col), sep) + 1
    cols = [n_fields.alias("n_fields"), (n_fields >= width).alias("complete")]
    if header_token is not None:
        cols.append(F.col(col).contains(header_token).alias("is_header"))
    return lines.select("*", *cols)


def _positions(lines: DataFrame, sep: str, width: int, chunk_rows: int,
               file_col: str, pos_col: str, line_col: str) -> DataFrame:
    d = width - 1
    n = count_separators(F.col(line_col), sep)
    marked = lines.withColumn("_n", n).withColumn("_complete", (F.col("_n") >= d).cast("int"))
    inside, earlier = chunk_windows(file_col, pos_col)
    # Within a chunk: the largest local inclusive separator count at an earlier complete
    # line (the count never decreases, so this is the count at the last one).
    local_incl = F.col("_local__before") + F.col("_n")
    local = local_pass(marked, file_col, pos_col,
                       {"_before": F.col("_n"), "_segment": F.col("_complete")}, chunk_rows,
                       extra={"_local_base": F.max(F.when(F.col("_complete") == 1, local_incl)).over(inside)})
    last_complete = F.max(F.when(F.col("_complete") == 1, local_incl)).alias("_last")
    chunks = chunk_offsets(local, file_col, pos_col, ["_before", "_segment"], [last_complete])
    # Across chunks: the global inclusive count at the last complete line of earlier chunks.
    chunks = chunks.withColumn("_carry", F.max(F.col("_offset__before") + F.col("_last")).over(earlier))
    placed = local.join(chunks.select(file_col, "_chunk", "_offset__before", "_offset__segment", "_carry"),
                        [file_col, "_chunk"])
    before = F.col("_offset__before") + F.col("_local__before")
    base = F.coalesce(F.col("_offset__before") + F.col("_local_base"), F.col("_carry"), F.lit(0))
    s = before - base
    group = F.when(F.col("_complete") == 1, F.ceil(s / F.lit(d))).otherwise(F.floor(s / F.lit(d)))
    return placed.select("*", (F.col("_offset__segment") + F.col("_local__segment")).alias("_segment"),
                         group.cast("long").alias("_group"))


def reassemble(lines: DataFrame, sep: str = QUOTE, width: int = 28,
               chunk_rows: int = DEFAULT_CHUNK_ROWS, file_col: str = "file_name",
               pos_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Group lines into reassembled records and rejected groups.

    Returns ``file_name, line_no`` (of the group's first line), ``n_lines``, ``value``
    (the lines concatenated in order), ``n_separators`` and ``is_record``. Each group is
    at most one record long, so the ordered concatenation is bounded per group.
    """
    d = width - 1
    placed = _positions(lines, sep, width, chunk_rows, file_col, pos_col, line_col)
    pieces = F.array_sort(F.collect_list(F.struct(F.col(pos_col), F.col(line_col))))
    groups = placed.groupBy(file_col, "_segment", "_group").agg(
        F.min(pos_col).alias(pos_col), F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.array_join(F.transform(pieces, lambda p: p[line_col]), "").alias("value"),
        F.sum("_n").cast("int").alias("n_separators"),
        F.max("_complete").alias("_has_complete"))
    is_record = (F.col("_has_complete") == 1) | (F.col("n_separators") == d)
    return groups.select(file_col, pos_col, "n_lines", "value", "n_separators", is_record.alias("is_record"))


def split_fused(lines: DataFrame, sep: str = QUOTE, width: int = 28,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, file_col: str = "file_name",
                pos_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Cut the concatenated field stream of each file into records of ``width`` fields.

    Token ``p`` of a line whose earlier lines hold ``before`` separators has the global
    field offset ``g = before + p``; it goes to record ``g div d``, field ``g mod d``
    (``d = width - 1``), and tokens that meet at a line break are glued. When ``g mod d``
    is 0 and the token is not the first of its line, it closes the previous record as its
    last field, and, unless it ends the line, also opens the next one: such a token fuses
    two fields that cannot be told apart, so it is kept in both records, flagged ``fused``.

    Returns ``file_name, record_no, line_no`` (first line), ``n_lines``, ``value``,
    ``n_fields``, ``complete`` and ``fused``.
    """
    d = width - 1
    n = count_separators(F.col(line_col), sep)
    marked = lines.withColumn("_n", n)
    scanned = chunked_running_sums(marked, file_col, pos_col, {"_before": F.col("_n")}, chunk_rows)
    tokens = scanned.select(file_col, pos_col, "_before", "_n",
                            F.posexplode(F.split(F.col(line_col), sep, -1)).alias("_p", "_token"))
    g = F.col("_before") + F.col("_p")
    boundary = (g % d) == 0
    inner = F.col("_p") > 0
    not_last = F.col("_p") < F.col("_n")

    def entry(record, fld, fused):
        return F.struct(record.cast("long").alias("record"), fld.cast("int").alias("field"),
                        fused.alias("fused"))
    closing = F.when(boundary & inner, entry(g / d - 1, F.lit(d), not_last))
    opening = F.when(boundary & (~inner | not_last), entry(g / d, F.lit(0), inner))
    plain = F.when(~boundary, entry(F.floor(g / d), g % d, F.lit(False)))
    placed = tokens.select(file_col, pos_col, "_p", "_token", F.explode(
        F.filter(F.array(closing, opening, plain), lambda e: e.isNotNull())).alias("_e"))
    fields = placed.groupBy(file_col, F.col("_e.record").alias("record_no"), F.col("_e.field").alias("_field")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(pos_col, "_p", "_token"))),
                                 lambda t: t["_token"]), "").alias("_text"),
        F.min(pos_col).alias("_first"), F.max(pos_col).alias("_last"),
        F.collect_set(pos_col).alias("_lines"), F.max(F.col("_e.fused")).alias("_fused"))
    ordered = F.array_sort(F.collect_list(F.struct("_field", "_text")))
    records = fields.groupBy(file_col, "record_no").agg(
        F.min("_first").alias(pos_col),
        F.size(F.array_distinct(F.flatten(F.collect_list("_lines")))).cast("int").alias("n_lines"),
        F.array_join(F.transform(ordered, lambda f: f["_text"]), sep).alias("value"),
        F.count(F.lit(1)).cast("int").alias("n_fields"), F.max("_fused").alias("fused"))
    return records.select(file_col, "record_no", pos_col, "n_lines", "value", "n_fields",
                          (F.col("n_fields") == width).alias("complete"), "fused")
