"""Ordered running aggregates that scale: a two-level scan over fixed-size chunks.

A window ordered over a whole file would send the file to one task. Here each row belongs
to a chunk of ``chunk_rows`` consecutive positions; one window pass inside each chunk
computes the local running values, a small per-chunk table carries them across chunks,
and one join puts the two together. Only the chunk table (one row per chunk) is scanned
in order per file.

The per-row result of the window pass feeds both the chunk table and the final join, so
it is checkpointed to the shared checkpoint folder: the input is read and sorted once,
and a lost executor does not force the pass to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

DEFAULT_CHUNK_ROWS = 1 << 16


def chunk_windows(by: str, order: str) -> tuple[Window, Window]:
    """The window over earlier rows of a chunk, and over earlier chunks of a group."""
    inside = Window.partitionBy(by, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return inside, earlier


def local_pass(df: DataFrame, by: str, order: str, values: dict[str, Column],
               chunk_rows: int = DEFAULT_CHUNK_ROWS, extra: dict[str, Column] | None = None,
               materialize: bool = True) -> DataFrame:
    """Add ``_chunk``, ``_v_<name>`` (each value) and ``_local_<name>`` (its sum over the
    earlier rows of the chunk), then the ``extra`` window columns, and checkpoint."""
    inside, _ = chunk_windows(by, order)
    chunk = F.floor(F.col(order) / F.lit(chunk_rows)).cast("long")
    base = df.withColumn("_chunk", chunk).withColumns({f"_v_{k}": v for k, v in values.items()})
    local = base.withColumns({f"_local_{k}": F.coalesce(F.sum(f"_v_{k}").over(inside), F.lit(0))
                              for k in values})
    if extra:
        local = local.withColumns(extra)
    if materialize:
        checkpoint_dir(df.sparkSession)
        local = local.checkpoint(eager=True)
    return local


def chunk_offsets(local: DataFrame, by: str, order: str, names: list[str],
                  extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per chunk with ``_offset_<name>``, the sum over all earlier chunks, plus any
    ``extra_aggs`` of the chunk."""
    _, earlier = chunk_windows(by, order)
    totals = local.groupBy(by, "_chunk").agg(
        *[F.sum(f"_v_{k}").alias(f"_total_{k}") for k in names], *(extra_aggs or []))
    return totals.withColumns({f"_offset_{k}": F.coalesce(F.sum(f"_total_{k}").over(earlier), F.lit(0))
                               for k in names})


def chunked_running_sums(df: DataFrame, by: str, order: str, values: dict[str, Column],
                         chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add, for each ``name -> expr`` of ``values``, the sum of ``expr`` over the rows of
    the same ``by`` group that come strictly before this row in ``order`` (an integer
    position)."""
    local = local_pass(df, by, order, values, chunk_rows)
    offsets = chunk_offsets(local, by, order, list(values))
    joined = local.join(offsets.select(by, "_chunk", *[f"_offset_{k}" for k in values]), [by, "_chunk"])
    return joined.withColumns({k: F.col(f"_offset_{k}") + F.col(f"_local_{k}") for k in values})
