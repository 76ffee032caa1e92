"""Pass long lists of search texts through the driver in parts, and keep intermediate tables
(:func:`quarry.session.stored`)."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from quarry.session import stored

__all__ = ["portions", "stored"]


def portions(items: DataFrame, count: int, size: int) -> Iterator[list[tuple[int, bytes]]]:
    """Hand out ``items`` (item_id, text) in lists of at most ``count`` items that end once they
    hold ``size`` bytes, so that any number of them can pass through the driver."""
    part, held = [], 0
    for row in items.toLocalIterator():
        part.append((row["item_id"], row["text"].encode()))
        held += len(part[-1][1])
        if len(part) >= count or held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part
