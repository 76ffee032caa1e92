"""Find credentials in text: known key shapes, and random-looking strings by entropy.

Assignments such as ``password=...``, access keys and long hexadecimal runs are matched by
pattern. Every other candidate string is measured with a sliding window: the Shannon entropy
of the characters in the window, kept up to date by adding one character and removing one.
Strings whose windows are as varied as random ones are reported, unless an allow-list
explains them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}")
#: Random strings of these classes exceed the bound in bits; words and numbers stay below it.
CLASSES = (("hex", re.compile(r"[0-9a-fA-F]+"), 2.9), ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8))
WINDOW = 20
#: Harmless strings that look random: UUIDs, words joined by hyphens, slashes or underscores, and plain words.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[A-Za-z]+(?:[-_/][A-Za-z]+)*[-_/]*|\d+")

Span = tuple[str, int, int]


def random_windows(text: str, bound: float, window: int = WINDOW) -> tuple[int, int] | None:
    """The first and last position covered by windows of ``text`` whose entropy is at least
    ``bound`` bits per character, or None."""
    size = min(window, len(text))
    counts: dict[str, int] = {}
    term = [0.0, *(n * log2(n) for n in range(1, size + 1))]
    total, first, last = 0.0, None, 0
    for i, char in enumerate(text):
        if i >= size:
            gone = text[i - size]
            counts[gone] -= 1
            total += term[counts[gone]] - term[counts[gone] + 1]
        counts[char] = counts.get(char, 0) + 1
        total += term[counts[char]] - term[counts[char] - 1]
        if i >= size - 1 and log2(size) - total / size >= bound:
            first = i - size + 1 if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def find_secrets(text: str) -> list[Span]:
    """Every secret in ``text`` as (kind, start, end), ordered by start, then by kind.

    Matches of one kind never overlap; an entropy span is left out where a pattern already
    covers part of it.
    """
    spans: list[Span] = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((a, b) for _, a, b in spans)
    starts, reach = [a for a, _ in known], list(accumulate((b for _, b in known), max))
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if ALLOWED.fullmatch(m[0]) or (before and reach[before - 1] > m.start()):
            continue
        bound = next(bits for _, shape, bits in CLASSES if shape.fullmatch(m[0]))
        if found := random_windows(m[0], bound):
            spans.append(("entropy", m.start() + found[0], m.start() + found[1]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document with its secrets as an array of ``(kind, start, end)``.

    Positions count code points, the end is exclusive. A null or empty text has none. Rows
    are scanned independently, so repeated rows and null ids come back as they are.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t or "")]
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "secrets"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(id_column, "text")
            .mapInArrow(run, f"id {kind}, secrets array<struct<kind string, start int, end int>>")
            .withColumnRenamed("id", id_column))


def digest_secrets(found: DataFrame) -> DataFrame:
    """Counts per kind, the digest of the pattern matches and all spans as text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = [f"{s['kind']}:{s['start']}:{s['end']}" for s in spans]
                kinds = [s["kind"] for s in spans]
                base = ",".join(t for t, k in zip(text, kinds, strict=True) if k != "entropy")
                rows.append({"doc_id": key, **{f"n_{k}": kinds.count(k) for k in KINDS},
                             "base_sha256": sha256(base.encode()).hexdigest(), "spans": ",".join(text)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS),
                        ("base_sha256", pa.string()), ("spans", pa.string())])
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return found.mapInArrow(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the pattern matches, all spans."""
    return digest_secrets(scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet")))
