"""Words of a text column as numpy arrays, without a Python object per word.

A task receives Arrow batches of whole texts. :func:`text_slices` cuts them into pieces of
bounded size, and :func:`scan` finds every word of a piece with a handful of vectorised
steps: where it starts and ends, and a 64-bit hash of its lower-cased bytes. Shingle sets,
benchmark matching, word counts and the toxicity model all start from these arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# A-Z become a-z; every other byte stays, so UTF-8 sequences stay whole.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Space and the control characters from tab to carriage return separate words.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True

#: Any ASCII character that is neither a letter nor a digit separates words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_K1 = np.uint64(0x9E3779B97F4A7C15)
_K2 = np.uint64(0xBF58476D1CE4E5B9)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(32))) * _K2
    h = (h ^ (h >> np.uint64(29))) * _K1
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts: word ``i`` is ``data[start[i]:end[i]]``, and text ``t``
    owns the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    offset: np.ndarray

    def raw(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``data[start:end]``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    eights = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    size = end - start
    h = mix(size.astype(np.uint64) + _K1)
    left, at = np.arange(len(start)), 0
    while len(left):
        rest = size[left] - at
        part = eights[start[left] + at] & _MASKS[np.minimum(rest, 8)]
        h[left] = mix((h[left] ^ part) * _K1 + np.uint64(at))
        at += 8
        left = left[rest > 8]
    return h


def scan(texts: list[bytes], separators: np.ndarray = BLANKS) -> Words:
    """Find the words of every text, lower-casing A-Z. Texts never share a word."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    offset = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    return Words(data, start, end, hash_spans(data, start, end), np.searchsorted(start, offset), offset)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words (empty with fewer words)."""
    if len(hashes) < size:
        return hashes[:0]
    count = len(hashes) - size + 1
    h = mix(hashes[:count] + np.uint64(size))
    for k in range(1, size):
        h = mix(h * _K1 + hashes[k:k + count])
    return h


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows with about ``size`` bytes of text, and hand out each
    with its texts as UTF-8 bytes (null: empty). A longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            part = batch.slice(a, b - a)
            raw = texts.slice(a, b - a).cast(pa.binary()).to_pylist()
            yield part, [t or b"" for t in raw]
