"""Token ids of whole texts from a table of the distinct pre-tokens.

A byte-level tokenizer first splits a text into pre-tokens (a word with its leading space, a
number, a run of punctuation or blanks) and then encodes each of them on its own. A worker
finds the pre-tokens of many texts at once with numpy, asks the tokenizer only for those it
has not met before, and takes the ids of all others from its table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
import regex

from quarry.llm.tokenizer_files import load_tokenizer
from quarry.llm.words import hash_spans

#: Pre-tokens that a worker keeps; a full table starts afresh.
TABLE_ROWS = 500_000
#: New pre-tokens that the tokenizer takes at a time: its results need far more room than their ids.
AT_ONCE = 4_096

_END, _SPACE, _LETTER, _NUMBER, _OTHER, _UNUSUAL = range(6)
#: Characters from here on are left to the tokenizer's own splitter.
_KNOWN = 0x250


def _kinds() -> np.ndarray:
    """The kind of each character up to the extended Latin ones. Control characters and those
    of which Unicode versions disagree are unusual."""
    kinds = np.full(_KNOWN, _UNUSUAL, dtype=np.uint8)
    for code in [*range(9, 14), *range(32, 127), *range(0xA1, _KNOWN)]:
        char = chr(code)
        kinds[code] = (_SPACE if char.isspace() else _LETTER if regex.match(r"\p{L}", char)
                       else _NUMBER if regex.match(r"\p{N}", char) else _OTHER)
    return kinds


KINDS = _kinds()
_CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of a UTF-8 text belongs to."""
    kinds = np.full(256, _UNUSUAL, dtype=np.uint8)
    kinds[:128] = KINDS[:128]
    out = kinds[data]
    lead = np.flatnonzero((data >= 0xC2) & (data <= 0xC9))
    code = ((data[lead].astype(np.int64) & 31) << 6) | (data[lead + 1] & 63)
    out[lead] = out[lead + 1] = np.where(code < _KNOWN, KINDS[np.minimum(code, _KNOWN - 1)], _UNUSUAL)
    return out


def split_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pre-tokens of texts without unusual characters: all their bytes, where each
    pre-token starts and ends, and the first pre-token of each text and one past the last.

    Runs of one kind are pre-tokens. A space goes to the run behind it, and so the last blank
    of a longer run of blanks stands apart from the others. An apostrophe at the start of a
    run takes the ending of a contraction with it.
    """
    data = np.frombuffer(b"\0".join([b"", *texts, b""]), dtype=np.uint8)
    kinds = _byte_kinds(data)
    kinds[data == 0] = _END
    starts = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    before = data[starts - 1]
    after_blank = (kinds[starts - 1] == _SPACE) & (kinds[starts] != _END)
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[starts] = True
    cuts[starts[after_blank & (before == 32)]] = False
    cuts[starts[after_blank] - 1] = True
    quotes = starts[(data[starts] == 39) & ~(after_blank & (before == 32))]
    for ending in _CONTRACTIONS:
        found = quotes[quotes + len(ending) < len(data)]
        for k, letter in enumerate(ending, 1):
            found = found[data[found + k] == letter]
        cuts[found + 1] = False
        cuts[found + 1 + len(ending)] = True
    edges = np.flatnonzero(cuts)
    inside = kinds[edges[:-1]] != _END
    start, end = edges[:-1][inside], edges[1:][inside]
    offsets = np.array([0, *accumulate(len(t) + 1 for t in texts)]) + 1
    return data, start, end, np.searchsorted(start, offsets)


class PreTokenTable:
    """The ids of pre-tokens met so far, by the hash of their bytes."""

    def __init__(self, path: str, table_rows: int = TABLE_ROWS):
        self.tokenizer, self.table_rows = load_tokenizer(path), table_rows
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(re.escape(s.encode()) for s in special) or rb"(?!)")
        self._clear()

    def _clear(self) -> None:
        self.index = pd.Index(np.zeros(0, np.uint64))
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _words(self, words: list[bytes]) -> Iterator[tuple[list[int], np.ndarray]]:
        """The ids of pre-tokens of a space and letters, and how many each has. Many of them form
        one text for the tokenizer, which splits it at the spaces and says which ids belong together."""
        for a in range(0, len(words), AT_ONCE):
            part = words[a:a + AT_ONCE]
            found = self.tokenizer.encode(b"".join(part).decode(), add_special_tokens=False)
            yield found.ids, np.bincount(found.word_ids, minlength=len(part))

    def library(self, texts: list[bytes]) -> list[list[int]]:
        """What the tokenizer itself gives for each text."""
        out: list[list[int]] = []
        for a in range(0, len(texts), AT_ONCE):
            part = [t.decode() for t in texts[a:a + AT_ONCE]]
            out += [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return out

    def _rows(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The table row of each pre-token, after adding those that are new."""
        rows = self.index.get_indexer(hashes)
        new = np.flatnonzero(rows < 0)
        if len(new):
            if len(self.index) > self.table_rows:
                self._clear()
                new = np.arange(len(hashes))
            kinds, sample = np.unique(hashes[new], return_index=True)
            at = new[sample]
            word = (data[start[at]] == 32) & (_byte_kinds(data)[np.minimum(start[at] + 1, len(data) - 1)] == _LETTER)
            order = np.argsort(~word, kind="stable")
            raw, at = data.tobytes(), at[order]
            spelled = [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
            rest = self.library(spelled[word.sum():])
            found = [*self._words(spelled[:word.sum()]), ([i for ids in rest for i in ids], [len(ids) for ids in rest])]
            self.index = self.index.append(pd.Index(kinds[order]))
            self.ids = np.concatenate([self.ids, *(np.array(ids, np.uint32) for ids, _ in found)])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate([n for _, n in found]), dtype=np.int64)])
            rows = self.index.get_indexer(hashes)
        return rows

    def _look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data, start, end, first = split_texts(texts)
        return self._rows(hash_spans(data, start, end), data, start, end), first

    def _look_up_unusual(self, text: bytes) -> np.ndarray:
        """The rows of the pre-tokens that the tokenizer's own splitter finds."""
        decoded = text.decode()
        parts = [decoded[a:b].encode() for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(decoded)]
        ends = np.array([*accumulate(map(len, parts))], dtype=np.int64)
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        starts = ends - np.array([len(p) for p in parts], dtype=np.int64)
        return self._rows(hash_spans(data, starts, ends), data, starts, ends)

    def _gather(self, rows: np.ndarray) -> np.ndarray:
        size = self.first[rows + 1] - self.first[rows]
        ends = np.cumsum(size)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[rows] - ends + size, size)]

    def _parts(self, texts: list[bytes]):
        """Ordinary texts, with the numbers of those that hold unusual characters or special
        strings, in which case they are empty here."""
        flat = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)
        odd = np.flatnonzero(_byte_kinds(flat) == _UNUSUAL)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        odd = odd[~np.isin(odd, ends)]
        held = set(np.searchsorted(ends, odd).tolist()) | {i for i, t in enumerate(texts) if self.special.search(t)}
        return [b"" if i in held else t for i, t in enumerate(texts)], sorted(held)

    def count(self, texts: list[bytes]) -> np.ndarray:
        """How many ids each text has. Only pre-tokens that are new are encoded."""
        plain, rest = self._parts(texts)
        rows, first = self._look_up(plain)
        sums = np.concatenate([[0], np.cumsum(self.first[rows + 1] - self.first[rows])])
        counts = sums[first[1:]] - sums[first[:-1]]
        for i in rest:
            if self.special.search(texts[i]):
                counts[i] = len(self.library([texts[i]])[0])
            else:
                rows = self._look_up_unusual(texts[i])
                counts[i] = (self.first[rows + 1] - self.first[rows]).sum()
        return counts

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        plain, rest = self._parts(texts)
        rows, first = self._look_up(plain)
        sums = np.concatenate([[0], np.cumsum(self.first[rows + 1] - self.first[rows])])
        out = np.split(self._gather(rows), sums[first[1:-1]])
        for i in rest:
            out[i] = (np.array(self.library([texts[i]])[0], np.uint32) if self.special.search(texts[i])
                      else self._gather(self._look_up_unusual(texts[i])))
        return out


@cache
def pre_token_table(path: str) -> PreTokenTable:
    """The table of this worker process, which serves all tasks that run in it."""
    return PreTokenTable(path)
