"""Encode documents to token ids by reusing content-defined chunks, and decode them again.

Texts are cut where a rolling hash of the next bytes says so, at white space. The cuts
depend on the content alone, so a passage that many documents share falls into the same
chunks everywhere and a worker encodes it once. A cut may separate what the tokenizer would
have joined; the words on both sides of each cut are therefore encoded together as well,
and where that disagrees with the two parts, the chunks are merged and encoded again until
every remaining join agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.tokenizer_files import load_tokenizer, tokenizer_path
from quarry.llm.words import BLANKS, mix, text_slices

WORD_TOKENIZER = "word_bpe_49k.json"
#: One in so many blanks is a cut, about 400 bytes apart in prose.
CUT_EVERY = 64
#: Entries that a worker keeps of words and of joins; a full table starts afresh.
TABLE_ROWS = 300_000
#: A chunk and its ids take about ten times the room of a word, so fewer are kept.
CHUNKS_PER_ROW = 0.1
#: One call to the tokenizer takes so many short texts, with this word between them.
PACKED, BETWEEN = 256, b"~"
#: Texts that the tokenizer takes at a time: its results need far more room than their ids.
AT_ONCE = 64


def cut_chunks(texts: list[bytes], every: int = CUT_EVERY) -> list[list[bytes]]:
    """Cut each text in front of the blanks whose following eight bytes hash to 0 modulo
    ``every``. The chunks of a text join up to exactly that text."""
    data = np.frombuffer(b"".join(texts) + bytes(8), dtype=np.uint8)
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    blanks = np.flatnonzero(BLANKS[data[:-8]])
    cuts = blanks[mix(eights[blanks]) % np.uint64(every) == 0]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    bounds = np.searchsorted(cuts, offsets)
    chunks = []
    for i, text in enumerate(texts):
        own = [0, *(c for c in (cuts[bounds[i]:bounds[i + 1]] - offsets[i]).tolist() if c), len(text)]
        chunks.append([text[a:b] for a, b in pairwise(own)])
    return chunks


class ChunkEncoder:
    """Ids of chunks, packed as little-endian unsigned 32-bit integers.

    With ``by_word``, for tokenizers that drop white space, a new chunk is assembled from its
    words, each encoded once; otherwise the tokenizer encodes each new chunk itself.
    """

    def __init__(self, path: str, by_word: bool = True, table_rows: int = TABLE_ROWS):
        self.tokenizer, self.by_word, self.table_rows = load_tokenizer(path), by_word, table_rows
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.joins: dict[tuple[bytes, bytes], bool] = {}

    def _library(self, texts: list[bytes]) -> list[bytes]:
        out: list[bytes] = []
        for a in range(0, len(texts), AT_ONCE):
            found = self.tokenizer.encode_batch_fast([t.decode() for t in texts[a:a + AT_ONCE]], add_special_tokens=False)
            out += [np.array(e.ids, dtype="<u4").tobytes() for e in found]
        return out

    def _short(self, texts: list[bytes]) -> list[bytes]:
        """Encode words or pairs of words, many to a call where white space separates them."""
        if not self.by_word:
            return self._library(texts)
        out: dict[int, bytes] = {}
        alone = [i for i, t in enumerate(texts) if BETWEEN in t]
        out.update(zip(alone, self._library([texts[i] for i in alone]), strict=True))
        rest = [i for i in range(len(texts)) if i not in out]
        mark = np.frombuffer(self._library([BETWEEN])[0], dtype="<u4")[0]
        groups = [rest[i:i + PACKED] for i in range(0, len(rest), PACKED)]
        packed = self._library([(b" " + BETWEEN + b" ").join(texts[i] for i in own) for own in groups])
        for own, ids in zip(groups, packed, strict=True):
            ids = np.frombuffer(ids, dtype="<u4")
            ends = [*np.flatnonzero(ids == mark).tolist(), len(ids)]
            out.update((i, ids[a + 1:b].tobytes()) for i, a, b in zip(own, [-1, *ends], ends, strict=False))
        return [out[i] for i in range(len(texts))]

    def _learn(self, table: dict[bytes, bytes], texts: set[bytes]) -> None:
        new = list(texts.difference(table))
        table.update(zip(new, self._short(new), strict=True))

    def _encode(self, chunks: set[bytes]) -> None:
        new = chunks.difference(self.chunks)
        if not self.by_word:
            return self._learn(self.chunks, new)
        words = {chunk: chunk.split() for chunk in new}
        self._learn(self.words, set().union(*words.values()))
        self.chunks.update({c: b"".join(map(self.words.__getitem__, own)) for c, own in words.items()})

    def _check(self, joins: set[tuple[bytes, bytes]]) -> None:
        """Note for each pair of neighbouring texts whether encoding them together agrees."""
        new = list(joins.difference(self.joins))
        parts = self.words if self.by_word else self.chunks
        self._learn(parts, {side for pair in new for side in pair})
        together = self._short([a + b for a, b in new])
        self.joins.update({(a, b): parts[a] + parts[b] == both for (a, b), both in zip(new, together, strict=True)})

    @staticmethod
    def _sides(left: bytes, right: bytes) -> tuple[bytes, bytes]:
        """The last word before a cut and the first after it, with the blanks between them."""
        before, after = left.rsplit(None, 1), right.split(None, 1)
        return (left[left.rindex(before[-1]):] if before else left,
                right[:right.index(after[0]) + len(after[0])] if after else right)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        for table, share in ((self.words, 1), (self.joins, 1), (self.chunks, CHUNKS_PER_ROW)):
            if len(table) > self.table_rows * share:
                table.clear()
        chunks = cut_chunks(texts)
        while True:
            self._encode({c for own in chunks for c in own})
            sides = [[self._sides(a, b) for a, b in pairwise(own)] for own in chunks]
            self._check({pair for own in sides for pair in own})
            if all(self.joins[pair] for own in sides for pair in own):
                return [b"".join(map(self.chunks.__getitem__, own)) for own in chunks]
            for i, (own, pairs) in enumerate(zip(chunks, sides, strict=True)):
                merged = own[:1]
                for chunk, pair in zip(own[1:], pairs, strict=True):
                    if self.joins[pair]:
                        merged.append(chunk)
                    else:
                        merged[-1] += chunk
                chunks[i] = merged


@cache
def chunk_encoder(path: str, by_word: bool) -> ChunkEncoder:
    """The encoder of this worker process, whose tables serve all tasks that run in it."""
    return ChunkEncoder(path, by_word)


def encode_documents(docs: DataFrame, path: str, by_word: bool = True) -> DataFrame:
    """Replace ``text`` by ``ids``: the token ids of the whole text, packed as little-endian
    unsigned 32-bit integers. All other columns stay, except an earlier ``ids``. A null or
    empty text has no ids; a text of any length is encoded in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(path, by_word)
        for part, texts in text_slices(batches):
            at = part.schema.get_field_index("text")
            columns = [c for i, c in enumerate(part.columns) if i != at]
            names = [n for i, n in enumerate(part.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(encoder.encode(texts), pa.binary())], [*names, "ids"])

    kept = docs.drop("ids")
    schema = kept.drop("text").schema.add("ids", "binary")
    return kept.mapInArrow(run, schema)


@cache
def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    return {i: tokenizer.id_to_token(i) for i in tokenizer.get_vocab(with_added_tokens=True).values()}


def decode_ids(tokenizer: Tokenizer, packed: list[bytes]) -> list[str]:
    """What the tokenizer's decoding gives for packed ids, special tokens kept. Without a decoder
    of its own it writes the tokens with spaces between them, which needs only their spellings."""
    ids = (np.frombuffer(p, dtype="<u4").tolist() for p in packed)
    if tokenizer.decoder is not None:
        return tokenizer.decode_batch(list(ids), skip_special_tokens=False)
    known = _spellings(tokenizer)
    return [" ".join([known[i] for i in own if i in known]) for own in ids]


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """Replace ``ids`` by ``text``, the tokenizer's decoding with special tokens kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for part, packed in text_slices(batches, "ids"):
            at = part.schema.get_field_index("ids")
            yield part.set_column(at, "text", pa.array(decode_ids(tokenizer, packed), pa.string()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "text string" for f in encoded.schema]
    return encoded.mapInArrow(run, ", ".join(fields))


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Per document: the number of tokens and the digests of its ids and of their decoding."""
    encoded = encode_documents(docs.select("doc_id", "text"), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_documents(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word-level vocabulary."""
    return encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path(WORD_TOKENIZER))
