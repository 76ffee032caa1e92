"""Store a corpus as packed token ids in binary files, and read any part of it back.

Each id takes only as many bits as the vocabulary needs. A file holds the documents of one
range of ids in ascending order, as one long sequence of token ids:

    block, block, ...   ``BLOCK_IDS`` ids each (the last may be shorter), packed without gaps;
                        every block starts at a whole byte
    index               little-endian 64-bit integers: the offset of every block and the end
                        of the last; the first id of every document and the number of ids;
                        then the document ids, and a byte each that says whether there is one
    trailer             five 64-bit integers: bits per id, ids, documents, blocks, ``MAGIC``

A reader fetches the index and then only the blocks it needs, and unpacks them with a few
vectorised steps. A table beside the files, the manifest, lists the files in order. A task
that is run again writes a file of its own and only one of them gets into the manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.pretokens import pre_token_table
from quarry.llm.tokenizer_files import load_tokenizer, tokenizer_path
from quarry.llm.words import text_slices
from quarry.session import checkpoint_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: Ids in a block; a multiple of eight, so that blocks of any width end at a whole byte.
BLOCK_IDS = 1 << 14
#: Ids that a reader hands on at a time.
READ_IDS = 1 << 20
MAGIC = int.from_bytes(b"tokenids", "little")
MANIFEST = "shard int, path string, n_documents long, n_ids long"


def id_bits(vocabulary: int) -> int:
    """Bits that hold any id of a vocabulary of this size."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Write each id in ``bits`` bits, lowest bits first, without gaps."""
    groups = -(-len(ids) // 8)
    eights = np.zeros((groups, 8), dtype=np.uint64)
    eights.reshape(-1)[:len(ids)] = ids
    out = np.zeros((groups, bits), dtype=np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        moved = eights[:, k] << np.uint64(shift)
        for part in range(-(-(shift + bits) // 8)):
            out[:, byte + part] |= (moved >> np.uint64(8 * part)).astype(np.uint8)
    return out.tobytes()[:-(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    padded = np.frombuffer(data + bytes(8), dtype=np.uint8)
    eights = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    at = np.arange(count, dtype=np.uint64) * np.uint64(bits)
    mask = np.uint64((1 << bits) - 1)
    return ((eights[at >> np.uint64(3)] >> (at & np.uint64(7))) & mask).astype(np.uint32)


class TokenFileWriter:
    """Writes one file, a document at a time. Only the current block and the index are held."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits = sink, bits
        self.waiting: list[np.ndarray] = []
        self.held = self.written = self.n_ids = 0
        self.blocks, self.first = [0], [0]
        self.doc_ids: list[int] = []
        self.filled: list[bool] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id or 0)
        self.filled.append(doc_id is not None)
        self.waiting.append(ids)
        self.held += len(ids)
        self.n_ids += len(ids)
        self.first.append(self.n_ids)
        if self.held >= BLOCK_IDS:
            self._write(self.held - self.held % BLOCK_IDS)

    def _write(self, count: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        for a in range(0, count, BLOCK_IDS):
            data = pack(ids[a:min(a + BLOCK_IDS, count)], self.bits)
            self.sink.write(data)
            self.blocks.append(self.blocks[-1] + len(data))
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._write(self.held)
        for part in (self.blocks, self.first, self.doc_ids):
            self.sink.write(np.array(part, dtype="<i8").tobytes())
        self.sink.write(np.array(self.filled, dtype=np.uint8).tobytes())
        trailer = [self.bits, self.n_ids, len(self.doc_ids), len(self.blocks) - 1, MAGIC]
        self.sink.write(np.array(trailer, dtype="<i8").tobytes())
        self.sink.close()


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        self.source = store.open_input_file(inner)
        size = self.source.size()
        self.bits, self.n_ids, documents, blocks, magic = np.frombuffer(self.source.read_at(40, size - 40), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} does not hold packed token ids")
        width = 8 * (blocks + 1 + documents + 1 + documents) + documents
        index = self.source.read_at(width, size - 40 - width)
        numbers = np.frombuffer(index, "<i8", blocks + 2 * documents + 2)
        self.blocks, self.first, self.doc_ids = np.split(numbers, [blocks + 1, blocks + documents + 2])
        self.filled = np.frombuffer(index, np.uint8, documents, width - documents).astype(bool)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The token ids from ``start`` to before ``end``, from the blocks that hold them."""
        if start >= end:
            return np.zeros(0, np.uint32)
        low, high = start // BLOCK_IDS, -(-end // BLOCK_IDS)
        data = self.source.read_at(int(self.blocks[high] - self.blocks[low]), int(self.blocks[low]))
        found = unpack(data, self.bits, min(high * BLOCK_IDS, self.n_ids) - low * BLOCK_IDS)
        return found[start - low * BLOCK_IDS:end - low * BLOCK_IDS]

    def document(self, place: int) -> np.ndarray:
        """The ids of one document, by its place in the file."""
        return self.ids(int(self.first[place]), int(self.first[place + 1]))


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int | None = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending id order.

    Every document is encoded whole and closed by ``end_id``; null and empty texts consist of
    that alone. Documents without an id come first, and rows that repeat an id all stay, in an
    order given by their texts. Returns the manifest, which is also kept in the folder. The
    folder must be in a store that all executors can write to.
    """
    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner, recursive=True)
    tokenizer = load_tokenizer(path)
    largest = max(tokenizer.get_vocab_size() - 1, end_id or 0)
    bits, end = id_bits(largest + 1), np.array([] if end_id is None else [end_id], dtype=np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for part, texts in text_slices(batches):
            if writer is None:
                name = f"{folder}/ids-{TaskContext.get().partitionId():06d}-{uuid4()}.bin"
                target, inside = fs.FileSystem.from_uri(name)
                writer = TokenFileWriter(target.open_output_stream(inside), bits)
            for doc_id, ids in zip(part.column(0).to_pylist(), pre_token_table(path).encode(texts), strict=True):
                writer.add(doc_id, np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([name]),
                 pa.array([len(writer.doc_ids)], pa.int64()), pa.array([writer.n_ids], pa.int64())],
                ["shard", "path", "n_documents", "n_ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens``, and its ``ids`` as little-endian unsigned 32-bit integers."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("shard", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            file = TokenFile(row["path"])
            first = file.first
            a = 0
            while a < len(first) - 1:
                b = max(a + 1, int(np.searchsorted(first, first[a] + READ_IDS, "right")) - 1)
                ids = file.ids(int(first[a]), int(first[b])).astype("<u4").tobytes()
                offsets = (first[a:b + 1] - first[a]) * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids[a:b], mask=~file.filled[a:b]), pa.array(first[a:b] + row["base"]),
                     pa.array(np.diff(first[a:b + 1])),
                     pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(ids)])
                     .cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                a = b

    count = max(1, manifest.count())
    return files.repartition(count).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed ids and return what the files hold, with a checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/token-ids-{uuid4()}"
    manifest = write_token_files(docs, folder, tokenizer_path(BYTE_TOKENIZER))
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
