"""Count the tokens of documents without producing their ids.

A byte-level tokenizer first splits a text into pre-tokens (a word with its leading space, a
number, a run of punctuation or blanks) and then splits each of those on its own. A worker
therefore asks the tokenizer once per distinct pre-token how many pieces it has, looks the
count up for every pre-token of every document, and adds up. Texts with characters outside
Latin are divided by the tokenizer's own splitter, all others by an equal pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.tokenizer_files import load_tokenizer, tokenizer_path
from quarry.llm.words import text_slices

BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
TABLE_ROWS = 500_000

#: The pre-tokens of the byte-level vocabulary: contractions, words, numbers, other characters, blanks.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Not among the characters that every Unicode version classes alike.
UNUSUAL = re.compile(r"[^\t-\r -~\xa1-ɏ]")


class PieceCounter:
    """Token counts of texts from a table of piece counts per distinct pre-token."""

    def __init__(self, path: str, table_rows: int = TABLE_ROWS):
        self.tokenizer, self.table_rows = load_tokenizer(path), table_rows
        self.pieces: dict[str, int] = {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pre_tokens(self, text: str) -> list[str]:
        if not UNUSUAL.search(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, texts: list[str]) -> list[int]:
        """The tokens of each text. Only texts that hold a special string are encoded whole, as
        the tokenizer looks for these before it splits."""
        if len(self.pieces) > self.table_rows:
            self.pieces.clear()
        whole = {i: t for i, t in enumerate(texts) if self.special.search(t)}
        split = [[] if i in whole else self._pre_tokens(t) for i, t in enumerate(texts)]
        new = list(set().union(*split).difference(self.pieces))
        self.pieces.update(zip(new, self._encoded(new), strict=True))
        counts = [sum(map(self.pieces.__getitem__, words)) for words in split]
        for i, n in zip(whole, self._encoded([*whole.values()]), strict=True):
            counts[i] = n
        return counts


@cache
def piece_counter(path: str) -> PieceCounter:
    """The counter of this worker process, whose table serves all tasks that run in it."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, path: str, limit: int = CONTEXT_TOKENS, id_column: str = "doc_id") -> DataFrame:
    """Per row: the id, ``n_bytes`` of UTF-8, ``n_tokens`` and whether they exceed ``limit``.
    A null or empty text has zero of both; a text of any length is counted in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(path)
        for part, texts in text_slices(batches):
            counts = counter.count([t.decode() for t in texts])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(id_column, "text")
            .mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("id", id_column))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path(BYTE_TOKENIZER))
