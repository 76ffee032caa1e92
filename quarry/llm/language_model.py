"""Score documents with a hierarchical Pitman-Yor language model of the whole corpus.

Words are drawn in restaurants, one for every context, which is the word before. All of them
share a parent, the restaurant of words without context, and its own base spells words letter
by letter, so that any text has a probability.

Every word of the training documents is a customer. Customers of a word share tables, and
each table sends one customer to the parent. Sweeps seat the customers of a word in a
restaurant again, one by one at first and in growing groups later, given the totals of the
sweep before. Predictive probabilities are averaged over several seatings.

Word pairs, restaurants, words and letter combinations are tables that grow with the corpus
and are joined. Only sums over them, and frequent entries up to a fixed number, are held in
memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.toxicity import id_remainder
from quarry.llm.words import Words, hash_spans, mix, scan, text_slices

CONCENTRATION, SPELLING_DISCOUNT = 1.0, 0.75
BURN_IN, SEATINGS = 2, 4
COUNT_SLICE = 8 << 20
#: Letters looked at together in spelling.
SPELL_ORDER = 5
#: The most entries of a table that every task holds in memory; rarer ones are joined.
COMMON = 1 << 19
#: Rows of a table that are compressed together.
DEALT_ROWS = 1 << 20
END = hash_spans(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64))[0]


def tokens_of(words: Words) -> tuple[np.ndarray, ...]:
    """The words of several texts in order, each text closed by an end token: the word (its
    number in the scan, or -1 for the end), its text and its hash."""
    word = np.insert(np.arange(len(words.hash)), words.first[1:], -1)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first) + 1)
    hashes = np.where(word < 0, END, np.append(words.hash, END)[word])
    return word, text, hashes.view(np.int64)


def pair_key(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One number for a word and its context. The same call with the key instead of the word
    gives the word back."""
    turned = context.view(np.uint64)
    return word ^ ((turned << np.uint64(21)) | (turned >> np.uint64(43))).view(np.int64)


#: The same key in Spark.
PAIR_KEY = "word ^ (shiftleft(context, 21) | shiftrightunsigned(context, 43))"


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers, the bytes of equal weight together."""
    return pa.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpack(packed: pa.ChunkedArray, sizes: list[int]) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(pa.decompress(p, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, -1).T).view("<i8")[:, 0]
            for p, n in zip(packed.to_pylist(), sizes, strict=True)]


def deal(shares: int, keys: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    """Deal sorted keys with their values over the shares: the share, its number of keys, and
    keys and values compressed. Of the keys and the first values the steps are kept."""
    share = (keys % shares).astype(np.min_scalar_type(shares))
    order = np.argsort(share, kind="stable")
    ends = np.cumsum(np.bincount(share, minlength=shares))
    columns = [v[order] for v in (keys, *values)]
    for k, (a, b) in enumerate(zip(np.append(0, ends), ends)):
        if a < b:
            yield k, b - a, *pack_columns([c[a:b] for c in columns])


def pack_columns(columns: list[np.ndarray]) -> list[bytes | None]:
    """Compress up to four columns of whole numbers or doubles."""
    columns = [c.view(np.int64) if c.dtype == np.float64 else c for c in columns]
    return [pack(np.diff(c, prepend=0) if i < 2 else c) for i, c in enumerate(columns)] + [None] * (4 - len(columns))


def unpack_columns(table: pa.Table, count: int) -> tuple[np.ndarray, ...]:
    """The first ``count`` columns of all rows, one after the other."""
    sizes = table["size"].to_pylist()
    columns = [unpack(table[name], sizes) for name in _COLUMNS[:count]]
    return tuple(np.concatenate([np.zeros(0, np.int64), *(map(np.cumsum, c) if i < 2 else c)]) for i, c in enumerate(columns))


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the values, and where in it each distinct value begins."""
    order = np.argsort(values)
    ranked = values[order]
    return order, np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])


_COLUMNS = ["keys", "first", "second", "third"]
_PACKED = {"share": pa.int32(), "size": pa.int32()} | dict.fromkeys(_COLUMNS, pa.binary())


def _spellings(words: Words, which: np.ndarray) -> pa.Array:
    """The bytes of the given words; the end token (-1) is empty."""
    start = np.append(words.start, 0)[which]
    size = np.append(words.end - words.start, 0)[which]
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = words.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
    return pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def word_counts(docs: DataFrame) -> DataFrame:
    """One row per word of the documents: its hash, its spelling and how often the training
    documents have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, size=COUNT_SLICE):
            words = scan(texts)
            word, text, hashes = tokens_of(words)
            learned = part.column(1).to_numpy(zero_copy_only=False)[text]
            kinds = pa.array(hashes).dictionary_encode()
            codes = kinds.indices.to_numpy()
            # Kinds are numbered as they come, so each is met first where the numbers reach a new height.
            sample = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [kinds.dictionary, _spellings(words, word[sample]), pa.array(np.bincount(codes, learned).astype(np.int64))],
                ["word", "spelling", "count"])

    return (docs.select("text", "train").mapInArrow(run, "word long, spelling binary, count long")
            .groupBy("word", "spelling").agg(F.sum("count").alias("count")))


def repeated_pairs(docs: DataFrame, keys: Broadcast, shares: int) -> DataFrame:
    """The words and contexts that the training documents have together more than once, and
    how often (``n``). Words are numbered as in :func:`numbers`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            _, text, hashes = tokens_of(scan(texts))
            learned = part.column(1).to_numpy(zero_copy_only=False)[text].astype(bool)
            word, context = (v[learned] for v in numbers(keys.value, hashes))
            pairs = pair_key(word, context)
            order, begin = runs(pairs)
            sample = order[begin]
            yield from _packs(_PACKED, deal(shares, pairs[sample], context[sample], np.diff(begin, append=len(order))))

    def add(table: pa.Table) -> pa.Table:
        pairs, context, n = unpack_columns(table, 3)
        order, begin = runs(pairs)
        n = np.add.reduceat(n[order], begin)
        sample, n = order[begin][n > 1], n[n > 1]
        return pa.table({"context": context[sample], "word": pair_key(pairs[sample], context[sample]), "n": n})

    return docs.select("text", "train").mapInArrow(run, _schema(_PACKED)).groupBy("share").applyInArrow(add, "context long, word long, n long")


def frequent(table: DataFrame, key: str, *values: str) -> tuple[int, tuple[np.ndarray, ...]]:
    """The rows with the highest ``seen``, at most ``COMMON``: the least ``seen`` among them, and
    their sorted keys with the values."""
    levels = table.groupBy(F.floor(8 * F.log2("seen")).alias("level")).agg(F.count("*").alias("rows"), F.min("seen").alias("least"))
    floor, held = 1 << 62, 0
    for row in levels.orderBy(F.desc("level")).collect():
        held += row["rows"]
        if held > COMMON:
            break
        floor = row["least"]
    rows = table.where(F.col("seen") >= F.lit(floor)).select(key, *values).toArrow().sort_by(key)
    return floor, tuple(rows[name].to_numpy() for name in (key, *values))


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    near = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return near, keys[near] == wanted


def numbers(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each token among the frequent words, or its hash if it is rare, and the same
    of the token before. Texts begin after an end."""
    hashes = np.append(END.view(np.int64), hashes)
    order = np.argsort(hashes)
    at, held = look_up(keys, hashes[order])
    hashes[order[held]] = at[held]
    return hashes[1:], hashes[:-1]


def _letters(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each letter (byte) of the words and their ends with the ``SPELL_ORDER - 1`` before it,
    packed into one number with the latest letter lowest, and where each word begins. Beyond
    the word there is 256."""
    offsets = _offsets(spellings)
    data = np.frombuffer(spellings.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.int64)
    offsets -= offsets[0]
    here = np.insert(data, offsets[1:], 256)
    first = offsets[:-1] + np.arange(len(spellings))
    place = np.arange(len(here)) - np.repeat(first, np.diff(np.append(first, len(here))))
    codes = here.copy()
    for back in range(1, SPELL_ORDER):
        codes += np.where(place >= back, here[np.arange(len(here)) - back], 256) * 257**back
    return codes, first


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def letter_scores(codes: DataFrame) -> DataFrame:
    """Add to each letter combination (``code``, and ``n`` training words that have it) the
    logarithm of its last letter's probability given those before it, as ``score``.

    Its restaurants seat one table per letter and context, whose customers come from the next
    longer context.
    """
    levels = [codes]
    for length in range(SPELL_ORDER - 1, 0, -1):
        levels.insert(0, stored(levels[0].groupBy((F.col("code") % 257**length).alias("code")).agg(
            F.count_if(F.col("n") > 0).alias("n"))))
    below = None
    for length, level in enumerate(levels, 1):
        same = Window.partitionBy(F.expr("code div 257"))
        level = level.withColumns({"total": F.sum("n").over(same), "kinds": F.count_if(F.col("n") > 0).over(same),
                                   "shorter": F.col("code") % 257 ** (length - 1)})
        level = level.withColumn("p0", F.lit(1 / 257)) if below is None else level.join(below, "shorter")
        own = (F.greatest(F.col("n") - SPELLING_DISCOUNT, F.lit(0.0)) + SPELLING_DISCOUNT * F.col("kinds") * F.col("p0")) / F.col("total")
        level = level.withColumn("p", F.when(F.col("total") > 0, own).otherwise(F.col("p0")))
        below = level.select(F.col("code").alias("shorter"), F.col("p").alias("p0"))
    return level.select("code", *[c for c in codes.columns if c != "code"], F.log("p").alias("score"))


def add_base(words: DataFrame) -> DataFrame:
    """Each word with its count and its probability by its spelling, as ``base``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, first = _letters(batch.column(0))
                known = np.repeat(batch.column(1).to_numpy() > 0, np.diff(np.append(first, len(codes))))
                kinds, place = np.unique(codes, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(np.bincount(place, known).astype(np.int64)),
                                                  pa.array(np.bincount(place))], ["code", "n", "seen"])

    codes = stored(words.select("spelling", "count").mapInArrow(count, "code long, n long, seen long")
                   .groupBy("code").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))
    scores = stored(letter_scores(codes))
    level, common = frequent(scores, "code", "score")
    shared = words.sparkSession.sparkContext.broadcast(common)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, score = shared.value
        for batch in batches:
            if batch.num_rows:
                codes, first = _letters(batch.column(1))
                owner = np.repeat(np.arange(batch.num_rows), np.diff(np.append(first, len(codes))))
                at, held = look_up(keys, codes)
                total = np.bincount(owner[held], score[at[held]], batch.num_rows)
                rest = np.flatnonzero(~held)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.nulls(batch.num_rows, pa.int64()), pa.array(total, pa.float64())],
                    ["word", "count", "code", "part"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[rest])), pa.array(np.zeros(len(rest), np.int64)), pa.array(codes[rest]),
                     pa.array(np.zeros(len(rest)))], ["word", "count", "code", "part"])

    parts = stored(words.select("word", "spelling", "count").mapInArrow(spell, "word long, count long, code long, part double"))
    rare = parts.where("code IS NOT NULL").join(scores.where(F.col("seen") < F.lit(level)), "code").select("word", "count", "score")
    return parts.where("code IS NULL").select("word", "count", "part").union(rare).groupBy("word").agg(
        F.sum("count").alias("count"), F.exp(F.greatest(F.sum("part"), F.lit(-600.0))).alias("base"))


def uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to 1 that depend on the seeds and the step alone, however rows are dealt."""
    return (mix(mix(seed) + np.uint64(step)) >> np.uint64(11)) * 2.0**-53


def binomial(size: np.ndarray, p: np.ndarray, seed: np.ndarray, step: int) -> np.ndarray:
    """Draw how many of ``size`` trials succeed: by inversion, or where more than 30 successes
    and failures are expected, from the normal distribution that comes close."""
    u, less = uniform(seed, step), np.minimum(p, 1 - p)
    spread = np.sqrt(-2 * np.log1p(-u)) * np.cos(2 * np.pi * uniform(~seed, step))
    out = np.clip(np.round(size * less + spread * np.sqrt(size * less * (1 - less))), 0, size)
    left, k = np.flatnonzero(size * less <= 30), 0
    out[left] = 0
    chance = (1 - less[left]) ** size[left]
    reached = chance.copy()
    while len(left):
        more = (u[left] > reached) & (size[left] > k)
        left, chance, reached, k = left[more], chance[more], reached[more], k + 1
        chance *= (size[left] - k + 1) / k * less[left] / (1 - less[left])
        reached += chance
        out[left] = k
    return np.where(p > 0.5, size - out, out)


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, seed: np.ndarray) -> np.ndarray:
    """Seat the customers of each dish, and return the number of tables they take.

    ``weight`` is the pull of a new table for the dish. The first customers choose one by
    one, later ones in groups that double in size and share the state at their start.
    """
    tables = np.zeros(len(customers))
    left, seated, group, step = np.flatnonzero(customers > 0), 0, 1, 0
    while len(left):
        taken = tables[left]
        fresh = weight[left] / np.maximum(seated - discount * taken + weight[left], 1e-300)
        size = np.minimum(group, customers[left] - seated).astype(np.int64)
        tables[left] = taken + (uniform(seed[left], step) < fresh if group == 1 else binomial(size, np.minimum(fresh, 1), seed[left], step))
        seated, step = seated + group, step + 1
        group = 1 if seated < 32 else seated // 2
        left = left[customers[left] > seated]
    return tables


def seat_batch(batch: pa.RecordBatch, keys: np.ndarray, discount: float, seatings: int, sweep: int) -> pa.RecordBatch:
    """Seat the customers ``n`` of every row given the pull ``weight`` of a new table, and add
    their number of ``tables``, averaged over the seatings."""
    n, weight = (batch.column(name).to_numpy() for name in ("n", "weight"))
    seed = np.zeros(len(n), np.uint64)
    for name in {"context", "word"}.intersection(batch.schema.names):
        number = batch.column(name).to_numpy()
        held = np.flatnonzero((number >= 0) & (number < len(keys)))
        hashes = number.copy()
        hashes[held] = keys[number[held]]
        seed += mix(hashes.view(np.uint64) + np.uint64(len(name)))
    tables = [seat(n, weight, discount, seed + np.uint64((sweep << 40) + (k << 32))) for k in range(seatings)]
    return batch.append_column("tables", pa.array(np.mean(tables, axis=0)))


def seat_rows(rows: DataFrame, keys: Broadcast, discount: float, seatings: int, sweep: int) -> DataFrame:
    """The rows with their ``tables`` (:func:`seat_batch`)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield seat_batch(batch, keys.value, discount, seatings, sweep)

    return rows.mapInArrow(run, f"{_fields(rows)}, tables double")


def _fields(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)


def _discount(one: int, two: int) -> float:
    """The discount that fits how many dishes have one customer and how many two."""
    return min(0.95, max(0.05, one / (one + 2 * two + 1)))


def _openness(discount: float, tables):
    """The weight of a new table, before the probability of its dish."""
    return CONCENTRATION + discount * tables


class Restaurants:
    """What is known of every word: its training ``count``, which is also the number of customers
    in its restaurant, the weight ``opened`` of a new table there, and the word's probability
    ``above``, without context.

    Frequent words are arrays (``held``), the others a table (``rest``). A customer without company
    has a table, so both follow from the counts and the pairs that occur more than once.
    """

    def __init__(self, words: DataFrame, tokens: int, kinds: int):
        self.spark, self.tokens, self.kinds = words.sparkSession, tokens, kinds
        level, (keys, self.count, self.base) = frequent(words.withColumn("seen", F.col("count") + 1), "word", "count", "base")
        self.keys, self.size = self.spark.sparkContext.broadcast(keys), len(keys)
        self.others = words.where(F.col("count") + 1 < F.lit(level))
        self.single = self.others.where("count = 1").count()
        self.discount = self.above_discount = None

    def is_held(self, key: str) -> Column:
        return F.col(key).between(0, self.size - 1)

    def update(self, seated: DataFrame, sweep: int) -> None:
        """Seat the words without context, given the ``tables`` of the pairs."""
        if self.discount is None:
            several, two = seated.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 2)).first()
            self.discount = _discount(self.tokens - several, two)
        spare = F.col("n") - F.col("tables")
        saved = stored(seated.select("word", spare.alias("own"), F.lit(0.0).alias("after")).union(
            seated.select("context", F.lit(0.0), spare)).groupBy("word").agg(F.sum("own").alias("own"), F.sum("after").alias("after")))
        own, after = np.zeros(self.size), np.zeros(self.size)
        found = saved.where(self.is_held("word")).toArrow()
        own[found["word"].to_numpy()], after[found["word"].to_numpy()] = found["own"].to_numpy(), found["after"].to_numpy()
        guests = np.round(self.count - own).astype(np.int64)
        rare = self.others.where("count > 1").join(saved.where(~self.is_held("word")), "word", "left").select(
            "word", "count", "base", F.rint(F.col("count") - F.coalesce("own", F.lit(0.0))).cast("long").alias("n"),
            (F.col("count") - F.coalesce("after", F.lit(0.0))).alias("taken"))
        if self.above_discount is None:
            one, two = rare.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
            self.above_discount = _discount(one + self.single + int((guests == 1).sum()), two + int((guests == 2).sum()))
            self.above_tables = self.kinds
        pull = _openness(self.above_discount, self.above_tables)
        tables = seat(guests, self.base * pull, self.above_discount,
                      mix(self.keys.value.view(np.uint64) + np.uint64(4)) + np.uint64(sweep << 40))
        rare = stored(seat_rows(rare.withColumn("weight", F.col("base") * pull), self.keys, self.above_discount, 1, sweep).drop("weight"))
        more = rare.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0.0))).first()
        total = CONCENTRATION + int(guests.sum()) + self.single + more[0]
        self.above_tables = float(tables.sum()) + self.single + more[1]
        pull = _openness(self.above_discount, self.above_tables)

        def above(n, tables, base):
            return (n - self.above_discount * tables + pull * base) / total

        self.held = self.spark.sparkContext.broadcast(
            (self.count, _openness(self.discount, self.count - after), above(guests, tables, self.base)))
        count = F.col("count").cast("double")
        self.rest = rare.unionByName(self.others.where("count < 2").select(
            "word", "count", "base", F.col("count").alias("n"), count.alias("taken"), count.alias("tables"))).select(
            "word", "count", _openness(self.discount, F.col("taken")).alias("opened"),
            above(F.col("n"), F.col("tables"), F.col("base")).alias("above"))

    def join(self, rows: DataFrame, rest: DataFrame) -> DataFrame:
        """Add to rows with a ``context`` and a ``word`` the ``opened`` of the context and the
        ``above`` of the word from ``rest``; both are null for frequent words."""
        for key, name in (("context", "opened"), ("word", "above")):
            other = rest.select(F.col("word").alias(key), name)
            rows = rows.where(self.is_held(key)).withColumn(name, F.lit(None).cast("double")).unionByName(
                rows.where(~self.is_held(key)).join(other, key))
        return rows


def seat_pairs(several: DataFrame, words: Restaurants) -> DataFrame:
    """Seat the customers of pairs that occur more than once, and add their ``tables``."""
    seated = several.withColumn("tables", F.lit(1.0))
    keys, size = words.keys, words.size
    for sweep in range(BURN_IN + 1):
        words.update(seated, sweep)

        def take(batches: Iterator[pa.RecordBatch], held: Broadcast = words.held, discount: float = words.discount,
                 seatings: int = SEATINGS if sweep == BURN_IN else 1, sweep: int = sweep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    weight = np.ones(batch.num_rows)
                    for key, name, values in (("context", "opened", held.value[1]), ("word", "above", held.value[2])):
                        number, own = batch.column(key).to_numpy(), batch.column(name).to_numpy(zero_copy_only=False).copy()
                        frequent_ones = np.flatnonzero((number >= 0) & (number < size))
                        own[frequent_ones] = values[number[frequent_ones]]
                        weight *= own
                    rows = batch.select(["context", "word", "n"])
                    yield seat_batch(rows.append_column("weight", pa.array(weight)), keys.value, discount, seatings, sweep).select(
                        ["context", "word", "n", "tables"])

        # Words met once have no pair that occurs more often.
        seated = stored(words.join(several, words.rest.where("count > 1")).mapInArrow(take, "context long, word long, n long, tables double"))
    words.update(seated, BURN_IN + 1)
    return seated


#: What a row between the steps of scoring holds: a document with its sums; pairs or words that a
#: run of documents asks for, or their answers; scores of its documents; or what is known of pairs or words.
_KINDS = _DOCUMENT, _PAIRS, _WORDS, _SCORES, _SEATED, _KNOWN = range(6)
_SUMS = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
#: ``part`` numbers a run of documents, and ``row`` the documents in it.
_SENT = {"part": pa.int64(), "kind": pa.int32(), "row": pa.int64()} | _SUMS | _PACKED


def _packs(types: dict[str, pa.DataType], packs: Iterator[tuple], /, **same: int) -> Iterator[pa.RecordBatch]:
    """Rows of compressed columns, in which the columns named in ``same`` have one value."""
    packs = list(packs)
    if packs:
        columns = dict(zip(_PACKED, zip(*packs, strict=True), strict=True)) | {name: [v] * len(packs) for name, v in same.items()}
        yield from _table(len(packs), types, **columns).to_batches()


def _table(size: int, types: dict[str, pa.DataType], /, **values: np.ndarray) -> pa.Table:
    """Columns of the given types, null where there are no values."""
    return pa.table({name: pa.array(values[name], kind) if name in values else pa.nulls(size, kind) for name, kind in types.items()})


def _schema(types: dict[str, pa.DataType]) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.float64(): "double", pa.binary(): "binary"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in types.items())


def by_kind(sent: pa.Table) -> list[pa.Table]:
    return [sent.filter(pc.equal(sent["kind"], kind)) for kind in _KINDS]


def spans(packs: pa.Table) -> Iterator[tuple[int, int, int]]:
    """The run of documents of each row, and where its values begin and end among all."""
    ends = np.cumsum(packs["size"].to_numpy())
    return zip(packs["part"].to_pylist(), np.append(0, ends[:-1]), ends, strict=True) if len(ends) else iter(())


def deal_rows(rows: DataFrame, kind: int, shares: int) -> DataFrame:
    """Compress rows of whole numbers and doubles, dealt over the shares by their first column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += batch.num_rows
            if size and (batch is None or size >= DEALT_ROWS):
                columns = [c.to_numpy() for c in pa.Table.from_batches(held).columns]
                order = np.argsort(columns[0])
                yield from _packs(_SENT, deal(shares, *(c[order] for c in columns)), kind=kind)
                held, size = [], 0

    return rows.mapInArrow(run, _schema(_SENT))


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, train) where ``train`` holds, and score all.

    Returns per document: ``n_tokens`` (words and the end), ``n_known`` (those that the
    training documents have), ``train_tokens``, ``base_score`` (log10 probability under
    add-one word frequencies) and ``score`` (under the model). Null texts count as empty.
    Every row is a document of its own, also if it shares its id with others or has none.

    What is not held in memory, pairs and rare words, is asked for by runs of documents at once:
    the questions go to the share that knows the answer, and the answers back to the run.
    """
    table = stored(add_base(stored(word_counts(docs))))
    n, v = table.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    shares = max(min(64, n >> 18), n >> 22) | 1
    words = Restaurants(table, n, v)
    seated = seat_pairs(stored(repeated_pairs(docs, words.keys, shares)), words)
    keys, held, size, discount = words.keys, words.held, words.size, words.discount
    both = words.is_held("context") & words.is_held("word")
    pairs = seated.select(F.expr(PAIR_KEY).alias("pair"), F.col("n").alias("seen"), "tables", both.alias("held"))
    level, common = frequent(pairs.where("held").withColumn("mass", F.col("seen") - discount * F.col("tables")), "pair", "mass")
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def is_held(number: np.ndarray) -> np.ndarray:
        return (number >= 0) & (number < size)

    def probability(mass: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        count, opened, above = held.value
        return np.log10((mass + opened[context] * above[word]) / (CONCENTRATION + count[context]))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for part, texts in text_slices(batches):
            _, owner, hashes = tokens_of(scan(texts))
            (word, context), many = numbers(keys.value, hashes), len(texts)
            frequent_word = is_held(word)
            known = np.flatnonzero(frequent_word)
            count = held.value[0][word[known]]
            pair = pair_key(word, context)
            order = np.argsort(pair)
            pair = pair[order]
            near, ready = look_up(shared.value[0], pair)
            at, left = order[ready], order[~ready]
            yield from _table(
                many, _SENT, part=np.full(many, first), kind=np.full(many, _DOCUMENT), row=np.arange(many), doc_id=part.column(0),
                share=(first + np.arange(many)) % shares, n_tokens=np.bincount(owner, minlength=many),
                n_known=np.bincount(owner[known], count > 0, many).astype(np.int64),
                base_score=np.bincount(owner[known], np.log10((count + 1) / (n + v + 1)), many),
                score=np.bincount(owner[at], probability(shared.value[1][near[ready]], context[at], word[at]), many)).to_batches()
            learned = part.column(2).to_numpy(zero_copy_only=False).astype(np.int64)[owner[left]]
            yield from _packs(_SENT, deal(shares, pair[~ready], context[left], 2 * owner[left] + learned), part=first, kind=_PAIRS)
            yield from _packs(_SENT, deal(shares, np.unique(word[~frequent_word])), part=first, kind=_WORDS)
            first += many

    def answer(sent: pa.Table) -> pa.Table:
        """Score the pairs of one share; those with a rare word are sent back with what is known of it."""
        of, out = by_kind(sent), []
        pair, context, extra = unpack_columns(of[_PAIRS], 3)
        order, begin = runs(pair)
        if len(order):
            customers = np.add.reduceat(extra[order] & 1, begin)
            tables = np.minimum(customers, 1).astype(float)
            found, seats = unpack_columns(of[_SEATED], 2)
            at, here = look_up(pair[order[begin]], found)
            tables[at[here]] = seats.view(np.float64)[here]
            mass = np.empty(len(order))
            mass[order] = np.repeat(customers - discount * tables, np.diff(begin, append=len(order)))
            word, owner = pair_key(pair, context), extra >> 1
            ready = is_held(context) & is_held(word)
            score = np.zeros(len(order))
            score[ready] = probability(mass[ready], context[ready], word[ready])
            for part, a, b in spans(of[_PAIRS]):
                sums, rare = np.bincount(owner[a:b], score[a:b]), a + np.flatnonzero(~ready[a:b])
                rows = np.flatnonzero(sums)
                out += [(part, _SCORES, rows, sums[rows]), (part, _PAIRS, owner[rare], context[rare], word[rare], mass[rare])]
        asked, = unpack_columns(of[_WORDS], 1)
        known = unpack_columns(of[_KNOWN], 4)
        order = np.argsort(known[0])
        at = order[look_up(known[0][order], asked)[0]]
        out += [(part, _WORDS, *(c[at[a:b]] for c in known)) for part, a, b in spans(of[_WORDS])]
        out = [(part, kind, len(columns[0]), *pack_columns(columns)) for part, kind, *columns in out if len(columns[0])]
        names = ["part", "kind", "size", *_COLUMNS]
        return pa.concat_tables([of[_DOCUMENT].select(list(_SENT)), _table(len(out), _SENT, **dict(zip(names, zip(*out, strict=True))))])

    def total(sent: pa.Table) -> pa.Table:
        """Add up the scores of a run of documents, those of rare words included."""
        of = by_kind(sent)
        own = of[_DOCUMENT].sort_by("row")
        many = own.num_rows
        row, score = unpack_columns(of[_SCORES], 2)
        score = own["score"].to_numpy() + np.bincount(row, score.view(np.float64), many)
        row, context, word, mass = unpack_columns(of[_PAIRS], 4)
        rare, *values = unpack_columns(of[_WORDS], 4)
        order = np.argsort(rare)

        def value(number: np.ndarray, which: int) -> np.ndarray:
            common, out = is_held(number), np.empty(len(number))
            out[common] = held.value[which][number[common]]
            out[~common] = values[which].view(np.float64 if which else np.int64)[order[look_up(rare[order], number[~common])[0]]]
            return out

        p = (mass.view(np.float64) + value(context, 1) * value(word, 2)) / (CONCENTRATION + value(context, 0))
        unknown = ~is_held(word)
        count = value(word[unknown], 0)
        return pa.table({
            "doc_id": own["doc_id"],
            "n_tokens": own["n_tokens"],
            "n_known": own["n_known"].to_numpy() + np.bincount(row[unknown], count > 0, many).astype(np.int64),
            "train_tokens": np.full(many, n, np.int64),
            "base_score": own["base_score"].to_numpy() + np.bincount(row[unknown], np.log10((count + 1) / (n + v + 1)), many),
            "score": score + np.bincount(row, np.log10(p), many)})

    seated = pairs.where(~F.col("held") | (F.col("seen") < F.lit(level))).select("pair", "tables")
    known = words.rest.select("word", "count", "opened", "above")
    sent = docs.select("doc_id", "text", "train").mapInArrow(ask, _schema(_SENT)).union(
        deal_rows(seated, _SEATED, shares)).union(deal_rows(known, _KNOWN, shares))
    return stored(sent.groupBy("share").applyInArrow(answer, _schema(_SENT)).groupBy("part").applyInArrow(
        total, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def perplexity(scored: DataFrame) -> float:
    """The perplexity per token over all rows of :func:`score_documents`."""
    total, tokens = scored.agg(F.sum("score"), F.sum("n_tokens")).first()
    return 10 ** (-total / tokens)


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under a model of six sevenths of them; the others are held out."""
    held_out = id_remainder("doc_id", 7) == 2
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("train"))
    return score_documents(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                        "base_score", "score")
