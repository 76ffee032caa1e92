"""Score documents for toxicity with a small recurrent network over windows of words.

Every word enters the network twice: as a whole, by a vector learned for it, and by its
characters, as the mean of vectors for its letter triples, which also covers words never
seen before. A gated recurrent layer reads each window in both directions, attention decides
which positions count, and a logistic unit gives the window's probability. A document is as
toxic as its worst window, so windows overlap and none is skipped.

The network is fitted with numpy on a bounded sample of labelled documents. Labels are known
per document only; the window of a toxic document that holds its most telling words stands
for it, and windows of clean documents that fool one fit are added for the next.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.words import Words, scan, text_slices

#: The most labelled documents of each class that a fit reads.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1_500, 3_000
WINDOW, STRIDE = 32, 16
WORD_SIZE, CHAR_SIZE, HIDDEN = 8, 8, 8
CHAR_ROWS = 4_096
#: Small samples are read more often, so that every fit takes at least ``LEAST_STEPS`` steps.
EPOCHS, LEAST_STEPS, BATCH, RATE = 2, 160, 128, 0.01
#: Documents that must hold a word before it gets a vector of its own.
KNOWN_FROM = 5
FITS = 3
THRESHOLD = 0.5
WINDOWS_AT_ONCE, WORDS_AT_ONCE = 8_192, 32_768


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def letter_triples(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A table row for every letter of the words ``which`` with its two neighbours, and where
    each word's rows start. Beyond a word's ends there is a zero."""
    start, size = words.start[which], (words.end - words.start)[which]
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    at = place + np.repeat(start, size)
    data = words.data
    here = data[at].astype(np.int64)
    before = np.where(place > 0, data[at - 1], 0).astype(np.int64)
    after = np.where(place < np.repeat(size, size) - 1, data[np.minimum(at + 1, len(data) - 1)], 0)
    return ((before * 65_599 + here * 257 + after) * 2_654_435_761 >> 7) % CHAR_ROWS, first


def cut_windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows of texts whose words start at ``first``: the text, the first
    word and the number of words of each. The last window of a text ends with it."""
    size = np.diff(first)
    count = np.where(size > 0, np.maximum(0, -(-(size - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(size)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    begin = first[text] + step * STRIDE
    return text, begin, np.minimum(WINDOW, first[text + 1] - begin)


def _grid(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of each window and which of them exist."""
    steps = np.arange(WINDOW)
    inside = steps < size[:, None]
    return np.where(inside, begin[:, None] + steps, 0), inside


def _read(gates: np.ndarray, inside: np.ndarray, recur: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Run the gated recurrent layer over ``gates`` (windows x steps x 3 gates)."""
    out = np.zeros((*gates.shape[:2], HIDDEN), dtype=gates.dtype)
    state = np.zeros((len(gates), HIDDEN), dtype=gates.dtype)
    for t in range(gates.shape[1]):
        pull = state @ recur
        both = _sigmoid(gates[:, t, :2 * HIDDEN] + pull[:, :2 * HIDDEN])
        reset, hold = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(gates[:, t, 2 * HIDDEN:] + reset * pull[:, 2 * HIDDEN:])
        mask = inside[:, t, None]
        after = np.where(mask, new + hold * (state - new), state)
        if keep is not None:
            keep.append((state, reset, hold, new, pull[:, 2 * HIDDEN:], mask))
        state = out[:, t] = after
    return out


def _read_back(grad: np.ndarray, kept: list, recur: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of :func:`_read` for its gates and its recurrent weights."""
    d_gates = np.zeros((*grad.shape[:2], 3 * HIDDEN))
    d_recur = np.zeros(recur.shape)
    carried = np.zeros((len(grad), HIDDEN))
    for t in range(grad.shape[1] - 1, -1, -1):
        state, reset, hold, new, pull, mask = kept[t]
        d = grad[:, t] + carried
        carried, d = np.where(mask, 0, d), np.where(mask, d, 0)
        d_new = d * (1 - hold) * (1 - new * new)
        d_hold = d * (state - new) * hold * (1 - hold)
        d_reset = d_new * pull * reset * (1 - reset)
        d_gates[:, t] = np.hstack([d_reset, d_hold, d_new])
        d_pull = np.hstack([d_reset, d_hold, d_new * reset])
        d_recur += state.T @ d_pull
        carried = carried + d * hold + d_pull @ recur.T
    return d_gates, d_recur


@dataclass
class ToxicityModel:
    """The network. ``known`` holds the sorted hashes of the words with vectors of their own;
    row 0 of ``weights["words"]`` stands for all others."""

    known: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, known: np.ndarray, hints: np.ndarray, seed: int = 5) -> ToxicityModel:
        """Random weights, but each known word starts with how telling it is (``hints``)."""
        random = np.random.default_rng(seed)
        size = WORD_SIZE + CHAR_SIZE
        shapes = {"words": (len(known) + 1, WORD_SIZE), "chars": (CHAR_ROWS, CHAR_SIZE),
                  "forward": (size, 3 * HIDDEN), "backward": (size, 3 * HIDDEN),
                  "forward_recur": (HIDDEN, 3 * HIDDEN), "backward_recur": (HIDDEN, 3 * HIDDEN),
                  "attend": (2 * HIDDEN, HIDDEN), "focus": (HIDDEN,), "out": (2 * HIDDEN,)}
        weights = {k: random.normal(0, 0.1 if k in ("words", "chars") else 0.3, s) for k, s in shapes.items()}
        weights["words"][0] = 0
        weights["words"][1:, 0] = hints
        weights |= {"forward_bias": np.zeros(3 * HIDDEN), "backward_bias": np.zeros(3 * HIDDEN), "out_bias": np.zeros(1)}
        return cls(known, weights)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), dtype=np.int64)
        near = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[near] == hashes, near + 1, 0)

    def inputs(self, rows: np.ndarray, triples: np.ndarray, first: np.ndarray) -> np.ndarray:
        sizes = np.diff(np.append(first, len(triples)))[:, None]
        letters = np.add.reduceat(self.weights["chars"][triples], first) / sizes
        return np.hstack([self.weights["words"][rows], letters])

    def _pool(self, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        lit = np.tanh(states @ w["attend"])
        focus = np.where(inside, lit @ w["focus"], -np.inf)
        share = np.exp(focus - focus.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        pooled = (share[:, None, :] @ states)[:, 0]
        return lit, share, pooled, _sigmoid(pooled @ w["out"] + w["out_bias"])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of the most toxic window of each text; 0 for texts without words."""
        return self.window_scores(scan(texts))[0]

    def window_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scores of the texts, then the first word, size and score of every window."""
        best = np.zeros(len(words.first) - 1)
        text, begin, size = cut_windows(words.first)
        if not len(text):
            return best, begin, size, np.zeros(0)
        hashes, sample, codes = np.unique(words.hash, return_index=True, return_inverse=True)
        w = {k: v.astype(np.float32) for k, v in self.weights.items() if k not in ("words", "chars")}
        ahead, behind = (np.empty((len(hashes), 3 * HIDDEN), dtype=np.float32) for _ in range(2))
        for a in range(0, len(hashes), WORDS_AT_ONCE):
            part = slice(a, a + WORDS_AT_ONCE)
            given = self.inputs(self.rows(hashes[part]), *letter_triples(words, sample[part])).astype(np.float32)
            ahead[part] = given @ w["forward"] + w["forward_bias"]
            behind[part] = given @ w["backward"] + w["backward_bias"]
        small = ToxicityModel(self.known, w)
        score = np.empty(len(text))
        for a in range(0, len(text), WINDOWS_AT_ONCE):
            part = slice(a, a + WINDOWS_AT_ONCE)
            place, inside = _grid(begin[part], size[part])
            place = codes[place]
            states = np.concatenate([_read(ahead[place], inside, w["forward_recur"]),
                                     _read(behind[place[:, ::-1]], inside[:, ::-1], w["backward_recur"])[:, ::-1]], axis=2)
            score[part] = small._pool(states, inside)[3]
        np.maximum.at(best, text, score)
        return best, begin, size, score

    def gradients(self, rows: np.ndarray, triples: np.ndarray, first: np.ndarray, place: np.ndarray,
                  inside: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean log loss of a batch of windows and its gradient for every weight.

        ``place`` gives each position's word, an index into ``rows`` and ``first``.
        """
        w, g = self.weights, {}
        given = self.inputs(rows, triples, first)
        kept: dict[str, list] = {"forward": [], "backward": []}
        gates = {k: (given @ w[k] + w[f"{k}_bias"]) for k in kept}
        ahead = _read(gates["forward"][place], inside, w["forward_recur"], kept["forward"])
        behind = _read(gates["backward"][place[:, ::-1]], inside[:, ::-1], w["backward_recur"], kept["backward"])
        states = np.concatenate([ahead, behind[:, ::-1]], axis=2)
        lit, share, pooled, score = self._pool(states, inside)
        loss = -np.mean(np.log(np.where(target > 0.5, score, 1 - score) + 1e-12))
        d_out = (score - target) / len(target)
        g["out"], g["out_bias"] = pooled.T @ d_out, np.array([d_out.sum()])
        d_pooled = d_out[:, None] * w["out"]
        d_share = (states @ d_pooled[:, :, None])[:, :, 0]
        d_focus = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
        d_lit = d_focus[:, :, None] * w["focus"] * (1 - lit * lit)
        g["focus"] = np.einsum("bt,bth->h", d_focus, lit)
        g["attend"] = np.einsum("bts,bth->sh", states, d_lit)
        d_states = share[:, :, None] * d_pooled[:, None] + d_lit @ w["attend"].T
        d_given = np.zeros(given.shape)
        for k, grad, at in (("forward", d_states[:, :, :HIDDEN], place), ("backward", d_states[:, ::-1, HIDDEN:], place[:, ::-1])):
            d_gates, g[f"{k}_recur"] = _read_back(grad, kept[k], w[f"{k}_recur"])
            per_word = np.zeros(gates[k].shape)
            np.add.at(per_word, at, d_gates)
            g[k], g[f"{k}_bias"] = given.T @ per_word, per_word.sum(axis=0)
            d_given += per_word @ w[k].T
        g["words"], g["chars"] = np.zeros(w["words"].shape), np.zeros(w["chars"].shape)
        np.add.at(g["words"], rows, d_given[:, :WORD_SIZE])
        g["words"][0] = 0
        sizes = np.diff(np.append(first, len(triples)))
        np.add.at(g["chars"], triples, np.repeat(d_given[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
        return float(loss), g


def _train(model: ToxicityModel, words: Words, begin: np.ndarray, size: np.ndarray, target: np.ndarray) -> None:
    """Fit the weights to labelled windows with Adam."""
    random = np.random.default_rng(11)
    speed = {k: np.zeros(v.shape) for k, v in model.weights.items()}
    power = {k: np.zeros(v.shape) for k, v in model.weights.items()}
    step = 0
    for _ in range(max(EPOCHS, -(-LEAST_STEPS * BATCH // len(target)))):
        order = random.permutation(len(target))
        for a in range(0, len(order), BATCH):
            chosen = order[a:a + BATCH]
            place, inside = _grid(begin[chosen], size[chosen])
            used, codes = np.unique(place, return_inverse=True)
            _, grads = model.gradients(model.rows(words.hash[used]), *letter_triples(words, used),
                                       codes.reshape(place.shape), inside, target[chosen])
            step += 1
            for k, grad in grads.items():
                speed[k] = 0.9 * speed[k] + 0.1 * grad
                power[k] = 0.99 * power[k] + 0.01 * grad * grad
                model.weights[k] -= RATE * (speed[k] / (1 - 0.9**step)) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-8)


def fit_texts(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel | None:
    """Fit the network to labelled texts. Without both classes there is nothing to learn."""
    words = scan(texts)
    filled = np.diff(words.first) > 0
    if not (toxic & filled).any() or not (~toxic & filled).any():
        return None
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    known, codes = np.unique(words.hash, return_inverse=True)
    pairs = np.unique(codes * np.int64(len(texts)) + owner)
    code, text = np.divmod(pairs, len(texts))
    bad = np.bincount(code, toxic[text], len(known))
    good = np.bincount(code, ~toxic[text], len(known))
    telling = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    common = bad + good >= KNOWN_FROM
    telling *= common * (bad + good) / (bad + good + KNOWN_FROM)
    model = ToxicityModel.new(known[common], telling[common] / 4)

    doc, begin, size = cut_windows(words.first)
    sums = np.concatenate([[0], np.cumsum(np.maximum(telling[codes], 0))])
    weight = sums[begin + size] - sums[begin]
    worst = np.lexsort((-weight, doc))
    worst = worst[np.unique(doc[worst], return_index=True)[1]]
    other = np.random.default_rng(3).permutation(np.flatnonzero(~toxic[doc]))[:len(texts)]
    chosen = np.concatenate([worst, other])
    for _ in range(FITS):
        _train(model, words, begin[chosen], size[chosen], toxic[doc[chosen]].astype(float))
        score = model.window_scores(words)[3]
        fooled = np.flatnonzero(~toxic[doc] & (score > 0.2))
        chosen = np.concatenate([chosen, fooled[np.argsort(-score[fooled])][:len(texts)]])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit the network to at most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` clean documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels without a
    document are ignored; of labels that contradict each other, toxic holds. The sample is
    chosen by a hash of the id, from the ids alone, before any text is read. One task fits the
    network, so that the driver receives only its weights.
    """
    marked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(docs.select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = marked.where("toxic = 1").limit(TOXIC_SAMPLE).union(marked.where("toxic = 0").limit(CLEAN_SAMPLE)).collect()
    if not chosen:
        return None
    sample = docs.sparkSession.createDataFrame([(r["doc_id"], r["toxic"]) for r in chosen], "doc_id long, toxic int")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        texts = [t or b"" for t in table["text"].cast(pa.binary()).to_pylist()]
        model = fit_texts(texts, table["toxic"].to_numpy() == 1)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").repartition(1).sortWithinPartitions("doc_id", "text")
    return pickle.loads(rows.select("text", "toxic").mapInArrow(fit, "model binary").first()["model"])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, column: str = "toxicity") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1, as ``column`` (replacing one of that
    name). Null and empty texts score 0, as does everything without a model."""
    docs = docs.drop(column)
    if model is None:
        return docs.withColumn(column, F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield part.append_column(column, pa.array(model.scores(texts), pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(column, DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Remove the documents that score at least ``threshold``; the rest keep all columns."""
    column = "toxicity_score"
    while column in map(str.lower, docs.columns):
        column += "_"
    return score_toxicity(docs, fit_toxicity(docs, labels), column).where(F.col(column) < threshold).drop(column)


def id_remainder(column: str, parts: int) -> Column:
    """A fixed split of documents: the checksum of the id as text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. A fifth of the ids is held out: their labels are never learned."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(id_remainder("doc_id", 5) != 0)
    return score_toxicity(docs, fit_toxicity(docs, labels), "score").select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
