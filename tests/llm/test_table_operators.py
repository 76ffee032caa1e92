"""Operators that compare rows with each other, against brute force or held-out rows."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quarry.llm import hilbert_search, language_model, shingle_join, toxicity, url_filter


def _components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in texts}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_shingle_groups_equal_brute_force(spark, size, percent):
    """Copies with more and more changed words, so that some link only through others."""
    choose = random.Random(size)
    texts = {0: None, 1: "", 2: "One two", 3: "one TWO", 4: "boiler plate " * 30}
    for group in range(6):
        base = [f"w{choose.randrange(5000)}" for _ in range(choose.choice([8, 40, 120]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(choose.randrange(5)):
                copy[choose.randrange(len(copy))] = f"x{choose.randrange(10**6)}"
            texts[len(texts)] = " ".join(copy)
            base = copy if choose.random() < 0.3 else base
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(docs, size, percent).collect()}
    want = _components(texts, size, percent)
    assert got == want
    kept = {r.doc_id for r in shingle_join.drop_near_duplicates(docs, size, percent).collect()}
    assert kept == {i for i, (_, c) in want.items() if i == c}


def test_shingle_groups_of_an_empty_table(spark):
    assert shingle_join.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_stays_of_copies_that_share_an_id_or_have_none(spark):
    texts = {"a": "one two three four five six", "b": "seven eight nine ten eleven twelve", "c": "alone among all the others"}
    rows = [(4, "a"), (4, "a"), (9, "a"), (None, "a"), (None, "b"), (None, "b"), (5, "c"), (5, "b"), (6, None), (6, None)]
    docs = spark.createDataFrame([(i, texts.get(t), t) for i, t in rows], "doc_id long, text string, key string")
    kept = shingle_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.key) for r in kept.collect()) == Counter([(4, "a"), (5, "b"), (5, "c"), (6, None), (6, None)])


def test_documents_that_stay_are_not_shuffled(spark):
    """Of 2,000 rows only the few whose keys the filter holds reach the join."""
    rows = spark.range(2000).selectExpr("id AS key", "repeat('text ', 9) AS text")
    kept = shingle_join.without(rows, spark.createDataFrame([(3,), (1500,)], "key long"))
    assert sorted(r.key for r in kept.collect()) == [k for k in range(2000) if k not in (3, 1500)]
    words = shingle_join._bit_filter(spark.range(3, 4).withColumnRenamed("id", "key"), "key")
    slots = np.array([r[0] for r in rows.select(shingle_join._slot("key")).collect()])
    assert shingle_join._held(words, slots)[3] and shingle_join._held(words, slots).sum() < 5
    assert "probes" not in shingle_join._fingerprints(rows.withColumnRenamed("key", "doc_id"), 5).columns


def test_toxicity_gradients():
    words = toxicity.scan([b"some words are fine", b"others are not so fine at all"])
    model = toxicity.ToxicityModel.new(np.sort(np.unique(words.hash)[:5]), np.ones(5))
    _, begin, size = toxicity.cut_windows(words.first)
    place, inside = toxicity._grid(begin, size)
    every = np.arange(len(words.hash))
    given = (model.rows(words.hash), *toxicity.letter_triples(words, every), place, inside, np.array([0.0, 1.0]))
    _, grads = model.gradients(*given)
    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        kept = weight[at]
        weight[at] = kept + 1e-5
        up = model.gradients(*given)[0]
        weight[at] = kept - 1e-5
        down = model.gradients(*given)[0]
        weight[at] = kept
        assert math.isclose((up - down) / 2e-5, grads[name][at], rel_tol=1e-3, abs_tol=1e-7), name


def test_toxicity_on_held_out_texts(spark):
    choose = random.Random(4)
    bad = ["vile", "rotten", "nasty"]
    rows = []
    for i in range(400):
        words = [f"w{choose.randrange(300)}" for _ in range(choose.randrange(5, 150))]
        if i % 3 == 0:
            words[choose.randrange(len(words))] = choose.choice(bad)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(None, 1), (5000, 0)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    right = sum((score[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 300)
    assert right >= 95 and score[1000] == score[1001] == 0
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")) is None


def test_url_rules(spark):
    urls = {"http://a.net/x": ("a.net", "/x", "net/", "block"), "https://EXAMPLE.net/en/1?q": ("example.net", "/en/1", "example.net/en/", "allow"),
            "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"), "http://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", "block"),
            "http://net": ("net", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://x.org/fr/a://b.net/": ("x.org", "/fr/a://b.net/", "org/fr/", "allow")}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rules = spark.createDataFrame(url_filter.HOST_RULES, "host string, path string, action string")
    got = [(r.page_id, (r.host, r.path, r.rule, r.verdict)) for r in url_filter.filter_urls(pages, rules).collect()]
    assert Counter(got) == Counter(list(enumerate(urls.values())) * 2)
    assert {r.verdict for r in url_filter.filter_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_url_rules_keep_columns_of_any_name(spark):
    names = ["_url", "_rule", "_action", "_host", "_digest", "a.b", "Rule"]
    pages = spark.createDataFrame([("http://a.net/", *names)], ", ".join(f"`{c}` string" for c in ["url", *names]))
    rules = spark.createDataFrame(url_filter.HOST_RULES, "host string, path string, action string")
    got = url_filter.filter_urls(pages, rules)
    assert got.columns == ["url", *names[:-1], "host", "path", "rule", "verdict"]
    assert tuple(got.first()) == ("http://a.net/", *names[:-1], "a.net", "/", "net/", "block")


def test_language_model_counts_and_held_out_probability(spark):
    choose = random.Random(5)
    tongues = [[f"{p}{i}" for i in range(200)] for p in ("ka", "lo")]
    texts = [" ".join([choose.choice(("the", "Der")[i % 2:][:1]) if choose.random() < 0.3 else
                       choose.choice(tongues[i % 2][:choose.randrange(1, 200)]) for _ in range(80)]) for i in range(300)]
    texts += [None, "", "entirely unseen"]
    docs = spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    tokens = [(t or "").lower().split() + [""] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    held_out = [rows[i] for i in range(0, 300, 5)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_scores_every_row(spark):
    rows = [(1, "a b c", True), (1, "a b", True), (None, "a", True), (None, None, False), (2, "", False), (2, "", False)]
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 2), (1, 3), (1, 4), (2, 1), (2, 1)]


def test_language_model_learns_which_word_follows_which(spark, monkeypatch):
    """Every word is equally frequent, so only the word before tells the next one. Few entries
    are held in memory, which sends the others through the joins and must not change a score."""
    choose = random.Random(7)
    words = [f"word{i}" for i in range(60)]
    starts = [choose.randrange(60) for _ in range(200)]
    texts = [" ".join(words[(a + k) % 60] for k in range(60)) for a in starts]
    docs = spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    scores = []
    for common in (language_model.COMMON, 20):
        monkeypatch.setattr(language_model, "COMMON", common)
        scores.append({r.doc_id: r for r in language_model.score_documents(docs).collect()})
    held_out = [scores[0][i] for i in range(0, 200, 5)]
    assert sum(r.score for r in held_out) > 0.2 * sum(r.base_score for r in held_out)
    assert all(math.isclose(scores[0][i].score, scores[1][i].score, rel_tol=0.01) for i in scores[0])


def test_language_model_keeps_no_pairs_met_once(spark, monkeypatch):
    choose, kept, keep = random.Random(8), [], language_model.stored

    def counted(table):
        table = keep(table)
        if "context" in table.columns:
            kept.append(table.count())
        return table

    monkeypatch.setattr(language_model, "stored", counted)
    rows = [(i, " ".join(f"w{choose.randrange(2000)}" for _ in range(200)), True) for i in range(20)]
    assert language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).count() == 20
    assert kept and max(kept) < 400


def test_memory_for_frequent_entries_is_used_though_many_are_about_as_frequent(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 20)
    table = spark.createDataFrame([(i, 33 + i) for i in range(30)], "word long, seen long")
    least, (words, seen) = language_model.frequent(table, "word", "seen")
    assert 10 < len(words) <= 20 and list(seen) == list(range(least, 63))


def test_dealt_columns_come_back_whole():
    choose = np.random.default_rng(3)
    keys = np.sort(choose.integers(-2**63, 2**63 - 1, 1000))
    values = choose.integers(0, 9, 1000), choose.normal(size=1000)
    packs = list(language_model.deal(7, keys, *values))
    table = pa.table(dict(zip(["share", "size", "keys", "first", "second", "third"], zip(*packs, strict=True), strict=True)))
    got = language_model.unpack_columns(table, 3)
    order = np.argsort(got[0])
    assert table["size"].to_pylist() == np.bincount(keys % 7).tolist()
    assert all((a[order] == b).all() for a, b in zip((*got[:2], got[2].view(np.float64)), (keys, *values), strict=True))


def test_rare_letters_count_in_spelling_whatever_is_held_in_memory(spark, monkeypatch):
    rows = [(i, f"{chr(97 + i % 26)}{i * i}x{i}".encode(), i % 3) for i in range(300)]
    words = spark.createDataFrame(rows, "word long, spelling binary, count long")
    base = []
    for common in (language_model.COMMON, 20):
        monkeypatch.setattr(language_model, "COMMON", common)
        base.append({r.word: r.base for r in language_model.add_base(words).collect()})
    assert len(base[0]) == 300 and 0 < sum(base[0].values()) < 1
    assert all(math.isclose(base[0][i], base[1][i], rel_tol=1e-9) for i in base[0])


def test_hilbert_curve_steps_to_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_search.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_recall_and_ties(spark):
    vectors = np.random.default_rng(6).normal(size=(600, 16))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [1.0])]
    table = hilbert_search.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = hilbert_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = [(-float((vectors[q] * v).sum()), i) for i, v in enumerate(vectors) if i != q]
        hits += len({i for _, i in sorted(scores)[:10]} & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 300 and len(found) == 300
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 140] == list(range(100, 110))


@pytest.mark.parametrize("others, k", [(90, 7), (5, 7)])
def test_a_block_compared_in_parts_keeps_exact_scores_and_ties(monkeypatch, others, k):
    """Small whole numbers give many equal scores; ids repeat, and queries stand among the vectors."""
    draw = np.random.default_rng(others)
    vectors, ids = draw.integers(-2, 3, (others + 12, 4)).astype(float), draw.integers(0, 80, others + 12)
    is_query = draw.permutation(np.arange(others + 12) < 12)
    rows = pd.DataFrame({"query": is_query, "vec_id": ids, "vector": list(vectors)})
    want = []
    for q in np.flatnonzero(is_query):
        scores = sorted((-float(vectors[q] @ vectors[o]), int(ids[o])) for o in np.flatnonzero(~is_query) if ids[o] != ids[q])
        want += [(int(ids[q]), o, -score) for score, o in scores[:k]]
    for products, gathered in ((hilbert_search.PRODUCTS, hilbert_search.VECTOR_BLOCK), (2 * others, 10), (1, 1)):
        monkeypatch.setattr(hilbert_search, "PRODUCTS", products)
        monkeypatch.setattr(hilbert_search, "VECTOR_BLOCK", gathered)
        assert list(hilbert_search.compare_block(rows, k).itertuples(index=False, name=None)) == want
    assert hilbert_search.compare_block(rows[is_query], k).empty and hilbert_search.compare_block(rows[~is_query], k).empty


def test_nearest_vectors_reads_the_vectors_once(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(8).normal(size=(60, 4)))]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    found = hilbert_search.nearest_vectors(table.mapInArrow(counted, table.schema), table.where("vec_id < 5"), 3)
    assert found.count() == 15 and read.value == 60
