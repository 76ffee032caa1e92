"""Operators that work on each text by itself, against plain Python or the library they replace."""

import hashlib
import random
import re

import numpy as np
import pytest

from quarry.llm import chunked_bpe, decontamination, pseudonyms, secrets, token_counts
from quarry.llm.tokenizer_files import load_tokenizer, tokenizer_path
from quarry.llm.words import grams, scan

ODD_TEXTS = [None, "", "  \n ", "a", "it's  we'LL\n\n 'S", "<|endoftext|> x<|endoftext|>", "É è 日本語 12³ ½ ΣΑΣ", "x" * 3000,
             "same words here " * 200, "tilde ~ alone"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, one row repeated, with a column whose name operators use inside."""
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_words_match_bytes_split():
    texts = [(t or "").encode() for t in ODD_TEXTS]
    words = scan(texts)
    found = [[words.raw(i) for i in range(a, b)] for a, b in zip(words.first, words.first[1:])]
    assert found == [t.lower().split() for t in texts]
    flat = [w for own in found for w in own]
    assert len({*zip(flat, words.hash.tolist())}) == len(set(flat)) == len(set(words.hash.tolist()))
    assert len(grams(words.hash[:3], 4)) == 0


def test_encoding_equals_the_library_and_decodes(odd_docs):
    path = tokenizer_path(chunked_bpe.WORD_TOKENIZER)
    tokenizer = load_tokenizer(path)
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in chunked_bpe.encode_and_decode(odd_docs, path).collect()}
    want = set()
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.add((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                  hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert got == want


def test_decoding_without_a_decoder_only_joins_spellings():
    """With and without a decoder of its own, also for ids that the tokenizer doesn't have."""
    for name in (chunked_bpe.WORD_TOKENIZER, token_counts.BYTE_TOKENIZER):
        tokenizer = load_tokenizer(tokenizer_path(name))
        ids = [[], list(range(300)), [5, 10**6, 7], tokenizer.encode("Caf\u00e9 <s> 42!", add_special_tokens=False).ids]
        packed = [np.array(own, "<u4").tobytes() for own in ids]
        assert chunked_bpe.decode_ids(tokenizer, packed) == [tokenizer.decode(own, skip_special_tokens=False) for own in ids]


def test_joins_that_disagree_are_encoded_again():
    """A byte-level vocabulary joins runs of blanks, which cuts in front of blanks separate."""
    path = tokenizer_path(token_counts.BYTE_TOKENIZER)
    encoder = chunked_bpe.ChunkEncoder(path, by_word=False)
    choose = random.Random(1)
    texts = ["".join(choose.choice(["a", "b", " ", "\n", "\n\n", "  "]) for _ in range(3000)) for _ in range(5)]
    want = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode([t.encode() for t in texts]) == want
    assert not all(encoder.joins.values())


def test_token_counts_equal_the_library(odd_docs):
    path = tokenizer_path(token_counts.BYTE_TOKENIZER)
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(odd_docs, path, limit=100).collect()}
    sizes = [len(load_tokenizer(path).encode(t or "", add_special_tokens=False).ids) for t in ODD_TEXTS]
    assert got == {(i, len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(ODD_TEXTS, sizes))}


def test_only_pre_tokens_are_encoded(monkeypatch):
    """Texts in any script, with curly quotes, odd blanks, marks and surrogate pairs."""
    path = tokenizer_path(token_counts.BYTE_TOKENIZER)
    choose = random.Random(4)
    letters = ["a", "B", " ", "  ", "\n", "'s", "\u2019", "\u2014", "\u03b1", "\u0416", "\u65e5", "\u00a0", "\u3000", "e\u0301", "\U0001f600", "\u0967", "7", "\x00"]
    texts = ["".join(choose.choices(letters, k=choose.randrange(400))) for _ in range(200)]
    counter, asked = token_counts.PieceCounter(path), []
    encoded = counter._encoded
    monkeypatch.setattr(counter, "_encoded", lambda part: asked.extend(part) or encoded(part))
    assert counter.count(texts) == [len(load_tokenizer(path).encode(t, add_special_tokens=False).ids) for t in texts]
    assert len(asked) == len(set(asked)) and not set(asked) & {t for t in texts if len(t) > 40}


def test_secrets_by_pattern_and_entropy(spark):
    # All credentials are made up for the test.
    text = ('é API_KEY = "abcdefghijkl" token: short AKIAABCDEFGHIJKLMN deadbeefdeadbeef '
            "x9Qv7LmZp2RtK8wYc4Nb internationalisation-of-words")
    spans = secrets.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", 'API_KEY = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "deadbeefdeadbeef"),
        ("entropy", "x9Qv7LmZp2RtK8wYc4Nb")]
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in secrets.digest_secrets(secrets.scan_secrets(docs)).collect()}
    base = ",".join(f"{k}:{a}:{b}" for k, a, b in spans[:3])
    assert rows[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and rows[1].n_assign == 1
    assert rows[2].spans == rows[3].spans == ""


def test_sliding_entropy_equals_counting_each_window():
    choose = random.Random(2)
    for _ in range(50):
        text = "".join(choose.choice("abcdef0123") for _ in range(choose.randint(1, 60)))
        size = min(secrets.WINDOW, len(text))
        high = []
        for i in range(len(text) - size + 1):
            shares = [text[i:i + size].count(c) / size for c in set(text[i:i + size])]
            if -sum(p * np.log2(p) for p in shares) >= 2.9:
                high.append(i)
        got = secrets.random_windows(text, 2.9)
        assert got == ((high[0], high[-1] + size) if high else None)


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data is made up for the test.
    text = "Card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112. ann.lee@mail.example.com 10.0.0.7 2020-02-29 +1 (555) 555-0100"
    new, kinds = pseudonyms.pseudonymise(text, b"k")
    assert sorted(kinds) == ["address", "card", "card", "date", "email", "phone"] and "4111111111111112" in new
    first, second = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", new)[:2]
    assert first.replace(" ", "") == second != "4111111111111111"
    assert pseudonyms.luhn_digit(second[:-1]) == second[-1]
    assert pseudonyms.pseudonymise(text, b"k")[0] == new != pseudonyms.pseudonymise(text, b"other")[0]
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "nothing here", None)], "doc_id long, text string, kinds string")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise_documents(docs, "k").collect()}
    assert (rows[1].text, rows[2].text, rows[3].text, rows[1].kinds) == (new, None, "nothing here", "x")


@pytest.mark.parametrize(("text", "kinds", "same"), [
    # All personal data is made up for the test.
    ("4111 1111 1111 1111 12/27", ["card"], " 12/27"),
    ("No. 12 4111 1111 1111 1111, paid", ["card"], ", paid"),
    ("4111 1111 1111 1111 555-123-4567", ["card", "phone"], ""),
    ("DE89 3704 0044 0532 0130 00 BIC COBADEFF", ["iban"], " BIC COBADEFF"),
    ("12/25/2020", ["date"], ""),
    ("2020-02-29 2021-01-03", ["date", "date"], ""),
    ("13/25/2020 and 4111 1111 1111 1112 12", [], "13/25/2020 and 4111 1111 1111 1112 12"),
])
def test_pseudonyms_of_common_written_forms(text, kinds, same):
    new, found = pseudonyms.pseudonymise(text, b"k")
    assert found == kinds and new.endswith(same) and len(new) == len(text)
    assert (new == text) == (not kinds)
    assert pseudonyms.pseudonymise(new, b"k")[1] == kinds


def test_pseudonyms_do_not_depend_on_spaces():
    # The account and card numbers are made up for the test.
    for spaced in ("DE89 3704 0044 0532 0130 00", "4111 1111 1111 1111"):
        new = [pseudonyms.pseudonymise(t, b"k")[0] for t in (spaced, spaced.replace(" ", ""), f"{spaced} 12/27")]
        assert new[0].replace(" ", "") == new[1] and new[2] == f"{new[0]} 12/27"


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permute(v, size, b"k") for v in range(size)) == list(range(size))


def test_edit_search_equals_dynamic_programming():
    choose = np.random.default_rng(3)
    for _ in range(200):
        item, passage = choose.integers(0, 4, choose.integers(1, 12)), choose.integers(0, 4, choose.integers(0, 20))
        row = [0] * (len(passage) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(passage):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.best_match(item.astype(np.uint64), passage.astype(np.uint64))[0] == min(row)


def test_leaks_with_edits(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([
        (1, f"before {item.upper()}! after"), (2, item.replace("six", "6")), (3, item[:20]), (4, None), (5, ""),
        (6, item.replace("two", "x").replace("six", "x").replace("ten", "x"))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits, r.first_word, r.end_word) for r in decontamination.find_leaks(docs, bench).collect()}
    assert got == {(1, 7, 0, 1, 13), (2, 7, 1, 0, 12)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_are_dropped_where_they_are_read(spark, monkeypatch):
    """Each row by its own text, with a missing or shared id too, and over several passes of items."""
    items = ["one two three four five six seven", "red green blue black white grey brown"]
    rows = [(None, items[0]), (1, items[1]), (1, "a text of its own"), (None, "another one"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    kept = decontamination.drop_leaks(docs, bench)
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 1)
    for found in (kept, decontamination.drop_leaks(docs, bench)):
        assert sorted(map(str, found.collect())) == sorted(map(str, docs.where("text IS NULL OR text LIKE 'a%'").collect()))


@pytest.mark.parametrize(("size", "edits"), [(5, 1), (10, 2), (11, 2), (15, 3), (16, 3)])
def test_the_whole_edit_budget_counts(spark, size, edits):
    """Passages with edits anywhere, against the edit distance to every part of the text."""
    choose = random.Random(size)
    item = [f"w{i}" for i in range(size)]
    texts = []
    for k in range(60):
        passage = list(item)
        for _ in range(choose.choice([edits, edits, edits + 1])):
            at = choose.randrange(len(passage))
            passage[at:at + 1] = choose.choice([[], ["x"], [passage[at], "y"]])
        texts.append((k, " ".join(["before"] * choose.randrange(4) + passage + ["after"] * choose.randrange(4))))
    words = {k: scan([t.encode()]).hash for k, t in texts}
    own = scan([" ".join(item).encode()]).hash
    want = {k: found for k, w in words.items() if (found := decontamination.best_match(own, w)[0]) <= edits}
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert 20 < len(want) < 60
    assert {r.doc_id: r.edits for r in decontamination.find_leaks(docs, bench).collect()} == want


def test_many_items_are_searched_in_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    items = [(i, f"a{i} b{i} c{i}") for i in range(5)]
    docs = spark.createDataFrame([(i + 10, t) for i, t in items], "doc_id long, text string")
    got = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i + 10, i) for i in range(5)]


def test_emails_equal_one_pattern_and_take_linear_time():
    # All addresses are made up for the test.
    whole = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
    choose = random.Random(8)
    for _ in range(3000):
        text = "".join(choose.choice(["a", "b", "@", "@", ".", ".co", "-", "+", " ", "x@y.de"]) for _ in range(choose.randrange(14)))
        new, kinds = pseudonyms.pseudonymise(text, b"k")
        found = [m.span() for m in whole.finditer(text)]
        assert kinds == ["email"] * len(found) and len(new) == len(text)
        assert all(new[i] == c for i, c in enumerate(text) if not any(a <= i < b for a, b in found))
    for part in ("a", "a.", "@", "1", "a@b ", "12-"):
        text = part * (1_000_000 // len(part)) + " ann@mail.example"
        assert pseudonyms.pseudonymise(text, b"k")[1] == ["email"]
