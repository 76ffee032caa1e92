"""Packed token files: exact round trips, and the same ids as the tokenizer library."""

import os

import numpy as np
import pytest

from quarry.llm import pretokens, token_files
from quarry.llm.tokenizer_files import load_tokenizer, tokenizer_path

ODD_TEXTS = [
    None, "", " ", "\n\n x", "don't DON'T we'll 'tis ''s 's's", "café naïve ß İ", "‘quoted’ — 你好 \U0001f600 é",
    "<s> </s> <|endoftext|> <pad>", "a\x00b\x07 \x85 \xa0\xa0x", "12 345 1½ ²", "tab\tand  two  blanks   ", "=" * 5000, "long " * 30000, "x" * 100000]


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 31, 32])
def test_packing_is_exact(bits):
    choose = np.random.default_rng(bits)
    for count in (0, 1, 7, 8, 9, 1000):
        ids = choose.integers(0, 1 << bits, count, dtype=np.uint64).astype(np.uint32)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-count * bits // 8)
        assert (token_files.unpack(packed, bits, count) == ids).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_files_hold_what_the_library_encodes(spark, scratch_dir):
    path = tokenizer_path(token_files.BYTE_TOKENIZER)
    rows = [*enumerate(ODD_TEXTS), (3, "again"), (3, "again"), (None, "no id"), (-4, "below zero")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int").repartition(5)
    manifest = token_files.write_token_files(docs, f"file:{scratch_dir}/ids", path)
    got = token_files.read_token_files(manifest).orderBy("start").collect()
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    library = load_tokenizer(path)
    want = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]

    def order(row):
        return row[0] is not None, row[0] or 0, row[1]

    assert sorted(found, key=order) == sorted(want, key=order)
    assert [r[0] for r in found] == sorted((r[0] for r in found), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()

    first = manifest.orderBy("shard").first()
    file = token_files.TokenFile(first.path)
    for place in (0, first.n_documents - 1):
        assert file.document(place).tolist() == found[place][1]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_no_documents_give_no_rows(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_files.write_token_files(docs, f"file:{scratch_dir}/ids", tokenizer_path(token_files.BYTE_TOKENIZER))
    assert token_files.read_token_files(manifest).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_a_full_table_starts_afresh():
    path = tokenizer_path(token_files.BYTE_TOKENIZER)
    table = pretokens.PreTokenTable(path, table_rows=3)
    texts = [(t or "").encode() for t in ODD_TEXTS]
    for part in (texts[:5], texts[3:], texts):
        want = [ids for ids in table.library(part)]
        assert [ids.tolist() for ids in table.encode(part)] == want
        assert table.count(part).tolist() == [len(ids) for ids in want]
