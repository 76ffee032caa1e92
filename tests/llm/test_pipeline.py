"""The corpus pipeline over a small made-up corpus with known faults."""

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_each_fault_is_handled_and_clean_documents_stay(spark, scratch_dir):
    choose = random.Random(6)

    def prose(*more):
        words = [f"w{choose.randrange(900)}" for _ in range(choose.randrange(30, 120))]
        words[5:5] = more
        return " ".join(words)

    # All texts, and the card number, are made up for the test.
    bad = ["vile", "rotten", "nasty"]
    docs = [(i, prose(*choose.sample(bad, 2)) if i % 3 == 0 else prose()) for i in range(300)]
    item = " ".join(f"b{i}" for i in range(12))
    base = prose()
    docs += [(400, base), (401, base), (402, base + " end"), (403, prose(item)), (404, prose(item.replace("b5", "other"))),
             (405, "pay with 4111 1111 1111 1111 now"), (406, None), (407, ""), (None, prose())]
    kept = {i for i, _ in docs if i is None or (i < 300 and i % 3) or i in (400, 405, 406, 407)}
    rows = [(*d, 0.5, "x") for d in docs]
    spark.createDataFrame(rows, "doc_id long, text string, toxicity_score double, _toxicity string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    assert len(got) == len(kept) and {r.doc_id for r in got} == kept
    assert all((r.toxicity_score, r["_toxicity"]) == (0.5, "x") for r in got)
    texts = {r.doc_id: r.ids for r in got}
    assert not texts[406] and not texts[407] and texts[405]
