from __future__ import annotations

import unicodedata

import pytest

from quarry.plans import documents as P
from quarry.plans import documents_sql as Q
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [(P.document_accent_fold, Q.DOCUMENT_ACCENT_FOLD_SQL),
                                     (P.document_text_normalize, Q.DOCUMENT_TEXT_NORMALIZE_SQL)],
                         ids=["fold", "normalize"])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_fold_equals_python_nfd(spark, sf0001):
    rows = P.document_accent_fold(spark, sf0001).join(
        P.read_table(spark, sf0001, "documents").select("doc_id", "text"), "doc_id").collect()
    for r in rows:
        want = "".join(c for c in unicodedata.normalize("NFD", r.text) if ord(c) < 128)
        assert r.text_folded == want


def test_laws(spark):
    docs = spark.createDataFrame([(1, "São  Paulo\tº ß Ǆ"), (2, None), (3, "  plain ascii  ")],
                                 "doc_id long, text string")
    norm = {r.doc_id: r.text_norm for r in P.text_normalize(docs).collect()}
    assert norm == {1: "SAOPAULO", 2: "--", 3: "PLAIN ASCII"}
    again = P.text_normalize(P.text_normalize(docs).withColumnRenamed("text_norm", "text"))
    assert {r.doc_id: r.text_norm for r in again.collect()} == norm
    folded = {r.doc_id: r.text_folded for r in P.accent_fold(docs).collect()}
    # U+01C4 decomposes only under compatibility (NFKD) rules, so canonical folding drops it.
    assert folded[1] == "Sao  Paulo\t  " and folded[2] is None
