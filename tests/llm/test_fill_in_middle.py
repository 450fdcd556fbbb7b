import hashlib

import pytest
from pyspark.sql import functions as F

from eventmarts.llm import fill_in_middle as fim
from tests.llm.rows import ODD_TEXTS, documents


def by_hand(doc_id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in fim.MARKERS) or h3 % 100 >= 90:
        return "plain", text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_slices_and_restore_exactly(spark, monkeypatch):
    texts = ODD_TEXTS * 3 + ["has <P> in it", "<S", "<", "M>", "< <S <M <P >"] + ["é漢👨x" * n for n in (1, 2, 60, 90_000)]
    rows = fim.fill_in_middle(documents(spark, texts))
    rows = rows.withColumn("restored", fim.restored(F.col("output"), F.col("form"))).orderBy("doc_id").collect()
    assert [(r.form, r.output) for r in rows] == [by_hand(i, t) for i, t in enumerate(texts)]
    assert [r.restored for r in rows] == [t or "" for t in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_no_documents_and_unfit_markers(spark):
    docs = documents(spark, ODD_TEXTS)
    assert fim.fill_in_middle(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        fim.fill_in_middle(docs, markers=("<P>", "aba", "<M>"))
