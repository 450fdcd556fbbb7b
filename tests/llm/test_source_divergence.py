import random
import re
from collections import Counter, defaultdict

import numpy as np

from eventmarts.llm import source_divergence


def by_hand(rows, least, top):
    counts, frequency = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", text or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in words]
        counts[lang, source].update(words)
        frequency[lang].update(set(words))
    result = set()
    for lang in frequency:
        kept = [t for t, n in frequency[lang].items() if n >= least]
        groups = {s: counts[g, s] for g, s in counts if g == lang}

        def shares(own):
            total = sum(own[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 2) // total for t in kept}

        every = shares(sum(groups.values(), Counter()))
        for source, own in groups.items():
            p = shares(own)
            value = lambda q: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept)
            pairs = [(other, value(shares(groups[other]))) for other in groups if other != source]
            terms = [(t, (p[t] - every[t]) ** 2 // (p[t] + every[t])) for t in kept if own[t] and p[t] > every[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                result |= {(lang, source, part, item, v, n) for n, (item, v) in enumerate(items[:limit], 1)}
    return result


def test_audit_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 16)
    rng = random.Random(3)
    words = [f"Wort{a}{b}" for a in "abcÉé漢" for b in "abcdefgh"] + ["the", "THE", "x-y", "it's"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", None]),
             " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "empty", None), ("en", "numbers", "1 2 3"), ("fr", "only", "rare words"), ("fr", "other", ""), ("it", "alone", "ciao")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, count int, term string")
    got = [tuple(r) for r in source_divergence.audit_sources(docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_hand(rows, 10, 10)


def test_blocks_of_columns_give_the_sum_over_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_COLUMNS", 7)
    counts = np.random.default_rng(1).integers(0, 30, (100, 5))
    totals = [int(n) for n in counts.sum(axis=0) + 200]
    p = 1 + 10**9 * (counts + 2) // np.array(totals)
    a, b = p[:, :, None], p[:, None, :]
    assert (source_divergence.block_divergence(counts, totals) == ((a - b) ** 2 // (a + b)).sum(axis=0)).all()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit_sources(docs).collect() == []
