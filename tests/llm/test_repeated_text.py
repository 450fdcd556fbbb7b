import random
from collections import Counter

import numpy as np
import pytest

from eventmarts.llm import repeated_text
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    kept, removed, spans = [], [], []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept.append(bytes(b for b, g in zip(d, gone) if not g))
        removed.append(int(gone.sum()))
        spans.append(int((gone[1:] < gone[:-1]).sum()))
    return list(zip(kept, removed, spans))


@pytest.mark.parametrize("seed", range(3))
def test_removed_bytes_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    letters = ["ab", "abcdefgh é\n", "etaoin shrdlu漢"][seed]
    piece = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [piece(rng.randint(60, 230)) for _ in range(8)]
    texts = ODD_TEXTS + ["".join(rng.choice([piece(rng.randint(0, 90)), rng.choice(shared)])
                                 for _ in range(rng.randint(0, 9))) for _ in range(60)]
    texts += texts[-5:] + [texts[-9][:-3] + "x" + texts[-9][-3:]]
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in
           repeated_text.remove_repeats(documents(spark, texts), 100).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 100)


@pytest.mark.parametrize("group_runs", [1, 4])
def test_passages_with_many_neighbours_are_sorted_in_parts(spark, monkeypatch, group_runs):
    monkeypatch.setattr(repeated_text, "GROUP_RUNS", group_runs)
    rng = random.Random(group_runs)
    piece = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, ends = piece(150), [piece(70) for _ in range(6)]
    texts = [piece(rng.randint(0, 80)) + rng.choice(ends)[-rng.randint(1, 70):] + passage + rng.choice(ends)[:rng.randint(1, 70)]
             + piece(rng.randint(0, 80)) for _ in range(90)]
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in
           repeated_text.remove_repeats(documents(spark, texts), 100).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 100)


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts = rng.permutation(2800)[:600]
    groups = np.sort(rng.integers(0, 40, 600))
    got = repeated_text.sort_suffixes(data, repeated_text.PrefixHashes(data), starts, groups, 120)
    text = data.tobytes()
    for g in set(groups):
        own = [text[s : s + 120] for s in got[groups == g]]
        assert own == sorted(text[s : s + 120] for s in starts[groups == g])


def test_no_documents(spark):
    assert repeated_text.remove_repeats(documents(spark, ODD_TEXTS).limit(0)).collect() == []
