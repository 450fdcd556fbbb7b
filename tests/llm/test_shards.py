import random
from itertools import accumulate, combinations

import pytest

from eventmarts.llm import shards
from tests.llm.rows import ODD_TEXTS, documents


def least_capacity(sizes, n):
    """By brute force: the smallest largest part of all ways to cut ``sizes`` in order."""
    edges = [0, *accumulate(sizes)]
    places = range(len(sizes) + 1)
    return min(max(edges[b] - edges[a] for a, b in zip((0, *cut), (*cut, len(sizes))))
               for k in range(n) for cut in combinations(places, k))


@pytest.mark.parametrize("seed", range(12))
def test_cuts_reach_the_least_capacity(spark, seed, monkeypatch):
    monkeypatch.setattr(shards, "FIRST_BITS", 1)
    monkeypatch.setattr(shards, "MORE_BITS", 2)
    rng = random.Random(seed)
    sizes = [rng.choice([1, 3, 10, 10, 40]) for _ in range(rng.randint(1, 11))]
    groups = sorted(rng.sample(range(-(2**63), 2**63, 2**50), len(sizes)))
    rows = spark.createDataFrame(list(zip(groups, sizes)), "group long, size long").coalesce(1)
    n = rng.randint(1, 4)
    cuts = shards.shard_cuts(rows, n)
    loads = {}
    for group, size in zip(groups, sizes):
        shard = sum(group >= c for c in cuts)
        loads[shard] = loads.get(shard, 0) + size
    assert max(loads) < n and max(loads.values()) == least_capacity(sizes, n)


def test_rows_are_placed_once_and_copies_stay_together(spark):
    texts = ODD_TEXTS * 3 + [f"text {i}" * (i % 7) for i in range(200)] + ["copied"] * 90
    got = shards.shard_rows(documents(spark, texts), 4).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    homes = {}
    for r in got:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_no_rows_and_one_group(spark):
    docs = documents(spark, ["one"] * 5)
    assert shards.shard_rows(docs.limit(0), 8).collect() == []
    assert len({r.shard for r in shards.shard_rows(docs, 8).collect()}) == 1
