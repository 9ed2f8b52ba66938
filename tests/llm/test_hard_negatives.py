"""Hard negatives against all inner products, and the bounds of the cover tree."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from agora.llm import hard_negatives as module
from agora.llm.hard_negatives import LOWEST, cover_tree, hard_negatives, search

highest = module._highest


def plain(rows, every):
    """``rows`` holds vec_id, label and vector, each id once."""
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in known:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in known if j != i and len(w) == len(v))
        for score, j, _ in [x for x in scored if x[2]][:5]:
            fits = [(s, n) for s, n, same in scored if not same and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out += [(i, j, rank, n, -score, -s) for rank, (s, n) in enumerate(fits, 1)]
    return sorted(out)


def test_rows_equal_all_products(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 8))
    rows = [(k, int(rng.integers(4)), (centres[rng.integers(9)] + rng.normal(size=8) * rng.choice([0, 0.05, 1])).tolist()) for k in range(900)]
    rows += [(1000 + k, k % 2, [0.5] * 8) for k in range(150)]  # one common vector, so many ties
    rows += [(2000, 1, None), (2050, None, [1.0] * 8), (2100, 1, [math.nan] * 8), (2150, 1, [math.inf] + [1.0] * 7), (2200, 1, [None] + [1.0] * 7),
             (2250, 1, []), (None, 1, [1.0] * 8), (2300, 1, [0.0] * 8), (2350, 1, [1.0, 2.0]), (2351, 1, [1.0, 1.9]), (2352, 2, [1.0, 1.2]), (2400, 1, [-1.0] * 8)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + rows[:40]], "vec_id long, label int, embedding array<double>, code string")
    for block in (100, 1 << 15):
        got = hard_negatives(frame, F.col("vec_id") % 50 == 0, block=block)
        assert sorted(tuple(r) for r in got.collect()) == plain(rows, 50)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_tree_covers_its_rows_and_finds_the_best_in_a_window():
    rng = np.random.default_rng(5)
    codes = np.rint(np.repeat(rng.normal(size=(12, 6)) * 900, 80, axis=0) + rng.normal(size=(960, 6)) * 30).astype(np.int64)
    ids = rng.permutation(960)
    tree = cover_tree(ids, codes, leaf=20, children=5)
    assert sorted(tree.ids) == list(range(960)) and len(tree.radii) > 50
    assert all(tree.radii[k] <= 2 * tree.radii[p] for k, p in enumerate(tree.parents) if p >= 0)
    queries, low = codes[::37], 0
    high = (queries ** 2).sum(axis=1) * 9 // 10
    found, scores = search(tree, queries, ids[::37], np.full(len(queries), low), high, 4)
    for q, own, top, got, score in zip(queries, ids[::37], high, found, scores):
        right = sorted((-s, i) for i, s in zip(ids, codes @ q) if low <= s <= top and i != own)[:4]
        assert [(-s, i) for i, s in zip(got, score) if s > LOWEST] == right


def test_large_components_are_scored_exactly(spark):
    rows = [(0, 1, [1e6 - 1, 3.0]), (1, 1, [1e6 - 1, 5.0]), (2, 2, [8e5 + 0.25, 7.0]), (3, 2, [1e6 * 1.1, 1.0])]
    got = hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == plain(rows, 50)[:1]


def test_queries_visit_a_leaf_together(monkeypatch):
    """On vectors without clusters most leaves are visited; the work is then one product a leaf, not one for each order of visits."""
    rng, calls = np.random.default_rng(6), []
    codes = np.rint(rng.normal(size=(1500, 24)) * 50).astype(np.int64)
    tree = cover_tree(np.arange(1500), codes, leaf=20, children=8)
    monkeypatch.setattr(module, "_highest", lambda *args: calls.append(1) or highest(*args))
    queries = codes[::5]
    found, scores = search(tree, queries, np.arange(0, 1500, 5), np.full(300, LOWEST + 1), np.full(300, -LOWEST - 1), 3)
    leaves = (tree.bounds[:, 0] >= 0).sum()
    assert leaves > 50 and len(calls) <= 2 * leaves
    for k, (got, score) in enumerate(zip(found, scores)):
        assert [(-s, i) for i, s in zip(got, score)] == sorted((-s, i) for i, s in enumerate(codes @ queries[k]) if i != 5 * k)[:3]
