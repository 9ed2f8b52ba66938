"""Links between embeddings against a comparison of all pairs in double precision."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from agora.llm.vectors import near_vectors, quantised

SCHEMA = "vec_id long, embedding array<float>, tile int"


def plain(vectors, threshold=0.9):
    ids = sorted(vectors)
    good = {k: np.array(vectors[k], np.float64) for k in ids
            if vectors[k] and None not in vectors[k] and np.isfinite(np.array(vectors[k], float)).all() and any(vectors[k])}
    linked = {k: [j for j in good if j != k and len(good[j]) == len(good[k])
                  and good[k] @ good[j] / np.linalg.norm(good[k]) / np.linalg.norm(good[j]) >= threshold] if k in good else [] for k in ids}
    root = {k: k for k in ids}
    for _ in ids:
        for k in ids:
            root[k] = min([root[k], *(root[j] for j in linked[k])])
    return {k: (len(linked[k]), root[k], root[k] == k) for k in ids}


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(0)
    vectors = {}
    for k in range(40):
        middle = rng.normal(size=16)
        for _ in range(8):
            middle = middle + rng.normal(size=16) * 0.35
            vectors[len(vectors) * 3 % 1000] = [float(np.float32(x)) for x in middle * 10.0 ** rng.integers(-20, 18)]
    vectors |= {2000: None, 2001: [], 2002: [0.0] * 16, 2003: [math.nan] + [1.0] * 15, 2004: [math.inf] + [1.0] * 15, 2005: [None] + [1.0] * 15,
                2006: [1.0, 2.0], 2007: [2.0, 4.0], 2008: [1.0] * 16, 2009: [2.0] * 16}
    frame = spark.createDataFrame([(k, v, 1) for k, v in vectors.items()], SCHEMA)
    want = plain(vectors)
    assert sum(n for n, _, _ in want.values()) > 200
    for tile in (4096, 50):
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame, tile=tile).collect()} == want


def test_links_of_a_length_that_some_tiles_lack(spark):
    rng = np.random.default_rng(2)
    vectors = {k: [float(x) for x in rng.normal(size=8)] for k in range(200)} | {k: [1.0, k / 1e4] for k in range(200, 212)}
    got = near_vectors(spark.createDataFrame([(k, v, 1) for k, v in vectors.items()], SCHEMA), tile=10).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == plain(vectors)


def test_rounding_errors_bound_every_product():
    rng = np.random.default_rng(1)
    units = rng.normal(size=(300, 64)) ** 3
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, scales, errors = quantised(units)
    rounded = codes * scales[:, None]
    assert (np.abs(units @ units.T - rounded @ rounded.T) <= errors[:, None] + (1 + errors[:, None]) * errors + 1e-12).all()


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (None, [1.0, 0.0], 1)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got) == [(0, 0, None), (1, 1, 1), (2, 1, 1)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_tile_travels_to_few_tasks(spark, monkeypatch):
    made = []
    monkeypatch.setattr(F, "sequence", lambda low, high, real=F.sequence: made.append(real(low, high)) or made[-1])
    rng = np.random.default_rng(3)
    vectors = {k: [float(np.float32(x)) for x in rng.normal(size=3)] for k in range(600)}
    got = near_vectors(spark.createDataFrame([(k, v, 1) for k, v in vectors.items()], SCHEMA), tile=10).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == plain(vectors)
    assert spark.range(1).select(F.size(made[0])).first()[0] == 8
