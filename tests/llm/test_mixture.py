"""Targets against repeated sharing by hand; samples against their targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from agora.llm.mixture import mixed, mixture


def shared_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Hand out by weight, cut what is above, and hand out the excess again until none is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    fixed, free = {}, set(names)
    while True:
        left = share * sum(sizes.values()) - sum(fixed.values())
        target = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return fixed | target
        fixed |= {s: most * sizes[s] for s in above}
        free -= above


def test_targets_and_words_taken(documents, prose):
    rng = random.Random(2)
    names = ["a", "b", "Z", "é", "", None, "big", "none"]
    rows = [(k, prose(int(rng.paretovariate(1.1) * 20) % 3000, seed=k), None, rng.choice(names[:6] + ["big"] * 5)) for k in range(900)]
    rows += [(2000, None, None, "none"), (2001, " ", None, "none"), (2002, None, None, "a")]
    docs = documents(rows)
    got = mixture(docs).collect()
    assert len(got) == len(rows)
    words, sizes, taken = {r[0]: len((r[1] or "").split()) for r in rows}, defaultdict(int), defaultdict(int)
    source = {r[0]: r[3] for r in rows}
    for k, n in words.items():
        sizes[source[k]] += n
    want = shared_targets(sizes)
    for r in got:
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.taken
    for s, target in want.items():
        assert taken[s] == pytest.approx(target, abs=max(10, 0.01 * target))
    assert sorted(map(tuple, mixture(docs.repartition(7)).collect()), key=str) == sorted(map(tuple, got), key=str)
    counts = defaultdict(int)
    for r in mixed(docs, mixture(docs)).collect():
        counts[r.doc_id] += 1
    assert counts == {r.doc_id: r.copies for r in got if r.copies}


def test_a_longer_document_enters_when_that_is_nearer(documents, prose):
    # Two sources share 150 words: "a" should give 75 of 100, "b" 75 of 100, in documents of 40 and 60.
    docs = documents([(k, prose(n), None, s) for k, (s, n) in enumerate([("a", 40), ("a", 60), ("b", 40), ("b", 60)])])
    taken = defaultdict(int)
    for r in mixture(docs, weights=(1, 1), share=0.75).collect():
        assert r.target == 75
        taken[r.doc_id // 2] += r.taken
    assert set(taken.values()) <= {60, 100} and all(abs(t - 75) <= 25 for t in taken.values())


def test_sources_at_their_limit_are_not_sorted(documents, prose):
    docs = documents([(k, prose(10, seed=k), None, "a" if k < 50 else "b") for k in range(1000)])
    got = mixture(docs, weights=(10, 1)).collect()
    assert {r.copies for r in got if r.doc_id < 50} == {2}


def test_sample_is_fair_and_follows_the_preference(documents, prose):
    from pyspark.sql import functions as F

    docs = documents([(k, prose(20, seed=k), None, "a" if k % 4 else "b", k % 2) for k in range(4000)])
    mix = mixture(docs, weights=(1, 5), share=0.9).where("target < source_size")
    even, odd = (mix.where(f"doc_id % 4 = {k}").agg(F.avg("copies")).first()[0] for k in (2, 1))
    assert abs(even - odd) < 0.08
    liked = mixture(docs, weights=(1, 5), share=0.9, preference=F.col("n_chars") + 1).where("target < source_size")
    even, odd = (liked.where(f"doc_id % 4 = {k}").agg(F.avg("copies")).first()[0] for k in (2, 1))
    assert odd > 1.6 * even


def test_odd_tables(documents, prose):
    rows = [(1, prose(30), None, "a"), (1, prose(30), None, "a"), (None, prose(30), None, None), (None, None, None, None)]
    docs = documents([r + (None, 5, 6) for r in rows], "size int, step int")
    assert mixture(docs).count() == 4
    assert mixed(docs, mixture(docs)).columns == docs.columns
    assert mixture(docs.limit(0)).count() == 0
    assert {r.taken for r in mixture(documents([None, ""])).collect()} == {0}
