"""New products for shoppers: what is recommended, and how often it is right."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from agora.operators import recommender as R
from tests.conftest import data_root


def test_ten_new_products_for_everyone(spark):
    # Made-up shoppers of two tastes; one knows nearly everything.
    rows = [(f"u{u}", f"p{u % 2}-{(u * 7 + i) % 12}") for u in range(20) for i in range(5)]
    rows += [("all", f"p{t}-{i}") for t in (0, 1) for i in range(12) if (t, i) != (1, 3)]
    known = spark.createDataFrame(rows, "user_id string, product_id string").distinct()
    got = {}
    for r in sorted(R.recommend_new(known).collect(), key=lambda r: (r.user_id, r.rank)):
        got.setdefault(r.user_id, []).append(r)
    assert [r.product_id for r in got["all"]] == ["p1-3"]
    for u in range(20):
        ten = got[f"u{u}"]
        assert [r.rank for r in ten] == list(range(1, 11)) and len({r.product_id for r in ten}) == 10
        assert not {(r.user_id, r.product_id) for r in ten} & set(rows)
        assert all(a.score >= b.score for a, b in zip(ten, ten[1:]))
    assert R.recommend_new(known.where("false")).count() == 0


def test_twice_the_hits_of_the_most_popular(spark):
    events = spark.read.parquet(os.path.join(data_root(), "sf0.1", "session_events.parquet"))
    early = F.col("ts") < F.lit("2026-03-25T00:00:00Z").cast("timestamp")
    known, later = R.known_products(events.where(early)).cache(), R.known_products(events.where(~early)).cache()
    model = R.hits(R.recommend_new(known), known, later).first()
    popular = R.hits(R.most_popular(known), known, later).first()
    assert model.judged == popular.judged >= 200
    assert model.hits >= 2 * popular.hits > 0, (model, popular)
