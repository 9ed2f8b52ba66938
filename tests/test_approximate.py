"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from agora.plans import products as P
from agora.plans.feed import accepted_products


def test_distinct_products_within_five_percent(spark, sf_medium):
    est = {r.category: r.products for r in P.approx_distinct_products_by_category(spark, sf_medium).collect()}
    acc = accepted_products(spark, sf_medium, ["product_id", "category"])
    exact = {r.category: r.n for r in acc.groupBy("category").agg(
        F.countDistinct("product_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 0.5), (k, est[k], n)


def test_price_quantiles_rank_error(spark, sf_medium):
    got = {r.category: r for r in P.approx_price_quantiles_by_category(spark, sf_medium).collect()}
    acc = accepted_products(spark, sf_medium, ["category", "amount"])
    per_cat = {r.category: sorted(r.a) for r in acc.where("category is not null and amount is not null")
               .groupBy("category").agg(F.collect_list("amount").alias("a")).collect()}
    assert got.keys() == per_cat.keys()
    for cat, values in per_cat.items():
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1, (cat, q)
