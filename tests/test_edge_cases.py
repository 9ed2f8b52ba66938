"""Hand-made product feed: moderation order, statistics, stickiness, retraction and search."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.plans import products as P
from tests.tables import (BAN_SCHEMA, BASE_TIME, REQUEST_SCHEMA, TEST_BANS, envelope,
                          write_envelopes, write_table)

from tests.edge_rows import FEED


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = [envelope(o, b) for o, b in FEED]
    rows.append(rows[3])  # a redelivered copy of one position
    write_envelopes(spark, folder, "product_feed", rows)
    write_table(spark, folder, "ban_rules", TEST_BANS, BAN_SCHEMA)
    requests = [
        (1, "search", "u1", "camrea", None, BASE_TIME),
        (2, "search", "u1", "lmap", None, BASE_TIME),
        (3, "search", None, "gu", None, BASE_TIME),
        (4, "product", "", "p1", None, BASE_TIME),
        (5, "category", "u2", "electronics", 2, BASE_TIME),
        (6, "category", "u2", "Electronics", None, BASE_TIME),
        (7, "product", "u3", "nope", None, BASE_TIME),
    ]
    write_table(spark, folder, "api_requests", requests, REQUEST_SCHEMA)
    return folder


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_first_rule_wins_and_exact_names(spark, feed_dir):
    out = rows_by(P.moderate_products(spark, feed_dir), "offset")
    assert len(out) == 9
    assert {o: out[o]["ban_reason"] for o in out if out[o]["status"] == "banned"} == {
        6: "category", 7: "tag", 8: "name"}
    assert out[5]["status"] == "accepted"  # "Gun" differs from "gun"


def test_category_statistics(spark, feed_dir):
    stats = rows_by(P.category_popularity(spark, feed_dir), "category")
    assert stats["electronics"]["product_count"] == 5
    assert stats["electronics"]["avg_price"] == pytest.approx(5800.0)
    assert stats["electronics"]["total_stock"] == 314
    assert stats["toys"]["product_count"] == 1
    assert stats["toys"]["total_stock"] == 0


def test_price_segments(spark, feed_dir):
    seg = {r.price_segment_k: r.product_count for r in P.price_segments(spark, feed_dir).collect()}
    assert seg == {1: 2, 5: 1, 6: 1, 7: 1, 9: 1}


def test_premium_brands_strictly_above(spark, feed_dir):
    prem = rows_by(P.premium_brands(spark, feed_dir), "brand")
    assert set(prem) == {"Cedar"}
    assert prem["Cedar"]["avg_price"] == pytest.approx(7000.0)
    assert prem["Cedar"]["product_count"] == 2


def test_low_stock_is_sticky(spark, feed_dir):
    low = rows_by(P.low_stock_products(spark, feed_dir), "product_id")
    assert set(low) == {"p1", "p3", "p4"}
    assert low["p1"]["available_stock"] == 49
    assert low["p3"]["available_stock"] == 5
    assert low["p3"]["name"] == "Studio Monitor"
    current = rows_by(P.low_stock_current(spark, feed_dir), "product_id")
    assert set(current) == {"p3", "p4"}


def test_copies_count_once(spark, feed_dir):
    counts = P.moderation_outcome_counts(spark, feed_dir).agg(F.sum("messages")).first()[0]
    assert counts == 9
