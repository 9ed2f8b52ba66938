"""Pairs of products against reference SQL, and days of stock on made-up sales."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from agora.operators.sales import basket_pairs, category_sales, priced_items, stock_days_left
from agora.plans import sales
from tests.compare import assert_same_rows
from tests.conftest import data_root

ITEM = "item_id long, session_id long, product_id string, quantity int, ts timestamp"
NOW = dt.datetime(2026, 3, 20)


def test_pairs_equal_reference_sql(spark):
    folder = os.path.join(data_root(), "sf0.01")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW sold_items AS SELECT * FROM '{folder}/sold_items.parquet'")
    expected = {tuple(r[:5]): r[5] for r in db.execute(sales.BASKET_PAIRS_SQL).fetchall()}
    got = {tuple(r)[:5]: r.lift for r in sales.basket_pairs(spark, folder).collect()}
    assert got.keys() == expected.keys() and all(abs(got[k] / expected[k] - 1) < 1e-12 for k in got)


def test_pairs_of_made_up_baskets(spark):
    baskets = {1: "ab", 2: "aab", 3: "ab", 4: "c", 5: "c", 6: "ac", 7: "", 8: "d"}
    rows = [(k * 10 + i, k, p, 1, NOW) for k, products in baskets.items() for i, p in enumerate(products)] + [(99, 7, None, 1, NOW)]
    frame = spark.createDataFrame(rows + rows[:3], ITEM)
    assert [tuple(r) for r in basket_pairs(frame).collect()] == [("a", "b", 3, 4, 3, 3 * 7 / 12)]
    assert basket_pairs(frame.limit(0)).count() == 0


def test_days_left_at_the_recent_rate(spark):
    day = dt.timedelta(days=1)
    rows = [(1, 1, "a", 6, NOW), (1, 1, "a", 6, NOW), (2, 1, "a", 1, NOW - 13 * day), (3, 1, "a", 50, NOW - 14 * day),
            (4, 2, "b", 2, NOW - day), (5, 2, "c", 2, NOW), (6, 2, None, 9, NOW), (7, 2, "gone", 1, NOW)]
    products = spark.createDataFrame([("a", 21), ("b", 0), ("c", None), ("unsold", 5)], "product_id string, available long")
    got = {r.product_id: (r.available, r.units_sold, r.days_left) for r in stock_days_left(spark.createDataFrame(rows, ITEM), products).collect()}
    assert got == {"a": (21, 7, 42.0), "b": (0, 2, 0.0)}
    assert sales.stock_days_left(spark, os.path.join(data_root(), "sf0.001")).count() > 0


def test_sales_by_day_equal_reference_sql(spark, sf_medium):
    assert_same_rows(sales.category_sales_by_day(spark, sf_medium), sf_medium, sales.CATEGORY_SALES_BY_DAY_SQL)


def test_items_take_the_latest_offer_before_them(spark):
    hour = dt.timedelta(hours=1)
    offers = spark.createDataFrame(
        [("a", (NOW, "t", 0, 1), ("home", "EUR", 2.0)), ("a", (NOW, "t", 0, 2), ("home", "EUR", 3.0)), ("a", (NOW + 30 * hour, "t", 0, 0), (None, None, 5.0))],
        "product_id string, at struct<timestamp: timestamp, topic: string, partition: int, offset: long>, offer struct<category: string, currency: string, amount: double>")
    items = [(1, 1, "a", 1, NOW), (1, 1, "a", 1, NOW), (2, 1, "a", 2, NOW + 29 * hour), (3, 1, "a", 4, NOW + 31 * hour), (4, 1, "a", 8, NOW - hour),
             (5, 1, None, 16, NOW), (6, 1, "b", 32, NOW), (7, 1, "a", 64, None)]
    priced = priced_items(spark.createDataFrame(items, ITEM), offers)
    assert sorted((r.quantity, r.offer.amount if r.offer else None) for r in priced.collect()) == [
        (1, 3.0), (2, 3.0), (4, 5.0), (8, None), (16, None), (32, None), (64, None)]
    got = {(r.day, r.category): (r.units, r.revenue) for r in category_sales(priced).collect()}
    first = NOW.date()
    day = dt.timedelta(days=1)
    assert got == {(first, "home"): (1, 3.0), (first + day, "home"): (2, 6.0), (first + day, None): (4, 20.0),
                   (first - day, None): (8, None), (first, None): (48, None), (None, None): (64, None)}
