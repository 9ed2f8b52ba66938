"""Streams: resume from a checkpoint, equal the batch result, retract premium brands."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from agora.plans import products as P
from agora.sources.topics import ENVELOPE_SCHEMA, read_topic
from agora.streaming import jobs as SJ
from tests.compare import assert_same_rows
from tests.edge_rows import FEED_ROWS
from tests.tables import BAN_SCHEMA, TEST_BANS


def _write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return read_topic(spark, folder, stream=True)


def _bans(spark):
    return spark.createDataFrame(TEST_BANS, BAN_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_premium_view_retracts_and_resumes(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(src)
    bans = _bans(spark)
    # First batch: Arbor at 9000 passes, Birch at exactly 5000 does not.
    _write_part(spark, src, "part=1", FEED_ROWS[:2])
    SJ.materialize_premium_brand_view(_stream(spark, src), bans, out, ck).awaitTermination()
    first = {r.brand for r in SJ.read_premium_brands(spark, out).collect()}
    assert first == {"Arbor"}
    # Restart on the same checkpoint with the rest: Arbor falls to 5000 and leaves.
    _write_part(spark, src, "part=2", FEED_ROWS[2:])
    SJ.materialize_premium_brand_view(_stream(spark, src), bans, out, ck).awaitTermination()
    final = {r.brand: r for r in SJ.read_premium_brands(spark, out).collect()}
    assert set(final) == {"Cedar"}
    assert final["Cedar"].avg_price == pytest.approx(7000.0)


def test_views_equal_batch_across_restart(spark, sf_small, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(src)
    feed = spark.read.parquet(os.path.join(sf_small, "product_feed.parquet"))
    bans = spark.read.parquet(os.path.join(sf_small, "ban_rules.parquet"))
    parts = feed.withColumn("_p", F.abs(F.hash("offset", "partition")) % 3)
    for i in range(3):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(src, f"part={i}"))
        for start, sub in ((SJ.materialize_category_view, "c"), (SJ.materialize_low_stock_view, "l"),
                           (SJ.upsert_current_products, "u")):
            start(_stream(spark, src), bans, out, f"{ck}/{sub}").awaitTermination()
    assert _rows(SJ.category_view(out).read(spark).select(
        "category", "product_count", "total_available_stock")) == _rows(
        P.category_stats(spark, sf_small).select("category", "product_count", "total_available_stock"))
    assert _rows(SJ.low_stock_view(out).read(spark).select(
        "product_id", "name", "category", "available_stock", "price")) == _rows(
        P.low_stock_products(spark, sf_small))
    assert _rows(SJ.current_products_view(out).read(spark).select(
        "product_id", "name", "category", "brand", "amount", "available", "partition", "offset")) == _rows(
        P.upsert_current_products(spark, sf_small))


def test_moderation_routes_each_message_once(spark, sf_small, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed = read_topic(spark, sf_small, stream=True, file_name="product_feed.parquet")
    bans = spark.read.parquet(os.path.join(sf_small, "ban_rules.parquet"))
    q = SJ.moderate_product_feed(feed, bans, out, ck)
    q.awaitTermination()
    q.side_query.awaitTermination()
    accepted = spark.read.parquet(f"{out}/shops_stock_accepted").count()
    banned = spark.read.parquet(f"{out}/shops_stock_banned").count()
    outcomes = spark.read.parquet(f"{out}/outcomes")
    batch = P.moderate_products(spark, sf_small)
    assert accepted + banned == batch.count() == outcomes.count()
    assert accepted == batch.where("status = 'accepted'").count()
    assert_same_rows(outcomes.drop("batch_id"), sf_small,
                     __import__("agora.plans.reference_sql", fromlist=["x"]).MODERATE_PRODUCTS_SQL)


def test_json_updates_and_snapshot(spark, sf_small, tmp_path):
    import json as _json
    feed = read_topic(spark, sf_small, stream=True, file_name="product_feed.parquet")
    bans = spark.read.parquet(os.path.join(sf_small, "ban_rules.parquet"))
    acc = SJ.accepted_stream(SJ.stream_watermark(feed), bans, ["product_id", "category", "brand", "amount"])
    agg = SJ.recommendation_updates(acc)
    SJ.write_json_updates(agg, str(tmp_path / "ck1"), path=str(tmp_path / "out")).awaitTermination()
    SJ.write_snapshot(agg, str(tmp_path / "ck2"), sink="memory", name="rec_snapshot").awaitTermination()
    msgs = [_json.loads(r.value) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    snapshot = spark.table("rec_snapshot")
    assert len(msgs) == snapshot.count() > 0
    assert all(m["recommendation_type"] in ("top_category", "top_brand") for m in msgs)
