"""Published topics read back: keyed products, user actions, typed stream views."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from agora.plans import catalog as C


def test_accepted_products_round_trip(spark, sf_small, tmp_path):
    out = str(tmp_path / "accepted")
    C.publish_accepted_products(spark, sf_small, path=out)
    msgs = spark.read.parquet(out).collect()
    expected = C.publish_keyed_products(spark, sf_small).collect()
    assert len(msgs) == len(expected)
    got = sorted((m.key.decode() if m.key is not None else None, json.dumps(json.loads(m.value), sort_keys=True))
                 for m in msgs)
    want = sorted((e.message_key, json.dumps(json.loads(e.value), sort_keys=True)) for e in expected)
    assert got == want


def test_typed_streams_are_registered(spark, sf_small):
    recs = C.decode_typed_streams(spark, sf_small)
    assert spark.table("recommendations_stream").count() >= recs.count()
    products = spark.table("products_stream")
    assert set(products.columns) >= {"product_id", "price", "stock", "created_at"}
    assert products.where(F.col("price.amount").isNotNull()).count() > 0
