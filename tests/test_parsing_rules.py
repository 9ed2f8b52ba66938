"""How message bodies, times and free fields are read, on hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agora.functions.jsonfields import iso_timestamp, parse
from agora.operators import products as P


def test_a_value_is_exactly_one_json_value(spark):
    values = ['{"a":1}', ' {"a":1} ', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},null', "", None, "[1,2]", '{"a":']
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string").select("k", F.to_json(parse(F.col("v"))).alias("j"))
    assert [r.j for r in rows.orderBy("k").collect()] == ['{"a":1}', '{"a":1}', None, None, None, None, None, None, "[1,2]", None]


def test_iso_times_need_a_date_and_may_omit_seconds(spark):
    ten = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()
    cases = {"2026-03-01T10:00:00Z": ten, "2026-03-01T10:00Z": ten, "2026-03-01T13:00:00+03": ten, "2026-03-01T13:00:00+03:00": ten,
             "2026-03-01t10:00:00.5z": ten + 0.5, "2026-03-01T10:00": ten, "T10:00:00": None, "10:00": None, "2026-13-01T10:00:00Z": None, "soon": None}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select("v", (F.unix_micros(iso_timestamp(F.col("v"))) / 1e6).alias("s"))
    assert {r.v: r.s for r in rows.collect()} == cases


def test_numbers_read_as_text_keep_their_spelling(spark):
    body = (r'{"product_id": 12.50, "name":1e3,"brand":5.0,"sku":-0,"category":"7.10","store_id":12345678901234567890123456789012345678901234567890,'
            r'"description":"say \"1.50\" -2.0","price":{"amount":9.90,"currency":1.0E+2},"created_at":17,"updated_at":true,"tags":["1.0"]}')
    rows = [("t", 0, k, v.encode(), None) for k, v in enumerate([body, r'{"name": 2.00, "brand": {"x": 1}}', '{"name": 1.50} x', "3.0"])]
    feed = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary, timestamp timestamp")
    first, escaped, trailing, number = P.parse_products_lenient(feed).orderBy("offset").collect()
    assert (first.product_id, first.name, first.brand, first.sku, first.category) == ("12.50", "1e3", "5.0", "-0", "7.10")
    assert (first.store_id, first.description) == ("1234567890" * 5, 'say "1.50" -2.0')
    assert (first.amount, first.currency, first.created_at, first.updated_at, first.tags) == (9.9, "1.0E+2", "17", "true", ["1.0"])
    assert (escaped.name, escaped.brand, trailing.name, number.name) == ("2.00", '{"x":1}', None, None)


def test_spelling_of_long_texts(spark):
    value = '{"name": 1.50, "description": "' + 'a\\"5 ' * 200_000 + '"}'
    feed = spark.createDataFrame([("t", 0, 0, value.encode(), None)], "topic string, partition int, offset bigint, value binary, timestamp timestamp")
    row = P.parse_products_lenient(feed).first()
    assert row.name == "1.50" and len(row.description) == 800_000
