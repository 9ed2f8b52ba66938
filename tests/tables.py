"""Build small feed tables for tests: envelopes of hand-written JSON messages."""

from __future__ import annotations

import datetime as dt
import json
import os

from agora.sources.topics import ENVELOPE_SCHEMA

BASE_TIME = dt.datetime(2026, 3, 1, 12, 0, 0)


def product(pid, name, category, brand, amount, available, tags, **extra) -> dict:
    body = {
        "product_id": pid, "name": name, "description": "",
        "price": {"amount": amount, "currency": "RUB"}, "category": category, "brand": brand,
        "stock": {"available": available, "reserved": 0}, "sku": f"SK-{pid}",
        "tags": tags, "images": [{"url": f"https://img.example/{pid}.jpg", "alt": name}],
        "specifications": {"weight": "1kg", "dimensions": "1x1x1"},
        "created_at": "2026-03-01T10:00:00Z", "updated_at": "2026-03-01T10:00:00Z",
        "index": "products", "store_id": "S1",
    }
    body.update(extra)
    return body


def envelope(offset, body, partition=0, topic="store_products_in", key=None, seconds=None):
    """One envelope row; ``body`` may be a dict (JSON-encoded), raw text, or None."""
    if isinstance(body, dict):
        value = json.dumps(body).encode()
    elif body is None:
        value = None
    else:
        value = body.encode()
    ts = BASE_TIME + dt.timedelta(seconds=offset if seconds is None else seconds)
    return (offset, partition, topic, key.encode() if key else None, value, ts)


def write_table(spark, folder: str, name: str, rows, schema) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def write_envelopes(spark, folder: str, name: str, rows) -> str:
    return write_table(spark, folder, name, rows, ENVELOPE_SCHEMA)


# Rules of a small ban list used by the hand-made cases.
TEST_BANS = [("category", "weapons"), ("tag", "illegal"), ("tag", "fake"),
             ("name", "gun"), ("name", "1984 the book"), ("tag", "fake")]
BAN_SCHEMA = "rule_type string, name string"
REQUEST_SCHEMA = "request_id bigint, kind string, user_id string, argument string, limit int, ts timestamp"
