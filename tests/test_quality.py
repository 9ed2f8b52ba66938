"""Scores of shops against plain counts over the same messages."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from agora.operators import products as P
from agora.operators.quality import shop_quality
from agora.plans import catalog as C
from agora.plans import feed, quality
from agora.sources.tables import read_table

MESSAGE = "key string, store_id string, product_id string, rejected boolean, banned boolean"


def plain_scores(messages):
    """The scores of ``(key, store, product, rejected, banned)`` messages, counted one by one."""
    owner = {}
    for key, store, *_ in messages:
        if key is not None and store is not None:
            owner[key] = min(owner.get(key, store), store)
    stores = defaultdict(list)
    for key, store, *rest in messages:
        stores[owner.get(key) if store is None else store].append(rest)
    shares = {}
    for store, rows in stores.items():
        sent = [r[0] for r in rows if r[0] is not None]
        shares[store] = [n / len(rows) for n in (sum(r[1] for r in rows), sum(r[2] for r in rows), len(sent) - len(set(sent)))]
    known = [s for s in shares if s is not None]
    return {s: (len(stores[s]), *shares[s], None if s is None else sum(
        sum(shares[o][k] > shares[s][k] for o in known) / len(known) for k in range(3)) / 3) for s in shares}


def assert_scores(got, messages):
    want = plain_scores(messages)
    rows = {r.store_id: tuple(r)[1:] for r in got.collect()}
    assert rows.keys() == want.keys()
    for store, values in rows.items():
        assert values == pytest.approx(want[store]), store


def test_made_up_messages(spark):
    rows = [("k1", "s1", "p1", False, False), ("k1", None, None, True, False), ("k1", "s2", "p1", False, True), ("k1", "s2", "p1", False, False),
            (None, None, None, True, False), (None, "s3", "p1", False, False), ("k9", None, "p9", True, False), ("k2", "s3", None, False, False)]
    assert_scores(shop_quality(spark.createDataFrame(rows, MESSAGE)), rows)
    assert shop_quality(spark.createDataFrame([], MESSAGE)).count() == 0


def test_scores_of_both_feeds(spark, sf_small):
    feeds = feed.product_feed(spark, sf_small).unionByName(read_table(spark, sf_small, "import_feed"))

    def positions(df):
        return {(r.topic, r.partition, r.offset) for r in df.collect()}

    undecoded = positions(P.decode_products(feeds).where("reject_reason is not null"))
    unreadable = positions(P.decode_products(feeds).where("reject_reason in ('null_value', 'bad_json')"))
    unfit = positions(C.catalog_rejects(spark, sf_small))
    banned = positions(feed.moderated(feeds, feed.ban_rules(spark, sf_small), []).where("status = 'banned'"))
    messages = {}
    for r in feeds.collect():
        at = (r.topic, r.partition, r.offset)
        body = {} if at in unreadable else json.loads(r.value)
        store, product = (body.get(k) if isinstance(body.get(k), str) else None for k in ("store_id", "product_id"))
        messages[at] = (r.key, store, product, at in undecoded | unfit, at in banned)
    assert_scores(quality.shop_quality_score(spark, sf_small), list(messages.values()))
