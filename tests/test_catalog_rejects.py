"""Which accepted products the catalog rejects, and the action history across repeated runs."""

from __future__ import annotations
from agora.plans import catalog as C
from tests.tables import BAN_SCHEMA, envelope, product, write_envelopes, write_table

# Changed fields of an otherwise fit product (made up for the test), and the reasons they give.
CASES = [
    ({}, []),
    ({"price": 5}, ["price"]),
    ({"price": {"amount": "5", "currency": "RUB"}}, ["price"]),
    ({"price": None, "stock": None, "tags": None, "images": None, "created_at": None}, []),
    ({"stock": {"available": 5.0, "reserved": None}}, []),
    ({"stock": {"available": 5.5, "reserved": 0}}, ["stock"]),
    ({"stock": [1]}, ["stock"]),
    ({"tags": ["a", None]}, []),
    ({"tags": ["a", 1]}, ["tags"]),
    ({"tags": "a"}, ["tags"]),
    ({"tags": [], "images": []}, []),
    ({"images": [{"url": "u"}, None]}, []),
    ({"images": [None]}, []),
    ({"images": [{"alt": "x"}]}, ["images"]),
    ({"images": [{"url": None}]}, ["images"]),
    ({"images": ["u"]}, ["images"]),
    ({"images": {"url": "u"}}, ["images"]),
    ({"images": [{"url": 7}]}, []),
    ({"created_at": "2026-03-01T10:00", "updated_at": "2026-03-01T10:00:00+03:00"}, []),
    ({"created_at": 1772359200000, "updated_at": "last week"}, ["created_at", "updated_at"]),
    ({"created_at": "", "updated_at": "2026-02-30T10:00:00Z"}, ["created_at", "updated_at"]),
    ({"created_at": "2026-03-01"}, ["created_at"]),
]


def test_reject_reasons(spark, tmp_path):
    rows = [envelope(i, product(f"p{i}", "Lamp", "home", "Elm", 10.0, 5, ["a"]) | change) for i, (change, _) in enumerate(CASES)]
    write_envelopes(spark, str(tmp_path), "product_feed", rows[:10] + rows[:1])
    write_envelopes(spark, str(tmp_path), "import_feed", rows[10:])
    write_table(spark, str(tmp_path), "ban_rules", [("category", "weapons")], BAN_SCHEMA)
    got = sorted((r.offset, r.reason) for r in C.catalog_rejects(spark, str(tmp_path)).collect())
    assert got == [(i, reason) for i, (_, reasons) in enumerate(CASES) for reason in sorted(reasons)]
    fit = {r.offset for r in C.build_product_catalog(spark, str(tmp_path)).collect()}
    assert fit == {i for i, (_, reasons) in enumerate(CASES[:10]) if not reasons}
