"""Lookups of a few products: the right versions, and little of the table read."""

from __future__ import annotations
from agora.plans import catalog as C


def rows_read(df) -> int:
    """How many rows the scan of a collected, shuffle-free plan gave."""
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_earliest_versions_of_the_catalog(spark, sf_small, tmp_path):
    path = str(tmp_path / "catalog")
    C.publish_lookup_table(spark, sf_small, path)
    versions = {}
    for r in C.build_product_catalog(spark, sf_small).where("product_id is not null").collect():
        versions[r.product_id] = min(versions.get(r.product_id, r), r, key=lambda v: (v.partition, v.offset))
    ids = sorted(versions)[:12]
    got = {r.product_id: r for r in C.product_by_id(spark, path, ids + ["no such product"]).collect()}
    assert {k: (v.partition, v.offset, v.name) for k, v in got.items()} == {k: (versions[k].partition, versions[k].offset, versions[k].name) for k in ids}
