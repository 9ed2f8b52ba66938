"""Damage planted in a replica is found, and nothing else. The damaged records are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from agora.llm.fixity import audit, digests, warc_records

PAGES = "page_id long, url string, html string, record string"


def pages(spark, n=300):
    return spark.createDataFrame([(k, f"http://a/{k}", f"<p>é {k}</p>" * (k % 40), "x") for k in range(n)] + [(None, None, None, None)] * 2, PAGES)


def test_records_follow_each_other(spark):
    rows = warc_records(pages(spark), per_archive=50).orderBy("archive", "offset").collect()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.archive, 0)
        ends[r.archive] = r.offset + len(r.record.encode())
    assert len(ends) == 7


def test_finds_changed_missing_and_added_records(spark):
    whole = warc_records(pages(spark), per_archive=120)
    damaged = (whole.where("record_id <> 17 and record_id <> 200 or record_id is null")
               .withColumn("record", F.when(F.col("record_id").isin(3, 119, 120, 299), F.concat("record", F.lit("!"))).otherwise(F.col("record"))))
    more = damaged.unionByName(whole.where("record_id = 5").withColumn("offset", F.lit(10 ** 7).cast("long")))
    for range_bytes, fanout in ((1 << 20, 16), (64, 2), (1000, 3)):
        found = {(r.record_id, r.status) for r in audit(digests(whole), digests(more), range_bytes, fanout).collect()}
        assert found == {(17, "missing"), (200, "missing"), (3, "changed"), (119, "changed"), (120, "changed"), (299, "changed"), (5, "added")}
    assert audit(digests(whole), digests(whole)).count() == 0
    assert audit(digests(whole.limit(0)), digests(whole)).where("status = 'added'").count() == 302
    assert audit(digests(whole.limit(0)), digests(whole.limit(0))).count() == 0
