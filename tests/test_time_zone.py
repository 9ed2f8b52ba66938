"""Day buckets and parsed times do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agora.functions import jsonfields as J


def test_utc_date_and_iso_parse_ignore_session_zone(spark):
    rows = [(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc), "2026-03-01T23:30:00"),
            (dt.datetime(2026, 3, 2, 0, 30, tzinfo=dt.timezone.utc), "2026-03-02T03:30:00+03:00")]
    df = spark.createDataFrame(rows, "ts timestamp, s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = {}
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out[zone] = [(r.d, r.u) for r in df.select(
                J.utc_date(F.col("ts")).alias("d"),
                F.unix_micros(J.iso_timestamp(F.col("s"))).alias("u")).collect()]
        assert out["UTC"] == out["Asia/Tokyo"] == out["America/Los_Angeles"]
        assert [d for d, _ in out["UTC"]] == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
