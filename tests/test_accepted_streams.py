"""Jobs that read what one moderation accepted: same rows as the batch jobs, and nothing twice after a stop."""

from __future__ import annotations
from agora.plans import products as P
from agora.streaming import jobs as SJ
from tests.edge_rows import FEED_ROWS
from tests.tables import BAN_SCHEMA, TEST_BANS, write_envelopes

POSITION = ["topic", "partition", "offset"]


def _positions(df):
    return sorted(tuple(r) for r in df.select(*POSITION).collect())


def test_a_restart_repeats_nothing(spark, tmp_path):
    bans = spark.createDataFrame(TEST_BANS, BAN_SCHEMA)
    out, feed = str(tmp_path / "out"), str(tmp_path / "feed")
    for number, rows in enumerate((FEED_ROWS[:4], FEED_ROWS[2:])):
        write_envelopes(spark, feed, f"part{number}", rows)
        stream = spark.readStream.schema(SJ.T.ENVELOPE_SCHEMA).parquet(f"{feed}/*.parquet")
        SJ.route_products(stream, bans, out, str(tmp_path / "ck1")).awaitTermination()
        SJ.index_documents(SJ.accepted_topic(spark, out), out, str(tmp_path / "ck2")).awaitTermination()
    routed = spark.read.parquet(f"{out}/routed")
    assert sorted((r.offset, r.status) for r in routed.collect()) == [
        (i, "accepted" if i < 6 else "banned") for i in range(9)]
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/documents").collect()) == list(range(6))


def test_readers_of_the_accepted_topic_parse_nothing(spark, tmp_path):
    bans = spark.createDataFrame(TEST_BANS, BAN_SCHEMA)
    out, feed = str(tmp_path / "out"), str(tmp_path / "feed")
    write_envelopes(spark, feed, "part", FEED_ROWS)
    moderation = SJ.route_products(spark.readStream.schema(SJ.T.ENVELOPE_SCHEMA).parquet(f"{feed}/*.parquet"), bans, out, str(tmp_path / "ck"))
    moderation.awaitTermination()
    assert "parsejson" in moderation._jsq.explainInternal(False).lower().replace("_", "")
    accepted = SJ.accepted_topic(spark, out)
    jobs = {"documents": SJ.index_documents(accepted, out, str(tmp_path / "ck1")),
            "catalog": SJ.build_product_catalog(accepted, None, out, str(tmp_path / "ck2"), dedupe=False),
            "category": SJ.materialize_category_view(accepted, None, out, str(tmp_path / "ck3"), dedupe=False),
            "recommendations": SJ.stream_recommendations(accepted, None, out, str(tmp_path / "ck4"), dedupe=False)}
    for name, query in jobs.items():
        query.awaitTermination()
        plan = query._jsq.explainInternal(False).lower().replace("_", "")
        assert "scan" in plan and "parsejson" not in plan, name


def test_statistics_read_no_message_bodies(spark, tmp_path):
    out, feed = str(tmp_path / "out"), str(tmp_path / "feed")
    write_envelopes(spark, feed, "part", FEED_ROWS)
    SJ.route_products(spark.readStream.schema(SJ.T.ENVELOPE_SCHEMA).parquet(f"{feed}/*.parquet"), spark.createDataFrame(TEST_BANS, BAN_SCHEMA),
                      out, str(tmp_path / "ck")).awaitTermination()
    accepted = SJ.accepted_topic(spark, out)
    jobs = {"category": SJ.materialize_category_view(accepted, None, out, str(tmp_path / "ck1"), dedupe=False),
            "low_stock": SJ.materialize_low_stock_view(accepted, None, out, str(tmp_path / "ck2")),
            "premium": SJ.materialize_premium_brand_view(accepted, None, out, str(tmp_path / "ck3"), dedupe=False)}
    for name, query in jobs.items():
        query.awaitTermination()
        plan = query._jsq.explainInternal(False)
        assert "FileScan" in plan and SJ.P.BODY not in plan, name
