"""Sources and small tables: Kafka options, the default ban list, mirroring."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import StreamingQueryException

from agora.plans import catalog as C
from agora.sources.topics import kafka_options, read_topic
from tests.tables import envelope, write_envelopes


def test_kafka_options_plaintext_has_no_security():
    opts = kafka_options("b1:9092", topics="shops_stock_accepted")
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "false"
    assert not any(k.startswith("kafka.sasl") or k.startswith("kafka.ssl") for k in opts)


def test_kafka_options_sasl():
    # Made-up credentials for the test only.
    opts = kafka_options("b1:9093", pattern=".*", protocol="SASL_SSL", sasl_mechanism="PLAIN",
                         jaas_config="example-jaas", truststore="/certs/trust.jks",
                         truststore_password="example")
    assert opts["subscribePattern"] == ".*"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.ssl.truststore.location"] == "/certs/trust.jks"


def test_mirror_keeps_positions(spark, sf_small):
    mirrored = C.mirror_topics(spark, sf_small)
    topics = {r.topic for r in mirrored.select("topic").distinct().collect()}
    assert topics and all(t.startswith("source.") for t in topics)
    total = sum(spark.read.parquet(f"{sf_small}/{n}.parquet")
                .select("topic", "partition", "offset").distinct().count()
                for n in ("product_feed", "action_feed", "recommendation_feed"))
    assert mirrored.count() == total


def test_a_stream_goes_on_when_old_files_are_gone(spark, tmp_path):
    feed, seen = str(tmp_path / "feed"), []
    for k in range(3):
        write_envelopes(spark, str(tmp_path), f"part{k}", [envelope(k, "{}")])
        os.makedirs(feed, exist_ok=True)
        os.rename(glob.glob(str(tmp_path / f"part{k}.parquet" / "*.parquet"))[0], f"{feed}/{k}.parquet")

    def run(batch_reader):
        (read_topic(spark, feed, stream=True).writeStream.foreachBatch(batch_reader)
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start().awaitTermination())

    def stopped(batch, number):
        raise RuntimeError("stopped by the test")

    with pytest.raises(StreamingQueryException):
        run(stopped)
    os.remove(f"{feed}/1.parquet")  # planned for the stopped batch, then deleted
    run(lambda batch, number: seen.extend(r.offset for r in batch.collect()))
    assert sorted(seen) == [0, 2]
