"""Notifications of the alert stream against the ticks at which the batch rules fire."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from agora.plans import monitoring as M
from agora.streaming import alerts as AS

START = dt.datetime(2026, 3, 11, 10)
TICK = dt.timedelta(seconds=15)
SCHEMA = "ts timestamp, metric string, labels map<string,string>, value double"


def expected(spark, folder):
    """From the batch rules: the first firing tick of every unbroken run, and the tick after its last."""
    last = M._metrics(spark, folder).agg(F.max("ts")).first()[0]
    fired = {}
    for r in M.fired_alerts(M._metrics(spark, folder)).collect():
        fired.setdefault((r.alertname, r.instance, r.severity, r.service, r.active_since), set()).add(r.ts)
    out = []
    for (name, instance, severity, service, since), ticks in fired.items():
        out.append((min(ticks), name, instance, "firing", severity, service, since))
        if max(ticks) + TICK <= last:
            out.append((max(ticks) + TICK, name, instance, "resolved", severity, service, since))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def samples(spark, tmp_path_factory):
    """Made-up samples of three brokers that fail now and then; the last one falls on a tick."""
    rng, rows = random.Random(5), []
    for broker in ("b1", "b2", "b3"):
        for metric, bad in (("jmx_scrape_error", 1.0), ("up", 0.0)):
            value = 1 - bad
            for k in range(240):
                value = rng.choice([bad, 1 - bad]) if rng.random() < 0.12 else value
                if rng.random() > 0.05 and not (broker == "b2" and 100 < k < 130):
                    at = START + k * TICK + dt.timedelta(seconds=0 if k == 239 else rng.choice([0, 1, 3.5]))
                    rows += [(at, metric, {"job": "kafka", "instance": broker}, value)] * rng.choice([1, 1, 2])
    folder = str(tmp_path_factory.mktemp("samples"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/broker_metrics.parquet")
    return folder, sorted(rows, key=lambda r: r[0])


def test_replay_equals_the_batch_rules(spark, samples):
    got = M.notify_broker_alerts(spark, samples[0]).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(spark, samples[0])
    assert {r.alertname for r in got} == {r.name for r in M.ALERT_RULES} and {r.status for r in got} == {"firing", "resolved"}


def test_any_split_and_a_repeated_batch_give_the_same(spark, samples, tmp_path):
    folder, rows = samples
    out, cuts = str(tmp_path / "out"), [0, 1, 400, 401, 1000, len(rows)]
    for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        batch = spark.createDataFrame(rows[a:b], SCHEMA)
        for _ in range(1 + number % 2):  # as after a stop in the middle of a batch
            AS.evaluate(batch, number, M.ALERT_RULES, out)
    AS.evaluate(spark.createDataFrame([], SCHEMA), len(cuts) - 1, M.ALERT_RULES, out, last=True)
    assert sorted((tuple(r) for r in AS.notifications(spark, out).collect()), key=str) == expected(spark, folder)


def test_no_samples_give_no_notifications(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "broker_metrics.parquet"))
    assert M.notify_broker_alerts(spark, str(tmp_path)).count() == 0
