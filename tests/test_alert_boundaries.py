"""Alert hold times and inhibition on hand-made series."""

from __future__ import annotations

import datetime as dt

from agora.plans import monitoring as M
from tests.tables import write_table

T0 = dt.datetime(2026, 3, 11, 0, 0, 0)
METRIC_SCHEMA = "ts timestamp, metric string, labels map<string,string>, value double"
ALERT_SCHEMA = ("ts timestamp, alertname string, instance string, cluster string, service string, "
                "severity string, value double, active_since timestamp")


def _sample(tick, metric, instance, value):
    return (T0 + dt.timedelta(seconds=15 * tick), metric,
            {"job": "kafka", "instance": instance}, float(value))


def test_broker_down_needs_five_ticks(spark, tmp_path):
    rows = []
    for tick in range(12):
        rows.append(_sample(tick, "jmx_scrape_error", "a", 1 if 1 <= tick <= 4 else 0))
        rows.append(_sample(tick, "jmx_scrape_error", "b", 1 if 1 <= tick <= 5 else 0))
        rows.append(_sample(tick, "up", "a", 1))
    folder = str(tmp_path)
    write_table(spark, folder, "broker_metrics", rows, METRIC_SCHEMA)
    fired = M.alert_broker_down(spark, folder).collect()
    assert [(r.instance, r.t, r.active_since) for r in fired] == [
        ("b", T0 + dt.timedelta(seconds=75), T0 + dt.timedelta(seconds=15))]
    both = M.alert_multiple_brokers_down(spark, folder).orderBy("t").collect()
    # Both down from tick 1 to 4: the third consecutive tick (tick 3) fires, and tick 4.
    assert [(r.t, r.value) for r in both] == [(T0 + dt.timedelta(seconds=45), 2),
                                             (T0 + dt.timedelta(seconds=60), 2)]
    episodes = {r.instance: r.ticks for r in M.scrape_error_episodes(spark, folder).collect()}
    assert episodes == {"a": 4, "b": 5}


def test_stale_samples_expire_after_five_minutes(spark, tmp_path):
    rows = [_sample(0, "jmx_scrape_error", "a", 1), _sample(40, "up", "a", 1)]
    folder = str(tmp_path)
    write_table(spark, folder, "broker_metrics", rows, METRIC_SCHEMA)
    ep = M.scrape_error_episodes(spark, folder).collect()
    # The lone sample answers for 20 ticks (0 to 285 s), not for tick 20 (300 s).
    assert [(r.start, r.end, r.ticks) for r in ep] == [
        (T0, T0 + dt.timedelta(seconds=285), 20)]


def test_inhibition_needs_equal_labels_null_equal(spark, tmp_path):
    rows = [
        (T0, "DiskFull", "i1", None, "storage", "warning", 1.0, T0),
        (T0, "DiskFull", "i2", None, "storage", "critical", 1.0, T0),
        (T0, "DiskFull", "i1", "c1", "storage", "warning", 1.0, T0),
        (T0, "Lag", "i1", None, "kafka", "warning", 1.0, T0),
        (T0, "Lag", "i1", None, "kafka", "warning", 1.0, T0),
    ]
    folder = str(tmp_path)
    write_table(spark, folder, "alert_feed", rows, ALERT_SCHEMA)
    kept = sorted((r.alertname, r.instance, r.cluster, r.severity)
                  for r in M.alert_inhibit(spark, folder).collect())
    assert kept == [("DiskFull", "i1", "c1", "warning"), ("DiskFull", "i2", None, "critical"),
                    ("Lag", "i1", None, "warning"), ("Lag", "i1", None, "warning")]
    groups = {(r.alertname, r.cluster): (r.alerts, r.instances)
              for r in M.alert_groups(spark, folder).collect()}
    assert groups[("DiskFull", None)] == (2, ["i1", "i2"])
