"""Monitoring jobs against their reference SQL."""

from __future__ import annotations

import pytest

from agora.plans import monitoring as M
from agora.plans import reference_sql as R
from tests.compare import assert_same_rows

CASES = [
    (M.metric_instant, R.METRIC_INSTANT_SQL),
    (M.log_size_by_topic, R.LOG_SIZE_BY_TOPIC_SQL),
    (M.log_size_by_broker, R.LOG_SIZE_BY_BROKER_SQL),
    (M.topic_total_size, R.TOPIC_TOTAL_SIZE_SQL),
    (M.partitions_under_min_isr, R.PARTITIONS_UNDER_MIN_ISR_SQL),
    (M.replica_count_values, R.REPLICA_COUNT_VALUES_SQL),
    (M.topic_size_without_replication, R.TOPIC_SIZE_WITHOUT_REPLICATION_SQL),
    (M.metric_label_values, R.METRIC_LABEL_VALUES_SQL),
    (M.metric_select, R.METRIC_SELECT_SQL),
    (M.alert_broker_down, R.ALERT_BROKER_DOWN_SQL),
    (M.alert_exporter_down, R.ALERT_EXPORTER_DOWN_SQL),
    (M.alert_multiple_brokers_down, R.ALERT_MULTIPLE_BROKERS_DOWN_SQL),
    (M.scrape_error_episodes, R.SCRAPE_ERROR_EPISODES_SQL),
    (M.alert_groups, R.ALERT_GROUPS_SQL),
    (M.alert_inhibit, R.ALERT_INHIBIT_SQL),
    (M.alert_episodes, R.ALERT_EPISODES_SQL),
    (M.metric_filter, R.METRIC_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_medium, job, sql):
    assert_same_rows(job(spark, sf_medium), sf_medium, sql, rel=1e-9)
