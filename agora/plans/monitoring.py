"""Monitoring jobs: metric ingest and selection, dashboard roll-ups and broker alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import alerts as AL
from agora.operators import metrics as MT
from agora.session import new_run_dir
from agora.sources.tables import read_table
from agora.streaming import alerts as AS

# The broker alert rules: name, metric, condition value, hold in seconds, severity, service.
BROKER_DOWN = ("KafkaBrokerDown", "jmx_scrape_error", 1.0, 60, "critical", "kafka")
EXPORTER_DOWN = ("KafkaJMXExporterDown", "up", 0.0, 120, "warning", "monitoring")
MULTIPLE_DOWN = ("KafkaBrokerDownCritical", "jmx_scrape_error", 1.0, 30, "critical", "kafka")
MIN_DOWN = 2
#: Parts in which a stored table of samples is replayed as a stream.
REPLAY_PARTS = 3


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_metrics")


def metric_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.metric_filter(read_table(spark, data_dir, "broker_readings"))


def ingest_broker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings through the allow/deny list and all rules."""
    kept = MT.metric_filter(read_table(spark, data_dir, "broker_readings"))
    return MT.relabel(kept, MT.DASHBOARD_RULES + MT.LOAD_RULES + MT.CLIENT_RULES)


def _published(spark: SparkSession, data_dir: str, rules: list[MT.Rule]) -> DataFrame:
    """Append the readings' samples to a new metrics table; return what the table then holds."""
    samples = MT.relabel(MT.metric_filter(read_table(spark, data_dir, "exporter_readings")), rules)
    table = f"{new_run_dir(spark, 'metrics')}/broker_metrics"
    MT.append_samples(samples, table)
    return spark.read.schema(samples.schema).parquet(table).select(
        "ts", "metric", MT.series_key().alias("series_key"), "value")


def publish_dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples that dashboards and alerts read."""
    return _published(spark, data_dir, MT.DASHBOARD_RULES)


def publish_broker_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples that show what slows a broker."""
    return _published(spark, data_dir, MT.LOAD_RULES)


def publish_broker_client_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples that show lagging replicas and throttled clients."""
    return _published(spark, data_dir, MT.CLIENT_RULES)


def metric_select(spark: SparkSession, data_dir: str, metric: str = "kafka_jvm_heap_usage",
                  labels: dict[str, str] | None = None, start=None, end=None) -> DataFrame:
    labels = {"area": "heap", "type": "used"} if labels is None else labels
    return MT.metric_select(_metrics(spark, data_dir), metric, labels, start, end).select(
        "ts", MT.series_key().alias("series_key"), "value")


def metric_instant(spark: SparkSession, data_dir: str, metric: str = "kafka_log_size") -> DataFrame:
    return MT.metric_instant(_metrics(spark, data_dir), metric)


def log_size_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = MT.instant_by_labels(_metrics(spark, data_dir), "kafka_log_size", carry=["topic"])
    return MT.sum_by(inst, ["topic"])


def log_size_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = MT.instant_by_labels(_metrics(spark, data_dir), "kafka_log_size", carry=["broker"])
    return MT.sum_by(inst, ["broker"])


def topic_total_size(spark: SparkSession, data_dir: str, topic: str = "store_products_in") -> DataFrame:
    inst = MT.instant_by_labels(_metrics(spark, data_dir), "kafka_log_size", {"topic": topic})
    return inst.groupBy("t").agg(F.sum("value").alias("size"))


def partitions_under_min_isr(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = MT.instant_by_labels(_metrics(spark, data_dir), "kafka_cluster_partition_underminisr")
    return inst.groupBy("t").agg(F.sum("value").alias("partitions"))


def topic_size_without_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _metrics(spark, data_dir)
    pair = ["topic", "partition"]
    size = MT.sum_by(MT.instant_by_labels(m, "kafka_log_size", carry=pair), pair, "s")
    reps = MT.sum_by(MT.instant_by_labels(m, "kafka_cluster_partition_replicascount", carry=pair),
                     pair, "r")
    return MT.ratio_sum(size, reps, ["topic", "partition"], ["topic"])


def replica_count_values(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = MT.instant_by_labels(_metrics(spark, data_dir), "kafka_cluster_partition_replicascount")
    return MT.count_values(inst)


def metric_label_values(spark: SparkSession, data_dir: str, label: str = "topic") -> DataFrame:
    return MT.label_values(_metrics(spark, data_dir), label)


def _true_ticks(m: DataFrame, metric: str, value: float) -> DataFrame:
    """Per series of ``metric`` with job=kafka: ticks whose instant value equals ``value``."""
    inst = MT.instant_by_labels(m, metric, {"job": "kafka"}, carry=["instance"])
    return inst.where(F.col("value") == F.lit(value)).select("series_key", "instance", "t", "value")


def _instance_rule(m: DataFrame, rule) -> DataFrame:
    name, metric, value, hold, severity, service = rule
    run_ticks = AL.runs(_true_ticks(m, metric, value), ["series_key"])
    return AL.fire(run_ticks, hold).select(
        "t", "instance", F.lit(name).alias("alertname"), F.lit(severity).alias("severity"),
        F.lit(service).alias("service"), "active_since", "value")


def alert_broker_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return _instance_rule(_metrics(spark, data_dir), BROKER_DOWN).drop("value")


def alert_exporter_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return _instance_rule(_metrics(spark, data_dir), EXPORTER_DOWN).drop("value")


def _multiple_down(m: DataFrame) -> DataFrame:
    name, metric, value, hold, severity, service = MULTIPLE_DOWN
    per_t = (_true_ticks(m, metric, value).groupBy("t")
             .agg(F.count(F.lit(1)).alias("value")).where(F.col("value") >= MIN_DOWN))
    return AL.fire(AL.runs(per_t, []), hold).select(
        "t", F.col("value").cast("bigint").alias("value"), F.lit(name).alias("alertname"),
        F.lit(severity).alias("severity"), F.lit(service).alias("service"), "active_since")


def alert_multiple_brokers_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return _multiple_down(_metrics(spark, data_dir))


def scrape_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = _true_ticks(_metrics(spark, data_dir), "jmx_scrape_error", 1.0)
    run_ticks = AL.runs(ticks, ["series_key"])
    return (run_ticks.groupBy("series_key", "active_since")
            .agg(F.first("instance").alias("instance"), F.max("t").alias("end"),
                 F.count(F.lit(1)).alias("ticks"))
            .select("instance", F.col("active_since").alias("start"), "end", "ticks"))


def fired_alerts(m: DataFrame) -> DataFrame:
    """The three broker rules' firing rows in the notifier's alert shape."""
    def shape(df: DataFrame, with_instance: bool) -> DataFrame:
        return df.select(F.col("t").alias("ts"), "alertname",
                         (F.col("instance") if with_instance else F.lit(None).cast("string"))
                         .alias("instance"),
                         F.lit(None).cast("string").alias("cluster"),
                         "service", "severity", F.col("value").cast("double").alias("value"), "active_since")
    return (shape(_instance_rule(m, BROKER_DOWN), True)
            .unionByName(shape(_instance_rule(m, EXPORTER_DOWN), True))
            .unionByName(shape(_multiple_down(m), False)))


def evaluate_broker_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications: fired broker alerts, inhibited, grouped per time and labels."""
    return AL.alert_groups(AL.alert_inhibit(fired_alerts(_metrics(spark, data_dir))))


ALERT_RULES = [AS.AlertRule(*BROKER_DOWN), AS.AlertRule(*EXPORTER_DOWN), AS.AlertRule(*MULTIPLE_DOWN, least=MIN_DOWN)]


def notify_broker_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the samples as a stream in order of time; one row per notification that it published.

    Each part of the replay resumes the stream from where the last one stopped.
    """
    samples, run = _metrics(spark, data_dir), new_run_dir(spark, "broker_alerts")
    first, last = samples.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    part = F.floor((F.unix_micros("ts") - F.lit(first)) * REPLAY_PARTS / F.lit((last or 0) - (first or 0) + 1))
    for number in range(REPLAY_PARTS):
        samples.where(part == number).write.mode("append").parquet(f"{run}/samples")
        AS.notify_alerts(spark.readStream.schema(samples.schema).parquet(f"{run}/samples"), ALERT_RULES, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    # No later sample will come, so the tick at the time of the last one is complete too.
    AS.evaluate(samples.limit(0), REPLAY_PARTS, ALERT_RULES, f"{run}/out", last=True)
    return AS.notifications(spark, f"{run}/out")


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_feed")


def alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.alert_groups(_alerts(spark, data_dir))


def alert_inhibit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.alert_inhibit(_alerts(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.alert_episodes(_alerts(spark, data_dir))
