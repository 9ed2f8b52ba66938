"""Broker metrics: readings to samples, series selection, instant values and roll-ups.

A sample is ``ts, metric, labels map<string,string>, value``; a series is a
metric plus its whole label map, written as ``series_key`` (labels sorted by
key, ``k=v`` joined by commas).

Dashboards and alert rules are evaluated on a grid of times ``t``: the
multiples of 15 seconds from the earliest to the latest sample.  A series'
instant value at ``t`` is its latest sample in ``(t - 5 min, t]`` (the largest
value among samples at that same time).  Instead of joining every sample to
every grid time, each sample is turned into the grid times it owns: from its
own time up to the next sample of the series (at most 5 minutes).  That is one
window over each series and an ``explode`` of a short sequence, so the work is
linear in the number of samples.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TICK_US = 15_000_000
LOOKBACK_US = 300_000_000

SERIES_KEY_SQL = ("array_join(transform(array_sort(map_entries(labels)),"
                  " e -> concat(e.key, '=', e.value)), ',')")


def series_key() -> Column:
    return F.expr(SERIES_KEY_SQL)


def label(name: str) -> Column:
    return F.element_at(F.col("labels"), F.lit(name))


def metric_select(metrics: DataFrame, metric: str, labels: dict[str, str] | None = None,
                  start=None, end=None) -> DataFrame:
    """Samples of one metric whose labels hold every given pair, in ``[start, end)``."""
    cond = F.col("metric") == metric
    for k, v in (labels or {}).items():
        cond = cond & F.coalesce(label(k) == v, F.lit(False))
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp"))
    return metrics.where(cond)


def grid_end(metrics: DataFrame) -> Column:
    """The last evaluation time (epoch microseconds): the latest sample time on the grid."""
    last = metrics.agg(F.max(F.unix_micros("ts")).alias("m")).scalar()
    return F.floor(last / F.lit(TICK_US)) * F.lit(TICK_US)


BLOCK_US = 3_600_000_000  # samples are windowed per series and hour


def instant_values(samples: DataFrame, keys: list[str], last_t: Column,
                   carry: list[str] | None = None) -> DataFrame:
    """Instant value of each series (identified by ``keys``) at every grid time it has one.

    ``samples`` has ``keys``, ``ts`` and ``value``, plus ``carry`` columns that
    depend only on the series (label values kept for grouping later);
    ``last_t`` is the last grid time in epoch microseconds.  Returns
    ``keys, carry, t, value``.

    The next sample of a series is found per (series, hour): inside the hour
    with ``lead``, and across the boundary from the first sample of the next
    non-empty hour (a window over one row per hour).  A series sampled very
    densely therefore never becomes one task.
    """
    carry = carry or []
    block = F.floor(F.col("ts_us") / F.lit(BLOCK_US))
    per_ts = (samples.select(*keys, *carry, F.unix_micros("ts").alias("ts_us"), "value")
              .withColumn("_blk", block)
              .groupBy(*keys, *carry, "_blk", "ts_us").agg(F.max("value").alias("value")))
    firsts = per_ts.groupBy(*keys, "_blk").agg(F.min("ts_us").alias("_first"))
    next_first = firsts.select(*keys, "_blk", F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_blk")).alias("_next_block_first"))
    w = Window.partitionBy(*keys, "_blk").orderBy("ts_us")
    with_next = (per_ts.withColumn("_nxt", F.lead("ts_us").over(w))
                 .join(next_first, [*keys, "_blk"], "left")
                 .withColumn("_nxt", F.coalesce("_nxt", "_next_block_first")))
    first_t = F.ceil(F.col("ts_us") / F.lit(TICK_US)) * F.lit(TICK_US)
    end_excl = F.least(F.coalesce(F.col("_nxt"), F.lit(2 ** 62)),
                       F.col("ts_us") + F.lit(LOOKBACK_US))
    last = F.least(F.floor((end_excl - 1) / F.lit(TICK_US)) * F.lit(TICK_US), last_t)
    owned = with_next.select(*keys, *carry, "value", first_t.cast("bigint").alias("_a"),
                             last.cast("bigint").alias("_b"))
    return (owned.where(F.col("_b") >= F.col("_a"))
            .select(*keys, *carry, "value",
                    F.explode(F.sequence("_a", "_b", F.lit(TICK_US).cast("bigint"))).alias("t_us"))
            .select(*keys, *carry, F.timestamp_micros("t_us").alias("t"), "value"))


def metric_instant(metrics: DataFrame, metric: str) -> DataFrame:
    """Instant values ``t, series_key, value`` of every series of one metric."""
    samples = metric_select(metrics, metric).select(series_key().alias("series_key"), "ts", "value")
    inst = instant_values(samples, ["series_key"], grid_end(metrics))
    return inst.select("t", "series_key", "value")


def instant_by_labels(metrics: DataFrame, metric: str, labels: dict[str, str] | None = None,
                      carry: list[str] | None = None) -> DataFrame:
    """Instant values per series of ``metric`` matching ``labels``, with the values of the
    ``carry`` labels (null when missing) as columns for grouping."""
    carry = carry or []
    samples = metric_select(metrics, metric, labels).select(
        series_key().alias("series_key"), *[label(c).alias(c) for c in carry], "ts", "value")
    return instant_values(samples, ["series_key"], grid_end(metrics), carry)


def sum_by(instants: DataFrame, by: list[str], name: str = "size") -> DataFrame:
    """Sum of instant values per time and carried label values (a missing label is null)."""
    return instants.groupBy("t", *by).agg(F.sum("value").alias(name))


def ratio_sum(num: DataFrame, den: DataFrame, on: list[str], by: list[str]) -> DataFrame:
    """Per ``(t, by)``: sum over ``on`` pairs present in both of num/den; zero denominators skipped.

    ``num`` and ``den`` are ``sum_by`` results over ``on`` with columns ``s`` and ``r``.
    """
    cond = [num["t"] == den["t"]] + [num[c].eqNullSafe(den[c]) for c in on]
    joined = num.join(den, cond).select(num["t"], *[num[c] for c in on], "s", "r")
    ratio = F.when(F.col("r") != 0, F.col("s") / F.col("r"))
    return joined.groupBy("t", *by).agg(F.sum(ratio).alias("size"))


def count_values(instants: DataFrame) -> DataFrame:
    """At each time, how many series report each distinct value (NaN is one value)."""
    return instants.groupBy("t", "value").agg(F.count(F.lit(1)).alias("series"))


def label_values(metrics: DataFrame, name: str) -> DataFrame:
    """Distinct non-null values of one label over all samples."""
    return (metrics.select(label(name).alias("label_value"))
            .where(F.col("label_value").isNotNull()).distinct())


# Managed objects the exporter reads and skips: ``domain:*`` allows any
# properties, ``domain:k=v,...`` needs exactly those, a trailing ``,*`` allows
# more, and ``[a|b]`` stands for either value.
DEFAULT_ALLOW = [
    "java.lang:*", "kafka.cluster:*", "kafka.controller:*", "kafka.log:*", "kafka.coordinator.group:*",
    "kafka.server:type=KafkaServer,name=BrokerState",
    "kafka.server:type=[KafkaRequestHandlerPool|BrokerTopicMetrics|FetcherLagMetrics|FetcherStats|Request|Fetch"
    "|Produce|ReplicaManager|ReplicaFetcherManager|SessionExpireListener|controller-channel-metrics"
    "|socket-server-metrics],*",
    "kafka.network:type=[RequestChannel|Processor|SocketServer|RequestMetrics],*",
]
DEFAULT_DENY = [
    "kafka.utils:*", "java.lang:type=[ClassLoading|Compilation|MemoryManager],*",
    "kafka.controller:type=ControllerChannelManager,name=QueueSize,*",
    "kafka.cluster:type=Partition,name=[InSyncReplicasCount|LastStableOffsetLag|ReplicasCounts|UnderReplicated],*",
    "kafka.server:type=BrokerTopicMetrics"
    ",name=[FailedProduceRequestsPerSec|FailedFetchRequestsPerSec|BytesRejectedPerSec],*",
]


def _pattern_matches(pattern: str) -> Column:
    domain, _, props = pattern.partition(":")
    cond = F.substring_index("object_name", ":", 1) == domain
    listed = [p for p in props.split(",") if p not in ("", "*")]
    have = F.split(F.expr("substr(object_name, instr(object_name, ':') + 1)"), ",")
    for p in listed:
        key, _, value = p.partition("=")
        values = value.strip("[]").split("|")
        cond = cond & F.arrays_overlap(have, F.array(*[F.lit(f"{key}={v}") for v in values]))
    if not props.endswith("*"):
        cond = cond & (F.size(have) == len(listed))
    return cond


def metric_filter(readings: DataFrame, allow: list[str] | None = None,
                  deny: list[str] | None = None) -> DataFrame:
    """Readings whose object name matches an allow pattern and no deny pattern."""
    ok = bad = F.lit(False)
    for p in DEFAULT_ALLOW if allow is None else allow:
        ok = ok | _pattern_matches(p)
    for p in DEFAULT_DENY if deny is None else deny:
        bad = bad | _pattern_matches(p)
    return readings.where(ok & ~bad)


@dataclass(frozen=True)
class Rule:
    """How readings of one type of managed object become samples.

    ``when``, ``metric`` and the values of ``labels`` are SQL over the reading's ``attribute``,
    its ``member`` (the one element of ``attribute_path``) and the object's ``name``.
    ``properties`` maps the object's other properties, exactly those, to the labels they fill.
    """
    type: str
    when: str
    metric: str
    labels: dict[str, str] = field(default_factory=dict)
    properties: dict[str, str] = field(default_factory=dict)

    def applies(self) -> str:
        uses = " ".join([self.metric, *self.labels.values()]).replace("(", " ").replace(",", " ").replace(")", " ").split()
        return " AND ".join([
            f"type = '{self.type}'", self.when,
            "member IS NOT NULL" if "member" in uses else "coalesce(size(attribute_path), 0) <= 0",
            *(["name IS NOT NULL"] if "name" in uses else []),
            f"size(properties) = {len(self.properties)}",
            *[f"properties['{p}'] IS NOT NULL" for p in self.properties]])

    def sample(self, base: dict[str, str]) -> str:
        labels = {**base, **self.labels, **{label: f"properties['{p}']" for p, label in self.properties.items()}}
        pairs = ", ".join(f"'{k}', {v}" for k, v in labels.items())
        return f"named_struct('metric', lower({self.metric}), 'labels', map({pairs}))"


RATE = "regexp_replace(attribute, 'Rate$', '')"
TRAFFIC = ("attribute = 'OneMinuteRate' AND name IN ('BytesInPerSec', 'BytesOutPerSec', 'MessagesInPerSec',"
           " 'ReplicationBytesInPerSec', 'ReplicationBytesOutPerSec')")
TRAFFIC_METRIC = "concat('kafka_server_broker_topic_metrics_', name, '_rate')"
PARTITION = {"topic": "topic", "partition": "partition"}

# Samples that the dashboards and alerts read.
DASHBOARD_RULES = [
    Rule("Memory", "attribute = 'HeapMemoryUsage'", "'kafka_jvm_heap_usage'", {"type": "member"}),
    Rule("Memory", "attribute = 'NonHeapMemoryUsage'", "'kafka_jvm_non_heap_usage'", {"type": "member"}),
    Rule("GarbageCollector", "attribute = 'CollectionTime'", "'kafka_jvm_gc_collection_time'", {"name": "name"}),
    Rule("OperatingSystem", "true", "concat('kafka_jvm_os_', attribute)"),
    Rule("KafkaServer", "attribute = 'Value'", "'kafka_server_brokerstate'"),
    Rule("BrokerTopicMetrics", TRAFFIC, TRAFFIC_METRIC, {"aggregate": "'OneMinute'"}),
    Rule("BrokerTopicMetrics", TRAFFIC, TRAFFIC_METRIC, {"aggregate": "'OneMinute'"}, {"topic": "topic"}),
    Rule("FetcherStats", "attribute LIKE '_%Rate'", "concat('kafka_server_fetcher_stats_', name)", {"aggregate": RATE},
         {"clientId": "client_id", "brokerHost": "broker_host", "brokerPort": "broker_port"}),
    Rule("ReplicaFetcherManager", "attribute = 'Value'",
         "concat('kafka_server_replica_fetcher_manager_', name, '_value')", properties={"clientId": "client_id"}),
    Rule("Log", "attribute = 'Value'", "concat('kafka_log_', name)", properties=PARTITION),
    Rule("Partition", "attribute = 'Value'", "concat('kafka_cluster_partition_', name)", properties=PARTITION),
]

# Samples that show what slows a broker: latencies, queues, memory pools, threads, replicas.
LOAD_RULES = [
    Rule("RequestMetrics", "name LIKE '_%TimeMs'"
         " AND properties['request'] IN ('Produce', 'Fetch', 'FetchConsumer', 'FetchFollower')"
         " AND attribute IN ('OneMinuteRate', 'Mean', '75thPercentile', '99thPercentile')",
         "'kafka_network_request_metrics_time_ms'",
         {"scope": "regexp_replace(name, 'TimeMs$', '')", "aggregate": "attribute"}, {"request": "request"}),
    Rule("RequestMetrics", "name = 'RequestsPerSec' AND attribute IN ('OneMinuteRate', 'Mean')",
         "'kafka_network_request_per_sec'", {"aggregate": "attribute"}, {"request": "request", "version": "version"}),
    Rule("RequestChannel", "name LIKE '_%QueueSize' AND attribute = 'Value'",
         "'kafka_network_request_channel_queue_size'", {"queue": "regexp_replace(name, 'QueueSize$', '')"}),
    Rule("SocketServer", "name = 'NetworkProcessorAvgIdlePercent' AND attribute = 'Value'",
         "'kafka_network_socket_server_processor_avg_idle_percent'"),
    Rule("KafkaRequestHandlerPool", "name = 'RequestHandlerAvgIdlePercent'",
         "'kafka_server_request_handler_avg_idle_percent'", {"aggregate": "attribute"}),
    Rule("MemoryPool", "attribute = 'Usage'", "'kafka_jvm_memory_pool_usage'", {"name": "name", "type": "member"}),
    Rule("MemoryPool", "attribute = 'PeakUsage'", "'kafka_jvm_memory_pool_peak_usage'",
         {"name": "name", "type": "member"}),
    Rule("MemoryPool", "attribute = 'CollectionUsage'", "'kafka_jvm_memory_pool_collection_usage'",
         {"name": "name", "type": "member"}),
    Rule("Threading", "attribute LIKE '%ThreadCount'",
         "concat('kafka_jvm_', regexp_replace(attribute, '(?<=[a-z])(?=[A-Z])', '_'))"),
    Rule("GarbageCollector", "attribute = 'CollectionCount'", "'kafka_jvm_gc_collection_count'", {"name": "name"}),
    Rule("KafkaController", "attribute = 'Value'", "concat('kafka_controller_', name)"),
    Rule("ReplicaManager", "attribute = 'Value'", "concat('kafka_server_replica_manager_', name)"),
    Rule("ReplicaManager", "attribute LIKE '_%Rate'", "concat('kafka_server_replica_manager_', name)",
         {"aggregate": RATE}),
]

# Samples that show lagging replicas and throttled clients, and the state of log cleaner and controller.
CLIENT_RULES = [
    Rule("FetcherLagMetrics", "attribute = 'Value'", "concat('kafka_server_fetcher_lag_', replace(name, '-', '_'))",
         properties={"clientId": "client_id", **PARTITION}),
    *(Rule(kind, f"attribute IN ('{first}', 'throttle-time')", f"concat('{metric}', replace(attribute, '-', '_'))",
           properties={"client-id": "client_id"})
      for kind, first, metric in (("Request", "request-time", "kafka_server_request_"), ("Fetch", "byte-rate", "kafka_server_fetch_client_"),
                                  ("Produce", "byte-rate", "kafka_server_produce_client_"))),
    Rule("LogCleaner", "name = 'cleaner-recopy-percent' AND attribute = 'Value'", "'kafka_log_cleaner_recopy_percent'"),
    Rule("LogCleaner", "name IN ('max-clean-time-secs', 'max-buffer-utilization-percent') AND attribute = 'Value'",
         "concat('kafka_log_cleaner_', replace(name, '-', '_'))"),
    Rule("LogCleanerManager", "name = 'max-dirty-percent' AND attribute = 'Value'", "'kafka_log_cleaner_manager_max_dirty_percent'"),
    Rule("LogFlushStats", "name = 'LogFlushRateAndTimeMs'", "'kafka_log_flush_stats_rate_and_time_ms'", {"aggregate": "attribute"}),
    Rule("ControllerStats", "attribute IN ('OneMinuteRate', 'Mean', '75thPercentile', '99thPercentile')",
         "concat('kafka_controller_stats_', replace(name, '-', '_'))", {"aggregate": "attribute"}),
    Rule("GroupMetadataManager", "attribute = 'Value'", "concat('kafka_coordinator_group_metadata_manager_', replace(name, '-', '_'))"),
    Rule("Processor", "name = 'IdlePercent' AND attribute = 'Value' AND properties['networkProcessor'] RLIKE '^[0-9]+$'",
         "'kafka_network_processor_idle_percent'", properties={"networkProcessor": "processor"}),
    Rule("SessionExpireListener", "attribute LIKE '_%Rate'", "concat('kafka_zookeeper_session_expire_listener_', replace(name, '-', '_'))",
         {"aggregate": RATE}),
]


def relabel(readings: DataFrame, rules: list[Rule], service: str = "kafka-broker") -> DataFrame:
    """Samples ``ts, metric, labels, value`` of the readings that a rule fits (the first one, if several do).

    Every sample has the labels ``instance`` and ``service``, and ``env`` and ``broker`` where
    the readings have such columns.
    """
    base = {c: c for c in ("instance", "env", "broker") if c in readings.columns} | {"service": f"'{service}'"}
    pairs = "str_to_map(substr(object_name, instr(object_name, ':') + 1), ',', '=')"
    staged = (readings.withColumn("properties", F.expr(pairs)).selectExpr(
        "*", "properties['type'] AS type", "properties['name'] AS name",
        "CASE WHEN size(attribute_path) = 1 THEN attribute_path[0] END AS member")
        .withColumn("properties", F.expr("map_filter(properties, (k, v) -> k NOT IN ('type', 'name'))")))
    choice = " ".join(f"WHEN {r.applies()} THEN {r.sample(base)}" for r in rules)
    return (staged.withColumn("_m", F.expr(f"CASE {choice} END")).where("_m IS NOT NULL")
            .select("ts", "_m.metric", "_m.labels", "value"))


def append_samples(samples: DataFrame, path: str) -> None:
    """Append samples to the metrics table at ``path``."""
    samples.write.mode("append").parquet(path)
