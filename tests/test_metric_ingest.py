"""Metric ingest: the allow/deny list and the rules that name samples, on hand-made readings."""

from __future__ import annotations

import datetime as dt

from agora.operators import metrics as MT

T0 = dt.datetime(2026, 3, 11)
SCHEMA = ("ts timestamp, instance string, env string, broker string, object_name string, "
          "attribute_path array<string>, attribute string, value double")
BASE = "broker=b1,env=test,"
INSTANCE = "instance=b1:7071"
# Object, member, attribute, and the sample's metric and series key (None: no sample).
CASES = [
    ("java.lang:type=Memory", "used", "HeapMemoryUsage", "kafka_jvm_heap_usage", f"{BASE}{INSTANCE},service=kafka-broker,type=used"),
    ("java.lang:type=Memory", None, "HeapMemoryUsage", None, None),
    ("java.lang:name=G1 Old,type=GarbageCollector", None, "CollectionTime", "kafka_jvm_gc_collection_time",
     f"{BASE}{INSTANCE},name=G1 Old,service=kafka-broker"),
    ("java.lang:type=OperatingSystem", None, "ProcessCpuLoad", "kafka_jvm_os_processcpuload", f"{BASE}{INSTANCE},service=kafka-broker"),
    ("java.lang:type=ClassLoading", None, "LoadedClassCount", None, None),
    ("kafka.server:type=KafkaServer,name=BrokerState", None, "Value", "kafka_server_brokerstate", f"{BASE}{INSTANCE},service=kafka-broker"),
    ("kafka.server:type=KafkaServer,name=ClusterId", None, "Value", None, None),
    ("kafka.server:type=BrokerTopicMetrics,name=BytesInPerSec", None, "OneMinuteRate",
     "kafka_server_broker_topic_metrics_bytesinpersec_rate", f"aggregate=OneMinute,{BASE}{INSTANCE},service=kafka-broker"),
    ("kafka.server:topic=Orders,type=BrokerTopicMetrics,name=BytesInPerSec", None, "OneMinuteRate",
     "kafka_server_broker_topic_metrics_bytesinpersec_rate", f"aggregate=OneMinute,{BASE}{INSTANCE},service=kafka-broker,topic=Orders"),
    ("kafka.server:type=BrokerTopicMetrics,name=BytesInPerSec", None, "Count", None, None),
    ("kafka.server:type=FetcherStats,name=BytesPerSec,clientId=c,brokerHost=h,brokerPort=1", None, "MeanRate",
     "kafka_server_fetcher_stats_bytespersec",
     f"aggregate=Mean,broker=b1,broker_host=h,broker_port=1,client_id=c,env=test,{INSTANCE},service=kafka-broker"),
    ("kafka.server:clientId=c,name=MaxLag,type=ReplicaFetcherManager", None, "Value",
     "kafka_server_replica_fetcher_manager_maxlag_value", f"broker=b1,client_id=c,env=test,{INSTANCE},service=kafka-broker"),
    ("kafka.log:type=Log,name=Size,topic=orders,partition=2", None, "Value", "kafka_log_size",
     f"{BASE}{INSTANCE},partition=2,service=kafka-broker,topic=orders"),
    ("kafka.log:type=Log,name=Size,topic=orders,partition=2,extra=1", None, "Value", None, None),
    ("kafka.cluster:type=Partition,name=UnderReplicated,topic=orders,partition=0", None, "Value", None, None),
    ("kafka.network:type=RequestMetrics,name=TotalTimeMs,request=Fetch", None, "99thPercentile",
     "kafka_network_request_metrics_time_ms",
     f"aggregate=99thPercentile,{BASE}{INSTANCE},request=Fetch,scope=Total,service=kafka-broker"),
    ("kafka.network:type=RequestMetrics,name=TotalTimeMs,request=Metadata", None, "Mean", None, None),
    ("kafka.network:type=RequestMetrics,name=RequestsPerSec,request=Metadata,version=12", None, "OneMinuteRate",
     "kafka_network_request_per_sec",
     f"aggregate=OneMinuteRate,{BASE}{INSTANCE},request=Metadata,service=kafka-broker,version=12"),
    ("kafka.network:type=RequestChannel,name=RequestQueueSize", None, "Value",
     "kafka_network_request_channel_queue_size", f"{BASE}{INSTANCE},queue=Request,service=kafka-broker"),
    ("java.lang:type=MemoryPool,name=G1 Old Gen", "max", "PeakUsage", "kafka_jvm_memory_pool_peak_usage",
     f"{BASE}{INSTANCE},name=G1 Old Gen,service=kafka-broker,type=max"),
    ("java.lang:type=Threading", None, "PeakThreadCount", "kafka_jvm_peak_thread_count", f"{BASE}{INSTANCE},service=kafka-broker"),
    ("kafka.server:type=ReplicaManager,name=IsrShrinksPerSec", None, "OneMinuteRate",
     "kafka_server_replica_manager_isrshrinkspersec", f"aggregate=OneMinute,{BASE}{INSTANCE},service=kafka-broker"),
    ("kafka.controller:type=KafkaController,name=OfflinePartitionsCount", None, "Value",
     "kafka_controller_offlinepartitionscount", f"{BASE}{INSTANCE},service=kafka-broker"),
]


def test_readings_become_named_samples(spark):
    rows = [(T0, "b1:7071", "test", "b1", name, member and [member], attribute, float(i))
            for i, (name, member, attribute, _, _) in enumerate(CASES)]
    samples = MT.relabel(MT.metric_filter(spark.createDataFrame(rows, SCHEMA)), MT.DASHBOARD_RULES + MT.LOAD_RULES)
    got = {r.value: (r.metric, r.key) for r in samples.select("value", "metric", MT.series_key().alias("key")).collect()}
    for i, (name, _, attribute, metric, key) in enumerate(CASES):
        assert got.get(float(i), (None, None)) == (metric, key), (name, attribute)


CLIENT_CASES = [
    ("kafka.server:type=FetcherLagMetrics,name=ConsumerLag,clientId=c-1,topic=orders,partition=3", "Value", "kafka_server_fetcher_lag_consumerlag",
     f"broker=b1,client_id=c-1,env=test,{INSTANCE},partition=3,service=kafka-broker,topic=orders"),
    ("kafka.server:type=Request,client-id=app-1", "throttle-time", "kafka_server_request_throttle_time",
     f"broker=b1,client_id=app-1,env=test,{INSTANCE},service=kafka-broker"),
    ("kafka.server:type=Produce,client-id=app-1", "byte-rate", "kafka_server_produce_client_byte_rate",
     f"broker=b1,client_id=app-1,env=test,{INSTANCE},service=kafka-broker"),
    ("kafka.server:type=Fetch,client-id=app-1", "request-time", None, None),
    ("kafka.log:type=LogCleaner,name=max-clean-time-secs", "Value", "kafka_log_cleaner_max_clean_time_secs", f"{BASE}{INSTANCE},service=kafka-broker"),
    ("kafka.log:type=LogCleanerManager,name=max-dirty-percent", "Value", "kafka_log_cleaner_manager_max_dirty_percent",
     f"{BASE}{INSTANCE},service=kafka-broker"),
    ("kafka.log:type=LogFlushStats,name=LogFlushRateAndTimeMs", "Mean", "kafka_log_flush_stats_rate_and_time_ms",
     f"aggregate=Mean,{BASE}{INSTANCE},service=kafka-broker"),
    ("kafka.controller:type=ControllerStats,name=LeaderElectionRateAndTimeMs", "99thPercentile", "kafka_controller_stats_leaderelectionrateandtimems",
     f"aggregate=99thPercentile,{BASE}{INSTANCE},service=kafka-broker"),
    ("kafka.coordinator.group:type=GroupMetadataManager,name=NumGroups", "Value", "kafka_coordinator_group_metadata_manager_numgroups",
     f"{BASE}{INSTANCE},service=kafka-broker"),
    ("kafka.network:type=Processor,name=IdlePercent,networkProcessor=2", "Value", "kafka_network_processor_idle_percent",
     f"{BASE}{INSTANCE},processor=2,service=kafka-broker"),
    ("kafka.network:type=Processor,name=IdlePercent,networkProcessor=x", "Value", None, None),
    ("kafka.server:type=SessionExpireListener,name=ZooKeeperExpiresPerSec", "OneMinuteRate",
     "kafka_zookeeper_session_expire_listener_zookeeperexpirespersec", f"aggregate=OneMinute,{BASE}{INSTANCE},service=kafka-broker"),
]


def test_client_and_cleaner_samples(spark):
    rows = [(T0, "b1:7071", "test", "b1", name, None, attribute, float(i)) for i, (name, attribute, _, _) in enumerate(CLIENT_CASES)]
    samples = MT.relabel(MT.metric_filter(spark.createDataFrame(rows, SCHEMA)), MT.CLIENT_RULES)
    got = {r.value: (r.metric, r.key) for r in samples.select("value", "metric", MT.series_key().alias("key")).collect()}
    for i, (name, attribute, metric, key) in enumerate(CLIENT_CASES):
        assert got.get(float(i), (None, None)) == (metric, key), (name, attribute)
