"""Broker alerts as samples arrive: one notification when an alert fires, one when it is resolved.

Every micro-batch evaluates the ticks that its samples have completed. What later ticks need is
small and lies beside the notifications: the samples of the last five minutes, the runs in which a
condition still holds, and the last evaluated tick. Each batch reads what the batch before it left and
writes its own folders, so a batch that is repeated after a stop gives the same notifications again
in the same place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.operators import alerts as AL
from agora.operators import metrics as MT

NOTIFICATION = ("t timestamp, alertname string, instance string, status string, severity string, service string, active_since timestamp")
RUN = ["alertname", "series_key", "instance"]


@dataclass(frozen=True)
class AlertRule:
    """Fires when the instant value of a series has been ``value`` for ``hold`` seconds; with ``least``, when
    that many series have it at once."""

    name: str
    metric: str
    value: float
    hold: int
    severity: str
    service: str
    least: int | None = None


def notify_alerts(samples: DataFrame, rules: list[AlertRule], out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish notifications for a stream of samples (``ts, metric, labels, value``) that come in order of ``ts``.

    A tick is evaluated once a later sample shows that all of its own have come. Samples for ticks
    already evaluated only count for later ones.
    """
    return (samples.writeStream.foreachBatch(lambda batch, number: evaluate(batch, number, rules, out_dir))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def notifications(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(NOTIFICATION).parquet(f"{out_dir}/notifications/batch_id=*")


def evaluate(batch: DataFrame, number: int, rules: list[AlertRule], out_dir: str, last: bool = False) -> None:
    """Evaluate the ticks completed by one batch; with ``last``, also one at the very time of the latest sample."""
    spark, tick = batch.sparkSession, MT.TICK_US

    def left(kind: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{out_dir}/{kind}/batch_id={number - 1}") if number else spark.createDataFrame([], schema)

    def leave(kind: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{out_dir}/{kind}/batch_id={number}")

    clock = left("clock", "latest long, evaluated long").first()
    seen = batch.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    times = [x for x in (*seen, clock and clock.latest) if x is not None]
    if not times:
        leave("clock", spark.createDataFrame([], "latest long, evaluated long"))
        for kind, schema in (("samples", SAMPLE), ("runs", OPEN), ("notifications", NOTIFICATION)):
            leave(kind, spark.createDataFrame([], schema))
        return
    before = clock.evaluated if clock else min(times) // tick * tick - tick
    now = max(before, (max(times) if last else max(times) - 1) // tick * tick)

    wanted = F.col("metric").isin(*{r.metric for r in rules}) & (MT.label("job") == "kafka")
    held = (batch.where(wanted).select("metric", MT.series_key().alias("series_key"), MT.label("instance").alias("instance"), "ts", "value")
            .unionByName(left("samples", SAMPLE)).distinct().persist())
    try:
        values = (MT.instant_values(held, ["metric", "series_key"], F.lit(now), carry=["instance"])
                  .where(F.unix_micros("t") > before))
        runs = _runs(values, rules, left("runs", OPEN), before, now).persist()
        try:
            leave("notifications", _notices(runs, rules, before, now))
            leave("runs", runs.where(F.col("end") == now).select(*RUN, "since"))
        finally:
            runs.unpersist()
        leave("samples", held.where(F.unix_micros("ts") > now - MT.LOOKBACK_US))
    finally:
        held.unpersist()
    leave("clock", spark.createDataFrame([(max(times), now)], "latest long, evaluated long"))


SAMPLE = "metric string, series_key string, instance string, ts timestamp, value double"
OPEN = "alertname string, series_key string, instance string, since long"


def _runs(values: DataFrame, rules: list[AlertRule], open_runs: DataFrame, before: int, now: int) -> DataFrame:
    """Runs of ticks at which a condition holds, with those that go on from earlier batches: ``since`` and ``end``."""
    true = None
    for rule in rules:
        ticks = values.where((F.col("metric") == rule.metric) & (F.col("value") == rule.value))
        if rule.least:
            ticks = (ticks.groupBy("t").agg(F.count("*").alias("n")).where(F.col("n") >= rule.least)
                     .select("t", F.lit("").alias("series_key"), F.lit(None).cast("string").alias("instance")))
        ticks = ticks.select(F.lit(rule.name).alias("alertname"), "series_key", "instance", "t")
        true = ticks if true is None else true.unionByName(ticks)
    new = (AL.episodes(AL.runs(true, RUN), RUN)
           .select(*RUN, F.unix_micros("start").alias("start"), F.unix_micros("end").alias("end")))
    old = open_runs.select(F.col("alertname").alias("old_name"), F.col("series_key").alias("old_key"), F.col("instance").alias("old_instance"), "since")
    goes_on = ((F.col("alertname") == F.col("old_name")) & (F.col("series_key") == F.col("old_key"))
               & (F.col("start") == before + MT.TICK_US))
    return (new.join(old, goes_on, "full_outer")
            .select(F.coalesce("alertname", "old_name").alias("alertname"), F.coalesce("series_key", "old_key").alias("series_key"),
                    F.coalesce("instance", "old_instance").alias("instance"), F.coalesce("since", "start").alias("since"),
                    F.coalesce("end", F.lit(before)).alias("end")))


def _notices(runs: DataFrame, rules: list[AlertRule], before: int, now: int) -> DataFrame:
    """What the ticks after ``before`` and up to ``now`` have to tell."""
    def of_rule(value: str) -> Column:
        return F.create_map(*[F.lit(x) for r in rules for x in (r.name, getattr(r, value))])[F.col("alertname")]

    fires_at = F.col("since") + of_rule("hold") * F.lit(1_000_000)
    notices = F.array(
        F.when(F.col("fires_at") > before, F.struct(F.col("fires_at").alias("t"), F.lit("firing").alias("status"))),
        F.when(F.col("end") < now, F.struct((F.col("end") + MT.TICK_US).alias("t"), F.lit("resolved").alias("status"))))
    return (runs.withColumn("fires_at", fires_at).where(F.col("end") >= F.col("fires_at"))
            .select("*", F.explode(F.array_compact(notices)).alias("notice"))
            .select(F.timestamp_micros("notice.t").alias("t"), "alertname", "instance", "notice.status", of_rule("severity").alias("severity"),
                    of_rule("service").alias("service"), F.timestamp_micros("since").alias("active_since")))
