"""Alert rules over instant values, and grouping and inhibition of fired alerts.

A rule's condition is tested at every evaluation time.  It fires at ``t`` when
it has held at every evaluation from ``s`` to ``t`` and ``t - s`` is at least
the hold time; an evaluation where it is false or has no value ends the run.

Runs are found without a window over a whole series: a tick starts a run when
the tick before it is not true (an equi-join on the shifted tick), and each
tick's run start is the running maximum of the starts before it, computed as a
blocked prefix scan (see ``lateness.running_max_before``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.lateness import running_max_before
from agora.operators.metrics import TICK_US

TICKS_PER_BLOCK = 5760  # one day of 15-second ticks


def runs(true_ticks: DataFrame, keys: list[str]) -> DataFrame:
    """For ticks where a condition holds (``keys``, ``t``): add ``active_since``, the run start.

    With keys, one window per series finds the runs: a series has at most one
    row per tick, so a partition grows with the time range, not with the data.
    Without keys (a rule over all series) the ticks would form one partition,
    so starts are found with an equi-join on the previous tick and carried by a
    blocked prefix scan.
    """
    tick = (F.unix_micros("t") / F.lit(TICK_US)).cast("bigint")
    if keys:
        w = Window.partitionBy(*keys).orderBy("_tick")
        staged = true_ticks.withColumn("_tick", tick)
        start = F.when(F.lag("_tick").over(w).isNull()
                       | (F.col("_tick") - F.lag("_tick").over(w) > 1), F.col("_tick"))
        since = F.max(start).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return (staged.withColumn("_since", since)
                .withColumn("active_since", F.timestamp_micros(F.col("_since") * F.lit(TICK_US)))
                .drop("_tick", "_since"))
    ticks = true_ticks.withColumn("_tick", tick)
    prev = ticks.select((F.col("_tick") + 1).alias("_tick"), F.lit(True).alias("_has_prev"))
    flagged = ticks.join(prev, ["_tick"], "left").withColumn(
        "_start", F.when(F.col("_has_prev").isNull(), F.col("_tick")))
    scanned = running_max_before(flagged, [], "_tick", "_start", TICKS_PER_BLOCK)
    since = F.coalesce(F.col("_start"), F.col("prior_max"))
    return (scanned.withColumn("active_since", F.timestamp_micros(since * F.lit(TICK_US)))
            .drop("_tick", "_has_prev", "_start", "prior_max"))


def fire(run_ticks: DataFrame, hold_s: int) -> DataFrame:
    """Ticks at which a run has lasted at least the hold time."""
    held = F.unix_micros("t") - F.unix_micros("active_since") >= F.lit(hold_s * 1_000_000)
    return run_ticks.where(held)


def episodes(run_ticks: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run: start, end and the number of ticks."""
    return run_ticks.groupBy(*keys, F.col("active_since").alias("start")).agg(
        F.max("t").alias("end"), F.count(F.lit(1)).alias("ticks"))


def alert_groups(alerts: DataFrame, by=("alertname", "cluster", "service")) -> DataFrame:
    """Firing alerts grouped per time and labels, with the sorted distinct instances."""
    return alerts.groupBy("ts", *by).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sort_array(F.collect_set("instance")).alias("instances"))


def alert_inhibit(alerts: DataFrame, equal=("alertname", "cluster", "service"),
                  source: str = "critical", target: str = "warning") -> DataFrame:
    """Drop target-severity rows while a source-severity row with equal labels fires (null = null)."""
    src = alerts.where(F.col("severity") == source).select(
        F.col("ts").alias("_ts"), *[F.col(c).alias(f"_{c}") for c in equal]).distinct()
    cond = [F.col("ts") == F.col("_ts")] + [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in equal]
    keep_targets = (alerts.where(F.col("severity") == target)
                    .join(src, cond, "left_anti"))
    others = alerts.where(~F.coalesce(F.col("severity") == target, F.lit(False)))
    return others.unionByName(keep_targets)


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """One row per alert instance and start time, with first and last firing time."""
    return alerts.groupBy("alertname", "instance", "cluster", "service", "severity",
                          "active_since").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("ts").alias("evaluations"), F.max("value").alias("max_value"))
