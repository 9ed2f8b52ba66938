"""How good the feeds of the shops are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARES = ("rejected_share", "banned_share", "resent_share")
#: Steps in which stores are ordered by a share, so that no task orders all of them.
STEPS = 1000


def shop_quality(messages: DataFrame) -> DataFrame:
    """Shares of rejected, banned and resent messages per store, and a score from them.

    ``messages`` has one row per message: ``key, store_id, product_id, rejected, banned``. A message
    without a store belongs to the smallest store that sent its key. ``score`` is the mean, over
    the shares, of the fraction of stores that do worse; the messages of no known store have none.
    """
    # Few rows are left of a product sent very often, before anything is joined on its key.
    counted = (messages.groupBy("key", "store_id", "product_id")
               .agg(F.count("*").alias("messages"), F.count_if("rejected").alias("rejected"), F.count_if("banned").alias("banned")))
    owners = counted.where("key is not null").groupBy("key").agg(F.min("store_id").alias("owner")).where("owner is not null")
    owned = (counted.where("store_id is null").join(owners, "key", "left").withColumn("store_id", F.col("owner")).drop("owner")
             .unionByName(counted.where("store_id is not null")))
    products = (owned.groupBy("store_id", "product_id")
                .agg(*(F.sum(c).alias(c) for c in ("messages", "rejected", "banned"))))

    def share(count: Column) -> Column:
        return count / F.sum("messages")

    resent = F.sum(F.when(F.col("product_id").isNotNull(), F.col("messages") - 1).otherwise(0))
    stores = products.groupBy("store_id").agg(
        F.sum("messages").alias("messages"), share(F.sum("rejected")).alias("rejected_share"), share(F.sum("banned")).alias("banned_share"),
        share(resent).alias("resent_share")).checkpoint()
    scored = stores
    for name in SHARES:
        scored = scored.join(fraction_above(stores.where("store_id is not null"), name), name, "left")
    score = sum((F.col(f"{name}_above") for name in SHARES), F.lit(0.0)) / len(SHARES)
    return scored.select("store_id", "messages", *SHARES, F.when(F.col("store_id").isNotNull(), score).alias("score"))


def fraction_above(rows: DataFrame, column: str) -> DataFrame:
    """For each value of ``column``, between 0 and 1, the fraction of ``rows`` with a larger one, as ``<column>_above``."""
    values = rows.groupBy(column).agg(F.count("*").alias("n")).withColumn("step", F.floor(F.col(column) * STEPS))
    larger = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = values.groupBy("step").agg(F.sum("n").alias("in_step")).select(
        "step", F.coalesce(F.sum("in_step").over(larger), F.lit(0)).alias("above"),
        F.sum("in_step").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    within = Window.partitionBy("step").orderBy(F.desc(column)).rowsBetween(Window.unboundedPreceding, -1)
    return (values.withColumn("nearer", F.coalesce(F.sum("n").over(within), F.lit(0))).join(steps, "step")
            .select(column, ((F.col("above") + F.col("nearer")) / F.col("total")).alias(f"{column}_above")))
