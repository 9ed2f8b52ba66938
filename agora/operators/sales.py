"""What is sold together, at which price, and how long the stock will last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.jsonfields import utc_date


def basket_pairs(items: DataFrame, least: int = 3) -> DataFrame:
    """Pairs of products that at least ``least`` sessions buy, and more of them than by chance.

    ``items`` has ``session_id`` and ``product_id``; several lines of a product in a session count
    once. Products of fewer sessions cannot be in such a pair and are left out before pairs are made.
    ``lift`` is the number of sessions with both, over what it would be by chance.
    """
    bought = items.where("product_id is not null").select("session_id", "product_id").distinct()
    total = bought.agg(F.count_distinct("session_id")).scalar()
    counts = bought.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    common = bought.join(counts, "product_id")
    first, second = (common.select("session_id", F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"sessions_{x}")) for x in "ab")
    pairs = (first.join(second, "session_id").where("product_a < product_b")
             .groupBy("product_a", "product_b", "sessions_a", "sessions_b").agg(F.count("*").alias("sessions")).where(F.col("sessions") >= least))
    whole = "decimal(19,0)"  # products of two counts may pass 64 bits
    both, alone = F.col("sessions").cast(whole) * total.cast(whole), F.col("sessions_a").cast(whole) * F.col("sessions_b").cast(whole)
    return pairs.where(both > alone).select("product_a", "product_b", "sessions", "sessions_a", "sessions_b",
                                            (both.cast("double") / alone.cast("double")).alias("lift"))


def stock_days_left(items: DataFrame, products: DataFrame, days: int = 14) -> DataFrame:
    """For how many days the stock of each product lasts if it sells as in the last ``days`` days.

    ``items`` has ``item_id, product_id, quantity, ts``, and copies of an item count once;
    ``products`` has ``product_id`` and ``available``. Stock of 0 or less gives 0 or less.
    """
    since = items.agg(F.max("ts")).scalar() - F.expr(f"INTERVAL {int(days)} DAYS")
    sold = (items.where(F.col("product_id").isNotNull() & (F.col("ts") > since)).select("item_id", "product_id", "quantity").distinct()
            .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units_sold")).where("units_sold > 0"))
    return (sold.join(products.where("available is not null"), "product_id")
            .select("product_id", "available", "units_sold", (F.col("available") / (F.col("units_sold") / days)).alias("days_left")))


def priced_items(items: DataFrame, offers: DataFrame) -> DataFrame:
    """Each item sold with the ``offer`` in force at its time, null without one.

    ``items`` has ``item_id, product_id, quantity, ts``, and copies of an item count once. ``offers``
    has ``product_id, at`` and ``offer``; ``at`` is a struct whose first field ``timestamp`` is when the
    offer came, and whose others order offers of the same time. Items and offers are ordered within
    hours, and the last offer of each hour is carried into the next, so a product with very many
    of them is split over tasks.
    """
    sold = items.select("item_id", "product_id", "quantity", "ts").distinct()
    placed = F.col("product_id").isNotNull() & F.col("ts").isNotNull()
    order = offers.schema["at"].dataType.simpleString()
    events = (offers.where("product_id is not null and at.timestamp is not null")
              .select("product_id", F.col("at.timestamp").alias("ts"), F.lit(None).cast(items.schema["quantity"].dataType).alias("quantity"), "at", "offer")
              .unionByName(sold.where(placed).select("product_id", "ts", "quantity", F.lit(None).cast(order).alias("at")), allowMissingColumns=True)
              .withColumn("hour", F.date_trunc("hour", "ts")))
    before = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("product_id", "hour").agg(F.max_by("offer", "at").alias("newest"))
               .select("product_id", "hour", F.last("newest", ignorenulls=True).over(before).alias("carried")))
    # Of equal times, offers come first: they are in force from their own time on.
    within = (Window.partitionBy("product_id", "hour").orderBy("ts", F.col("at").isNull(), "at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    priced = (events.withColumn("newest", F.last("offer", ignorenulls=True).over(within)).where("at is null")
              .join(carried, ["product_id", "hour"]).select("product_id", "ts", "quantity", F.coalesce("newest", "carried").alias("offer")))
    return priced.unionByName(sold.where(~placed).select("product_id", "ts", "quantity"), allowMissingColumns=True)


def category_sales(priced: DataFrame) -> DataFrame:
    """Units and revenue per UTC day, category and currency of ``priced_items``."""
    return (priced.groupBy(utc_date(F.col("ts")).alias("day"), F.col("offer.category").alias("category"), F.col("offer.currency").alias("currency"))
            .agg(F.sum("quantity").cast("long").alias("units"), F.sum(F.col("quantity") * F.col("offer.amount")).alias("revenue")))
