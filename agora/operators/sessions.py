"""Shopper sessions: how far products get towards a sale, and how searches are clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per product: sessions that viewed it, then put it in the cart, then bought it.

    A session's view is its earliest, the cart step the earliest one from then on, and any later
    purchase counts.
    """
    step = F.col("action_type")
    pair = ["session_id", "product_id"]
    steps = events.where(F.col("product_id").isNotNull() & step.isin("view", "add_to_cart", "purchase"))
    reached = (steps.groupBy(*pair).agg(
        F.min(F.when(step == "view", F.col("ts"))).alias("view"),
        F.max(F.when(step == "purchase", F.col("ts"))).alias("purchase"))
        .where("view IS NOT NULL"))
    carts = (steps.where(step == "add_to_cart").select(*pair, F.col("ts").alias("cart")).distinct()
             .join(reached, pair).where("cart >= view").groupBy(*pair).agg(F.min("cart").alias("cart")))
    return (reached.join(carts, pair, "left").groupBy("product_id")
            .agg(F.count("view").alias("viewed"), F.count("cart").alias("carted"),
                 F.count_if(F.col("purchase") >= F.col("cart")).alias("purchased")))


def search_click_through(events: DataFrame) -> DataFrame:
    """Per search text: searches, those with a click, clicks, and the mean of 1 / the best clicked rank.

    Rows with the same ``event_id`` are copies. A click belongs to the search it names.
    """
    searches = (events.where((F.col("action_type") == "search") & F.col("search_query").isNotNull())
                .select("event_id", "search_query").distinct())
    clicks = (events.where((F.col("action_type") == "click") & F.col("search_id").isNotNull())
              .select("event_id", "search_id", "result_rank").distinct()
              .groupBy(F.col("search_id").alias("event_id"))
              .agg(F.count(F.lit(1)).alias("clicks"),
                   F.min(F.when(F.col("result_rank") >= 1, F.col("result_rank"))).alias("best")))
    return (searches.join(clicks, "event_id", "left").groupBy("search_query")
            .agg(F.count(F.lit(1)).alias("searches"), F.count("clicks").alias("clicked_searches"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
                 F.avg(F.coalesce(1 / F.col("best"), F.lit(0.0))).alias("mean_reciprocal_rank"))
            .withColumn("click_through", F.col("clicked_searches") / F.col("searches")))
