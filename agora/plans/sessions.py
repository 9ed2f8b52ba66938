"""Jobs over shopper sessions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import recommender as R
from agora.operators import sessions as S
from agora.sources.tables import read_table

log = logging.getLogger(__name__)

PURCHASE_FUNNEL_SQL = """WITH steps AS (
  SELECT DISTINCT session_id, product_id, action_type, ts FROM session_events WHERE product_id IS NOT NULL
),
v AS (SELECT session_id, product_id, min(ts) AS ts FROM steps WHERE action_type = 'view' GROUP BY ALL),
c AS (SELECT v.session_id, v.product_id, min(s.ts) AS ts FROM v JOIN steps s USING (session_id, product_id)
      WHERE s.action_type = 'add_to_cart' AND s.ts >= v.ts GROUP BY ALL),
p AS (SELECT DISTINCT c.session_id, c.product_id FROM c JOIN steps s USING (session_id, product_id)
      WHERE s.action_type = 'purchase' AND s.ts >= c.ts)
SELECT v.product_id, count(*) AS viewed, count(c.ts) AS carted, count(p.session_id) AS purchased
FROM v LEFT JOIN c USING (session_id, product_id) LEFT JOIN p USING (session_id, product_id)
GROUP BY v.product_id"""

SEARCH_CLICK_THROUGH_SQL = """WITH e AS (SELECT DISTINCT * FROM session_events),
s AS (
  SELECT s.event_id, s.search_query, count(c.event_id) AS clicks,
         coalesce(1.0 / min(c.result_rank) FILTER (WHERE c.result_rank >= 1), 0) AS reciprocal
  FROM e s LEFT JOIN e c ON c.action_type = 'click' AND c.search_id = s.event_id
  WHERE s.action_type = 'search' AND s.search_query IS NOT NULL GROUP BY ALL
)
SELECT search_query, count(*) AS searches, count(*) FILTER (WHERE clicks > 0) AS clicked_searches,
  sum(clicks)::BIGINT AS clicks, count(*) FILTER (WHERE clicks > 0) / count(*) AS click_through,
  avg(reciprocal) AS mean_reciprocal_rank
FROM s GROUP BY search_query"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where sales are lost: sessions per product that viewed, carted and bought it."""
    return S.purchase_funnel(read_table(spark, data_dir, "session_events"))


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the results of each search text are clicked, and how high they stood."""
    return S.search_click_through(read_table(spark, data_dir, "session_events"))


def recommend_new_products(spark: SparkSession, data_dir: str, until: str = "2026-03-25T00:00:00Z") -> DataFrame:
    """Ten products per shopper that are new to them, learned from the actions before ``until``.

    Later actions only judge the result: the log reports the hits of the model and of the most
    popular products.
    """
    events = read_table(spark, data_dir, "session_events")
    early = F.col("ts") < F.lit(until).cast("timestamp")
    known = R.known_products(events.where(early)).checkpoint()
    later = R.known_products(events.where(~early))
    recommended = R.recommend_new(known).checkpoint()
    for name, ten in (("model", recommended), ("most popular products", R.most_popular(known))):
        log.warning("%s: %s", name, R.hits(ten, known, later).first())
    return recommended
