"""Jobs over the products sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import sales, stats
from agora.plans.catalog import catalog_offers
from agora.plans.feed import accepted_products
from agora.plans.reference_sql import BUILD_PRODUCT_CATALOG_SQL
from agora.sources.tables import read_table

BASKET_PAIRS_SQL = """WITH bought AS (SELECT DISTINCT session_id, product_id FROM sold_items WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS sessions FROM bought GROUP BY product_id),
total AS (SELECT count(DISTINCT session_id) AS sessions FROM bought),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
  FROM bought a JOIN bought b ON a.session_id = b.session_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, p.sessions, a.sessions AS sessions_a, b.sessions AS sessions_b,
  (p.sessions * total.sessions)::DOUBLE / (a.sessions * b.sessions) AS lift
FROM pairs p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b, total
WHERE p.sessions >= 3 AND p.sessions * total.sessions > a.sessions * b.sessions"""


CATEGORY_SALES_BY_DAY_SQL = f"""WITH sent AS (
  SELECT c.product_id, c.category, c.currency, c.amount, m."timestamp" AS sent_at, (c.topic, c."partition", c."offset") AS place
  FROM ({BUILD_PRODUCT_CATALOG_SQL}) c
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM product_feed) m USING (topic, "partition", "offset")
  WHERE c.product_id IS NOT NULL AND c.amount IS NOT NULL
),
offers AS (SELECT DISTINCT ON (product_id, sent_at) * FROM sent ORDER BY product_id, sent_at, place DESC),
items AS (SELECT DISTINCT item_id, product_id, quantity, ts FROM sold_items)
SELECT items.ts::DATE AS day, category, currency, sum(quantity)::BIGINT AS units, sum(quantity * amount) AS revenue
FROM items ASOF LEFT JOIN offers ON items.product_id = offers.product_id AND items.ts >= offers.sent_at
GROUP BY ALL"""


def category_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of each category, every item valued at the price in force when it was sold."""
    offers = catalog_offers(spark, data_dir).select(
        "product_id", F.struct("timestamp", "topic", "partition", "offset").alias("at"), F.struct("category", "currency", "amount").alias("offer"))
    return sales.category_sales(sales.priced_items(read_table(spark, data_dir, "sold_items"), offers))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to place together: bought in the same session more often than chance."""
    return sales.basket_pairs(read_table(spark, data_dir, "sold_items"))


def stock_days_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """When to reorder: days until each product sells out at its recent rate of sale."""
    current = stats.current_products(accepted_products(
        spark, data_dir, ["product_id", "name", "category", "brand", "amount", "available"], keep=["topic", "partition", "offset"], dedupe=False))
    return sales.stock_days_left(read_table(spark, data_dir, "sold_items"), current.select("product_id", "available"))
