"""Product-feed jobs against their reference SQL, on the smallest scale."""

from __future__ import annotations

import pytest

from agora.plans import products as P
from agora.plans import reference_sql as R
from tests.compare import assert_same_rows

CASES = [
    (P.ban_list_rules, R.BAN_LIST_RULES_SQL),
    (P.decode_products_strict, R.DECODE_PRODUCTS_STRICT_SQL),
    (P.moderate_products, R.MODERATE_PRODUCTS_SQL),
    (P.banned_by_category, R.BANNED_BY_CATEGORY_SQL),
    (P.banned_by_tag, R.BANNED_BY_TAG_SQL),
    (P.banned_by_name, R.BANNED_BY_NAME_SQL),
    (P.moderation_outcome_counts, R.MODERATION_OUTCOME_COUNTS_SQL),
    (P.ban_rate_by_store, R.BAN_RATE_BY_STORE_SQL),
    (P.category_popularity, R.CATEGORY_POPULARITY_SQL),
    (P.brand_popularity, R.BRAND_POPULARITY_SQL),
    (P.price_segments, R.PRICE_SEGMENTS_SQL),
    (P.low_stock_current, R.LOW_STOCK_CURRENT_SQL),
    (P.upsert_current_products, R.UPSERT_CURRENT_PRODUCTS_SQL),
    (P.top_recommendations, R.TOP_RECOMMENDATIONS_SQL),
    (P.late_product_messages, R.LATE_PRODUCT_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)
