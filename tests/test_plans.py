"""Plan shape: no Python in the hot path, no Cartesian products, JSON parsed once."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from agora.plans import monitoring, products


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_each_message_is_parsed_once(spark, sf_small):
    text = plan_text(products.moderate_products(spark, sf_small), "simple")
    assert text.count("parseJson(") == 1, text


def test_ban_rules_need_no_join(spark, sf_small):
    text = plan_text(products.moderate_products(spark, sf_small))
    assert "Join" not in text.split("===== Subqueries =====")[0]


def test_filters_reach_the_scan(spark, sf_small):
    text = plan_text(monitoring.metric_select(spark, sf_small))
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,kafka_jvm_heap_usage)" in text
