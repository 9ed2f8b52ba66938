"""Samples by label."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from agora.llm.linear import sample_by_label


def test_sample_is_the_first_rows_of_each_label(spark):
    rows = spark.range(20_000).withColumn("label", F.when(F.col("id") < 19_000, 0).when(F.col("id") < 19_990, 1))
    got = {tuple(r) for r in sample_by_label(rows, "label", "id", 700).collect()}
    first = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    assert got == {tuple(r) for r in rows.withColumn("n", first).where("n <= 700").drop("n").collect()}
    assert Counter(label for _, label in got) == {0: 700, 1: 700, None: 10}
