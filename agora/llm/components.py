"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``links`` (columns ``a`` and ``b``, long).

    Returns ``node, component``. Each step maps every node to the lowest-ranked node beside it
    or itself and carries the links over to those, which merges neighbours; the ranks are the
    ids at first and then change between random orders, so that long chains shrink as fast as
    stars. Links and maps are checkpointed: a lost executor costs one step at most. No join sends a
    table to every task, as the many tables of all steps would then pile up in the driver's memory.
    """
    graph, places = links.where("a <> b").distinct(), None
    for step in count():
        graph = graph.checkpoint()
        if graph.isEmpty():
            break

        def ranked(node: str) -> Column:
            return F.struct((F.xxhash64(F.lit(step), node) if step % 2 else F.col(node)).alias("rank"), F.col(node).alias("to"))

        near = (graph.union(graph.select("b", "a")).groupBy("a").agg(F.min(ranked("b")).alias("near"))
                .select(F.col("a").alias("node"), F.least(ranked("a"), "near")["to"].alias("to")).checkpoint())
        places = near if places is None else (
            places.withColumnRenamed("to", "via").join(near.withColumnRenamed("node", "via").hint("shuffle_hash"), "via", "left")
            .select("node", F.coalesce("to", "via").alias("to")))
        graph = (graph.join(near.toDF("a", "new_a").hint("shuffle_hash"), "a").join(near.toDF("b", "new_b").hint("shuffle_hash"), "b")
                 .where("new_a <> new_b")
                 .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    if places is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    least = places.groupBy("to").agg(F.min("node").alias("component"))
    return places.join(least.hint("shuffle_hash"), "to").select("node", "component")


def local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row reachable from it."""
    first = np.arange(len(linked))
    while True:
        near = np.minimum(first, np.where(linked, first, len(linked)).min(axis=1, initial=len(linked)))
        near = near[near]
        if np.array_equal(near, first):
            return first
        first = near
