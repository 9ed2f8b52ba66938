"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Scores are inner products of whole numbers. A last component that fills every row up to one norm
turns them into distances, so a cover tree can search them: each node has a centre and the radius
that covers all rows beneath it, and an inner product with any of these differs from that with the
centre by at most the radius times the norm of the anchor. An anchor visits its most promising leaf
first, then leaves out those that lie outside its window of scores or below what it already has, and
checks the rows of the others exactly. Anchors that visit the same leaf do so together.

Rows of one label form blocks with a tree each. Every anchor meets the trees of its own label to
find its positives, then those of the other labels with one window of scores for each positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block at most, on average where rows are dealt by hash; children of a node; rows of a leaf.
BLOCK = 1 << 15
CHILDREN = 32
LEAF = 512
#: Scores computed at once.
CELLS = 1 << 22
LOWEST = np.iinfo(np.int64).min
#: Components of this size or more do not take part, so that scores fit in 64 bits.
LARGEST = float(1 << 20)

TREE = "block long, ids binary, codes binary, centres binary, radii binary, parents binary, bounds binary"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: tuple[int, int] = (1, 2),
                   high: tuple[int, int] = (19, 20), scale: int = 256, block: int = BLOCK) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    Needs ``vec_id, label, embedding``; other columns are only read by ``anchors``, the condition
    that marks the anchors. Components are multiplied by ``scale`` and rounded down. Positives are
    the ``positives`` other rows of the anchor's label with the highest scores, and negatives the
    ``negatives`` highest rows of other labels between the shares ``low`` and ``high`` of the
    positive's score; ties go to the smaller ``vec_id``. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows with a null ``vec_id``, label or vector, or with a component that is null, not finite or
    at least a million in size, take no part. A repeated ``vec_id`` counts once, with its smallest
    label and vector. Rows of different lengths never meet.
    """
    fit = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fit)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", anchors.alias("anchor"))).alias("r"))
            .select(F.col("vec_id").cast("long").alias("vec_id"), "r.label", F.size("r.embedding").alias("width"), "r.anchor",
                    F.transform("r.embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("code")).checkpoint())
    kinds = (rows.groupBy("label", "width").agg(F.count("*").alias("n"))
             .withColumn("parts", F.ceil(F.col("n") / block)).checkpoint())
    parts = (kinds.select("label", "width", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
             .withColumn("block", F.monotonically_increasing_id()).checkpoint())
    # One short row per block of rows: a tiny share of the table at any size.
    directory = F.broadcast(parts)
    dealt = (rows.join(F.broadcast(kinds.drop("n")), ["label", "width"])
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).join(directory, ["label", "width", "part"]))
    trees = dealt.select("block", "vec_id", "code").groupBy("block").applyInArrow(_planted, TREE).checkpoint()
    tasks = max(1, parts.count())

    asked = rows.where("anchor").select("label", "width", F.col("vec_id").alias("anchor_id"), "code")
    near = asked.join(directory, ["label", "width"]).select(
        "block", "anchor_id", F.lit(None).cast("long").alias("positive_id"), F.lit(LOWEST + 1).alias("low"), F.lit(-LOWEST - 1).alias("high"), "code")
    chosen = (_first(_searched(trees, near, positives, tasks), ["anchor_id"], positives)
              .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint())

    # A score below zero has no window: half of it is more than all of it.
    wanted = (chosen.where("positive_score >= 0").withColumn("low", _share("positive_score", *low, up=True))
              .withColumn("high", _share("positive_score", *high, up=False)).where("low <= high").join(asked, "anchor_id"))
    others = parts.withColumnRenamed("label", "other")
    far = wanted.join(F.broadcast(others), "width").where("label <> other").select("block", "anchor_id", "positive_id", "low", "high", "code")
    return (_first(_searched(trees, far, negatives, tasks), ["anchor_id", "positive_id"], negatives)
            .join(chosen, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def _share(score: str, part: int, whole: int, up: bool) -> Column:
    """``score * part / whole`` in whole numbers, rounded up or down, without a product that could pass 64 bits."""
    return F.expr(f"({score} div {whole}) * {part} + (({score} % {whole}) * {part} + {whole - 1 if up else 0}) div {whole}")


def _first(found: DataFrame, key: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _searched(trees: DataFrame, queries: DataFrame, most: int, tasks: int) -> DataFrame:
    """For each query, the best rows within its window in the tree of its block: ``anchor_id, positive_id, found_id, score``.

    A task holds one tree at a time, and the queries for it stream past.
    """
    both = (trees.withColumn("query", F.lit(None).cast("struct<anchor_id:long,positive_id:long,low:long,high:long,code:array<int>>"))
            .unionByName(queries.select("block", F.struct("anchor_id", "positive_id", "low", "high", "code").alias("query")), allowMissingColumns=True))
    return (both.repartition(tasks, "block").sortWithinPartitions("block", F.col("query").isNotNull())
            .mapInArrow(partial(_found, most=most), "anchor_id long, positive_id long, found_id long, score long"))


@dataclass
class CoverTree:
    """Nodes in order of depth, each with its centre, covering radius, parent, and for leaves the range of its rows."""

    ids: np.ndarray
    codes: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    parents: np.ndarray
    bounds: np.ndarray


def cover_tree(ids: np.ndarray, codes: np.ndarray, leaf: int = LEAF, children: int = CHILDREN) -> CoverTree:
    """Build the tree of rows with whole-number ``codes``.

    The children of a node are chosen one by one, each the row farthest from those before, until
    they cover the node's rows within half its radius or there are ``children`` of them.
    """
    points = codes.astype(np.float64)
    squares = np.einsum("ij,ij->i", points, points)
    points = np.column_stack([points, np.sqrt(squares.max(initial=0) - squares)])
    nodes, order, queue = [], [], [(np.arange(len(ids)), 0, -1)]
    for members, centre, parent in queue:
        away = np.linalg.norm(points[members] - points[centre], axis=1)
        radius = away.max(initial=0)
        number = len(nodes)
        if len(members) <= leaf or radius == 0:
            # By id, so that the first of equal scores is the one with the smallest.
            nodes.append((centre, radius, parent, sum(map(len, order)), sum(map(len, order)) + len(members)))
            order.append(members[np.argsort(ids[members])])
            continue
        nodes.append((centre, radius, parent, -1, -1))
        centres, nearest = [centre], np.zeros(len(members), int)
        while len(centres) < children and away.max() > radius / 2:
            centres.append(members[away.argmax()])
            new = np.linalg.norm(points[members] - points[centres[-1]], axis=1)
            nearest[new < away] = len(centres) - 1
            away = np.minimum(away, new)
        queue += [(members[nearest == k], c, number) for k, c in enumerate(centres)]
    centre, radius, parent, first, last = map(np.array, zip(*nodes))
    rows = np.concatenate(order)
    return CoverTree(ids[rows], codes[rows], codes[centre], radius, parent, np.stack([first, last], axis=1))


def search(tree: CoverTree, queries: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``most`` best rows for each query, best first; LOWEST fills up.

    Scores lie between ``low`` and ``high``; a row whose id is the query's ``own`` is left out.
    """
    ids, scores = np.full((2, len(queries), most), LOWEST)
    largest = np.abs(tree.codes).max(initial=0) * float(np.abs(queries).max(initial=0)) * queries.shape[1]
    # The shortest numbers that hold every sum exactly.
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    codes, step = tree.codes.astype(kind), max(1, CELLS // len(tree.radii))
    for k in range(0, len(queries), step):
        part = slice(k, k + step)
        _visit(tree, codes, queries[part], own[part], low[part], high[part], ids[part], scores[part])
    return ids, scores


def _visit(tree: CoverTree, codes: np.ndarray, queries: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray,
           ids: np.ndarray, scores: np.ndarray) -> None:
    """Fill ``ids`` and ``scores``. Each query sees its most promising leaf first; then every leaf meets, once,
    all queries that it may still improve."""
    lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
    middle = queries.astype(np.float64) @ tree.centres.T.astype(np.float64)
    # Room for rounding, far below the distance between whole numbers in ordinary vectors.
    reach = lengths[:, None] * tree.radii * (1 + 1e-9) + 1e-9 * np.abs(middle) + 1e-3
    upper, shut = middle + reach, (middle + reach < low[:, None]) | (middle - reach > high[:, None])
    for node, parent in enumerate(tree.parents):
        if parent >= 0:
            shut[:, node] |= shut[:, parent]
            upper[:, node] = np.minimum(upper[:, node], upper[:, parent])
    leaves = np.flatnonzero(tree.bounds[:, 0] >= 0)
    upper = np.where(shut[:, leaves], -np.inf, upper[:, leaves])
    asked, least, most = (x.astype(codes.dtype) for x in (queries, low, high))

    def meet(leaf: int, rows: np.ndarray) -> None:
        first, last = tree.bounds[leaves[leaf]]
        strip = max(1, CELLS // (last - first))
        for k in range(0, len(rows), strip):
            r = rows[k:k + strip]
            found = asked[r] @ codes[first:last].T
            found[(found < least[r, None]) | (found > most[r, None]) | (tree.ids[first:last] == own[r, None])] = LOWEST
            best = found.max(axis=1)
            better = (best > LOWEST) & (best >= scores[r, -1])
            r = r[better]
            if len(r):
                new_ids, new_scores = _highest(tree.ids[first:last], found[better].astype(np.int64), scores.shape[1])
                all_ids, all_scores = np.hstack([ids[r], new_ids]), np.hstack([scores[r], new_scores])
                order = np.lexsort((all_ids, -(all_scores + 1)), axis=1)[:, :scores.shape[1]]
                ids[r], scores[r] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)

    favourite = upper.argmax(axis=1)
    for leaf in np.unique(favourite):
        meet(leaf, np.flatnonzero((favourite == leaf) & (upper[:, leaf] > -np.inf)))
    upper[np.arange(len(queries)), favourite] = -np.inf
    for leaf in np.argsort(-upper.max(axis=0, initial=-np.inf)):
        meet(leaf, np.flatnonzero((upper[:, leaf] > -np.inf) & (upper[:, leaf] >= scores[:, -1])))


def _highest(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores of each row and their ids, the first of equals first; ``scores`` is used up."""
    at, out = np.arange(len(scores)), np.empty((2, len(scores), most), np.int64)
    for k in range(most):
        place = scores.argmax(axis=1)
        out[:, :, k] = ids[place], scores[at, place]
        scores[at, place] = LOWEST
    return out[0], out[1]


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _planted(table: pa.Table) -> pa.Table:
    """The tree of one block as a row of binary columns."""
    tree = cover_tree(table.column("vec_id").to_numpy(), _matrix(table.column("code").combine_chunks()).astype(np.int64))
    row = {"ids": tree.ids, "codes": tree.codes.astype(np.int32), "centres": tree.centres.astype(np.int32), "radii": tree.radii.astype(np.float64),
           "parents": tree.parents, "bounds": tree.bounds}
    return pa.table({"block": table.column("block")[:1]} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in row.items()})


def _tree(row: dict) -> CoverTree:
    ids, radii, parents = (np.frombuffer(row[k], t) for k, t in (("ids", np.int64), ("radii", float), ("parents", np.int64)))
    codes, centres = (np.frombuffer(row[k], np.int32).reshape(n, -1).astype(np.int64) for k, n in (("codes", len(ids)), ("centres", len(radii))))
    return CoverTree(ids, codes, centres, radii, parents, np.frombuffer(row["bounds"], np.int64).reshape(-1, 2))


def _found(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Answer queries with the tree that came before them."""
    tree = None
    for batch in batches:
        planted = np.flatnonzero(batch.column("ids").is_valid())
        edges = [0, *planted.tolist(), batch.num_rows]
        for first, last in zip(edges[:-1], edges[1:]):
            part = batch.slice(first, last - first)
            if first in planted and part.num_rows:
                tree, part = _tree(part.slice(0, 1).to_pylist()[0]), part.slice(1)
            if not part.num_rows:
                continue
            asked = part.column("query")
            anchor, positive, low, high, codes = (pc.struct_field(asked, k) for k in range(5))
            ids, scores = search(tree, _matrix(codes).astype(np.int64), anchor.to_numpy(), low.to_numpy(), high.to_numpy(), most)
            row, column = np.nonzero(scores > LOWEST)
            yield pa.RecordBatch.from_arrays([anchor.take(pa.array(row)), positive.take(pa.array(row)), pa.array(ids[row, column]), pa.array(scores[row, column])],
                                             names=["anchor_id", "positive_id", "found_id", "score"])
