"""Near-duplicate embeddings: all pairs within a cosine, through products of int8 tiles.

Unit vectors are rounded to 8-bit codes with one scale each, and the exact length of what the
rounding took away bounds the error of every product. The vectors are cut into tiles, each
pair of tiles meets in one task, and the product of their codes settles nearly all pairs. Only
those whose bound reaches across the threshold are computed again from the full vectors.

Every tile travels to as many tasks as there are tiles, so there are few large ones and only the
vectors as given travel; tasks make the codes and compare the tiles piece by piece. A tile pair
returns link counts and, for its groups of linked vectors, one link from each to the group's
first. The rows made grow with the vectors, not with the links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.components import components

#: Tiles that a table is cut into, unless that makes them smaller than TILE or larger than WHOLE bytes.
TILES = 8
WHOLE = 1 << 25
#: Vectors of a tile compared with each other at once, and rows of these multiplied at once.
TILE = 4096
STRIP = 512
PACKED = "tile int, width int, ids binary, vectors binary"


def near_vectors(vectors: DataFrame, threshold: float = 0.9, tile: int = TILE) -> DataFrame:
    """Links of cosine at least ``threshold`` between vectors, and the groups they form.

    Needs ``vec_id`` and ``embedding``. Returns one row per ``vec_id``: ``vec_id, n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable) and ``kept`` (whether
    that is its own). Vectors that are null, zero, or hold null or non-finite components link
    with nothing, nor do vectors of different lengths. A repeated ``vec_id`` counts once, with
    the smallest of its vectors; a row without id links with nothing.
    """
    single = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    known = single.where("vec_id is not null and size(embedding) > 0").checkpoint()
    size = known.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    most = max(tile, WHOLE // (8 * (size.width or 1)))
    tiles = max(1, -(-size.rows // most), min(TILES, -(-size.rows // tile)))
    packed = (known.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
              .withColumn("width", F.size("embedding")).groupBy("tile", "width").applyInArrow(_packed, PACKED).checkpoint())
    pairs = (packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
             .withColumn("x", F.least("tile", "other")).withColumn("y", F.greatest("tile", "other")).drop("other"))
    found = (pairs.groupBy("width", "x", "y")
             .applyInArrow(lambda key, tiles: _linked(key, tiles, threshold, tile), "a long, b long, n long").checkpoint())
    counts = found.where("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "vec_id")
    return (single.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the length of each rounding error."""
    scales = np.abs(units).max(axis=1, initial=0) / 127
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(units - codes * scales[:, None], axis=1)


def _packed(table: pa.Table) -> pa.Table:
    """One row per tile; without the vectors that link with nothing."""
    lists, width = table.column("embedding").combine_chunks(), table.column("width")[0].as_py()
    values = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)  # nulls become NaN
    values = values if values.dtype == np.float32 else values.astype(np.float64)
    size = np.abs(values).max(axis=1, initial=0)
    use = np.isfinite(size) & (size > 0)
    ids = table.column("vec_id").to_numpy()[use].astype(np.int64)
    row = [table.column("tile")[0].as_py(), width, ids.tobytes(), values[use].tobytes()]
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array([v], t) for v, t in zip(row, types)], names=["tile", "width", "ids", "vectors"])


def _coded(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Codes, scales, errors and units of vectors."""
    # Divided by the largest component first, so that no square overflows or vanishes.
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    return *quantised(units), units


def _linked(key: tuple[pa.Scalar, ...], table: pa.Table, threshold: float, piece: int) -> pa.Table:
    """Links within a tile, or between two; ``key`` has the width and the numbers of both."""
    width, alone = key[0].as_py(), key[1] == key[2]
    if not alone and table.num_rows < 2:  # the other tile has no vector of this width
        return pa.table({name: pa.array([], pa.int64()) for name in "abn"})
    tiles = [(np.frombuffer(ids.as_py(), np.int64), vectors.as_py()) for ids, vectors in zip(table.column("ids"), table.column("vectors"))]
    values = [np.frombuffer(v, np.float32 if len(v) == 4 * width * len(k) else np.float64).reshape(len(k), width) for k, v in tiles]
    own, other, ids = values[0], values[-1], np.concatenate([k for k, _ in tiles])
    shift = 0 if alone else len(own)
    counts, first = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a in range(0, len(own), piece):
        mine, edges = _coded(own[a:a + piece]), []
        for b in range(a if alone else 0, len(other), piece):
            same = alone and a == b
            theirs = mine if same else _coded(other[b:b + piece])
            links = np.concatenate([close(tuple(x[k:k + STRIP] for x in mine), theirs, threshold) for k in range(0, len(mine[0]), STRIP)])
            if same:
                np.fill_diagonal(links, False)
            if not links.any():
                continue
            rows, columns = np.arange(a, a + len(links)), np.arange(b + shift, b + shift + links.shape[1])
            counts[rows] += links.sum(axis=1)
            if not same:
                counts[columns] += links.sum(axis=0)
            nodes = rows if same else np.concatenate([rows, columns])
            edges.append(np.stack([nodes, nodes[_first_reached(links, links if same else links.T, apart=not same)]]))
        if edges:
            first = _joined(first, *np.concatenate(edges, axis=1))
    more, moved = np.flatnonzero(counts), np.flatnonzero(first != np.arange(len(first)))
    none = np.full(len(more), -1)
    return pa.table({
        "a": pa.array(np.concatenate([ids[more], ids[moved]])),
        "b": pa.array(np.concatenate([none, ids[first[moved]]]), mask=np.arange(len(more) + len(moved)) < len(more)),
        "n": pa.array(np.concatenate([counts[more], np.zeros(len(moved), np.int64)]))})


def _joined(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``first`` names the first vector of each one's group; the groups of every ``a`` and ``b`` become one."""
    while True:
        x, y = first[a], first[b]
        if np.array_equal(x, y):
            return first
        first = first.copy()
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(first, first[first]):
            first = first[first]


def close(own: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...], threshold: float) -> np.ndarray:
    """Which pairs of (codes, scales, errors, units) reach the threshold.

    For units x, y with roundings r, s and errors e, f: |xy - rs| <= e + (1 + e) f.
    """
    (codes, scales, errors, units), (codes_b, scales_b, errors_b, units_b) = own, other
    # Sums of products of 8-bit codes stay exact in single precision up to 2^24.
    kind = np.float32 if codes.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    product = codes.astype(kind) @ codes_b.astype(kind).T
    widest = errors.max() + (1 + errors.max()) * errors_b.max()
    product *= scales_b.astype(kind)
    links = product >= ((threshold - widest - 1e-5) / scales).astype(kind)[:, None]
    a, b = np.nonzero(links)
    bound = errors[a] + (1 + errors[a]) * errors_b[b] + 1e-5
    cosine = product[a, b] * scales[a]
    doubtful = np.flatnonzero(cosine - bound < threshold)
    for k in range(0, len(doubtful), 1 << 16):
        part = doubtful[k:k + (1 << 16)]
        links[a[part], b[part]] = np.einsum("ij,ij->i", units[a[part]], units_b[b[part]]) >= threshold
    return links


def _first_reached(forward: np.ndarray, backward: np.ndarray, apart: bool = False) -> np.ndarray:
    """For each vector of a tile, or of two if ``apart``, the first one its links lead to."""
    n = len(forward)
    first = np.arange(n + len(backward) if apart else n)
    rows, columns = np.flatnonzero(forward.any(axis=1)), np.flatnonzero(backward.any(axis=1))
    if not len(rows):
        return first
    core, shift = forward[np.ix_(rows, columns)], n if apart else 0
    while True:
        before = first.copy()
        for mine, theirs, links in ((rows, columns + shift, core), (columns + shift, rows, core.T)):
            for k in range(0, len(mine), STRIP):
                near = np.where(links[k:k + STRIP], first[theirs], len(first)).min(axis=1)
                first[mine[k:k + STRIP]] = np.minimum(first[mine[k:k + STRIP]], near)
        first = first[first]
        if np.array_equal(first, before):
            return first
