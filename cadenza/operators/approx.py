"""Approximate nearest neighbours by angle: a forest of random-projection trees, exact scoring inside leaves.

Each tree halves the vectors again and again along a direction in which they spread, until a leaf holds a few hundred. Close
vectors mostly end in one leaf, and where one tree parts them another doesn't. As leaves keep their size, a larger table only
makes the trees deeper, and the share of neighbours found hardly changes.

The upper planes of each tree are learned on the driver from a sample of a few vectors for each cell they make, and route all
rows to cells of some ten thousand. Each cell is one group, which is halved further and scored leaf by leaf as matrices. Copies of
one vector are told apart by tiny offsets drawn from their keys, so even a vector that many rows share fills cells of equal size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SAMPLED = 32  # sampled vectors for each cell


def _direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A random direction, drawn towards those in which ``points`` spread most."""
    some = points[rng.integers(0, len(points), min(len(points), 256))]
    some = some - some.mean(axis=0)
    start = rng.normal(size=points.shape[1])
    drawn = some.T @ (some @ start)
    return drawn if np.abs(drawn).max() > 0 else start


def _apart(keys: np.ndarray, size: int) -> np.ndarray:
    """Offsets far below any real distance, fixed by each key."""
    codes = pd.util.hash_array(keys)[:, None] * (2 * np.arange(1, size + 1, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15 - 1))
    return (codes >> np.uint64(11)).astype(np.float64) * (2.0 ** -53 * 1e-9)


def upper_planes(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and thresholds of a complete binary tree of ``depth`` levels that halves ``sample`` at each node."""
    directions, thresholds = np.zeros((2 ** depth - 1, sample.shape[1])), np.zeros(2 ** depth - 1)
    held = {0: sample}
    for node in range(2 ** depth - 1):
        points = held.pop(node)
        directions[node] = _direction(points, rng)
        along = points @ directions[node]
        thresholds[node] = np.median(along)
        above = along > thresholds[node]
        for child, side in ((2 * node + 1, ~above), (2 * node + 2, above)):
            held[child] = points[side] if side.any() else points
    return directions, thresholds


def cells(points: np.ndarray, directions: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The cell that each point falls in, from 0."""
    node = np.zeros(len(points), np.int64)
    while len(node) and node[0] < len(thresholds):  # all points are on one level
        node = 2 * node + 1 + ((points * directions[node]).sum(axis=1) > thresholds[node])
    return node - len(thresholds)


def leaves(points: np.ndarray, leaf: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Positions of ``points`` in leaves of at most ``leaf``, and of half as many at least if there are so many."""
    left, out = [np.arange(len(points))], []
    while left:
        rows = left.pop()
        if len(rows) <= leaf:
            out.append(rows)
            continue
        order = np.argpartition(points[rows] @ _direction(points[rows], rng), len(rows) // 2)
        left += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return out


def _best_in_leaves(k: int, leaf: int, seed: int):
    def run(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("key", kind="stable")
        keys, points = pdf["key"].to_numpy(dtype=object), np.vstack(pdf["vec"].to_numpy()).astype(np.float64)
        queries, found, scores = [], [], []
        for rows in leaves(points, leaf, np.random.default_rng([seed, *map(int, group)])):
            rows = np.sort(rows)
            near = points[rows] @ points[rows].T
            np.fill_diagonal(near, -np.inf)
            # Rows are in key order, so a stable sort settles ties by key.
            best = np.argsort(-near, axis=1, kind="stable")[:, :min(k, len(rows) - 1)]
            queries.append(np.repeat(rows, best.shape[1]))
            found.append(rows[best.ravel()])
            scores.append(np.take_along_axis(near, best, axis=1).ravel())
        return pd.DataFrame({"qkey": keys[np.concatenate(queries)], "ckey": keys[np.concatenate(found)], "score": np.concatenate(scores)})
    return run


def approx_neighbours(vectors: DataFrame, k: int = 6, trees: int = 6, leaf: int = 256, cell_rows: int = 50_000,
                      seed: int = 42) -> DataFrame:
    """(qkey, rank, ckey, score) for each ``key`` of ``vectors`` (key, vec of unit vectors, keys unique): k approximate
    nearest others by dot product, each score exact. Every key gets k of them as long as there are so many others.

    ``cell_rows`` is about how many rows a group holds; the driver learns planes from 32 vectors for each group of a tree.
    """
    spark, count = vectors.sparkSession, vectors.count()
    if not count:
        return spark.createDataFrame([], "qkey string, rank int, ckey string, score double")
    depth = max(0, int(np.ceil(np.log2(count / cell_rows))))
    planes = None
    if depth:
        share = min(1.0, _SAMPLED * 2 ** depth / count)
        drawn = vectors.where(F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 30)) < int(share * (1 << 30))).toPandas()
        sample = np.vstack(drawn["vec"].to_numpy())
        sample = sample + _apart(drawn["key"].to_numpy(dtype=object), sample.shape[1])
        planes = spark.sparkContext.broadcast([upper_planes(sample, depth, np.random.default_rng([seed, t])) for t in range(trees)])

    def route(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            points = np.vstack(pdf["vec"].to_numpy())
            points = points + _apart(pdf["key"].to_numpy(dtype=object), points.shape[1])
            for tree in range(trees):
                yield pdf.assign(tree=tree, cell=cells(points, *planes.value[tree]) if planes else 0)

    found = (vectors.select("key", "vec").mapInPandas(route, "key string, vec array<double>, tree int, cell long")
             .groupBy("tree", "cell").applyInPandas(_best_in_leaves(k, leaf, seed), "qkey string, ckey string, score double"))
    # A pair may come from several trees; one exchange by query serves both steps.
    best = found.repartition("qkey").groupBy("qkey", "ckey").agg(F.max("score").alias("score"))
    order = Window.partitionBy("qkey").orderBy(F.col("score").desc(), F.col("ckey"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("qkey", F.col("rank").cast("int").alias("rank"), "ckey", "score"))
