import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import approx
from cadenza.operators.approx import approx_neighbours


def as_table(spark, points):
    return spark.createDataFrame([(f"k{i:07d}", row.tolist()) for i, row in enumerate(points)], "key string, vec array<double>")


def recall(points, found, queries, k=6):
    scores = points[queries] @ points.T
    scores[np.arange(len(queries)), queries] = -np.inf
    truth = np.argpartition(-scores, k, axis=1)[:, :k]
    return np.mean([len({f"k{j:07d}" for j in truth[i]} & found[f"k{q:07d}"]) / k for i, q in enumerate(queries)])


def test_a_shared_vector_fills_cells_of_even_size():
    # made-up unit vectors: half of the rows share one vector
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40_000, 5))
    points[:20_000] = points[0]
    points = points / np.linalg.norm(points, axis=1, keepdims=True) + approx._apart(np.array([f"k{i}" for i in range(40_000)], object), 5)
    planes = approx.upper_planes(points[rng.permutation(40_000)[:16 * 64]], 4, rng)
    assert np.bincount(approx.cells(points, *planes), minlength=16).max() < 3 * 40_000 / 16


def test_hot_vector_still_gives_k_each(spark):
    # made-up unit vectors: a third of the rows share one vector
    rng = np.random.default_rng(1)
    v = rng.normal(size=(600, 5))
    v[:200] = v[0]
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    out = approx_neighbours(as_table(spark, v), k=6, trees=3, leaf=32, cell_rows=200)
    counts = out.groupBy("qkey").agg(F.count("*").alias("n"), F.countDistinct("ckey").alias("d")).collect()
    assert len(counts) == 600 and all(r.n == 6 and r.d == 6 for r in counts)
    assert out.where(F.col("qkey") == F.col("ckey")).count() == 0


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "key string, vec array<double>")
    assert approx_neighbours(empty).count() == 0
