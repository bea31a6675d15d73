"""K-means and PCA on assembled feature columns with MLlib.

Features are z-scored with population statistics (one aggregate) before clustering.
"Best of n starts" runs MLlib's distributed k-means with n seeds and keeps the model with
the lowest within-cluster sum of squares. The input is written once; each fit keeps its own
copy in memory while it runs, so large inputs are fitted one start after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.stats import mean_and_pop_std
from cadenza.sources.tables import materialize


def zscore_columns(df: DataFrame, cols: list[str]) -> tuple[DataFrame, dict]:
    """``cols`` replaced by population z-scores (a constant column becomes 0); returns the statistics too."""
    stats = mean_and_pop_std(df, cols)
    out = [((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) if stats[c][1] else F.lit(0.0).alias(c)
           for c in cols]
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *out), stats


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


_ROWS_AT_ONCE = 2_000_000  # rows that fits running at once may keep in memory


def starts_at_once(rows: int, parallelism: int) -> int:
    """How many fits over ``rows`` rows run at once: as many as their copies leave room for, and one at least."""
    return max(1, min(parallelism, _ROWS_AT_ONCE // max(1, rows)))


def best_kmeans(features: DataFrame, k: int, starts: int = 10, seed: int = 42, max_iter: int = 20,
                col: str = "features", parallelism: int = 4) -> KMeansModel:
    """The k-means model with the lowest within-cluster sum of squares over ``starts`` seeds.

    Starts are independent fits. Over small inputs up to ``parallelism`` of them are submitted
    from driver threads at once (as MLlib's cross-validation does), so their small jobs share
    the executors instead of queueing. The winner does not depend on the order in which fits finish: ties in cost
    go to the lower start.
    """
    data = materialize(features.select(col), "kmeans")

    def fit(s: int):
        model = KMeans(k=k, seed=seed + s, maxIter=max_iter, featuresCol=col).fit(data)
        return model.summary.trainingCost, s, model

    with ThreadPoolExecutor(max_workers=starts_at_once(data.count(), min(parallelism, starts))) as pool:
        results = list(pool.map(fit, range(starts)))
    return min(results, key=lambda r: (r[0], r[1]))[2]


def _spread_start(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` rows of ``sample``, each drawn in proportion to its squared distance from those drawn before."""
    centres = [sample[rng.integers(len(sample))]]
    far = ((sample - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        total = far.sum()
        centres.append(sample[rng.choice(len(sample), p=far / total if total > 0 else None)])
        far = np.minimum(far, ((sample - centres[-1]) ** 2).sum(axis=1))
    return np.array(centres)


def cluster_sums(x: np.ndarray, runs: list[np.ndarray]) -> list[np.ndarray]:
    """For each array of centres: per centre the number of rows of ``x`` nearest to it (the first of equals), their squared distances and their sum."""
    across, squares = np.ascontiguousarray(x.T), (x * x).sum(axis=1)
    values = np.column_stack([np.ones(len(x)), squares, x])
    found = []
    for centres in runs:
        far = (centres * centres).sum(axis=1)[:, None] - 2 * centres @ across
        near, least = np.zeros(len(x), np.int16), far[0].copy()
        for i in range(1, len(centres)):
            np.copyto(near, i, where=far[i] < least)
            np.minimum(least, far[i], out=least)
        values[:, 1] = np.maximum(least + squares, 0)
        found.append((near == np.arange(len(centres))[:, None]).astype(float) @ values)
    return found


def least_spread(df: DataFrame, cols: list[str], sizes: list[int], starts: int = 10, seed: int = 42, max_iter: int = 100,
                 sampled: int = 10_000) -> dict[int, float]:
    """{k: least within-cluster sum of squares over ``starts`` runs of k-means} for each k of ``sizes``, over the complete rows of ``df``.

    All runs advance together: an iteration reads the data once, whatever the number of runs, and brings back one sum a
    cluster. First centres are drawn from ``sampled`` rows. A run stops when its centres stay where they are.
    """
    rows = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), "kmeans")
    sample = np.array(rows.orderBy(F.xxhash64(F.lit(seed), *cols)).limit(sampled).collect(), dtype=float)
    if not len(sample):
        return {k: 0.0 for k in sizes}
    centres = {(k, s): _spread_start(sample, k, np.random.default_rng([seed, k, s])) for k in sizes for s in range(starts)}
    moving, cost = list(centres), {}
    fields = ["run", "cluster", "n", "cost", *[f"s{i}" for i in range(len(cols))]]
    for _ in range(max_iter):
        held = [centres[m] for m in moving]

        def add_up(batches, held=held):
            total = [np.zeros((len(c), 2 + len(cols))) for c in held]
            for pdf in batches:
                for sums, more in zip(total, cluster_sums(pdf.to_numpy(dtype=float), held)):
                    sums += more
            yield pd.DataFrame([(r, j, *row) for r, sums in enumerate(total) for j, row in enumerate(sums)], columns=fields)

        schema = "run int, cluster int, " + ", ".join(f"{c} double" for c in fields[2:])
        sums = rows.mapInPandas(add_up, schema).groupBy("run", "cluster").agg(*[F.sum(c).alias(c) for c in fields[2:]]).collect()
        moved = set()
        for m in moving:
            cost[m] = 0.0
        for r in sums:
            m = moving[r.run]
            cost[m] += r.cost
            centre = np.array(r[4:]) / r.n if r.n else centres[m][r.cluster]
            if np.abs(centre - held[r.run][r.cluster]).max() > 1e-6:
                moved.add(m)
            centres[m] = np.vstack([centres[m][:r.cluster], centre, centres[m][r.cluster + 1:]])
        moving = [m for m in moving if m in moved]
        if not moving:
            break
    return {k: min(c for (size, _), c in cost.items() if size == k) for k in sizes}


def pca_scores(df: DataFrame, cols: list[str], k: int = 2, key: str = "track_id") -> DataFrame:
    """Projections of centred columns on the ``k`` leading principal axes, as columns pc1..pck."""
    # MLlib's PCA does not centre when projecting; callers pass centred (z-scored) columns.
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(assemble(df, cols))
    proj = model.transform(assemble(df, cols)).select(key, vector_to_array("pcs").alias("p"))
    return proj.select(key, *[F.col("p")[i].alias(f"pc{i + 1}") for i in range(k)])


def centroid_matrix(model: KMeansModel) -> np.ndarray:
    return np.vstack([np.asarray(c) for c in model.clusterCenters()])
