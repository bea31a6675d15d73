"""Ridge regression of several targets at once from one pass of sufficient statistics.

For rows with a predictor array x and target values y, the moments Σ[x,y,1]·[x,y,1]ᵀ of
every group (say, a cross-validation fold) are summed in one distributed pass: each task
adds up its rows in NumPy and emits one row per matrix row, and those rows are summed per
(group, row) with ``Summarizer``. What reaches the driver is one (p + t + 1)² matrix per
group — bounded by the number of predictors, never by the rows. Every target's ridge
solution, any fold's "all but this fold" fit and standardised coefficients follow from
these matrices on the driver. Predictions are matrix products over batches of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS = 1000  # rows that a task turns into one matrix


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as the rows of a matrix, without an object for each row."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def moments(df: DataFrame, features: str, p: int, targets: list[str], group: str | None = None) -> dict:
    """{group value: (p+t+1)×(p+t+1) matrix Σ z zᵀ with z = [x, y, 1]} over rows with every target present.

    ``features`` is an array column of length ``p``.
    """
    width = p + len(targets) + 1
    gcol = F.col(group).cast("long") if group else F.lit(0).cast("long")
    rows = df.where(F.size(features) == p).select(gcol.alias("__g"), F.col(features).alias("__x"),
                                                   *[F.col(t).cast("double").alias(t) for t in targets])
    rows = rows.dropna(subset=["__g", *targets])

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                y = [part.column(t).to_numpy(zero_copy_only=False) for t in targets]
                z = np.column_stack([_matrix(part.column("__x"), p), *y, np.ones(part.num_rows)])
                groups = part.column("__g").to_numpy(zero_copy_only=False)
                for g in np.unique(groups):
                    m = z[groups == g]
                    acc[int(g)] = acc.get(int(g), 0) + m.T @ m
        for g, m in acc.items():
            ends = pa.array(np.arange(width + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width, g)), pa.array(np.arange(width, dtype=np.int32)),
                                              pa.ListArray.from_arrays(ends, pa.array(m.ravel()))], names=["g", "i", "row"])

    parts = rows.mapInArrow(partial, "g long, i int, row array<double>")
    summed = (parts.groupBy("g", "i").agg(Summarizer.sum(array_to_vector(F.col("row"))).alias("s"))
              .select("g", "i", vector_to_array("s").alias("s")).collect())
    mats: dict[int, np.ndarray] = {}
    for r in summed:
        mats.setdefault(r.g, np.zeros((width, width)))[r.i] = np.asarray(r.s)
    return mats


@dataclass
class RidgeModel:
    targets: list[str]
    intercepts: np.ndarray       # (t,)
    coefficients: np.ndarray     # (p, t), on the original predictor scale
    standardized: np.ndarray     # (p, t), per unit of predictor standard deviation

    def table(self, spark, key: int = 0) -> DataFrame:
        """One row (key, intercepts, coefficients per target) for joining to rows to be predicted."""
        return spark.createDataFrame(
            [(key, [float(v) for v in self.intercepts], [[float(c) for c in self.coefficients[:, j]]
                                                        for j in range(len(self.targets))])],
            "__model long, __b0 array<double>, __b array<array<double>>")

    def importances(self) -> np.ndarray:
        """|standardised coefficient| scaled to sum 1 per target, shape (p, t)."""
        a = np.abs(self.standardized)
        s = a.sum(axis=0)
        return a / np.where(s > 0, s, 1.0)


def predict(rows: DataFrame, models: DataFrame, features: str, model_key: Column, targets: list[str],
            prefix: str = "") -> DataFrame:
    """``rows`` with one prediction column per target from the model whose key equals ``model_key``.

    ``models`` holds one small row per model (see :meth:`RidgeModel.table`), which tasks get as
    matrices. Rows without a model are left out; predictors of another length give null.
    """
    fitted = {r["__model"]: (np.array(r["__b0"]), np.array(r["__b"]).T) for r in models.collect()}
    width = len(next(iter(fitted.values()))[1])

    @F.arrow_udf("array<double>")
    def scores(x: pa.Array, key: pa.Array) -> pa.Array:
        out = np.full((len(x), len(targets)), np.nan)
        for start in range(0, len(x), _ROWS):
            part = x.slice(start, _ROWS)
            whole = pc.fill_null(pc.equal(pc.list_value_length(part), width), False)
            matrix, keys = _matrix(part.filter(whole), width), key.slice(start, _ROWS).filter(whole).to_numpy(zero_copy_only=False)
            places = start + np.flatnonzero(whole.to_numpy(zero_copy_only=False))
            for k in np.unique(keys):
                mine = keys == k
                out[places[mine]] = fitted[k][0] + matrix[mine] @ fitted[k][1]
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(targets))
        return pa.ListArray.from_arrays(ends, pa.array(out.ravel(), from_pandas=True))

    scored = rows.withColumn("__model", model_key.cast("long")).where(F.col("__model").isin(list(fitted)))
    scored = scored.withColumn("__p", scores(F.col(features), F.col("__model")))
    return scored.select(*rows.columns, *[F.col("__p")[j].alias(prefix + t) for j, t in enumerate(targets)])


def _standardize(m: np.ndarray, p: int):
    n = m[-1, -1]
    mean = m[-1, :-1] / n
    cov = m[:-1, :-1] / n - np.outer(mean, mean)
    sd = np.sqrt(np.clip(np.diag(cov[:p, :p]), 0.0, None))
    scale = np.where(sd > 1e-12, sd, 1.0)
    return n, mean, cov, sd, scale


def fit_ridge(m: np.ndarray, p: int, targets: list[str], alpha: float | np.ndarray = 1.0) -> RidgeModel:
    """Ridge fit with intercept from a moment matrix; predictors are standardised for the penalty.

    ``alpha`` is one penalty or one per target.
    """
    n, mean, cov, sd, scale = _standardize(m, p)
    corr = cov[:p, :p] / np.outer(scale, scale)
    rhs = cov[:p, p:] / scale[:, None]
    alphas = np.broadcast_to(np.asarray(alpha, dtype=float), (len(targets),))
    beta_std = np.zeros((p, len(targets)))
    for a in np.unique(alphas):
        cols = np.where(alphas == a)[0]
        beta_std[:, cols] = np.linalg.solve(corr + (a / n) * np.eye(p), rhs[:, cols])
    beta_std[sd <= 1e-12] = 0.0
    coef = beta_std / scale[:, None]
    intercepts = mean[p:] - mean[:p] @ coef
    return RidgeModel(targets, intercepts, coef, beta_std)


def held_out_sse(model: RidgeModel, m: np.ndarray, p: int) -> np.ndarray:
    """Sum of squared errors per target of ``model`` on the rows summarised by moment matrix ``m``.

    The residual y − b0 − x·b is linear in z = [x, y, 1], so its square sums to wᵀ m w.
    """
    t = len(model.targets)
    out = np.zeros(t)
    for j in range(t):
        w = np.zeros(m.shape[0])
        w[:p] = -model.coefficients[:, j]
        w[p + j] = 1.0
        w[-1] = -model.intercepts[j]
        out[j] = w @ m @ w
    return out


def choose_alpha(fold_moments: dict, p: int, targets: list[str],
                 grid: tuple[float, ...] = (0.1, 1.0, 10.0, 30.0, 100.0, 300.0, 1000.0)) -> np.ndarray:
    """Per target, the penalty of ``grid`` with the least cross-validated squared error over the folds."""
    total = sum(fold_moments.values())
    errors = np.zeros((len(grid), len(targets)))
    for i, a in enumerate(grid):
        for m in fold_moments.values():
            errors[i] += held_out_sse(fit_ridge(total - m, p, targets, a), m, p)
    return np.asarray(grid)[np.argmin(errors, axis=0)]
