"""Column statistics computed in a few distributed passes and returned as small driver-side values.

Quantiles are exact (linear interpolation between order statistics at p·(n−1)). Spark's exact
``percentile`` keeps every distinct value in one task, so on large tables approximate quantiles first
bracket each probability, and only the values inside the bracket are gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import RunTables


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = 10000) -> dict[str, list]:
    """{column: [q(p) for p in probs]} over non-null values; a column without any gives None.

    Above 10 × ``accuracy`` values, a bracket of a few in ``accuracy`` of them is gathered for each quantile.
    """
    near = [min(1.0, max(0.0, p + d / accuracy)) for p in probs for d in (-2, 2)]
    x = {c: F.col(c).cast("double") for c in cols}
    row = df.agg(*[f for i, c in enumerate(cols) for f in (
        F.count(x[c]).alias(f"n{i}"), F.percentile_approx(x[c], near, accuracy).alias(f"a{i}"))]).first()
    wanted, inside = [], {}
    for i, c in enumerate(cols):
        for j, p in enumerate(probs):
            low, high = (row[f"a{i}"][2 * j:2 * j + 2] if row[f"n{i}"] > 10 * accuracy else (-math.inf, math.inf))
            wanted.append((c, p, row[f"n{i}"], low, high))
            inside[c, j] = F.when(x[c].between(low, high), x[c])
    counts = [(0, n) for _, _, n, _, _ in wanted]
    if any(n > 10 * accuracy for _, _, n, _, _ in wanted):
        got = df.agg(*[f for (c, _, _, low, _), v in zip(wanted, inside.values()) for f in (F.count(F.when(x[c] < low, 1)), F.count(v))]).first()
        counts = list(zip(got[::2], got[1::2]))
    # The two neighbouring order statistics, as places within the bracket.
    places = []
    for (_, p, n, _, _), (below, held) in zip(wanted, counts):
        rank = p * (n - 1)
        places.append([min(1.0, max(0.0, (r - below) / max(1, held - 1))) for r in (math.floor(rank), math.ceil(rank))])
    got = df.agg(*[F.percentile(v, F.array(*[F.lit(float(q)) for q in place])) for v, place in zip(inside.values(), places)]).first()
    out: dict[str, list] = {c: [] for c in cols}
    for (c, p, n, _, _), pair in zip(wanted, got):
        part = p * (n - 1) - math.floor(p * (n - 1))
        out[c].append(None if pair is None else pair[0] + part * (pair[1] - pair[0]))
    return out


def grouped_quantiles(df: DataFrame, group: str, value: str, probs: list[float], gathered: int = 10_000, bins: int = 256) -> DataFrame:
    """(group, quantiles) of the non-null values of each non-null group: exact, as in :func:`column_quantiles`.

    Each wanted place among a group's ordered values is narrowed down by histograms, which tasks add up before
    they meet, until the bin that holds it has at most ``gathered`` values or a single one. Only those are put in order.
    """
    run = RunTables(df.sparkSession, "quantiles")
    rows = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x")).where("g is not null and x is not null")
    sizes = rows.groupBy("g").agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"))
    exact = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    places = F.array_distinct(F.array(*[f(e) for e in exact for f in (F.floor, F.ceil)]))
    left = run.write(sizes.select("g", "n", F.explode(places).alias("place"), "low", "high", F.lit(0).cast("long").alias("below"),
                                  F.col("n").alias("held")), "bins0")
    wide, settled, step = (F.col("held") > gathered) & (F.col("low") < F.col("high")), left.where("false"), 0
    while not left.where(wide).isEmpty():
        settled, step = settled.unionByName(left.where(~wide)), step + 1
        met = rows.join(left.where(wide), "g").where(F.col("x").between(F.col("low"), F.col("high")))
        cell = F.least(F.floor((F.col("x") - F.col("low")) / (F.col("high") - F.col("low")) * bins), F.lit(bins - 1))
        counted = met.groupBy("g", "n", "place", "below", cell.alias("bin")).agg(
            F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("held"))
        before = F.col("below") + F.sum("held").over(Window.partitionBy("g", "place").orderBy("bin")) - F.col("held")
        left = run.write(counted.withColumn("below", before).where(
            (F.col("place") >= F.col("below")) & (F.col("place") < F.col("below") + F.col("held"))).drop("bin"), f"bins{step}")
    settled = settled.unionByName(left)
    few = rows.join(settled.where("low < high"), "g").where(F.col("x").between(F.col("low"), F.col("high"))).groupBy("g", "n", "place", "below").agg(
        F.sort_array(F.collect_list("x")).alias("xs")).select("g", "n", "place", F.element_at("xs", (F.col("place") - F.col("below") + 1).cast("int")).alias("x"))
    found = few.unionByName(settled.where("low = high").select("g", "n", "place", F.col("low").alias("x")))
    at = found.groupBy("g", "n").agg(F.map_from_entries(F.collect_list(F.struct("place", "x"))).alias("at"))
    between = [F.col("at")[F.floor(e)] + (e - F.floor(e)) * (F.col("at")[F.ceil(e)] - F.col("at")[F.floor(e)]) for e in exact]
    return at.select(F.col("g").alias(group), F.array(*between).alias("quantiles"))


def iqr_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> dict[str, tuple]:
    """{column: (q1, q3, lower fence, upper fence)} with fences q1 − k·iqr and q3 + k·iqr."""
    qs = column_quantiles(df, cols, [0.25, 0.75])
    out = {}
    for c, (q1, q3) in qs.items():
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def mean_and_pop_std(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    """{column: (mean, population std)} over non-null values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """{column: mean of non-null values}."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def stack(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """Explode of (name, value) structs, turning one wide row into one row per name."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs]))


def pairwise_moments(df: DataFrame, cols: list[str]) -> dict[str, "np.ndarray"]:
    """Pairwise-complete moments of ``cols`` after centring each column by its mean.

    Returns c×c matrices n, sx, sy, sxx, syy, sxy, where entry [a, b] sums over rows with both
    a and b present (sx sums column a, sy column b). Each partition adds its rows with
    matrix products in NumPy, executors add the partitions up, and only c×c sums reach the driver.
    """
    import numpy as np
    import pandas as pd

    means = column_means(df, cols)
    centre = np.array([means[c] if means[c] is not None else 0.0 for c in cols])
    names = [f"x{i}" for i in range(len(cols))]
    width = len(cols)

    def partial(batches):
        acc = {k: np.zeros((width, width)) for k in ("n", "sx", "sy", "sxx", "syy", "sxy")}
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=np.float64) - centre[None, :]
            m = (~np.isnan(x)).astype(np.float64)
            x0 = np.where(m > 0, x, 0.0)
            acc["n"] += m.T @ m
            acc["sx"] += x0.T @ m
            acc["sy"] += m.T @ x0
            acc["sxx"] += (x0 * x0).T @ m
            acc["syy"] += m.T @ (x0 * x0)
            acc["sxy"] += x0.T @ x0
        yield pd.DataFrame({"cell": range(width * width), **{k: v.ravel() for k, v in acc.items()}})

    sums = ("n", "sx", "sy", "sxx", "syy", "sxy")
    schema = "cell int, " + ", ".join(f"{k} double" for k in sums)
    rows = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)]) \
        .mapInPandas(partial, schema).groupBy("cell").agg(*[F.sum(k).alias(k) for k in sums]).collect()
    out = {k: np.zeros((width, width)) for k in sums}
    for r in rows:
        for k in sums:
            out[k][divmod(r.cell, width)] = r[k]
    return out
