import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators.stats import column_quantiles, grouped_quantiles


@pytest.mark.parametrize("accuracy", [100, 10000])
def test_quantiles_are_exact(spark, accuracy):
    """Continuous, heavily tied and mostly null columns; at accuracy 100 only brackets are gathered."""
    df = spark.range(20000).select(F.sin(F.col("id") * 7.3).alias("a"), (F.col("id") % 3).alias("b"),
                                   F.when(F.col("id") % 5000 == 1, F.col("id")).alias("c"), F.lit(None).cast("double").alias("d"))
    probs = [0.0, 0.01, 0.25, 0.5, 0.95, 1.0]
    got = column_quantiles(df, ["a", "b", "c", "d"], probs, accuracy)
    pdf = df.toPandas()
    for c in "abc":
        assert got[c] == pytest.approx(np.quantile(pdf[c].dropna().astype(float), probs), abs=1e-9)
    assert got["d"] == [None] * 6


@pytest.mark.parametrize("gathered", [3, 10000])
def test_quantiles_of_groups_are_exact(spark, gathered):
    """A hot group, tied values, a far outlier, a single row and missing values; with 3 values gathered, histograms do the work."""
    rng = np.random.default_rng(4)
    groups = {"hot": rng.lognormal(size=4000), "tied": rng.integers(0, 4, 500).astype(float), "far": np.r_[rng.normal(size=90), 1e12], "one": np.array([5.0])}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs] + [("hot", None), ("none", None), (None, 1.0)]
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.quantiles for r in grouped_quantiles(df, "g", "x", probs, gathered=gathered, bins=8).collect()}
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g] == pytest.approx(np.quantile(xs, probs), rel=1e-12)
