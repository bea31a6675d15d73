"""Classifier and monitoring metrics as grouped aggregates.

ROC AUC is the Mann-Whitney statistic with midranks for ties. Rows are first reduced to
one row per (group, score) with positive and negative counts, so a score shared by a
third of the rows is one row. The count of negatives below each score is a running sum:
distinct scores fall into range buckets, are summed inside each bucket, and each bucket
adds the totals of the buckets before it (one small row per bucket and group), so no
single task sees all scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.ids import keyed_uniform


def _running_below(counts: DataFrame, by: list[str], score: str, value: str, partitions: int | None) -> DataFrame:
    """``counts`` with ``below`` = sum of ``value`` over rows of the same group with a smaller score.

    Scores fall into range buckets whose bounds are approximate quantiles fixed on the
    driver (a few numbers), so a row's bucket is a pure function of its score and every
    recomputation puts it in the same bucket.
    """
    n_parts = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / n_parts for i in range(1, n_parts)]
    bounds = sorted(set(counts.agg(F.percentile_approx(F.col(score).cast("double"), probs, 10000)).first()[0] or []))
    edges = F.lit(bounds) if bounds else F.array().cast("array<double>")
    keyed = counts.withColumn("__bucket", F.size(F.filter(edges, lambda b: F.col(score) >= b)))
    inside = Window.partitionBy("__bucket", *by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("__local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    totals = keyed.groupBy("__bucket", *by).agg(F.sum(value).alias("__tot"))
    earlier = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (bucket, group): small whatever the row count.
    offsets = totals.select("__bucket", *by, F.coalesce(F.sum("__tot").over(earlier), F.lit(0)).alias("__off"))
    return (local.join(F.broadcast(offsets), ["__bucket", *by])
            .select(*counts.columns, (F.col("__off") + F.col("__local")).alias("below")))


def binary_metrics(df: DataFrame, score: str = "score", label: str = "label", by: list[str] | None = None,
                   threshold: float = 0.5, partitions: int | None = None) -> DataFrame:
    """Per group: n, positives, accuracy (predict 1 when score ≥ threshold) and ROC AUC with midranks.

    Rows with a null score or label are left out; AUC is null when a group lacks either class.
    """
    by = list(by or [])
    lab = F.col(label).cast("int")
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    correct = ((F.col(score) >= F.lit(threshold)) == (lab == 1)).cast("long")
    counts = rows.groupBy(*by, score).agg(F.sum((lab == 1).cast("long")).alias("pos"),
                                          F.sum((lab != 1).cast("long")).alias("neg"),
                                          F.sum(correct).alias("correct"))
    ranked = _running_below(counts, by, score, "neg", partitions)
    won = F.col("pos") * (F.col("below") + F.col("neg") / F.lit(2.0))
    agg = ranked.groupBy(*by).agg(F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("positives"),
                                  F.sum("neg").alias("negatives"), F.sum("correct").alias("correct"),
                                  F.sum(won).alias("won"))
    pairs = F.col("positives") * F.col("negatives")
    return agg.select(*by, "n", "positives", (F.col("correct") / F.col("n")).alias("accuracy"),
                      F.when(pairs > 0, F.col("won") / pairs).alias("auc"))


def metric_alerts(history: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Rows of a (time, step, metric, value) history whose value is strictly below the metric's minimum.

    ``thresholds`` has (metric, minimum), one row per metric: it is broadcast, and metrics
    without a threshold never alert.
    """
    return (history.join(F.broadcast(thresholds), "metric")
            .where(F.col("value") < F.col("minimum"))
            .select("time", "step", "metric", "value", "minimum"))


def batch_of(key: Column, batches: int, seed: int = 42) -> Column:
    """Batch number in [0, batches) from a keyed hash, the same for a key on every run."""
    return F.floor(keyed_uniform(seed, "batch", key) * F.lit(batches)).cast("int")
