"""Evaluation and monitoring jobs: classifier metrics, recommendation metrics per listener
segment, and alerts on daily data-quality metrics of the listening history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.bands import age_band
from cadenza.operators import metrics
from cadenza.operators import recommend as rec
from cadenza.operators.catalog import latest_listeners
from cadenza.sources.tables import load, materialize

EVAL_CUTOFF = "2024-11-01"


def repeat_listening_scores(history: DataFrame, cutoff: str = EVAL_CUTOFF) -> DataFrame:
    """(user_id, track_id, score, label) for each training pair of users active after ``cutoff``.

    score is the pair's share of the user's training plays; label is 1 when the user plays
    the track again after the cutoff. Users whose training plays sum to 0 have no score.
    """
    train, test = rec.time_split(history, cutoff)
    again = test.select("user_id", "track_id").distinct().withColumn("label", F.lit(1))
    pairs = (train.join(test.select("user_id").distinct(), "user_id", "left_semi")
             .groupBy("user_id", "track_id").agg(F.sum(F.coalesce(F.col("playcount"), F.lit(0))).alias("plays")))
    totals = pairs.groupBy("user_id").agg(F.sum("plays").alias("total"))
    return (pairs.join(totals, "user_id").join(again, ["user_id", "track_id"], "left")
            .select("user_id", "track_id",
                    F.try_divide(F.col("plays").cast("double"), F.col("total").cast("double")).alias("score"),
                    F.coalesce(F.col("label"), F.lit(0)).alias("label"))
            .where(F.col("score").isNotNull()))


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and ROC AUC of the play-share score as a predictor of listening to a track again."""
    return metrics.binary_metrics(repeat_listening_scores(load(spark, base, "history")))


BINARY_METRICS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM history),
tr AS (SELECT * FROM h WHERE logged_at < TIMESTAMP '{EVAL_CUTOFF}'),
te AS (SELECT DISTINCT user_id, track_id FROM h WHERE logged_at >= TIMESTAMP '{EVAL_CUTOFF}'),
p AS (SELECT user_id, track_id, sum(coalesce(playcount, 0)) AS plays FROM tr
      WHERE user_id IN (SELECT user_id FROM te) GROUP BY user_id, track_id),
s AS (SELECT p.user_id, p.track_id,
        CASE WHEN sum(plays) OVER (PARTITION BY p.user_id) <> 0
             THEN plays::DOUBLE / (sum(plays) OVER (PARTITION BY p.user_id))::DOUBLE END AS score,
        CASE WHEN te.user_id IS NULL THEN 0 ELSE 1 END AS label
      FROM p LEFT JOIN te ON p.user_id = te.user_id AND p.track_id = te.track_id),
r AS (SELECT label, score, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS mr
      FROM s WHERE score IS NOT NULL)
SELECT count(*) AS n, sum(label) AS positives,
  avg(CASE WHEN (score >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
  (sum(mr) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
    / (sum(label) * (count(*) - sum(label))) AS auc
FROM r"""

# Minimum of each daily data-quality metric of the listening history.
DAILY_MINIMUMS: dict[str, float] = {
    "known_track_share": 0.98,
    "playcount_present_share": 0.99,
    "unique_row_share": 0.98,
    "profiled_user_share": 0.95,
}


def daily_quality_metrics(history: DataFrame, tracks: DataFrame, listeners: DataFrame) -> DataFrame:
    """(time, step, metric, value) per UTC day of ``logged_at``: shares of rows that are fine.

    step counts days from the first day. Catalogue and profile membership come from
    distinct keys joined to the rows; a day's figures are one grouped aggregate.
    """
    known = tracks.select("track_id").distinct().withColumn("__known", F.lit(1))
    profiled = listeners.select("user_id").distinct().withColumn("__profiled", F.lit(1))
    rows = (history.withColumn("day", F.to_date("logged_at"))
            .join(known, "track_id", "left").join(profiled, "user_id", "left"))
    distinct_per_day = (history.dropDuplicates().groupBy(F.to_date("logged_at").alias("day"))
                        .agg(F.count("*").alias("distinct_rows")))
    per_day = (rows.groupBy("day").agg(
        F.count("*").alias("rows"),
        F.count("__known").alias("known"),
        F.count(F.when(F.col("playcount") > 0, 1)).alias("present"),
        F.count("__profiled").alias("profiled"))
        .join(distinct_per_day, "day"))
    first_day = history.agg(F.min(F.to_date("logged_at"))).first()[0]
    n = F.col("rows").cast("double")
    values = [("known_track_share", F.col("known") / n), ("playcount_present_share", F.col("present") / n),
              ("unique_row_share", F.col("distinct_rows") / n), ("profiled_user_share", F.col("profiled") / n)]
    return (per_day
            .select(F.col("day").cast("timestamp").alias("time"),
                    F.datediff("day", F.lit(first_day)).alias("step"),
                    F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in values]))
                    .alias("m"))
            .select("time", "step", "m.metric", "m.value"))


def metric_alerts(spark: SparkSession, base: str, minimums: dict[str, float] | None = None) -> DataFrame:
    """Days whose data-quality metrics fall strictly below their minimum."""
    history = daily_quality_metrics(load(spark, base, "history"), load(spark, base, "tracks"),
                                    load(spark, base, "listeners"))
    limits = minimums or DAILY_MINIMUMS
    thresholds = spark.createDataFrame([(k, float(v)) for k, v in limits.items()], "metric string, minimum double")
    return metrics.metric_alerts(history, thresholds)


METRIC_ALERTS_SQL = f"""
WITH d AS (
  SELECT CAST(logged_at AS DATE) AS day, count(*) AS rows,
    count(*) FILTER (WHERE track_id IN (SELECT track_id FROM tracks)) AS known,
    count(*) FILTER (WHERE playcount > 0) AS present,
    count(*) FILTER (WHERE user_id IN (SELECT user_id FROM listeners)) AS profiled
  FROM history GROUP BY 1),
u AS (SELECT CAST(logged_at AS DATE) AS day, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM history) GROUP BY 1),
m AS (
  SELECT d.day::TIMESTAMP AS time, d.day - min(d.day) OVER () AS step, v.metric, v.value FROM d JOIN u USING (day),
  LATERAL (VALUES ('known_track_share', known / rows), ('playcount_present_share', present / rows),
                  ('unique_row_share', distinct_rows / rows), ('profiled_user_share', profiled / rows)) v(metric, value)),
t(metric, minimum) AS (VALUES {', '.join(f"('{k}', {v}::DOUBLE)" for k, v in DAILY_MINIMUMS.items())})
SELECT time, step, metric, value, minimum FROM m JOIN t USING (metric) WHERE value < minimum"""


def per_user_recommendation_metrics(history: DataFrame, cutoff: str = EVAL_CUTOFF, n: int = 11) -> DataFrame:
    """(user_id, precision, recall, ndcg) of the most-played baseline for users in both periods."""
    pr = rec.popularity_baseline(history, cutoff, n).where(F.col("user_id") != "*")
    ndcg = rec.ndcg_popularity(history, cutoff, n).where(F.col("user_id") != "*")
    return pr.join(ndcg, "user_id").select("user_id", "precision", "recall", "ndcg")


def cohort_metrics(spark: SparkSession, base: str, batch_size: int = 64, seed: int = 42) -> DataFrame:
    """Baseline recommendation metrics per listener segment, plus the unweighted mean over user batches.

    Segments are the age band, trimmed gender and region of the latest profile ('unknown'
    when missing). Users fall into ceil(users / batch_size) batches by a keyed hash; the
    'batch_mean' row averages the per-batch means, as validation over batches does.
    """
    # Written once: segments, the user count and the batches all read it.
    per_user = materialize(per_user_recommendation_metrics(load(spark, base, "history")), "cohort_metrics")
    people = latest_listeners(load(spark, base, "listeners"))
    tagged = per_user.join(people.select("user_id", "age", "gender", "region"), "user_id", "left")
    unknown = F.lit("unknown")
    kinds = [("age_band", F.coalesce(age_band(F.col("age")), unknown)),
             ("gender", F.coalesce(F.nullif(F.trim(F.col("gender")), F.lit("")), unknown)),
             ("region", F.coalesce(F.col("region"), unknown)),
             ("all", F.lit("all"))]
    long = tagged.select("precision", "recall", "ndcg", F.explode(F.array(*[
        F.struct(F.lit(k).alias("segment_type"), v.alias("segment")) for k, v in kinds])).alias("s"))
    segments = (long.groupBy("s.segment_type", "s.segment")
                .agg(F.count("*").alias("users"), F.avg("precision").alias("precision"),
                     F.avg("recall").alias("recall"), F.avg("ndcg").alias("ndcg")))
    users = per_user.count()
    batches = max(1, math.ceil(users / batch_size))
    by_batch = (per_user.groupBy(metrics.batch_of(F.col("user_id"), batches, seed).alias("batch"))
                .agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                     F.avg("ndcg").alias("ndcg")))
    mean = by_batch.agg(F.lit("batch_mean").alias("segment_type"), F.count("*").cast("string").alias("segment"),
                        F.lit(users).cast("long").alias("users"), F.avg("precision").alias("precision"),
                        F.avg("recall").alias("recall"), F.avg("ndcg").alias("ndcg"))
    return segments.unionByName(mean)
