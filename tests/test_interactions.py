import json
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from cadenza.operators.sampling import sample_without_replacement
from cadenza.plans import interactions as I


def test_chart_interactions_laws(spark, small):
    out = tempfile.mkdtemp(prefix="chart-rows-")
    rows = I.chart_to_interactions(spark, small, out=out, users=300)
    tracks = {r.track_id for r in spark.read.parquet(os.path.join(out, "tracks", "data")).collect()}
    per_user = rows.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("track_id").alias("d"),
                                            F.min("playcount").alias("p")).collect()
    assert len(per_user) == 300
    assert all(50 <= r.n <= 100 and r.n == r.d and r.p >= 1 for r in per_user)
    assert {r.track_id for r in rows.select("track_id").distinct().collect()} <= tracks
    manifest = spark.read.json(os.path.join(out, "interactions", "manifest")).first()
    assert manifest.job == "chart_to_interactions" and manifest.arguments.users == "300"
    again = I.chart_to_interactions(spark, small, out=tempfile.mkdtemp(prefix="chart-rows-"), users=300)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows.collect()))


def test_sampling_frequencies_follow_successive_draws(spark):
    # made-up weights: one heavy item, several light ones; each user draws 2 without replacement
    weights = {"a": 50.0, "b": 20.0, "c": 20.0, "d": 5.0, "e": 5.0}
    items = spark.createDataFrame(list(weights.items()), "item string, weight double")
    users = spark.range(1, 20001).select(F.col("id").alias("user"), F.lit(2).alias("need"))
    got = sample_without_replacement(items, users, seed=3, margin=0.5)
    counts = {r.item: r["count"] for r in got.groupBy("item").count().collect()}
    total = sum(weights.values())
    expect = {}
    for i, wi in weights.items():
        p = wi / total
        for j, wj in weights.items():
            if j != i:
                p += (wj / total) * wi / (total - wj)
        expect[i] = p * 20000
    for i in weights:
        assert abs(counts[i] - expect[i]) < 5 * np.sqrt(expect[i]), (i, counts[i], expect[i])
    per_user = got.groupBy("user").agg(F.countDistinct("item").alias("d")).where("d <> 2").count()
    assert per_user == 0


def test_truncated_race_matches_numpy_successive_sampling(spark):
    # made-up heavy-tailed weights over 300 items; a small margin forces follow-up rounds
    rng = np.random.default_rng(5)
    w = np.floor(rng.pareto(1.2, size=300) * 100) + 1
    names = [f"i{j:03d}" for j in range(300)]
    items = spark.createDataFrame([(n, float(x)) for n, x in zip(names, w)], "item string, weight double")
    n_users, need = 6000, 8
    users = spark.range(1, n_users + 1).select(F.col("id").alias("user"), F.lit(need).alias("need"))
    got = sample_without_replacement(items, users, seed=11, margin=0.6)
    rows = got.groupBy("user").agg(F.countDistinct("item").alias("d"), F.count("*").alias("n")).collect()
    assert len(rows) == n_users and all(r.d == need and r.n == need for r in rows)
    counts = {r.item: r["count"] for r in got.groupBy("item").count().collect()}
    sim = np.zeros(300)
    p = w / w.sum()
    ref = np.random.default_rng(0)
    for _ in range(20000):
        sim[ref.choice(300, size=need, replace=False, p=p)] += 1
    expect = sim / 20000 * n_users
    top = np.argsort(-expect)[:20]
    for j in top:
        assert abs(counts.get(names[j], 0) - expect[j]) < 5 * np.sqrt(expect[j]) + 10, (names[j], counts.get(names[j]), expect[j])
