import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import metrics
from cadenza.plans import evaluation
from conftest import compare, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (evaluation.binary_metrics, evaluation.BINARY_METRICS_SQL),
    (evaluation.metric_alerts, evaluation.METRIC_ALERTS_SQL),
])
def test_evaluation_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    compare(job(spark, base), base, sql)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    won = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_auc_matches_all_pairs_with_ties_and_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ["a", "b", "c"]:
        scores = rng.integers(0, 6, size=200) / 5.0  # many ties
        labels = (rng.random(200) < 0.3 + scores * 0.4).astype(int)
        rows += [(g, float(s), int(y)) for s, y in zip(scores, labels)]
    rows += [("d", 0.7, 1), ("d", 0.2, 1), ("a", None, 1)]  # one-class group and a null score
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r.g: r for r in metrics.binary_metrics(df, by=["g"], partitions=5).collect()}
    for g in ["a", "b", "c"]:
        sub = [(s, y) for gg, s, y in rows if gg == g and s is not None]
        s, y = zip(*sub)
        assert got[g].n == len(sub)
        assert got[g].auc == pytest.approx(brute_auc(s, y), abs=1e-12)
        acc = np.mean([(si >= 0.5) == (yi == 1) for si, yi in sub])
        assert got[g].accuracy == pytest.approx(acc, abs=1e-12)
    assert got["d"].auc is None and got["d"].accuracy == 0.5


def test_alerts_are_strictly_below(spark):
    hist = spark.createDataFrame([(1, "m", 0.5), (2, "m", 0.4), (3, "m", 0.39), (1, "x", 0.0)],
                                 "step int, metric string, value double").withColumn("time", F.current_timestamp())
    th = spark.createDataFrame([("m", 0.4)], "metric string, minimum double")
    assert [r.step for r in metrics.metric_alerts(hist, th).collect()] == [3]


def test_cohort_metrics(spark, small):
    rows = evaluation.cohort_metrics(spark, small).collect()
    kinds = {r.segment_type for r in rows}
    assert kinds == {"age_band", "gender", "region", "all", "batch_mean"}
    total = [r for r in rows if r.segment_type == "all"][0]
    for kind in ["age_band", "gender", "region"]:
        part = [r for r in rows if r.segment_type == kind]
        assert sum(r.users for r in part) == total.users
        mean = sum(r.users * r.precision for r in part) / total.users
        assert mean == pytest.approx(total.precision, abs=1e-12)
    for r in rows:
        assert 0 <= r.precision <= 1 and 0 <= r.recall <= 1 and 0 <= r.ndcg <= 1
