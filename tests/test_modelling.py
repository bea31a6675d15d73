import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadenza.operators import regression as R
from cadenza.plans import modelling as M
from cadenza.sources.tables import load
from conftest import compare, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preprocess_matches_sql(spark, scale):
    base = data_dir(scale)
    out = tempfile.mkdtemp(prefix="prep-")
    compare(M.preprocess_tracks(spark, base, out=out), base, M.PREPROCESS_TRACKS_SQL)
    assert spark.read.parquet(os.path.join(out, "scaling")).count() == 9


def _ridge_brute(x, y, alpha):
    mu, sd = x.mean(0), x.std(0)
    xs = (x - mu) / sd
    yc = y - y.mean(0)
    b = np.linalg.solve(xs.T @ xs + alpha * np.eye(x.shape[1]), xs.T @ yc)
    coef = b / sd[:, None]
    return y.mean(0) - mu @ coef, coef


def test_ridge_from_moments_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 6))
    y = np.column_stack([x @ rng.normal(size=6) + rng.normal(size=400), x[:, 0] * 2 + 1])
    fold = np.arange(400) % 4
    rows = [(int(f), [float(v) for v in xi], float(a), float(b)) for f, xi, (a, b) in zip(fold, x, y)]
    rows.append((0, [1.0] * 5, 1.0, 1.0))  # a malformed row of the wrong length is ignored
    df = spark.createDataFrame(rows, "fold int, x array<double>, a double, b double")
    mats = R.moments(df.repartition(3), "x", 6, ["a", "b"], group="fold")
    model = R.fit_ridge(sum(mats.values()), 6, ["a", "b"], 5.0)
    b0, coef = _ridge_brute(x, y, 5.0)
    assert np.allclose(model.coefficients, coef) and np.allclose(model.intercepts, b0)
    sse = R.held_out_sse(model, mats[1], 6)
    pred = x[fold == 1] @ coef + b0
    assert np.allclose(sse, ((y[fold == 1] - pred) ** 2).sum(0))
    got = R.predict(df.where(F.size("x") == 6), model.table(spark), "x", F.lit(0), ["a", "b"], prefix="p_")
    p = np.array([[r.p_a, r.p_b] for r in got.orderBy("fold").collect()])
    assert p.shape == (400, 2)


def test_text_features_have_305_columns(spark, small):
    df = M.track_text_features(spark, small)
    assert len(df.columns) == 306
    assert df.count() == duck(small, "SELECT count(*) FROM tracks")[0][0]


def test_training_scoring_and_cross_validation(spark, small):
    out = tempfile.mkdtemp(prefix="audio-")
    metrics = {r.target: r for r in M.audio_feature_training(spark, small, out=out).collect()}
    assert len(metrics) == 11
    usable = duck(small, "SELECT count(*) FROM tracks WHERE " +
                  " AND ".join(f"{t} IS NOT NULL" for t in M.AUDIO_11))[0][0]
    assert all(r.n_test == -(-usable // 5) for r in metrics.values())
    assert metrics["energy"].r2 > 0.3 and metrics["acousticness"].r2 > 0.3
    assert all(abs(r.rmse - r.mse ** 0.5) < 1e-12 for r in metrics.values())
    imp = spark.read.parquet(os.path.join(out, "importances"))
    assert imp.groupBy("target").count().where("count = 10").count() == 11

    scored = M.audio_feature_scoring(spark, small, model_dir=out,
                                     output=os.path.join(tempfile.mkdtemp(prefix="scored-"), "chart"))
    rows = scored.collect()
    assert len(rows) == duck(small, "SELECT count(*) FROM chart")[0][0]
    for r in rows:
        assert all(0 <= getattr(r, c) <= 1 for c in M.UNIT_7)
        assert r.key in [float(k) for k in range(12)] and r.mode in (0.0, 1.0)
    with pytest.raises(Exception):
        M.audio_feature_scoring(spark, small, model_dir=os.path.join(out, "missing"))

    cv = {r.target: r for r in M.cross_validated_predictions(spark, small).collect()}
    assert all(r.n == usable for r in cv.values())
    assert cv["energy"].r2 > 0.3

    top = M.consensus_features(spark, small, model_dir=out).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert all(1 <= r.votes <= 11 for r in top)


def test_attribute_classifiers(spark, small):
    rows = M.attribute_classifiers(spark, small).collect()
    assert len(rows) == duck(small, "SELECT count(*) FROM listening_raw")[0][0]
    seen = {r[0] for r in duck(small, "SELECT DISTINCT time_signature FROM tracks WHERE time_signature IS NOT NULL")}
    for r in rows:
        assert 0 <= r.key <= 11 and r.mode in (0, 1) and r.time_signature in seen


def test_chart_tag_text(spark):
    # made-up chart rows
    rows = [(1, "['pop', 'dance pop']", "Pop", "pop", "dance pop", None),
            (2, None, "Unknown", "Unknown", None, None)]
    df = spark.createDataFrame(rows, "row_no long, genres string, main_genre string, first_genre string, "
                                     "second_genre string, third_genre string")
    got = {r.row_no: r.t for r in df.select("row_no", M.chart_tag_text(df).alias("t")).collect()}
    assert got[1].split() == ["pop", "dance", "pop", "pop", "pop", "dance", "pop"]
    assert got[2].split() == ["unknown"]


def test_attribute_regressors(spark, small):
    rows = M.attribute_regressors(spark, small).collect()
    assert len(rows) == duck(small, "SELECT count(*) FROM chart")[0][0]
    assert all(r[c] is not None for r in rows for c in M.CONTINUOUS_9)
    mean_energy = np.mean([r.energy for r in rows])
    assert 0.0 < mean_energy < 1.0


def test_constant_target_has_no_r2(spark):
    pred = spark.createDataFrame([(0.5, 0.4, 1.0, 1.0), (0.5, 0.6, 2.0, 2.0)], "energy double, p_energy double, tempo double, p_tempo double")
    got = {r.target: (r.mse, r.r2) for r in M._errors(pred, ["energy", "tempo"]).collect()}
    assert got["energy"][0] == pytest.approx(0.01) and got["energy"][1] is None and got["tempo"] == (0.0, 1.0)


def test_copies_stay_on_one_side_and_all_rows_count(spark, small):
    tracks = load(spark, small, "tracks")
    some = tracks.limit(300)
    rows = M.modelling_rows(tracks.unionByName(some).unionByName(some)).select("track_id", "name", "artist", "tags", "test", "fold").collect()
    usable = tracks.unionByName(some).unionByName(some).dropna(subset=M.AUDIO_11).count()
    assert len(rows) == usable and sum(r.test for r in rows) == -(-usable // 5)
    places = {}
    for r in rows:
        places.setdefault(tuple(r)[:4], set()).add((r.test, r.fold))
    assert all(len(p) == 1 for p in places.values()) and {r.fold for r in rows} == set(range(5))


def test_moments_take_long_batches_in_parts():
    """A task's memory follows the rows it turns into one matrix, not the length of the batches it gets."""
    lists = pa.array([[float(i), 1.0] for i in range(5)])
    assert R._matrix(lists.slice(2, 2), 2).tolist() == [[2.0, 1.0], [3.0, 1.0]]


def test_predictions_of_short_predictors_are_null(spark):
    model = R.RidgeModel(["a", "b"], np.array([1.0, 0.0]), np.array([[1.0, 0.0], [2.0, 3.0]]), np.zeros((2, 2)))
    rows = spark.createDataFrame([(1, [1.0, 1.0], 0), (2, [1.0], 0), (3, None, 0), (4, [1.0, 1.0], 7)], "id int, x array<double>, m int")
    got = R.predict(rows, model.table(spark), "x", F.col("m"), ["a", "b"], prefix="p_").orderBy("id").collect()
    assert [(r.id, r.p_a, r.p_b) for r in got] == [(1, 4.0, 3.0), (2, None, None), (3, None, None)]
