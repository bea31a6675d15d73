import math
import os

import numpy as np
from pyspark.sql import functions as F

from cadenza.functions.bands import AGE_BAND_LABELS
from cadenza.operators.ids import among_first
from cadenza.plans import attribute_models, datasets, demographics
from conftest import data_dir, duck


def test_model_data_is_whole_coded_and_split(spark, tmp_path):
    for scale in ("sf0.001", "odd"):
        out = str(tmp_path / scale)
        data = datasets.prepare_model_data(spark, data_dir(scale), out=out)
        pdf = data.toPandas()
        pairs = duck(data_dir(scale), """SELECT DISTINCT h.user_id, h.track_id FROM history h JOIN tracks t USING (track_id)
                                         JOIN listeners l USING (user_id) WHERE h.playcount IS NOT NULL""")
        assert set(zip(pdf.user_id, pdf.track_id)) == set(pairs) and len(pdf) == len(pairs)
        assert not pdf.isna().any().any()
        assert (pdf.split == "validation").sum() == math.ceil(0.2 * len(pdf))
        for column, code in datasets.CODES.items():
            codes = spark.read.parquet(os.path.join(out, "codes", column)).toPandas().sort_values(code)
            assert list(codes[code]) == list(range(len(codes)))
            assert list(codes[column]) == sorted(codes[column])
            assert pdf[code].max() == len(codes) - 1 and pdf[code].min() >= -1
        tracks = pdf.drop_duplicates("track_id")
        assert np.isclose(tracks.energy.mean(), 0, atol=1e-6) and 0.9 < tracks.energy.std(ddof=0) < 1.01
        again = datasets.prepare_model_data(spark, data_dir(scale), out=str(tmp_path / f"{scale}-again"))
        assert data.exceptAll(again).isEmpty()


def test_first_rows_by_turn_then_keys(spark):
    rows = [(i // 3 / 10, f"u{i % 7}", f"t{i:02d}") for i in range(30)]  # each turn comes three times
    df = spark.createDataFrame(rows, "turn double, user string, track string")
    for n in (0, 1, 2, 3, 17, 29, 30):
        first = df.where(among_first(df, "turn", ["user", "track"], n, slices=4))
        assert sorted(tuple(r) for r in first.collect()) == sorted(rows)[:n]
        assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()


def test_synthetic_listeners_are_consistent(spark, tiny, tmp_path):
    rows = datasets.synthetic_listening_dataset(spark, tiny, out=str(tmp_path))
    plays = spark.read.parquet(str(tmp_path / "plays" / "interactions" / "data"))
    assert rows.select(plays.columns).exceptAll(plays).isEmpty() and rows.count() == plays.count()
    assert rows.where(~F.col("synthetic")).isEmpty() and rows.where("energy is null or top_genre is null").isEmpty()
    people = rows.select("user_id", "top_genre", "age_group", "age", "gender", "region", "country").distinct()
    assert people.count() == rows.select("user_id").distinct().count()
    tracks = rows.select("track_id", "artist", "name", "year", "family", "energy", "tempo").distinct()
    assert tracks.count() == rows.select("track_id").distinct().count()
    for r in people.select("age_group", "age", "region", "country").distinct().collect():
        low, high = map(int, r.age_group.split("-"))
        assert r.age_group in AGE_BAND_LABELS and r.age == (low + high) / 2
        assert r.country in demographics.REGION_COUNTRIES[r.region]


def test_attribute_models_predict_held_out_tracks(spark, small):
    report = {r.target: r for r in attribute_models.attribute_model_evaluation(spark, small).collect()}
    assert len(report) == 12
    total, timed = duck(small, "SELECT count(*), count(time_signature) FROM tracks")[0]
    assert report["energy"].n_test == math.ceil(0.2 * total) and report["time_signature"].n_test == math.ceil(0.2 * timed)
    assert report["time_signature"].accuracy > 0.8 and report["time_signature"].mse is None
    assert report["energy"].r2 > 0.1 and report["acousticness"].r2 > 0.1 and report["energy"].accuracy is None
