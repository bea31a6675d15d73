import pytest
from pyspark.sql import functions as F

from cadenza.operators import columns as C


def test_conform_align_fill_and_coerce(spark):
    # made-up rows for the test
    df = spark.createDataFrame([(1, "7", "x", 0.5, None), (2, "8.9", "y", None, 3.0)],
                               "id int, n string, junk string, avg_energy double, tempo double")
    conformed = C.conform_columns(df, drop=("junk",), rename={"n": "count"}, strip_prefix="avg_")
    assert conformed.columns == ["id", "count", "energy", "tempo"]
    aligned = C.align_features(conformed, ["energy", "tempo", "loudness"])
    assert aligned.columns == ["id", "count", "energy", "tempo", "loudness"]
    assert [tuple(r)[2:] for r in aligned.orderBy("id").collect()] == [(0.5, -1.0, 0.0), (-1.0, 3.0, 0.0)]
    coerced = C.coerce_types(conformed, {"count": "int"})
    assert [r["count"] for r in coerced.orderBy("id").collect()] == [7, 8]
    bad = C.coerce_types(spark.createDataFrame([("1",), ("x",)], "v string"), {"v": "int"})
    assert bad.schema["v"].dataType.simpleString() == "string"
    filled = C.fill_missing(conformed, {"energy": 0.0, "count": "Unknown"})
    assert [r.energy for r in filled.orderBy("id").collect()] == [0.5, 0.0]


def test_scale_sample_repair_melt_and_score(spark):
    df = spark.createDataFrame([(i, float(i * 2), "a" if i < 3 else "b") for i in range(10)],
                               "i int, x double, name string")
    scaled = C.minmax_scale(df, ["x"]).orderBy("i").collect()
    assert scaled[0].x == 0.0 and scaled[-1].x == 1.0
    assert C.sample_rows(df, 4, ["i"]).count() == 4 and C.sample_rows(df, 40, ["i"]).count() == 10
    assert sorted(r.i for r in C.sample_rows(df, 4, ["i"]).collect()) == \
        sorted(r.i for r in C.sample_rows(df.repartition(3), 4, ["i"]).collect())
    dup = df.select(F.lit("same").alias("id"), "name")
    repaired = C.repair_ids(dup, "id", "name")
    assert repaired.select("id").distinct().count() == 2
    assert C.repair_ids(df.select(F.col("i").cast("string").alias("id"), "name"), "id", "name").first().id == "0"
    wide = spark.createDataFrame([("u1", 3, None), ("u2", 1, 2)], "user_id string, t1 int, t2 int")
    assert sorted(map(tuple, C.unpivot_counts(wide, ["user_id"]).collect())) == \
        [("u1", "t1", 3), ("u2", "t1", 1), ("u2", "t2", 2)]
    scored = spark.createDataFrame([(1, 0.8), (0, 0.4), (2, 1.2), (1, 2.1)], "y int, p double")
    m = C.classification_metrics(scored, "y", "p").first()
    assert m.n == 4 and m.accuracy == pytest.approx(0.5) and m.micro_precision == pytest.approx(0.5)


def test_names_numbers_and_halves(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "avg_x double, x double")
    with pytest.raises(ValueError, match="share a name"):
        C.conform_columns(df, strip_prefix="avg_")
    big = spark.createDataFrame([("9007199254740993",), ("2.9",)], "n string")
    assert {r.n for r in C.coerce_types(big, {"n": "bigint"}).collect()} == {9007199254740993, 2}
    halves = spark.createDataFrame([(2, 2.5), (2, 1.5), (1, 0.5)], "y int, p double")
    assert C.classification_metrics(halves, "y", "p").first().accuracy == pytest.approx(2 / 3)
