import pytest
from pyspark.sql import functions as F

from cadenza.plans import profile
from conftest import compare


@pytest.mark.parametrize("job,sql", [
    (profile.null_profile_job, profile.NULL_PROFILE_SQL),
    (profile.cardinality_profile_job, profile.CARDINALITY_PROFILE_SQL),
    (profile.describe_audio, profile.DESCRIBE_AUDIO_SQL),
    (profile.year_counts, profile.YEAR_COUNTS_SQL),
    (profile.tempo_histogram, profile.TEMPO_HISTOGRAM_SQL),
    (profile.hours_box_stats, profile.HOURS_BOX_STATS_SQL),
    (profile.audio_correlations, profile.AUDIO_CORRELATIONS_SQL),
    (profile.top_tracks, profile.TOP_TRACKS_SQL),
    (profile.top_tags, profile.TOP_TAGS_SQL),
    (profile.heavy_listeners, profile.HEAVY_LISTENERS_SQL),
    (profile.standardize_audio, profile.STANDARDIZE_AUDIO_SQL),
    (profile.cap_audio_outliers, profile.CAP_AUDIO_OUTLIERS_SQL),
    (profile.audio_outliers_job, profile.AUDIO_OUTLIERS_SQL),
])
def test_profile_matches_sql(spark, small, job, sql):
    compare(job(spark, small), small, sql)


def test_fences_example(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 10.0), ("e", None)], "track_id string, x double")
    capped = {r.track_id: r.x for r in profile.cap_outliers(df, ["x"]).collect()}
    assert capped == {"a": 1.0, "b": 2.0, "c": 3.0, "d": 9.25, "e": None}
    rows, report = profile.audio_outliers(df, ["x"])
    out = rows.collect()
    assert [(r.track_id, r.lower_fence, r.upper_fence) for r in out] == [("d", -2.75, 9.25)]
    assert report.first().pct == 20.0


def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "tempo double")
    h = profile.histogram(df, "tempo", 30).orderBy("bin").collect()
    assert len(h) == 30 and h[0].tracks == 2 and sum(r.tracks for r in h) == 2
    df2 = spark.createDataFrame([(0.0,), (30.0,), (15.0,)], "tempo double")
    h2 = profile.histogram(df2, "tempo", 30).orderBy("bin").collect()
    assert h2[29].tracks == 1 and h2[15].tracks == 1 and h2[0].tracks == 1


def test_correlation_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 2.0, None), (3.0, 2.0, 3.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in profile.pairwise_correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (3, None)
    assert got[("a", "c")][0] == 2 and abs(got[("a", "c")][1] - 1.0) < 1e-12
    assert got[("c", "a")] == got[("a", "c")]


def test_top_tags_trims_and_counts_repeats(spark):
    # Made-up tag strings for the test.
    df = spark.createDataFrame([(" Rock ,rock,, indie",), ("rock, Rock",), (None,)], "tags string")
    pieces = df.select(F.explode(profile.tag_pieces(F.col("tags"))).alias("t")).groupBy("t").count()
    got = {r.t: r["count"] for r in pieces.collect()}
    assert got == {"Rock": 2, "rock": 2, "indie": 1}
