import pytest
from pyspark.sql import functions as F

from cadenza.functions import genres, ids, text
from cadenza.functions.bands import age_band, band_midpoint
from cadenza.plans import tagging
from conftest import compare


@pytest.mark.parametrize("job,sql", [
    (tagging.primary_genre, tagging.PRIMARY_GENRE_SQL),
    (tagging.tag_genre_flags, tagging.TAG_GENRE_FLAGS_SQL),
    (tagging.classify_genre_label, tagging.CLASSIFY_GENRE_LABEL_SQL),
    (tagging.normalize_tag_text, tagging.NORMALIZE_TAG_TEXT_SQL),
    (tagging.keyword_flags, tagging.KEYWORD_FLAGS_SQL),
    (tagging.chart_track_columns, tagging.CHART_TRACK_COLUMNS_SQL),
    (tagging.stable_chart_ids, tagging.STABLE_CHART_IDS_SQL),
    (tagging.age_bands, tagging.AGE_BANDS_SQL),
    (tagging.track_age_decay, tagging.TRACK_AGE_DECAY_SQL),
])
def test_tagging_matches_sql(spark, small, job, sql):
    compare(job(spark, small), small, sql)


def test_genre_examples(spark):
    df = spark.createDataFrame([("indie, downtempo",), ("bluegrass",), ("blues",), ("hip hop",), (None,),
                                ("Trap, Indie Pop",), ("ambient",)], "tags string")
    rows = df.select(genres.primary_genre(F.col("tags")).alias("f"),
                     genres.main_genres(F.col("tags")).alias("m")).collect()
    assert [r.f for r in rows] == ["other", "folk", "jazz", "other", "unknown", "hip_hop", "other"]
    assert rows[4].m == [] and rows[5].m == ["pop", "rap", "indie"] and rows[6].m == ["other"]


def test_label_examples(spark):
    labels = ["indie folk", "dance pop", "country rap", "reggae fusion", "baroque pop", "hip hop", "blues",
              "latin hip hop"]
    df = spark.createDataFrame([(x,) for x in labels], "g string")
    got = [r.f for r in df.select(genres.classify_label(F.col("g")).alias("f")).collect()]
    assert got == ["rock", "electronic", "hip_hop", "jazz", "pop", "other", "other", "world"]


def test_text_helpers(spark):
    df = spark.createDataFrame([("Beyoncé_R&B", "a - b - c"), (None, "a")], "t string, c string")
    artist, name = text.split_artist_title(F.col("c"))
    rows = df.select(text.normalize_text(F.col("t")).alias("n"), artist.alias("a"), name.alias("b"),
                     text.title_case(F.lit("hip-hop 80s")).alias("tc")).collect()
    assert rows[0].n == "beyoncé_r b" and rows[1].n == ""
    assert (rows[0].a, rows[0].b) == ("a", "b - c") and (rows[1].a, rows[1].b) == ("", "a")
    assert rows[0].tc == "hip-hop 80s".title()


def test_uuid5_and_uniform(spark):
    import uuid
    df = spark.createDataFrame([("Beach House|Auburn and Ivory|2006",)], "k string")
    got = df.select(ids.uuid5_url(F.col("k")).alias("u"), ids.keyed_uniform(42, "x", F.lit("a")).alias("r")).first()
    assert got.u == str(uuid.uuid5(uuid.NAMESPACE_URL, "Beach House|Auburn and Ivory|2006"))
    assert got.u == "cf8715e0-5a1b-5058-9105-7dc533e3f910"
    assert 0.0 < got.r < 1.0


def test_age_bands_edges(spark):
    df = spark.createDataFrame([(17,), (18,), (24,), (25,), (100,), (101,), (None,)], "age int")
    got = [r.b for r in df.select(age_band(F.col("age")).alias("b")).collect()]
    assert got == [None, "18-24", "18-24", "25-34", "65-100", None, None]
    strict = [r.b for r in df.select(age_band(F.col("age"), include_lowest=False).alias("b")).collect()]
    assert strict[1] is None
    mids = spark.createDataFrame([("65-100",), ("x",)], "b string").select(band_midpoint(F.col("b")).alias("m")).collect()
    assert mids[0].m == 82.5 and mids[1].m is None
