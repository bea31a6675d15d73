"""Column-level jobs: genre families, flags, normalised text, chart columns, ids, bands and age.

All are projections or small aggregates over one table, planned as a single scan with
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import genres, text
from cadenza.functions.bands import AGE_BANDS, age_band, music_age, recency_decay
from cadenza.functions.ids import uuid5_url
from cadenza.operators.catalog import latest_listeners
from cadenza.plans.taste import FAMILY_CASE_SQL
from cadenza.sources.tables import load


def primary_genre(spark: SparkSession, base: str) -> DataFrame:
    """Each track's tag family by the ordered tag taxonomy ('other' without a hit, 'unknown' for null tags)."""
    tracks = load(spark, base, "tracks")
    return tracks.select("track_id", "tags", genres.primary_genre(F.col("tags")).alias("family"))


PRIMARY_GENRE_SQL = f"SELECT track_id, tags, {FAMILY_CASE_SQL} AS family FROM tracks"


def tag_genre_flags(spark: SparkSession, base: str) -> DataFrame:
    """Multi-label genre words of each track's tags and their 13 indicator flags."""
    tracks = load(spark, base, "tracks")
    return tracks.select("track_id", genres.main_genres(F.col("tags")).alias("main_genres"),
                         *genres.genre_flags(F.col("tags")))


_WORDS_SQL = ", ".join(f"CASE WHEN contains(lower(tags), '{w}') THEN '{w}' END" for w in genres.GENRE_WORDS)
TAG_GENRE_FLAGS_SQL = f"""
WITH m AS (
  SELECT track_id, tags, list_filter([{_WORDS_SQL}], lambda x: x IS NOT NULL) AS found FROM tracks),
g AS (
  SELECT track_id, tags,
    CASE WHEN tags IS NULL THEN []::VARCHAR[] WHEN len(found) = 0 THEN ['other'] ELSE found END AS main_genres
  FROM m)
SELECT track_id, main_genres,
""" + ",\n".join(
    f"  CASE WHEN list_contains(main_genres, '{w}') THEN 1 ELSE 0 END::INTEGER AS {genres.flag_name(w)}"
    for w in genres.GENRE_WORDS + ["other"]) + "\nFROM g"


def classify_genre_label(spark: SparkSession, base: str) -> DataFrame:
    """Family of each distinct genre label by the label taxonomy, with label and family row counts."""
    tracks = load(spark, base, "tracks")
    labels = (tracks.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count("*").alias("rows"))
              .withColumn("family", genres.classify_label(F.col("genre"))))
    family_rows = labels.groupBy("family").agg(F.sum("rows").alias("family_rows"))
    return labels.join(family_rows, "family").select("genre", "family", "rows", "family_rows")


def _label_case_sql(col: str) -> str:
    branches = []
    for fam, kws in genres.LABEL_TAXONOMY:
        cond = " OR ".join(f"contains(lower({col}), '{k}')" for k in kws)
        branches.append(f"WHEN {cond} THEN '{fam}'")
    return "CASE " + " ".join(branches) + " ELSE 'other' END"


CLASSIFY_GENRE_LABEL_SQL = f"""
WITH l AS (SELECT genre, count(*) AS rows, {_label_case_sql('genre')} AS family
           FROM tracks WHERE genre IS NOT NULL GROUP BY genre)
SELECT genre, family, rows, sum(rows) OVER (PARTITION BY family)::BIGINT AS family_rows FROM l
"""


def normalize_tag_text(spark: SparkSession, base: str) -> DataFrame:
    """Normalised tag, artist and title text of each track."""
    tracks = load(spark, base, "tracks")
    return tracks.select("track_id", text.normalize_text(F.col("tags")).alias("tag_text"),
                         text.normalize_text(F.col("artist")).alias("artist_text"),
                         text.normalize_text(F.col("name")).alias("name_text"))


def _norm_sql(col: str) -> str:
    return (f"coalesce(trim(regexp_replace(regexp_replace(lower({col}), '[^\\p{{L}}\\p{{Nd}}_]', ' ', 'g'), "
            f"' +', ' ', 'g')), '')")


NORMALIZE_TAG_TEXT_SQL = (f"SELECT track_id, {_norm_sql('tags')} AS tag_text, {_norm_sql('artist')} AS artist_text, "
                          f"{_norm_sql('name')} AS name_text FROM tracks")


def keyword_flags(spark: SparkSession, base: str) -> DataFrame:
    """Five keyword flags per track over its normalised tag text."""
    tracks = load(spark, base, "tracks")
    return tracks.select("track_id", *genres.keyword_flags(text.normalize_text(F.col("tags"))))


KEYWORD_FLAGS_SQL = "WITH t AS (SELECT track_id, " + _norm_sql("tags") + " AS tx FROM tracks)\nSELECT track_id,\n" + \
    ",\n".join("  CASE WHEN " + " OR ".join(f"contains(tx, '{k}')" for k in kws) + f" THEN 1 ELSE 0 END::INTEGER AS {name}"
               for name, kws in genres.KEYWORD_FLAGS) + "\nFROM t"


def chart_columns(chart: DataFrame) -> DataFrame:
    """Chart rows with ``artist`` and ``name`` resolved from 'Artist - Title' text."""
    artist, name = text.split_artist_title(F.col("artist_and_title"), F.col("artist"))
    return chart.withColumn("artist", artist).withColumn("name", name)


def chart_track_columns(spark: SparkSession, base: str) -> DataFrame:
    """Artist and title of each chart row."""
    return chart_columns(load(spark, base, "chart")).select("row_no", "artist", "name")


CHART_COLUMNS_CTE_SQL = """
cc AS (
  SELECT *, coalesce(artist, CASE WHEN instr(artist_and_title, ' - ') > 0
                      THEN substr(artist_and_title, 1, instr(artist_and_title, ' - ') - 1) END, '') AS c_artist,
    CASE WHEN instr(artist_and_title, ' - ') > 0 THEN substr(artist_and_title, instr(artist_and_title, ' - ') + 3)
         ELSE artist_and_title END AS c_name
  FROM chart)
"""
CHART_TRACK_COLUMNS_SQL = f"WITH {CHART_COLUMNS_CTE_SQL} SELECT row_no, c_artist AS artist, c_name AS name FROM cc"


def chart_ids(chart: DataFrame) -> DataFrame:
    """Chart rows with a stable UUIDv5 ``track_id`` of 'artist|title|year'; rows without a year are skipped."""
    resolved = chart_columns(chart).where(F.col("year").isNotNull())
    key = F.concat_ws("|", F.col("artist"), F.col("name"), F.col("year").cast("bigint").cast("string"))
    return resolved.withColumn("track_id", uuid5_url(key))


def stable_chart_ids(spark: SparkSession, base: str) -> DataFrame:
    """Stable id of each chart song from artist, title and year."""
    return chart_ids(load(spark, base, "chart")).select("row_no", "track_id")


UUID5_SQL = """(SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-' ||
   lower(printf('%x', ((('0x' || substr(d, 17, 1))::INTEGER & 3) | 8))) || substr(d, 18, 3) || '-' || substr(d, 21, 12)
   FROM (SELECT sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(KEY)) AS d))"""
STABLE_CHART_IDS_SQL = f"""WITH {CHART_COLUMNS_CTE_SQL}
SELECT row_no, {UUID5_SQL.replace('KEY', "c_artist || '|' || c_name || '|' || CAST(year AS BIGINT)::VARCHAR")} AS track_id
FROM cc WHERE year IS NOT NULL"""


def age_bands(spark: SparkSession, base: str) -> DataFrame:
    """Listeners per right-closed age band (latest profile per user), all six bands present."""
    latest = latest_listeners(load(spark, base, "listeners"))
    counts = latest.select(age_band(F.col("age")).alias("age_group")).where(F.col("age_group").isNotNull()) \
        .groupBy("age_group").count()
    bands = spark.createDataFrame([(b, (lo_hi[0] + lo_hi[1]) / 2.0) for b, *lo_hi in AGE_BANDS],
                                  "age_group string, midpoint double")
    return (bands.join(counts, "age_group", "left")
            .select("age_group", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("users"), "midpoint"))


LATEST_LISTENERS_CTE_SQL = """
ll AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM listeners) WHERE rn = 1)
"""
AGE_BAND_CASE_SQL = """CASE WHEN age >= 18 AND age <= 24 THEN '18-24' WHEN age > 24 AND age <= 34 THEN '25-34'
  WHEN age > 34 AND age <= 44 THEN '35-44' WHEN age > 44 AND age <= 54 THEN '45-54'
  WHEN age > 54 AND age <= 64 THEN '55-64' WHEN age > 64 AND age <= 100 THEN '65-100' END"""
AGE_BANDS_SQL = f"""WITH {LATEST_LISTENERS_CTE_SQL},
b AS (SELECT * FROM (VALUES ('18-24', 21.0), ('25-34', 29.5), ('35-44', 39.5), ('45-54', 49.5),
                            ('55-64', 59.5), ('65-100', 82.5)) v(age_group, midpoint)),
c AS (SELECT {AGE_BAND_CASE_SQL} AS age_group, count(*) AS n FROM ll GROUP BY 1)
SELECT b.age_group, coalesce(c.n, 0)::BIGINT AS users, b.midpoint FROM b LEFT JOIN c USING (age_group)"""


def track_age_decay(spark: SparkSession, base: str, as_of: str = "2024-12-31") -> DataFrame:
    """Age of each track and its recency weight as of ``as_of``."""
    tracks = load(spark, base, "tracks")
    return tracks.select("track_id", "year", music_age(F.col("year")).alias("music_age"),
                         recency_decay(F.col("year"), as_of).alias("decay"))


TRACK_AGE_DECAY_SQL = """SELECT track_id, year, (2024 - year)::INTEGER AS music_age,
  exp(-0.5 * datediff('day', make_date(year, 1, 1), DATE '2024-12-31') / 365.25) AS decay FROM tracks"""
