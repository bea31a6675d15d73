"""Listener taste jobs over ``history`` and ``tracks``.

Each job takes a Spark session and the folder holding the tables, and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named like the
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import taste
from cadenza.sources.tables import load

# Shared DuckDB CTEs: the catalogue view (one row per track, least by name, artist, tags,
# nulls last), distinct history, and the tag family of each track.
CATALOGUE_CTE_SQL = """
cat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY
      name ASC NULLS LAST, artist ASC NULLS LAST, tags ASC NULLS LAST, preview_url ASC NULLS LAST,
      external_id ASC NULLS LAST, genre ASC NULLS LAST, year ASC NULLS LAST, duration_ms ASC NULLS LAST,
      playcount ASC NULLS LAST, danceability ASC NULLS LAST, energy ASC NULLS LAST, key ASC NULLS LAST,
      loudness ASC NULLS LAST, mode ASC NULLS LAST, speechiness ASC NULLS LAST, acousticness ASC NULLS LAST,
      instrumentalness ASC NULLS LAST, liveness ASC NULLS LAST, valence ASC NULLS LAST, tempo ASC NULLS LAST,
      time_signature ASC NULLS LAST) AS rn
    FROM tracks) WHERE rn = 1)
"""

FAMILY_CASE_SQL = """CASE WHEN tags IS NULL THEN 'unknown'
  WHEN contains(lower(tags), 'rock') OR contains(lower(tags), 'metal') OR contains(lower(tags), 'punk')
    OR contains(lower(tags), 'alternative') OR contains(lower(tags), 'grunge') THEN 'rock'
  WHEN contains(lower(tags), 'electronic') OR contains(lower(tags), 'edm') OR contains(lower(tags), 'house')
    OR contains(lower(tags), 'techno') OR contains(lower(tags), 'dubstep') OR contains(lower(tags), 'trance') THEN 'electronic'
  WHEN contains(lower(tags), 'hip-hop') OR contains(lower(tags), 'rap') OR contains(lower(tags), 'trap')
    OR contains(lower(tags), 'drill') THEN 'hip_hop'
  WHEN contains(lower(tags), 'pop') THEN 'pop'
  WHEN contains(lower(tags), 'classical') OR contains(lower(tags), 'baroque') OR contains(lower(tags), 'orchestra')
    OR contains(lower(tags), 'piano') THEN 'classical'
  WHEN contains(lower(tags), 'jazz') OR contains(lower(tags), 'bebop') OR contains(lower(tags), 'fusion')
    OR contains(lower(tags), 'blues') OR contains(lower(tags), 'funk') THEN 'jazz'
  WHEN contains(lower(tags), 'folk') OR contains(lower(tags), 'acoustic') OR contains(lower(tags), 'singer-songwriter')
    OR contains(lower(tags), 'bluegrass') OR contains(lower(tags), 'americana') THEN 'folk'
  WHEN contains(lower(tags), 'latin') OR contains(lower(tags), 'reggae') OR contains(lower(tags), 'salsa')
    OR contains(lower(tags), 'bachata') OR contains(lower(tags), 'afrobeat') THEN 'latin'
  WHEN contains(lower(tags), 'r&b') OR contains(lower(tags), 'soul') OR contains(lower(tags), 'motown') THEN 'rb_soul'
  WHEN contains(lower(tags), 'country') OR contains(lower(tags), 'bluegrass') OR contains(lower(tags), 'americana') THEN 'country'
  WHEN contains(lower(tags), 'christian') OR contains(lower(tags), 'gospel') OR contains(lower(tags), 'worship')
    OR contains(lower(tags), 'spiritual') THEN 'religious'
  ELSE 'other' END"""

FAMILY_PLAYS_SQL = f"""
WITH {CATALOGUE_CTE_SQL},
h AS (SELECT DISTINCT * FROM history),
p AS (
  SELECT h.user_id, h.playcount, {FAMILY_CASE_SQL.replace('tags', 'c.tags')} AS family
  FROM h JOIN cat c ON h.track_id = c.track_id WHERE h.playcount IS NOT NULL),
f AS (SELECT user_id, family, sum(playcount) AS plays FROM p GROUP BY user_id, family),
u AS (SELECT user_id, sum(plays) AS total FROM f GROUP BY user_id),
t AS (SELECT user_id, family AS top_genre FROM (
  SELECT user_id, family, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, family ASC) AS r FROM f)
  WHERE r = 1)
"""

USER_GENRE_PROFILE_SQL = FAMILY_PLAYS_SQL + """
SELECT f.user_id, f.family,
  CASE WHEN u.total = 0 THEN 0.0 ELSE 100.0 * f.plays / u.total END AS share,
  t.top_genre, u.total::BIGINT AS total_playcount
FROM f JOIN u USING (user_id) JOIN t USING (user_id)
WHERE f.plays > 0 OR f.family = t.top_genre
"""

GENRE_PREFERENCE_MATRIX_SQL = FAMILY_PLAYS_SQL + """
SELECT u.user_id,
""" + ",\n".join(
    f"  coalesce(max(CASE WHEN f.family = '{fam}' THEN CASE WHEN u.total = 0 THEN 0.0 ELSE 100.0 * f.plays / u.total END END), 0.0) AS {fam}"
    for fam in ["rock", "electronic", "hip_hop", "pop", "classical", "jazz", "folk", "latin", "rb_soul",
                "country", "religious", "other", "unknown"]) + """
FROM u JOIN f USING (user_id) GROUP BY u.user_id
"""

USER_GENRE_DIVERSITY_SQL = FAMILY_PLAYS_SQL + """
SELECT u.user_id,
  coalesce(sum(CASE WHEN u.total > 0 AND f.plays > 0 THEN -(f.plays / u.total) * log2(f.plays / u.total) END), 0.0) AS entropy,
  count(CASE WHEN 100.0 * f.plays > 5.0 * u.total THEN 1 END)::INTEGER AS genre_diversity
FROM u JOIN f USING (user_id) GROUP BY u.user_id
"""

WEIGHTED_AUDIO_MEANS_SQL = f"""
WITH {CATALOGUE_CTE_SQL},
h AS (SELECT DISTINCT * FROM history),
p AS (SELECT h.user_id, h.playcount, c.* EXCLUDE (track_id, playcount)
      FROM h JOIN cat c ON h.track_id = c.track_id WHERE h.playcount IS NOT NULL)
SELECT user_id,
""" + ",\n".join(
    f"  coalesce(CASE WHEN sum(playcount) = 0 THEN NULL ELSE coalesce(sum(playcount * {c}), 0)::DOUBLE / sum(playcount) END, 0.0) AS avg_{c}"
    for c in ["danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
              "instrumentalness", "liveness", "valence", "tempo", "time_signature"]) + """
FROM p GROUP BY user_id
"""


def user_genre_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per user and genre family: share of plays, the user's top family and total plays."""
    return taste.user_genre_profile(load(spark, base, "history"), load(spark, base, "tracks"))


def weighted_audio_means(spark: SparkSession, base: str) -> DataFrame:
    """Per user: play-weighted mean of each of the 12 audio features."""
    return taste.weighted_audio_means(load(spark, base, "history"), load(spark, base, "tracks"))


def genre_preference_matrix(spark: SparkSession, base: str) -> DataFrame:
    """User × genre-family share table with 0 for families never played."""
    return taste.genre_preference_matrix(load(spark, base, "history"), load(spark, base, "tracks"))


def user_genre_diversity(spark: SparkSession, base: str) -> DataFrame:
    """Per user: entropy of family shares and number of families above 5% of plays."""
    return taste.user_genre_diversity(load(spark, base, "history"), load(spark, base, "tracks"))


def listener_taste_profile(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per user: family shares, top family, diversity, total plays and play-weighted audio means."""
    return taste.listener_profile(load(spark, base, "history"), load(spark, base, "tracks"))
