"""Cleaning jobs: one row per key, copies removed, fills, per-key totals and dense codes.

Each job takes a Spark session and the folder holding the tables. ``*_SQL`` constants
state the same results in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ids import sha256_hex
from cadenza.operators import cleaning
from cadenza.operators.catalog import catalogue_view, enrich_history as enrich
from cadenza.operators.ids import dense_codes
from cadenza.operators.upsert import merge_latest
from cadenza.plans.taste import CATALOGUE_CTE_SQL
from cadenza.sources.tables import AUDIO_FEATURES, CONTINUOUS_9, load, work_dir

_TRACK_COLUMNS = ["track_id", "name", "artist", "tags", "genre", "year", *AUDIO_FEATURES]


def dedupe_tracks_by_key(spark: SparkSession, base: str) -> DataFrame:
    """One catalogue row per track_id, the least by (name, artist, tags), nulls last."""
    return catalogue_view(load(spark, base, "tracks")).select(*_TRACK_COLUMNS)


DEDUPE_TRACKS_BY_KEY_SQL = f"WITH {CATALOGUE_CTE_SQL} SELECT {', '.join(_TRACK_COLUMNS)} FROM cat"


def dedupe_rows(spark: SparkSession, base: str) -> DataFrame:
    """History with exact repeated rows kept once."""
    return load(spark, base, "history").dropDuplicates()


DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM history"


def impute_audio_means(spark: SparkSession, base: str) -> DataFrame:
    """Null continuous audio values replaced by the catalogue mean of the column."""
    tracks = load(spark, base, "tracks").select("track_id", *CONTINUOUS_9)
    return cleaning.impute_means(tracks, CONTINUOUS_9)


IMPUTE_AUDIO_MEANS_SQL = "SELECT track_id, " + ", ".join(
    f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in CONTINUOUS_9) + " FROM tracks"


def missing_genre_rows(spark: SparkSession, base: str) -> DataFrame:
    """Export rows with a null, 'Unknown' or 'Other' genre, counted per title, artist and kind."""
    return cleaning.missing_genre_rows(load(spark, base, "listening_raw"))


MISSING_GENRE_ROWS_SQL = """
SELECT music, artist_name, CASE WHEN genre IS NULL THEN 'null' ELSE genre END AS genre_state, count(*) AS rows
FROM listening_raw WHERE genre IS NULL OR genre IN ('Unknown', 'Other') GROUP BY ALL"""


def pseudonymize(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Distinct ``key`` values numbered from 1 in ascending order, keyed by the SHA-256 of the number."""
    codes = dense_codes(df, key, "user_number", start=1)
    return codes.select(key, "user_number", sha256_hex(F.col("user_number")).alias("user_key"))


def pseudonymize_users(spark: SparkSession, base: str) -> DataFrame:
    """Raw export user ids replaced by hashed sequence numbers."""
    return pseudonymize(load(spark, base, "listening_raw"))


PSEUDONYMIZE_USERS_SQL = """
SELECT user_id, n AS user_number, sha256(n::VARCHAR) AS user_key FROM (
  SELECT user_id, row_number() OVER (ORDER BY user_id) AS n FROM (SELECT DISTINCT user_id FROM listening_raw))"""


def backfill_genres(spark: SparkSession, base: str) -> DataFrame:
    """Distinct export rows with placeholder genres filled from the genre lookup."""
    out = cleaning.backfill_genres(load(spark, base, "listening_raw"), load(spark, base, "genre_lookup"))
    return out.select("music_id", "music", "artist_name", "user_id", "genre", "filled")


BACKFILL_GENRES_SQL = """
WITH r AS (SELECT DISTINCT * FROM listening_raw),
l AS (SELECT music, artist_name, min(CASE WHEN service_genre <> 'Unknown' THEN service_genre END) AS sg
      FROM genre_lookup GROUP BY music, artist_name)
SELECT r.music_id, r.music, r.artist_name, r.user_id,
  CASE WHEN r.genre IS NULL OR r.genre IN ('Unknown', 'Other') THEN coalesce(l.sg, 'Unknown') ELSE r.genre END AS genre,
  (r.genre IS NULL OR r.genre IN ('Unknown', 'Other')) AND l.sg IS NOT NULL AS filled
FROM r LEFT JOIN l ON r.music = l.music AND r.artist_name = l.artist_name"""


def enrich_history(spark: SparkSession, base: str) -> DataFrame:
    """Distinct history rows with the catalogue's name, artist, tags, year and play count."""
    history = load(spark, base, "history").dropDuplicates()
    return enrich(history, catalogue_view(load(spark, base, "tracks")))


ENRICH_HISTORY_SQL = f"""WITH {CATALOGUE_CTE_SQL}, h AS (SELECT DISTINCT * FROM history)
SELECT h.*, c.name, c.artist, c.tags, c.year, c.playcount AS track_popularity FROM h JOIN cat c USING (track_id)"""


_ARTIST_STAT_COLS = ["danceability", "energy", "loudness", "tempo"]


def artist_audio_stats(spark: SparkSession, base: str) -> DataFrame:
    """Each track with its artist's mean and sample deviation of four audio features."""
    tracks = load(spark, base, "tracks")
    out = cleaning.group_stats_by(tracks, "artist", _ARTIST_STAT_COLS)
    return out.select("track_id", "artist", *[f"{c}_{s}" for c in _ARTIST_STAT_COLS for s in ("mean", "std")])


ARTIST_AUDIO_STATS_SQL = "SELECT track_id, artist, " + ", ".join(
    f"avg({c}) OVER w AS {c}_mean, stddev_samp({c}) OVER w AS {c}_std" for c in _ARTIST_STAT_COLS) + \
    " FROM tracks WHERE artist IS NOT NULL WINDOW w AS (PARTITION BY artist)"


def latest_listener_profiles(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge listener profile edits into a profile table by user_id (newer updated_at wins) and return it.

    Without ``table_path`` the merge goes into a new table under the session's checkpoint folder.
    """
    path = table_path or f"{work_dir(spark, 'listener_profiles')}/{uuid.uuid4().hex}"
    return merge_latest(load(spark, base, "listeners"), path, "user_id", "updated_at")


LATEST_LISTENER_PROFILES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM listeners) WHERE rn = 1"""


def active_users(spark: SparkSession, base: str, min_rows: int = 50) -> DataFrame:
    """Distinct history rows of users with at least ``min_rows`` distinct rows."""
    return cleaning.active_users(load(spark, base, "history"), min_rows)


ACTIVE_USERS_SQL = """
WITH h AS (SELECT DISTINCT * FROM history)
SELECT * FROM h WHERE user_id IN (SELECT user_id FROM h GROUP BY user_id HAVING count(*) >= 50)"""


def play_totals(spark: SparkSession, base: str) -> DataFrame:
    """Plays per (user, track) and per user over distinct history rows."""
    return cleaning.play_totals(load(spark, base, "history"))


PLAY_TOTALS_SQL = """
WITH h AS (SELECT DISTINCT * FROM history),
p AS (SELECT user_id, track_id, count(*) AS rows, sum(coalesce(playcount, 0))::BIGINT AS pair_plays
      FROM h GROUP BY user_id, track_id)
SELECT user_id, track_id, rows, pair_plays, (sum(pair_plays) OVER (PARTITION BY user_id))::BIGINT AS user_plays FROM p"""


def attach_pair_totals(spark: SparkSession, base: str) -> DataFrame:
    """Every history row with the total plays of its (user, track) pair."""
    return cleaning.attach_pair_totals(load(spark, base, "history"))


ATTACH_PAIR_TOTALS_SQL = """
SELECT *, (coalesce(sum(playcount) OVER (PARTITION BY user_id, track_id), 0))::BIGINT AS pair_total FROM history"""


def collect_history(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the sorted list of (track_id, plays) over distinct rows."""
    return cleaning.collect_history(load(spark, base, "history"))


COLLECT_HISTORY_SQL = """
WITH p AS (SELECT user_id, track_id, sum(coalesce(playcount, 0))::BIGINT AS plays
           FROM (SELECT DISTINCT * FROM history) GROUP BY user_id, track_id)
SELECT user_id, list({'track_id': track_id, 'plays': plays} ORDER BY track_id) AS items, count(*)::INTEGER AS n_tracks
FROM p GROUP BY user_id"""


def duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """History rows that occur more than once, with copies and surplus copies."""
    return cleaning.duplicate_report(load(spark, base, "history"))


DUPLICATE_REPORT_SQL = """
SELECT user_id, track_id, playcount, logged_at, count(*) AS copies, count(*) - 1 AS surplus
FROM history GROUP BY ALL HAVING count(*) > 1"""


def name_id_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Titles and artists with several ids, and ids with several titles or artists."""
    return cleaning.name_id_consistency(load(spark, base, "listening_raw"))


NAME_ID_CONSISTENCY_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, {v} AS value, count(DISTINCT {p}) AS partners FROM listening_raw "
    f"WHERE {v} IS NOT NULL AND {p} IS NOT NULL GROUP BY {v} HAVING count(DISTINCT {p}) >= 2"
    for kind, v, p in [("music→id", "music", "music_id"), ("id→music", "music_id", "music"),
                       ("artist→id", "artist_name", "id_artists"), ("id→artist", "id_artists", "artist_name")])


def encode_track_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense 0-based codes of user and track keys in ascending key order, one row per (kind, key)."""
    history = load(spark, base, "history")
    users = dense_codes(history, "user_id").select(F.lit("user").alias("kind"), F.col("user_id").alias("key"), "code")
    items = dense_codes(history, "track_id").select(F.lit("track").alias("kind"), F.col("track_id").alias("key"),
                                                    "code")
    return users.unionByName(items)


ENCODE_TRACK_IDS_SQL = """
SELECT 'user' AS kind, user_id AS key, row_number() OVER (ORDER BY user_id) - 1 AS code
FROM (SELECT DISTINCT user_id FROM history)
UNION ALL
SELECT 'track', track_id, row_number() OVER (ORDER BY track_id) - 1 FROM (SELECT DISTINCT track_id FROM history)"""


def popularity_weights(catalogue: DataFrame) -> DataFrame:
    """Add-one smoothed share of plays per catalogue track; the weights sum to 1."""
    plays = F.coalesce(F.col("playcount"), F.lit(0))
    totals = catalogue.agg(F.sum(plays).alias("s"), F.count("*").alias("n")).first()
    denom = float((totals["s"] or 0) + totals["n"])
    return catalogue.select("track_id", ((plays + F.lit(1)) / F.lit(denom)).alias("weight"))


def popularity_weights_job(spark: SparkSession, base: str) -> DataFrame:
    """Sampling weight of each catalogue track from its play count."""
    return popularity_weights(catalogue_view(load(spark, base, "tracks")))


POPULARITY_WEIGHTS_SQL = f"""WITH {CATALOGUE_CTE_SQL}
SELECT track_id, (coalesce(playcount, 0) + 1)::DOUBLE / (sum(coalesce(playcount, 0)) OVER () + count(*) OVER ()) AS weight
FROM cat"""
