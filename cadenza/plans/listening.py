"""What listeners played, seen by song, by time and by audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.catalog import catalogue_view, distinct_history, restrict_history
from cadenza.plans.taste import CATALOGUE_CTE_SQL
from cadenza.sources.tables import load

_DAY = 86_400_000_000  # microseconds


def song_ids(catalogue: DataFrame) -> DataFrame:
    """(track_id, song_id, name, artist) of a catalogue with unique track ids: releases with equal name and artist are one song,
    named after its least track id. A track without an artist is a song of its own."""
    known = catalogue.where("artist is not null")
    songs = known.groupBy("name", "artist").agg(F.min("track_id").alias("song_id"))
    alone = catalogue.where("artist is null").select("track_id", F.col("track_id").alias("song_id"), "name", "artist")
    return known.join(songs, ["name", "artist"]).select(alone.columns).unionByName(alone)


def merge_track_releases(spark: SparkSession, base: str) -> DataFrame:
    """Plays of each user and song over all releases of the song, so that singles, albums and reissues count together."""
    songs = song_ids(catalogue_view(load(spark, base, "tracks")).select("track_id", "name", "artist"))
    # One row per user and track before the join, so a hit's rows are already few when they meet the catalogue.
    plays = distinct_history(load(spark, base, "history")).groupBy("user_id", "track_id").agg(
        F.sum(F.coalesce("playcount", F.lit(0))).alias("playcount"))
    return plays.join(songs, "track_id").groupBy("user_id", "song_id").agg(
        F.first("name").alias("name"), F.first("artist").alias("artist"), F.sum("playcount").alias("playcount"),
        F.count("*").alias("releases"))


MERGE_TRACK_RELEASES_SQL = f"""WITH {CATALOGUE_CTE_SQL},
s AS (SELECT track_id, name, artist, CASE WHEN artist IS NULL THEN track_id
  ELSE min(track_id) OVER (PARTITION BY name, artist) END AS song_id FROM cat)
SELECT user_id, song_id, any_value(name) AS name, any_value(artist) AS artist, sum(coalesce(playcount, 0))::BIGINT AS playcount,
  count(DISTINCT track_id) AS releases FROM (SELECT DISTINCT * FROM history) JOIN s USING (track_id) GROUP BY user_id, song_id"""


def temporal_listening_features(spark: SparkSession, base: str) -> DataFrame:
    """When each user listens: first and last time, active days, longest pause, favourite hour and share of weekend plays (UTC)."""
    micros = F.unix_micros("logged_at")
    # One row per user, day and hour holds all that the features need, and there are few of them even for the busiest user.
    hours = distinct_history(load(spark, base, "history")).groupBy(
        "user_id", F.floor(micros / _DAY).alias("day"), F.floor(F.pmod(micros, F.lit(_DAY)) / (_DAY // 24)).cast("int").alias("hour")).agg(
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"), F.sum(F.coalesce("playcount", F.lit(0))).alias("plays"))
    weekend = F.pmod(F.col("day") + 4, F.lit(7)).isin(0, 6)  # day 0 was a Thursday
    days = hours.groupBy("user_id", "day").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("plays").alias("plays"))
    pause = F.col("day") - F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    by_day = days.withColumn("pause", pause).groupBy("user_id").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.count("*").alias("active_days"),
        F.coalesce(F.max("pause"), F.lit(0)).cast("int").alias("longest_gap_days"),
        F.coalesce(F.try_divide(F.sum(F.when(weekend, F.col("plays")).otherwise(0)), F.sum("plays")), F.lit(0.0)).alias("weekend_share"))
    by_hour = hours.groupBy("user_id", "hour").agg(F.sum("plays").alias("plays")).groupBy("user_id").agg(
        F.max_by("hour", F.struct("plays", -F.col("hour"))).alias("top_hour"))
    return by_day.join(by_hour, "user_id").select(
        "user_id", "first_at", "last_at", "active_days", "longest_gap_days", "top_hour", "weekend_share")


TEMPORAL_LISTENING_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT user_id, track_id, coalesce(playcount, 0) AS plays, playcount, logged_at::TIMESTAMP AS seen FROM history),
d AS (SELECT DISTINCT user_id, seen::DATE AS day FROM t),
g AS (SELECT user_id, count(*) AS active_days, coalesce(max(gap), 0)::INTEGER AS longest_gap_days FROM (
  SELECT user_id, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap FROM d) GROUP BY user_id),
o AS (SELECT user_id, hour(seen)::INTEGER AS top_hour,
  row_number() OVER (PARTITION BY user_id ORDER BY sum(plays) DESC, hour(seen)) AS r FROM t GROUP BY user_id, hour(seen)),
w AS (SELECT user_id, min(seen) AS first_at, max(seen) AS last_at,
  coalesce(sum(plays) FILTER (WHERE isodow(seen) > 5) / nullif(sum(plays), 0), 0)::DOUBLE AS weekend_share FROM t GROUP BY user_id)
SELECT user_id, first_at, last_at, active_days, longest_gap_days, top_hour, weekend_share
FROM w JOIN g USING (user_id) JOIN o USING (user_id) WHERE r = 1"""


def recent_listening_history(spark: SparkSession, base: str, since: int = 2010) -> DataFrame:
    """History rows of tracks released in ``since`` or later and of users with a profile: the input of demographic studies."""
    recent = load(spark, base, "tracks").where(F.col("year") >= since).select("track_id").distinct()
    profiled = load(spark, base, "listeners").select("user_id").distinct()
    return restrict_history(restrict_history(load(spark, base, "history"), recent, "track_id"), profiled, "user_id").select(
        "user_id", "track_id", "playcount", "logged_at")


RECENT_LISTENING_HISTORY_SQL = """SELECT user_id, track_id, playcount, logged_at FROM history
WHERE track_id IN (SELECT track_id FROM tracks WHERE year >= 2010) AND user_id IN (SELECT user_id FROM listeners)"""
