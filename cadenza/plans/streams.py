"""Streaming jobs over the history table: running user totals and daily per-track cells.

The files of the history table are the stream; each run processes those that are new and
stops. Tables and checkpoints go under the session's checkpoint folder
unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.streaming import plays
from cadenza.plans.taste import CATALOGUE_CTE_SQL, FAMILY_CASE_SQL
from cadenza.sources.tables import load, table_path as table_path_of, work_dir


def _history(base: str) -> str:
    """The history table, one file or many, as a pattern that only it matches: a stream refuses the plain path of one file."""
    return table_path_of(base, "histor[y]")


def _paths(spark: SparkSession, job: str, table_path: str | None, checkpoint: str | None) -> tuple[str, str]:
    run = work_dir(spark, job)
    return table_path or f"{run}/table", checkpoint or f"{run}/checkpoint"


def streaming_user_play_totals(spark: SparkSession, base: str, table_path: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Per-user rows, plays and first/last logged_at, maintained from the history stream."""
    table, cp = _paths(spark, "user_play_totals", table_path, checkpoint)
    return plays.user_play_totals(spark, _history(base), table, cp, "*.parquet")


STREAMING_USER_PLAY_TOTALS_SQL = """SELECT user_id, count(*) AS rows, coalesce(sum(playcount), 0)::BIGINT AS plays,
  min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at FROM history GROUP BY user_id"""


def streaming_daily_track_plays(spark: SparkSession, base: str, table_path: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Per (track, UTC day): rows, plays and distinct listeners, maintained from the history stream."""
    table, cp = _paths(spark, "daily_track_plays", table_path, checkpoint)
    return plays.daily_track_plays(spark, _history(base), table, cp, "*.parquet")


STREAMING_DAILY_TRACK_PLAYS_SQL = """SELECT track_id, CAST(logged_at AS DATE) AS day, count(*) AS rows,
  coalesce(sum(playcount), 0)::BIGINT AS plays, count(DISTINCT user_id) AS listeners FROM history GROUP BY ALL"""


def streaming_genre_shares(spark: SparkSession, base: str, table_path: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Per user and genre family: plays, share and last logged_at, maintained from the history stream."""
    table, cp = _paths(spark, "genre_shares", table_path, checkpoint)
    return plays.genre_shares(spark, _history(base), load(spark, base, "tracks"), table, cp, "*.parquet")


STREAMING_GENRE_SHARES_SQL = f"""
WITH {CATALOGUE_CTE_SQL},
f AS (SELECT h.user_id, {FAMILY_CASE_SQL.replace('tags', 'c.tags')} AS family, sum(h.playcount)::BIGINT AS plays,
      max(h.logged_at) AS last_logged_at FROM history h JOIN cat c USING (track_id) WHERE h.playcount IS NOT NULL GROUP BY ALL)
SELECT user_id, family, plays, 100.0 * plays / sum(plays) OVER (PARTITION BY user_id) AS share, last_logged_at FROM f WHERE plays > 0"""
