"""Catalogue and history basics: one row per track, distinct history, enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_last_key(*cols: str) -> Column:
    """Struct sort key that orders by ``cols`` ascending with nulls last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*parts)


def dedupe_by_key(df: DataFrame, key: str | list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row least by ``order_by`` (nulls last), then by the other columns.

    Planned as a hash aggregate with ``min_by``, so a hot key is reduced map-side before
    the shuffle and never sorted as one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    tie_break = order_by + [c for c in rest if c not in order_by]
    sort_key = null_last_key(*tie_break)
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), sort_key).alias("__row")))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def catalogue_view(tracks: DataFrame) -> DataFrame:
    """The catalogue with one row per ``track_id``: the least by (name, artist, tags), nulls last."""
    return dedupe_by_key(tracks, "track_id", ["name", "artist", "tags"])


def distinct_history(history: DataFrame) -> DataFrame:
    """History with exact repeated rows counted once, hash-partitioned by (user_id, track_id).

    Partitioning on the pair satisfies both the de-duplication and any later per-pair
    aggregate, so the two share one shuffle of the history instead of two. No pair is
    hot, so the partitions stay even when one track holds a tenth of the rows.
    """
    return history.repartition("user_id", "track_id").dropDuplicates()


def enrich_history(history: DataFrame, catalogue: DataFrame,
                   track_columns: tuple[str, ...] = ("name", "artist", "tags", "year")) -> DataFrame:
    """Inner join of history rows to the catalogue; the catalogue's play count becomes ``track_popularity``."""
    side = catalogue.select("track_id", *track_columns, F.col("playcount").alias("track_popularity"))
    return history.join(side, "track_id", "inner").select(
        *history.columns, *track_columns, "track_popularity")


def restrict_history(history: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """History rows whose key appears in ``keys`` (a semi join, no duplication)."""
    return history.join(keys, on, "left_semi")


def latest_by(df: DataFrame, key: str | list[str], ts: str) -> DataFrame:
    """One row per key: the row with the greatest ``ts`` (an upsert where the newer row wins).

    A hash aggregate with ``max_by``: partial aggregation keeps a hot key cheap, and
    running it on its own output, or on that output plus older rows, changes nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(ts)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_listeners(listeners: DataFrame) -> DataFrame:
    """Each listener's most recent profile row."""
    return latest_by(listeners, "user_id", "updated_at")
