"""Listening rows drawn from chart totals, for catalogues that have streams but no per-user history.

Each user gets a keyed number of distinct chart tracks, drawn without replacement with
probability proportional to streams + 1, and a keyed play count. The interactions, the
track table and a manifest of the run are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import text
from cadenza.functions.ids import keyed_uniform, round_half_even, uuid5_url
from cadenza.operators.sampling import sample_without_replacement
from cadenza.sources.tables import load, publish_dataset, work_dir

JOB_VERSION = "1"


def chart_songs(chart: DataFrame) -> DataFrame:
    """Chart rows that have artist, streams and year, with ``title`` and the ``track_id`` that the three make."""
    _, title = text.split_artist_title(F.col("artist_and_title"))
    rows = (chart.where(F.col("artist").isNotNull() & F.col("streams").isNotNull() & F.col("year").isNotNull())
            .withColumn("title", title).withColumn("year", F.col("year").cast("int")))
    return rows.withColumn("track_id", uuid5_url(F.concat_ws("|", "artist", "title", F.col("year").cast("string"))))


def chart_tracks(chart: DataFrame) -> DataFrame:
    """(track_id, artist, title, year, streams): :func:`chart_songs` merged by id."""
    return chart_songs(chart).groupBy("track_id").agg(F.min("artist").alias("artist"), F.min("title").alias("title"),
                                                      F.min("year").alias("year"), F.sum("streams").alias("streams"))


def draw_interactions(tracks: DataFrame, users: int = 10000, lo: int = 50, hi: int = 100, rate: float = 1.5,
                      seed: int = 42) -> DataFrame:
    """(user_id, track_id, playcount) for users 1..``users``, each with lo..hi distinct tracks."""
    spark = tracks.sparkSession
    need = (F.lit(lo) + F.floor(keyed_uniform(seed, "songs_per_user", F.col("user")) * (hi - lo + 1))).cast("int")
    people = spark.range(1, users + 1).select(F.col("id").alias("user")).withColumn("need", need)
    items = tracks.select(F.col("track_id").alias("item"), (F.col("streams") + 1).cast("double").alias("weight"))
    picked = sample_without_replacement(items, people, seed)
    exp = -F.log(keyed_uniform(seed, "playcount", F.col("user"), F.col("item"))) / F.lit(rate)
    plays = F.greatest(F.lit(1), round_half_even(F.lit(1.0) + exp).cast("long"))
    return picked.select(F.col("user").alias("user_id"), F.col("item").alias("track_id"), plays.alias("playcount"))


def chart_to_interactions(spark: SparkSession, base: str, out: str | None = None, users: int = 10000, lo: int = 50,
                          hi: int = 100, rate: float = 1.5, seed: int = 42) -> DataFrame:
    """Synthetic per-user listening rows drawn from chart popularity, published with the track table and a manifest."""
    out = out or work_dir(spark, "chart_interactions")
    tracks = chart_tracks(load(spark, base, "chart"))
    args = {"users": users, "lo": lo, "hi": hi, "rate": rate, "seed": seed, "input": base}
    publish_dataset(tracks, f"{out}/tracks", "chart_to_interactions", JOB_VERSION, args)
    tracks = spark.read.parquet(f"{out}/tracks/data")
    rows = draw_interactions(tracks, users, lo, hi, rate, seed)
    publish_dataset(rows, f"{out}/interactions", "chart_to_interactions", JOB_VERSION, args)
    return spark.read.parquet(f"{out}/interactions/data")
