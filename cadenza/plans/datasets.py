"""Whole datasets for model work: synthetic listeners made from the chart, and the recommender's training table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.bands import band_midpoint, music_age
from cadenza.functions.genres import primary_genre
from cadenza.functions.ids import keyed_uniform
from cadenza.operators.catalog import catalogue_view, latest_listeners
from cadenza.operators.ids import among_first, dense_codes
from cadenza.plans.demographics import draw_demographics, prior_arrays, user_profiles
from cadenza.plans.interactions import chart_songs, chart_to_interactions
from cadenza.plans.modelling import audio_feature_scoring
from cadenza.plans.publish import pair_plays
from cadenza.sources.tables import AUDIO_11, CONTINUOUS_9, load, materialize, work_dir, write_table


def chart_song_table(spark: SparkSession, base: str) -> DataFrame:
    """(track_id, name, artist, year, tags, audio features): one row per chart song, from its row of least ``row_no``."""
    songs = chart_songs(load(spark, base, "chart"))
    first = songs.groupBy("track_id").agg(F.min_by(F.struct("row_no", "artist", "title", "year", "genres"), "row_no").alias("s"))
    audio = audio_feature_scoring(spark, base).select("row_no", *[F.col(c).cast("double").alias(c) for c in AUDIO_11])
    return first.select("track_id", "s.*").withColumnsRenamed({"title": "name", "genres": "tags"}).join(audio, "row_no").drop("row_no")


def synthetic_listening_dataset(spark: SparkSession, base: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Synthetic listeners and what they play, drawn from the chart, for work that needs data of no real person.

    Plays follow chart popularity, audio features are predicted from text, and each listener's age, gender, region and
    country are drawn from what such a taste suggests. Writes ``listeners`` and the wide ``dataset`` under ``out``.
    """
    out = out or work_dir(spark, "synthetic_listening")
    plays = chart_to_interactions(spark, base, out=f"{out}/plays", seed=seed)
    songs = materialize(chart_song_table(spark, base), "chart_songs")
    taste = materialize(user_profiles(plays, songs.withColumn("time_signature", F.lit(None).cast("int"))), "synthetic_taste")
    people = draw_demographics(prior_arrays(taste), seed).withColumn("age", band_midpoint(F.col("age_group")))
    people = people.join(taste.select("user_id", "top_genre"), "user_id")
    people = spark.read.parquet(write_table(people, f"{out}/listeners"))
    wide = (plays.join(songs.withColumn("family", primary_genre(F.col("tags"))), "track_id").join(people, "user_id")
            .select("user_id", "track_id", "playcount", "artist", "name", "year", "family", *AUDIO_11, "top_genre", "age_group",
                    "age", "gender", "region", "country", "synthetic"))
    return spark.read.parquet(write_table(wide, f"{out}/dataset"))


CODES = {"user_id": "user_idx", "track_id": "item_idx", "artist": "artist_idx", "genre": "genre_idx", "region": "region_idx"}


def _standardized(tracks: DataFrame, columns: list[str]) -> DataFrame:
    """``tracks`` with z-scores by population deviation; nulls and constant columns become 0."""
    stats = tracks.agg(*[f(c).alias(f"{n}_{c}") for c in columns
                         for n, f in (("mean", F.avg), ("std", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    return tracks.withColumns({
        c: F.coalesce((F.col(c) - stats[f"mean_{c}"]) / stats[f"std_{c}"], F.lit(0.0))
        if stats[f"low_{c}"] != stats[f"high_{c}"] else F.lit(0.0) for c in columns})


def prepare_model_data(spark: SparkSession, base: str, out: str | None = None, validation: float = 0.2, seed: int = 42) -> DataFrame:
    """One numeric row for each user and track they played, split into 'train' and 'validation', for fitting recommenders.

    Keys and labels become gapless codes in sorted order (-1 when missing), audio becomes z-scores over the tracks in use.
    Writes ``data`` (a folder for each split) and the code tables under ``out``.
    """
    out = out or work_dir(spark, "model_data")
    catalogue = catalogue_view(load(spark, base, "tracks")).where("name is not null")  # a catalogued track always has a name
    catalogue = materialize(catalogue.select("track_id", "artist", "genre", "year", *CONTINUOUS_9), "model_catalogue")
    people = materialize(latest_listeners(load(spark, base, "listeners")).select("user_id", "age", "region"), "model_people")
    # The many pairs stay narrow: what belongs to a track or a user is kept once each and joined at the end.
    rows = (pair_plays(load(spark, base, "history")).where("playcount is not null")
            .join(people.select("user_id"), "user_id", "left_semi").join(catalogue.select("track_id"), "track_id", "left_semi"))
    rows = materialize(rows.select("user_id", "track_id", "playcount"), "model_rows")
    tracks = materialize(catalogue.join(rows.select("track_id").distinct(), "track_id", "left_semi"), "model_tracks")
    users = materialize(people.join(rows.select("user_id").distinct(), "user_id", "left_semi"), "model_users")
    codes = {c: spark.read.parquet(write_table(dense_codes(users if c in users.columns else tracks, c, name), f"{out}/codes/{c}"))
             for c, name in CODES.items()}

    tracks = _standardized(tracks, CONTINUOUS_9)
    tracks = tracks.join(codes["track_id"], "track_id").join(codes["artist"], "artist", "left").join(codes["genre"], "genre", "left")
    users = users.join(codes["user_id"], "user_id").join(codes["region"], "region", "left")

    pairs = rows.withColumn("turn", keyed_uniform(seed, "validation", F.col("user_id"), F.col("track_id")))
    held = among_first(pairs, "turn", ["user_id", "track_id"], math.ceil(validation * rows.count()))
    known = lambda c: F.coalesce(c, F.lit(-1))
    data = pairs.join(users, "user_id").join(tracks, "track_id").select(
        "user_id", "track_id", "user_idx", "item_idx", *[known(F.col(c)).alias(c) for c in ("artist_idx", "genre_idx", "region_idx")],
        known(F.col("age")).alias("age"), known(music_age(F.col("year"))).alias("music_age"), *CONTINUOUS_9, "playcount",
        F.when(held, "validation").otherwise("train").alias("split"))
    return spark.read.schema(data.schema).parquet(write_table(data, f"{out}/data", partition_by=["split"])).select(*data.columns)
