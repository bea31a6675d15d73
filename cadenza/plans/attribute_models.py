"""How well a track's audio attributes can be told from its tags and release data, by boosted trees."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.genres import genre_flags
from cadenza.functions.ids import keyed_uniform
from cadenza.operators.ids import global_positions
from cadenza.plans.features import tag_vocabulary
from cadenza.plans.profile import tag_pieces
from cadenza.sources.tables import CONTINUOUS_9, load

CLASSES = ["key", "mode", "time_signature"]
REPORT = "target string, kind string, n_test long, accuracy double, mse double, r2 double"


def described_tracks(tracks: DataFrame, tags: int = 50) -> DataFrame:
    """``tracks`` with ``features``: flags of the commonest tags and of genre words, then year, length and plays (-1 when missing)."""
    own = F.coalesce(tag_pieces(F.col("tags")), F.array().cast("array<string>"))
    flags = [F.array_contains(own, F.lit(t)).cast("double") for t in tag_vocabulary(tracks, tags)]
    words = [F.coalesce(f.cast("double"), F.lit(0.0)) for f in genre_flags(F.col("tags"))]
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in ("year", "duration_ms", "playcount")]
    return tracks.withColumn("features", array_to_vector(F.array(*flags, *words, *numbers)))


def held_out(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """``rows`` with ``test``: true for exactly ceil(share · N) of them. Copies of one row stand next to each other in the
    random order, so that they don't leak from one side to the other."""
    turn = keyed_uniform(seed, "attribute_models", F.col("track_id"), F.col("name"), F.col("artist"))
    n = math.ceil(share * rows.count())
    return global_positions(rows.withColumn("turn", turn), ["turn", "track_id"], "pos").withColumn("test", F.col("pos") < n).drop("turn", "pos")


def evaluate_class(rows: DataFrame, target: str, share: float, seed: int) -> tuple:
    """Report row of a classifier with one boosted model for each value against the rest; rows without the target are left out."""
    split = held_out(rows.where(F.col(target).isNotNull()), share, seed)
    values = [r[0] for r in split.where("not test").select(target).distinct().orderBy(target).collect()]  # a dozen at most
    label = F.array_position(F.array(*[F.lit(v) for v in values]), F.col(target)) - 1  # -1: a value never trained on
    split = split.select("features", "test", label.cast("double").alias("label"))
    boosted = GBTClassifier(maxIter=5, maxDepth=4, stepSize=0.3, seed=seed)
    model = (OneVsRest(classifier=boosted, parallelism=4) if len(values) > 2 else boosted).fit(split.where("not test"))
    n, right = model.transform(split.where("test")).agg(F.count("*"), F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
    return target, "class", n, right, None, None


def evaluate_number(split: DataFrame, target: str, seed: int) -> tuple:
    """Report row of a boosted regression; a missing target counts as the column's mean."""
    mean = split.agg(F.avg(target)).first()[0] or 0.0
    rows = split.select("features", "test", F.coalesce(F.col(target), F.lit(mean)).alias("label"))
    model = GBTRegressor(maxIter=20, maxDepth=3, stepSize=0.15, seed=seed).fit(rows.where("not test"))
    n, mse, spread = model.transform(rows.where("test")).agg(
        F.count("*"), F.avg((F.col("prediction") - F.col("label")) ** 2), F.var_pop("label")).first()
    return target, "number", n, None, mse, 1 - mse / spread if spread else None


def attribute_model_evaluation(spark: SparkSession, base: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """For each of the 12 audio attributes, how well a boosted model predicts it on tracks kept out of its training.

    Says which attributes can be filled in for songs that nobody has analysed, and which can't.
    """
    rows = described_tracks(load(spark, base, "tracks")).select("track_id", "name", "artist", "features", *CLASSES, *CONTINUOUS_9)
    split = held_out(rows, share, seed)
    jobs = [lambda t=t: evaluate_class(rows, t, share, seed) for t in CLASSES]
    jobs += [lambda t=t: evaluate_number(split, t, seed) for t in CONTINUOUS_9]
    with ThreadPoolExecutor(4) as pool:  # the models don't depend on each other
        report = [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
    return spark.createDataFrame(report, REPORT)
