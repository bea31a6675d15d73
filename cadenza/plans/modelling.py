"""Modelling jobs: track preprocessing, text predictors, audio-feature models and attribute classifiers.

Text predictors are word-vector means of the tag, artist and title text plus five keyword
flags (305 columns), computed once per distinct text and joined back to rows. Audio
models are ridge regressions of all eleven targets fitted from one pass of moment
matrices (``cadenza.operators.regression``); fitted models, feature lists and
importances are small tables written under the job's output folder.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cadenza.functions import genres, text
from cadenza.functions.bands import music_age
from cadenza.functions.ids import clip, keyed_uniform, round_half_even
from cadenza.operators.ids import global_positions
from cadenza.operators.regression import RidgeModel, choose_alpha, fit_ridge, moments, predict
from cadenza.operators.stats import column_quantiles
from cadenza.plans.features import VECTOR_SIZE, load_vectors, tag_vocabulary, tfidf, token_embeddings
from cadenza.plans.profile import tag_pieces
from cadenza.sources.tables import AUDIO_11, CONTINUOUS_9, UNIT_7, load, materialize, work_dir, write_table

# --- preprocessing -------------------------------------------------------------------------

PREPROCESS_COLUMNS = ["track_id", "music_age", *[c for c in CONTINUOUS_9 if c != "loudness"],
                      "energy_loudness", "dance_valence"]


def fit_robust_scaling(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: (column, median, iqr) with exact linearly interpolated quantiles; iqr 0 becomes 1."""
    rows = [(c, median, None if median is None else (high - low) or 1.0)
            for c, (low, median, high) in column_quantiles(df, cols, [0.25, 0.5, 0.75]).items()]
    return df.sparkSession.createDataFrame(rows, "column string, median double, iqr double")


def apply_robust_scaling(df: DataFrame, stats: DataFrame) -> DataFrame:
    """(x − median) / iqr per column of ``stats`` (a few rows, read to the driver)."""
    fitted = {r.column: (r.median, r.iqr) for r in stats.collect()}
    return df.select(*[((F.col(c) - F.lit(fitted[c][0])) / F.lit(fitted[c][1])).alias(c) if c in fitted else F.col(c)
                       for c in df.columns])


def preprocess(tracks: DataFrame, stats: DataFrame) -> DataFrame:
    """Modelling rows: time signature 3 or 4, music age, robust-scaled features, two products, no loudness."""
    kept = tracks.where(F.col("time_signature").isin(3, 4))
    scaled = apply_robust_scaling(kept.select("track_id", "year", *CONTINUOUS_9), stats)
    return scaled.select(
        "track_id", music_age(F.col("year")).alias("music_age"), *[c for c in CONTINUOUS_9 if c != "loudness"],
        (F.col("energy") * F.col("loudness")).alias("energy_loudness"),
        (F.col("danceability") * F.col("valence")).alias("dance_valence"))


def preprocess_tracks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Preprocessed catalogue rows; the fitted medians and iqrs are saved for scoring new data."""
    out = out or work_dir(spark, "preprocess_tracks")
    tracks = load(spark, base, "tracks")
    stats_path = write_table(fit_robust_scaling(tracks.where(F.col("time_signature").isin(3, 4)), CONTINUOUS_9),
                             f"{out}/scaling")
    return preprocess(tracks, spark.read.parquet(stats_path))


PREPROCESS_TRACKS_SQL = "WITH k AS (SELECT * FROM tracks WHERE time_signature IN (3, 4)),\ns AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS m_{c}, CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 THEN 1.0 "
    f"ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS i_{c}" for c in CONTINUOUS_9) + " FROM k),\n" + \
    "z AS (SELECT track_id, (2024 - year)::INTEGER AS music_age, " + ", ".join(
        f"({c} - m_{c}) / i_{c} AS {c}" for c in CONTINUOUS_9) + " FROM k, s)\n" + \
    "SELECT track_id, music_age, " + ", ".join(c for c in CONTINUOUS_9 if c != "loudness") + \
    ", energy * loudness AS energy_loudness, danceability * valence AS dance_valence FROM z"


def preprocess_listening_export(spark: SparkSession, base: str) -> DataFrame:
    """Every export row prepared with catalogue statistics in three ways: outliers scaled, capped to the fences, or left.

    Medians and quartiles come from the catalogue's tracks in 3 or 4 time, never from the rows themselves.
    """
    fitted = column_quantiles(load(spark, base, "tracks").where("time_signature in (3, 4)"), CONTINUOUS_9, [0.25, 0.5, 0.75])

    def treated(column: str, mode: str) -> Column:
        low, median, high = fitted[column]
        x = F.col(column)
        if mode == "none":
            return x
        if median is None:
            return F.lit(None).cast("double")
        return (x - median) / ((high - low) or 1.0) if mode == "robust" else clip(x, low - 1.5 * (high - low), high + 1.5 * (high - low))

    ways = F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), *[treated(c, m).alias(c) for c in CONTINUOUS_9])
                               for m in ("robust", "cap", "none")])).alias("w")
    rows = load(spark, base, "listening_raw").select("music_id", music_age(F.col("release_year")).alias("music_age"), ways)
    return rows.select("music_id", "w.mode", "music_age", *[f"w.{c}" for c in CONTINUOUS_9 if c != "loudness"],
                       (F.col("w.energy") * F.col("w.loudness")).alias("energy_loudness"),
                       (F.col("w.danceability") * F.col("w.valence")).alias("dance_valence"))


def _three_ways_sql() -> str:
    stats = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}, quantile_cont({c}, 0.25) AS l_{c}, quantile_cont({c}, 0.75) AS h_{c}" for c in CONTINUOUS_9)
    ways = {"robust": "({c} - m_{c}) / coalesce(nullif(h_{c} - l_{c}, 0), 1)", "none": "{c}",
            "cap": "CASE WHEN {c} IS NOT NULL THEN greatest(least({c}, h_{c} + 1.5 * (h_{c} - l_{c})), l_{c} - 1.5 * (h_{c} - l_{c})) END"}
    parts = " UNION ALL ".join(f"SELECT music_id, '{m}' AS mode, (2024 - release_year)::INTEGER AS music_age, "
                               + ", ".join(f"{e.format(c=c)} AS {c}" for c in CONTINUOUS_9) + " FROM listening_raw, s" for m, e in ways.items())
    kept = ", ".join(c for c in CONTINUOUS_9 if c != "loudness")
    return (f"WITH s AS (SELECT {stats} FROM tracks WHERE time_signature IN (3, 4)), w AS ({parts})\n"
            f"SELECT music_id, mode, music_age, {kept}, energy * loudness AS energy_loudness, danceability * valence AS dance_valence FROM w")


PREPROCESS_LISTENING_EXPORT_SQL = _three_ways_sql()

# --- text predictors -----------------------------------------------------------------------

FLAG_NAMES = [name for name, _ in genres.KEYWORD_FLAGS]


def feature_names(with_vectors: bool = True, vocabulary: list[str] | None = None) -> list[str]:
    """Names of the predictor positions, in order."""
    if with_vectors:
        return ([f"tag_emb_{i}" for i in range(VECTOR_SIZE)] + [f"artist_emb_{i}" for i in range(VECTOR_SIZE)]
                + [f"title_emb_{i}" for i in range(VECTOR_SIZE)] + FLAG_NAMES)
    return [f"tfidf_{t}" for t in (vocabulary or [])] + FLAG_NAMES


def text_predictors(rows: DataFrame, vectors: DataFrame | None, tag_col: str = "tags", artist_col: str = "artist",
                    name_col: str = "name", terms: int = 300) -> tuple[DataFrame, list[str]]:
    """``rows`` with ``features`` (array<double>) from tag, artist and title text, and the feature names.

    With word vectors: three 100-value mean embeddings plus five keyword flags (305 values).
    Without: TF-IDF of the tag text over a ``terms`` vocabulary plus the flags.
    """
    norm = rows.select("*", text.normalize_text(F.col(tag_col)).alias("__tag"),
                       text.normalize_text(F.col(artist_col)).alias("__artist"),
                       text.normalize_text(F.col(name_col)).alias("__title"))
    flags = F.array(*[f.cast("double") for f in genres.keyword_flags(F.col("__tag"))])
    if vectors is not None:
        out = norm
        for c in ["__tag", "__artist", "__title"]:
            emb = token_embeddings(norm.select(c), c, vectors).withColumnRenamed("embedding", c + "_emb")
            out = out.join(emb, c, "left")
        feats = F.concat(F.col("__tag_emb"), F.col("__artist_emb"), F.col("__title_emb"), flags)
        return out.select(*rows.columns, feats.alias("features")), feature_names(True)
    weights = tfidf(norm.select("__tag"), "__tag", terms)
    vocab = [r.term for r in weights.select("term").distinct().orderBy("term").collect()]  # at most ``terms``
    per_text = weights.groupBy("__tag").agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("w"))
    dense = F.array(*[F.coalesce(F.col("w")[F.lit(t)], F.lit(0.0)) for t in vocab])
    out = norm.join(per_text, "__tag", "left")
    return out.select(*rows.columns, F.concat(dense, flags).alias("features")), feature_names(False, vocab)


def word_vectors_or_none(spark: SparkSession, base: str) -> DataFrame | None:
    """Well-formed word vectors, or None when the table is absent or empty."""
    try:
        lines = load(spark, base, "word_vectors")
    except AnalysisException:
        return None
    if lines.limit(1).count() == 0:
        return None
    return load_vectors(lines)[0]


def track_text_features(spark: SparkSession, base: str) -> DataFrame:
    """The 305 predictor columns of each catalogue row (TF-IDF columns when word vectors are absent)."""
    rows, names = text_predictors(load(spark, base, "tracks").select("track_id", "tags", "artist", "name"),
                                  word_vectors_or_none(spark, base))
    return rows.select("track_id", *[F.col("features")[i].alias(n) for i, n in enumerate(names)])

# --- audio models --------------------------------------------------------------------------


def rating(r2: Column) -> Column:
    return F.when(r2 > 0.7, "Good").when(r2 > 0.5, "Fair").otherwise("Poor")


def modelling_rows(tracks: DataFrame, test: float = 0.2, folds: int = 5, seed: int = 42) -> DataFrame:
    """Catalogue rows with every target present, with ``test``, true for exactly ceil(test · N) of them, and ``fold``.

    Repeated rows all count, but copies of a track never stand on both sides of the split or in two folds: those
    with copies draw their side as one, then tracks without copies fill the test set in random order.
    """
    same = ["track_id", "name", "artist", "tags"]
    rows = tracks.dropna(subset=AUDIO_11).withColumn("__turn", keyed_uniform(seed, "audio_rows", *[F.col(c) for c in same]))
    rows = rows.withColumn("__copies", F.count("*").over(Window.partitionBy("__turn", *same)))
    side = F.when(F.col("__copies") == 1, 1).when(F.col("__turn") < test, 0).otherwise(2)
    placed = global_positions(rows.withColumn("__side", side), ["__side", "__turn", "track_id", "name", "artist", "tags", "year"], "pos")
    fold = F.floor(F.pmod(F.col("__turn") * 1e6, F.lit(1.0)) * folds).cast("int")  # digits that don't decide the side
    return placed.withColumn("test", F.col("pos") < math.ceil(test * rows.count())).withColumn("fold", fold).drop(
        "__turn", "__copies", "__side", "pos")


def _errors(pred: DataFrame, targets: list[str]) -> DataFrame:
    """Per target: n, mse, r2 of columns ``p_<t>`` against ``<t>``, key and mode rounded first."""
    entries = []
    for t in targets:
        p = F.col(f"p_{t}")
        if t in ("key", "mode"):
            p = round_half_even(p)
        entries.append(F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y"), p.alias("p")))
    long = pred.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return long.groupBy("target").agg(
        F.count("*").alias("n"), F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
        (F.lit(1.0) - F.try_divide(F.sum((F.col("y") - F.col("p")) ** 2), F.sum(F.col("y") ** 2) - F.sum("y") ** 2 / F.count("*")))
        .alias("r2"))  # null for a target with one constant value


def save_model(spark: SparkSession, model: RidgeModel, names: list[str], path: str) -> None:
    """Model table (target, intercept, coefficients) and feature list (position, feature)."""
    spark.createDataFrame([(t, float(model.intercepts[j]), [float(c) for c in model.coefficients[:, j]])
                           for j, t in enumerate(model.targets)],
                          "target string, intercept double, coefficients array<double>") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/model")
    spark.createDataFrame(list(enumerate(names)), "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/features")


def load_model(spark: SparkSession, path: str) -> tuple[RidgeModel, list[str]]:
    """The saved model and feature names; fails when the model is missing."""
    rows = {r.target: r for r in spark.read.parquet(f"{path}/model").collect()}   # one row per target
    names = [r.feature for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    targets = [t for t in AUDIO_11 if t in rows]
    coef = np.array([rows[t].coefficients for t in targets]).T
    return RidgeModel(targets, np.array([rows[t].intercept for t in targets]), coef, coef), names


CV_FOLDS = 5


def audio_feature_training(spark: SparkSession, base: str, out: str | None = None, test: float = 0.2,
                           seed: int = 42) -> DataFrame:
    """Fit ridge models of the 11 audio features on text predictors; held-out metrics per target.

    One pass gives moment matrices for the held-out rows and for five folds of the
    training rows; each target's penalty is chosen by cross-validation on those folds.
    Writes the model, its feature list, the top-10 importances per target and the metrics.
    """
    out = out or work_dir(spark, "audio_model")
    rows = modelling_rows(load(spark, base, "tracks"), test, CV_FOLDS, seed)
    feats, names = text_predictors(rows, word_vectors_or_none(spark, base))
    # Written once: the moment pass and the held-out predictions both read it.
    feats = materialize(feats.select("test", "fold", "features", *AUDIO_11), "audio_features")
    split = feats.withColumn("__group", F.when(F.col("test"), F.lit(-1)).otherwise(F.col("fold")))
    p = len(names)
    mats = moments(split, "features", p, AUDIO_11, group="__group")
    folds = {k: m for k, m in mats.items() if k >= 0}
    model = fit_ridge(sum(folds.values()), p, AUDIO_11, choose_alpha(folds, p, AUDIO_11))
    save_model(spark, model, names, out)
    imp = model.importances()
    top = [(t, rank + 1, names[i], float(imp[i, j])) for j, t in enumerate(AUDIO_11)
           for rank, i in enumerate(np.argsort(-imp[:, j], kind="stable")[:10])]
    spark.createDataFrame(top, "target string, rank int, feature string, importance double") \
        .write.mode("overwrite").parquet(f"{out}/importances")
    held = split.where(F.col("__group") == -1).select("features", *AUDIO_11)
    pred = predict(held, model.table(spark), "features", F.lit(0), AUDIO_11, prefix="p_")
    metrics = _errors(pred, AUDIO_11).select(
        "target", F.col("n").alias("n_test"), "mse", F.sqrt("mse").alias("rmse"), "r2", rating(F.col("r2")).alias("rating"))
    return spark.read.parquet(write_table(metrics, f"{out}/metrics"))


def cross_validated_predictions(spark: SparkSession, base: str, folds: int = CV_FOLDS, seed: int = 42) -> DataFrame:
    """Out-of-fold predictions of the 11 audio features over ``folds`` folds, metrics over the pooled predictions.

    All folds' moment matrices come from one pass; the model for fold k is fitted on the
    sum of the other folds' matrices, with penalties chosen on those folds alone, and the
    fold models (small rows) are broadcast to the rows they predict.
    """
    rows = modelling_rows(load(spark, base, "tracks"), folds=folds, seed=seed).withColumnRenamed("fold", "__fold")
    feats, names = text_predictors(rows, word_vectors_or_none(spark, base))
    # Written once: the moment pass and the out-of-fold predictions both read it.
    feats = materialize(feats.select("__fold", "features", *AUDIO_11), "audio_features")
    p = len(names)
    mats = moments(feats, "features", p, AUDIO_11, group="__fold")
    total = sum(mats.values())
    tables = None
    for k, m in mats.items():
        inner = {j: mj for j, mj in mats.items() if j != k}
        model = fit_ridge(total - m, p, AUDIO_11, choose_alpha(inner, p, AUDIO_11))
        t = model.table(spark, k)
        tables = t if tables is None else tables.unionByName(t)
    pooled = predict(feats.select("__fold", "features", *AUDIO_11), tables, "features", F.col("__fold"), AUDIO_11,
                     prefix="p_")
    return _errors(pooled, AUDIO_11).select("target", "n", "mse", "r2")


def consensus_features(spark: SparkSession, base: str, model_dir: str | None = None, top: int = 5,
                       k: int = 10) -> DataFrame:
    """Features most often among the top five importances of the audio targets (trains when no model is given)."""
    if model_dir is None:
        model_dir = work_dir(spark, "audio_model_consensus")
        audio_feature_training(spark, base, out=model_dir).collect()
    imp = spark.read.parquet(f"{model_dir}/importances").where(F.col("rank") <= top)
    votes = imp.groupBy("feature").agg(F.count("*").cast("int").alias("votes"), F.sum("importance").alias("weight"))
    ranked = votes.orderBy(F.col("votes").desc(), F.col("weight").desc(), F.col("feature")).limit(k)
    # At most k rows, so the unpartitioned window is small.
    order = Window.orderBy(F.col("votes").desc(), F.col("weight").desc(), F.col("feature"))
    return ranked.select(F.row_number().over(order).alias("rank"), "feature", "votes")


def chart_tag_text(chart: DataFrame) -> Column:
    """Tag text of a chart row: its genre list, the lower-cased main genre, then the first, second and
    third genres unless missing or 'Unknown'."""
    extra = [F.when(F.col(c).isNotNull() & (F.col(c) != "Unknown"), F.lower(F.col(c)))
             for c in ("first_genre", "second_genre", "third_genre")]
    return F.concat_ws(" ", text.normalize_text(F.col("genres")), F.lower(F.col("main_genre")), *extra)


def scoring_rows(chart: DataFrame) -> DataFrame:
    """Chart rows with artist, name and genre text resolved for prediction."""
    artist, name = text.split_artist_title(F.col("artist_and_title"), F.col("artist"))
    return chart.select("row_no", artist.alias("artist"), name.alias("name"), chart_tag_text(chart).alias("tags"))


def score_audio(rows: DataFrame, model: RidgeModel, vectors: DataFrame | None) -> DataFrame:
    """Predicted audio features of rows with tags, artist and name text, rounded for publication."""
    feats, _ = text_predictors(rows, vectors)
    raw = predict(feats, model.table(rows.sparkSession), "features", F.lit(0), model.targets)
    out = []
    for t in AUDIO_11:
        c = F.col(t)
        if t in ("key", "mode"):
            lo, hi = (0.0, 11.0) if t == "key" else (0.0, 1.0)
            c = clip(round_half_even(c), lo, hi) + F.lit(0.0)
        elif t in UNIT_7:
            c = round_half_even(clip(c, 0.0, 1.0), 3)
        else:
            c = round_half_even(c, 1)
        out.append(c.alias(t))
    return raw.select(*rows.columns, *out)


def audio_feature_scoring(spark: SparkSession, base: str, model_dir: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Predicted audio features for every chart song from its genre text, artist and title.

    ``model_dir`` is a folder written by :func:`audio_feature_training`; without one, a model
    is trained on the catalogue first. Fails when the given model is missing.
    """
    if model_dir is None:
        model_dir = work_dir(spark, "audio_model_scoring")
        audio_feature_training(spark, base, out=model_dir).collect()
    model, _ = load_model(spark, model_dir)
    rows = scoring_rows(load(spark, base, "chart"))
    scored = score_audio(rows, model, word_vectors_or_none(spark, base)).drop("tags")
    output = output or f"{work_dir(spark, 'audio_predictions')}/chart"
    return spark.read.parquet(write_table(scored, output))


def predict_chart_audio(spark: SparkSession, model_path: str, input_path: str, output_path: str,
                        vectors_path: str | None = None) -> str:
    """Entry point: score the chart table at ``input_path`` with the model at ``model_path`` into ``output_path``."""
    model, _ = load_model(spark, model_path)
    chart = spark.read.parquet(input_path)
    vectors = load_vectors(spark.read.parquet(vectors_path))[0] if vectors_path else None
    return write_table(score_audio(scoring_rows(chart), model, vectors).drop("tags"), output_path)

# --- attribute classifiers -----------------------------------------------------------------

CLASSIFIER_INPUTS = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
                     "liveness", "valence", "tempo"]


def _inputs(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"__in_{c}")
                            for c in CLASSIFIER_INPUTS])


def fit_attribute_classifiers(tracks: DataFrame, seed: int = 42) -> dict[str, tuple[list[int], object]]:
    """Boosted trees for key, mode and time signature; with more than two classes, one model for each against the rest.

    Returns {target: (class values in ascending order, fitted model)}; the class list is
    the distinct values seen in training (a handful).
    """
    train = _assembler().transform(_inputs(tracks.dropDuplicates()))
    models = {}
    for target in ["key", "mode", "time_signature"]:
        classes = [r[0] for r in train.where(F.col(target).isNotNull()).select(target).distinct().orderBy(target)
                   .collect()]
        label = (F.array_position(F.array(*[F.lit(v) for v in classes]), F.col(target)) - 1).cast("double")
        rows = train.where(F.col(target).isNotNull()).withColumn("__y", label)
        if len(classes) == 2:
            clf = GBTClassifier(featuresCol="__x", labelCol="__y", maxIter=30, maxDepth=4, stepSize=0.1, seed=seed)
        else:
            # Boosting is binary, so each class gets a model against the rest.
            clf = OneVsRest(classifier=GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=seed), featuresCol="__x",
                            labelCol="__y", parallelism=4)
        models[target] = (classes, clf.fit(rows))
    return models


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"__in_{c}" for c in CLASSIFIER_INPUTS], outputCol="__x")


def attribute_classifiers(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Key, mode and time signature predicted for each listening-export row by classifiers fitted on the catalogue."""
    models = fit_attribute_classifiers(load(spark, base, "tracks"), seed)
    assembler = _assembler()
    out = assembler.transform(_inputs(load(spark, base, "listening_raw")).select("music_id", *assembler.getInputCols()))
    keep = ["music_id", "__x"]
    for target, (classes, model) in models.items():
        scored = model.setPredictionCol("__pred").transform(out.select(*keep))
        mapping = F.array(*[F.lit(int(v)) for v in classes])
        out = scored.select(*keep, F.element_at(mapping, F.col("__pred").cast("int") + 1).alias(target))
        keep = keep + [target]
    return out.select("music_id", "key", "mode", "time_signature")

# --- attribute regressors ------------------------------------------------------------------

ARTIST_STAT_COLUMNS = ["danceability", "energy", "loudness", "tempo"]
TOP_TAGS = 50


def artist_stats(tracks: DataFrame) -> DataFrame:
    """Per lower-cased artist: mean and sample std of danceability, energy, loudness and tempo."""
    aggs = []
    for c in ARTIST_STAT_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return tracks.where(F.col("artist").isNotNull()).groupBy(F.lower(F.col("artist")).alias("__artist")).agg(*aggs)


def _regressor_inputs(rows: DataFrame, stats: DataFrame, vocabulary: list[str], pieces: Column) -> DataFrame:
    """``rows`` with ``features``: artist statistics (−1 when missing) then whole-tag flags over ``vocabulary``."""
    stat_cols = [f"{c}_{s}" for c in ARTIST_STAT_COLUMNS for s in ("mean", "std")]
    have = F.array_distinct(F.coalesce(F.transform(pieces, lambda p: F.lower(p)), F.array().cast("array<string>")))
    flags = [F.array_contains(have, F.lit(t)).cast("double") for t in vocabulary]
    joined = rows.withColumn("__have", have).join(stats, "__artist", "left")
    feats = F.array(*[F.coalesce(F.col(c), F.lit(-1.0)) for c in stat_cols],
                    *[F.coalesce(f, F.lit(0.0)) for f in flags])
    return joined.select(*rows.columns, feats.alias("features"))


def attribute_regressors(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """The 9 continuous audio features of each chart song, estimated from its artist's catalogue statistics
    and its genre tags by ridge models fitted on the catalogue (targets mean-filled, penalties by 5-fold CV)."""
    tracks = load(spark, base, "tracks").dropDuplicates()
    stats = artist_stats(tracks)
    vocabulary = sorted({t.lower() for t in tag_vocabulary(tracks, TOP_TAGS)})
    means = tracks.agg(*[F.avg(c).alias(c) for c in CONTINUOUS_9]).first()
    train = tracks.select(F.lower(F.col("artist")).alias("__artist"), F.col("tags"),
                          *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in CONTINUOUS_9],
                          F.pmod(F.xxhash64(F.lit(seed), "track_id", "name"), F.lit(CV_FOLDS)).cast("int").alias("__fold"))
    feats = _regressor_inputs(train, stats, vocabulary, tag_pieces(F.col("tags")))
    p = len(ARTIST_STAT_COLUMNS) * 2 + len(vocabulary)
    folds = moments(feats, "features", p, CONTINUOUS_9, group="__fold")
    model = fit_ridge(sum(folds.values()), p, CONTINUOUS_9, choose_alpha(folds, p, CONTINUOUS_9))
    chart = load(spark, base, "chart")
    artist, _ = text.split_artist_title(F.col("artist_and_title"), F.col("artist"))
    listed = F.regexp_extract_all(F.coalesce(F.col("genres"), F.lit("")), F.lit(r"'([^']*)'"), 1)
    rows = chart.select("row_no", F.lower(artist).alias("__artist"), listed.alias("__genres"))
    scored = predict(_regressor_inputs(rows, stats, vocabulary, F.col("__genres")), model.table(spark), "features",
                     F.lit(0), CONTINUOUS_9)
    return scored.select("row_no", *CONTINUOUS_9)
