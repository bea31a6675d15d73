"""Track and listener segmentation: k-means on audio and genre flags, elbow curve, PCA, cluster
profiles, listener clusters over play shares, and segment priors and summaries.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.bands import AGE_BAND_LABELS, age_band
from cadenza.functions.genres import GENRE_FLAG_COLUMNS, GENRE_WORDS, genre_flags
from cadenza.operators import cluster
from cadenza.operators.catalog import catalogue_view, distinct_history, latest_listeners
from cadenza.operators import taste as taste_ops
from cadenza.plans.tagging import AGE_BAND_CASE_SQL
from cadenza.plans.taste import FAMILY_PLAYS_SQL
from cadenza.sources.tables import AUDIO_11, EXPLORE_6, load, materialize, work_dir, write_table

TRACK_K = 20
USER_K = 8
FLAG_NAMES: list[str] = GENRE_WORDS + ["other"]
TRACK_FEATURES: list[str] = AUDIO_11 + GENRE_FLAG_COLUMNS


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


@dataclass
class TrackClusters:
    labels: DataFrame        # track_id, cluster, unscaled audio, flags
    model: KMeansModel


def track_clusters(tracks: DataFrame, k: int = TRACK_K, starts: int = 10, seed: int = 42) -> TrackClusters:
    """K-means of catalogue tracks on z-scored 11 audio features and 13 genre flags."""
    cat = _complete(catalogue_view(tracks), AUDIO_11).select("track_id", "tags", *AUDIO_11)
    raw = cat.select("track_id", *AUDIO_11, *[f.cast("double").alias(f"{n}") for f, n in
                                                zip(genre_flags(F.col("tags")), GENRE_FLAG_COLUMNS)])
    # Written once: the statistics, the clustering and the labels read it.
    raw = materialize(raw, "track_features")
    z, _ = cluster.zscore_columns(raw.select("track_id", *TRACK_FEATURES), TRACK_FEATURES)
    feats = cluster.assemble(z, TRACK_FEATURES)
    model = cluster.best_kmeans(feats, k, starts, seed)
    labels = model.transform(feats).select("track_id", F.col("prediction").cast("int").alias("cluster"))
    # Written once: shares and profiles read the labels again and again.
    return TrackClusters(materialize(labels.join(raw, "track_id"), "track_labels"), model)


def cluster_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Cluster id (0..19) of each catalogue track with complete audio features."""
    return track_clusters(load(spark, base, "tracks")).labels.select("track_id", "cluster")


def cluster_profile(labels: DataFrame) -> DataFrame:
    """Per cluster: size, mean unscaled danceability, energy and valence, and its three commonest genre words."""
    counts = [F.sum(F.col(c)).alias(f"n_{i}") for i, c in enumerate(GENRE_FLAG_COLUMNS)]
    agg = labels.groupBy("cluster").agg(F.count("*").alias("size"), F.avg("danceability").alias("danceability"),
                                        F.avg("energy").alias("energy"), F.avg("valence").alias("valence"), *counts)
    ranked = F.sort_array(F.array(*[F.struct((-F.col(f"n_{i}")).alias("neg"), F.lit(i).alias("i"),
                                             F.lit(w).alias("w")) for i, w in enumerate(FLAG_NAMES)]))
    return agg.select("cluster", "size", "danceability", "energy", "valence",
                      F.transform(F.slice(ranked, 1, 3), lambda e: e["w"]).alias("top_genres"))


def track_cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Size, mean audio and top genres of each track cluster."""
    return cluster_profile(track_clusters(load(spark, base, "tracks")).labels)


def centroid_importance(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute z-score centroid coordinate of each clustering feature."""
    centres = cluster.centroid_matrix(track_clusters(load(spark, base, "tracks")).model)
    imp = np.abs(centres).mean(axis=0)
    return spark.createDataFrame([(f, float(v)) for f, v in zip(TRACK_FEATURES, imp)], "feature string, importance double")


def elbow_curve(spark: SparkSession, base: str, max_k: int = 9, starts: int = 10) -> DataFrame:
    """Best-of-starts within-cluster sum of squares for k = 1..9 on six z-scored audio features."""
    cat = _complete(catalogue_view(load(spark, base, "tracks")), EXPLORE_6).select("track_id", *EXPLORE_6)
    z, _ = cluster.zscore_columns(cat, EXPLORE_6)
    curve = cluster.least_spread(z, EXPLORE_6, list(range(1, max_k + 1)), starts)
    return spark.createDataFrame(sorted(curve.items()), "k int, wcss double")


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """First two principal-component scores of z-scored exploration features per track."""
    cat = _complete(catalogue_view(load(spark, base, "tracks")), EXPLORE_6).select("track_id", *EXPLORE_6)
    z, _ = cluster.zscore_columns(cat, EXPLORE_6)
    return cluster.pca_scores(z, EXPLORE_6, 2)


def user_shares(history: DataFrame, labels: DataFrame, k: int = TRACK_K) -> DataFrame:
    """Per user: share (percent) of plays in each track cluster over clustered tracks, one column per cluster.

    Users without plays have no shares and are left out.
    """
    plays = distinct_history(history).select("user_id", "track_id", F.coalesce(F.col("playcount"), F.lit(0)).alias("p"))
    joined = plays.join(labels.select("track_id", "cluster"), "track_id")
    agg = joined.groupBy("user_id").agg(F.sum("p").alias("total"),
                                        *[F.sum(F.when(F.col("cluster") == i, F.col("p"))).alias(f"s{i}") for i in range(k)])
    return agg.where("total > 0").select("user_id", *[
        (F.lit(100.0) * F.coalesce(F.col(f"s{i}"), F.lit(0)) / F.col("total")).alias(f"share_{i}") for i in range(k)])


@dataclass
class Segmentation:
    users: DataFrame          # user_id, user_cluster, top_cluster, diversity, share_0..
    tracks: TrackClusters


def segment_users(history: DataFrame, tracks: DataFrame, user_k: int = USER_K, starts: int = 10,
                  seed: int = 42) -> Segmentation:
    """Track clusters, then k-means of users on z-scored cluster shares, with diversity and top cluster."""
    tc = track_clusters(tracks, TRACK_K, starts, seed)
    # Written once: otherwise each use would go through the history again.
    shares = materialize(user_shares(history, tc.labels), "user_shares")
    share_cols = [f"share_{i}" for i in range(TRACK_K)]
    z, _ = cluster.zscore_columns(shares, share_cols)
    zcols = [F.col(c).alias(f"z_{c}") for c in share_cols]
    feats = cluster.assemble(z.select("user_id", *zcols), [f"z_{c}" for c in share_cols])
    model = cluster.best_kmeans(feats, user_k, starts, seed)
    assigned = model.transform(feats).select("user_id", F.col("prediction").cast("int").alias("user_cluster"))
    p = [F.col(c) / 100.0 for c in share_cols]
    diversity = sum((F.when(x > 0, -x * F.log2(x)).otherwise(F.lit(0.0)) for x in p[1:]),
                    F.when(p[0] > 0, -p[0] * F.log2(p[0])).otherwise(F.lit(0.0)))
    top = F.sort_array(F.array(*[F.struct((-F.col(c)).alias("neg"), F.lit(i).alias("i"))
                                 for i, c in enumerate(share_cols)]))[0]["i"]
    users = shares.join(assigned, "user_id").select("user_id", "user_cluster", top.alias("top_cluster"),
                                                    diversity.alias("diversity"), *share_cols)
    return Segmentation(materialize(users, "user_segments"), tc)


def user_cluster_profiles(seg: Segmentation) -> DataFrame:
    """Per user cluster: size, top three track clusters by mean share, union of their top genres, mean diversity."""
    share_cols = [f"share_{i}" for i in range(TRACK_K)]
    agg = seg.users.groupBy("user_cluster").agg(F.count("*").alias("size"), F.avg("diversity").alias("mean_diversity"),
                                                *[F.avg(c).alias(c) for c in share_cols])
    ranked = F.sort_array(F.array(*[F.struct((-F.col(c)).alias("neg"), F.lit(i).alias("i"))
                                    for i, c in enumerate(share_cols)]))
    tops = agg.select("user_cluster", "size", "mean_diversity",
                      F.transform(F.slice(ranked, 1, 3), lambda e: e["i"]).alias("top_clusters"))
    # One row per track cluster (k rows): broadcast.
    genres = F.broadcast(cluster_profile(seg.tracks.labels).select(F.col("cluster"), "top_genres"))
    exploded = tops.select("user_cluster", F.posexplode("top_clusters").alias("pos", "cluster"))
    union = (exploded.join(genres, "cluster").select("user_cluster", "pos", F.posexplode("top_genres").alias("gpos", "g"))
             .groupBy("user_cluster").agg(F.sort_array(F.collect_list(F.struct("pos", "gpos", "g"))).alias("gl")))
    return tops.join(union, "user_cluster", "left").select(
        "user_cluster", "size", "top_clusters",
        F.array_distinct(F.transform("gl", lambda e: e["g"])).alias("top_genres"), "mean_diversity")


def user_segmentation(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Listener clusters over track-cluster play shares; writes track labels and both profile tables."""
    seg = segment_users(load(spark, base, "history"), load(spark, base, "tracks"))
    out = out_path or f"{work_dir(spark, 'user_segmentation')}/{uuid.uuid4().hex}"
    write_table(seg.tracks.labels.select("track_id", "cluster"), f"{out}/track_clusters")
    write_table(cluster_profile(seg.tracks.labels), f"{out}/track_cluster_profiles")
    write_table(user_cluster_profiles(seg), f"{out}/user_cluster_profiles")
    return seg.users.select("user_id", "user_cluster", "top_cluster", "diversity")


def user_cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Size, top track clusters, their genres and mean diversity of each listener cluster."""
    return user_cluster_profiles(segment_users(load(spark, base, "history"), load(spark, base, "tracks")))


# Base rates of the cluster priors, in percent, in band / gender / region order.
CLUSTER_BASE_AGE = [31.51, 31.41, 15.0, 10.0, 8.0, 4.0]
CLUSTER_BASE_GENDER = {"Female": 56.0, "Male": 44.0}
REGIONS = ["Europe", "North America", "Latin America", "Rest of World"]
CLUSTER_BASE_REGION = [27.0, 28.0, 22.0, 23.0]
# (genre words of which any must be among the cluster's top genres, attribute, index or value, multiplier)
CLUSTER_RULES: list[tuple[list[str], str, object, float]] = [
    (["hip hop", "rap", "dance", "electronic"], "age", 0, 1.3),
    (["hip hop", "rap", "dance", "electronic"], "age", 1, 1.2),
    (["rock", "indie", "alternative"], "age", 1, 1.15),
    (["rock", "indie", "alternative"], "age", 2, 1.2),
    (["jazz", "classical", "folk"], "age", 3, 1.3),
    (["jazz", "classical", "folk"], "age", 4, 1.3),
    (["jazz", "classical", "folk"], "age", 5, 1.5),
    (["hip hop", "rap", "rock"], "gender", "Male", 1.15),
    (["pop", "dance"], "gender", "Female", 1.1),
    (["hip hop", "rap", "r&b"], "region", 1, 1.2),
    (["electronic", "dance"], "region", 0, 1.2),
    (["latin"], "region", 2, 1.5),
]
HIGH_DIVERSITY_AGE = [25.0, 25.0, 15.0, 15.0, 10.0, 10.0]


def segment_priors_rows(profiles: list) -> list[tuple]:
    """(user_cluster, attribute, value, probability) from base rates, genre rules and the diversity override."""
    rows = []
    for p in profiles:
        genres = set(p["top_genres"] or [])
        age = list(CLUSTER_BASE_AGE)
        gender = dict(CLUSTER_BASE_GENDER)
        region = list(CLUSTER_BASE_REGION)
        for words, attr, idx, mult in CLUSTER_RULES:
            if genres.intersection(words):
                if attr == "age":
                    age[idx] *= mult
                elif attr == "gender":
                    gender[idx] *= mult
                else:
                    region[idx] *= mult
        if p["mean_diversity"] is not None and p["mean_diversity"] > 2.5:
            age = list(HIGH_DIVERSITY_AGE)
        for vals, labels, attr in ((age, AGE_BAND_LABELS, "age"), (list(gender.values()), list(gender), "gender"),
                                   (region, REGIONS, "region")):
            total = sum(vals)
            rows += [(p["user_cluster"], attr, lab, v / total) for lab, v in zip(labels, vals)]
    return rows


def segment_priors(spark: SparkSession, base: str) -> DataFrame:
    """Age, gender and region probabilities of each listener cluster."""
    profiles = user_cluster_profile(spark, base).collect()
    return spark.createDataFrame(segment_priors_rows(profiles),
                                 "user_cluster int, attribute string, value string, probability double")


def segment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean genre entropy per age band and listener counts per (gender, top genre)."""
    history, tracks = load(spark, base, "history"), load(spark, base, "tracks")
    div = taste_ops.user_genre_diversity(history, tracks)
    top = taste_ops.user_family_shares(history, tracks).select("user_id", "top_genre")
    people = latest_listeners(load(spark, base, "listeners")).select("user_id", "age", "gender")
    joined = div.join(top, "user_id").join(people, "user_id")
    ages = (joined.select(age_band(F.col("age")).alias("grp"), "entropy").where(F.col("grp").isNotNull())
            .groupBy("grp").agg(F.count("*").alias("users"), F.avg("entropy").alias("value"))
            .select(F.lit("age_group").alias("kind"), "grp", "users", "value"))
    gg = (joined.select(F.concat(F.coalesce(F.col("gender"), F.lit("null")), F.lit("|"), F.col("top_genre")).alias("grp"))
          .groupBy("grp").agg(F.count("*").alias("users"))
          .select(F.lit("gender_genre").alias("kind"), "grp", "users", F.col("users").cast("double").alias("value")))
    return ages.unionByName(gg)




SEGMENT_SUMMARY_SQL = """WITH {cte},
e AS (SELECT u.user_id, coalesce(sum(CASE WHEN u.total > 0 AND f.plays > 0 THEN -(f.plays / u.total) * log2(f.plays / u.total) END), 0.0)
  AS entropy FROM u JOIN f USING (user_id) GROUP BY u.user_id),
ll AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn
  FROM listeners) WHERE rn = 1),
j AS (SELECT e.user_id, e.entropy, t.top_genre, ll.age, ll.gender FROM e JOIN t USING (user_id) JOIN ll USING (user_id))
SELECT 'age_group' AS kind, {band} AS grp, count(*) AS users, avg(entropy) AS value FROM j
  WHERE {band} IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'gender_genre', coalesce(gender, 'null') || '|' || top_genre, count(*), count(*)::DOUBLE FROM j GROUP BY 2""".format(cte=FAMILY_PLAYS_SQL.strip()[len("WITH "):], band=AGE_BAND_CASE_SQL)
