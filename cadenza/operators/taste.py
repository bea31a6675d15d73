"""Listener taste profiles: genre-family shares, top family, diversity and weighted audio means.

All of a user's family sums come out of one hash aggregate keyed by user, with one
conditional sum per family. Spark combines it map-side, so a very heavy user costs no
more shuffle than a light one, and no per-user window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.genres import TAG_FAMILIES, primary_genre
from cadenza.operators.catalog import catalogue_view, distinct_history
from cadenza.sources.tables import AUDIO_FEATURES


def counted_plays(history: DataFrame, tracks: DataFrame, track_columns: list[str]) -> DataFrame:
    """Distinct history rows with a play count and a catalogued track, joined to track columns."""
    cat = catalogue_view(tracks).select("track_id", *track_columns)
    rows = distinct_history(history).where(F.col("playcount").isNotNull())
    return rows.join(cat, "track_id", "inner")


def family_sums(plays: DataFrame, family_col: str = "family", families: list[str] = TAG_FAMILIES) -> DataFrame:
    """One row per user: total plays and, per family, plays (null when the user has no row in it)."""
    aggs = [F.sum("playcount").alias("total_playcount")]
    aggs += [F.sum(F.when(F.col(family_col) == f, F.col("playcount"))).alias(f"fam_{f}") for f in families]
    return plays.groupBy("user_id").agg(*aggs)


def _top_family(families: list[str]):
    # Largest plays first, ties to the alphabetically first family, among families with rows.
    cands = F.array_compact(F.array(*[
        F.when(F.col(f"fam_{f}").isNotNull(), F.struct((-F.col(f"fam_{f}")).alias("neg"), F.lit(f).alias("family")))
        for f in families]))
    return F.sort_array(cands)[0]["family"]


def _share(plays_col, total_col):
    return F.when(total_col == 0, F.lit(0.0)).otherwise(F.lit(100.0) * plays_col / total_col)


def user_family_shares(history: DataFrame, tracks: DataFrame, null_label: str = "unknown") -> DataFrame:
    """Wide per-user table: ``total_playcount``, ``top_genre`` and ``fam_<family>`` plays."""
    plays = counted_plays(history, tracks, ["tags"]).select(
        "user_id", "playcount", primary_genre(F.col("tags"), null_label).alias("family"))
    wide = family_sums(plays)
    return wide.withColumn("top_genre", _top_family(TAG_FAMILIES))


def user_genre_profile(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Long per-(user, family) shares with the user's top family and total plays.

    A row is kept when the family has plays above 0 or is the user's top family.
    """
    wide = user_family_shares(history, tracks)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("family"), F.col(f"fam_{f}").alias("plays")) for f in TAG_FAMILIES]))
    long = wide.select("user_id", "total_playcount", "top_genre", stack.alias("e"))
    return (long.where((F.col("e.plays") > 0) | (F.col("e.family") == F.col("top_genre")))
            .select("user_id", F.col("e.family").alias("family"),
                    _share(F.coalesce(F.col("e.plays"), F.lit(0)), F.col("total_playcount")).alias("share"),
                    "top_genre", F.col("total_playcount").cast("bigint").alias("total_playcount")))


def genre_preference_matrix(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """User × family share table, 0 where the user never played the family."""
    wide = user_family_shares(history, tracks)
    return wide.select("user_id", *[
        _share(F.coalesce(F.col(f"fam_{f}"), F.lit(0)), F.col("total_playcount")).alias(f) for f in TAG_FAMILIES])


def user_genre_diversity(history: DataFrame, tracks: DataFrame, min_pct: float = 5.0) -> DataFrame:
    """Entropy (bits) of family shares and the number of families strictly above ``min_pct`` percent."""
    wide = user_family_shares(history, tracks)
    total = F.col("total_playcount")
    terms, counts = [], []
    for f in TAG_FAMILIES:
        p = F.coalesce(F.col(f"fam_{f}"), F.lit(0)) / total
        terms.append(F.when((total > 0) & (p > 0), -p * F.log2(p)).otherwise(F.lit(0.0)))
        counts.append(F.when(F.lit(100.0) * F.coalesce(F.col(f"fam_{f}"), F.lit(0)) > F.lit(min_pct) * total, 1)
                      .otherwise(0))
    entropy = terms[0]
    for t in terms[1:]:
        entropy = entropy + t
    diversity = counts[0]
    for c in counts[1:]:
        diversity = diversity + c
    return wide.select("user_id", entropy.alias("entropy"), diversity.cast("int").alias("genre_diversity"))


def weighted_feature_means(plays: DataFrame, by: str, weight: str, cols: list[str],
                           skip_null_weights: bool = False) -> DataFrame:
    """Σ(w·x) / Σ w per group; by default a null x keeps its weight in the denominator, and 0/0 gives 0."""
    aggs = []
    for c in cols:
        num = F.sum(F.col(weight) * F.col(c))
        den = F.sum(F.when(F.col(c).isNotNull(), F.col(weight))) if skip_null_weights else F.sum(F.col(weight))
        aggs.append(F.coalesce(F.try_divide(F.coalesce(num, F.lit(0)).cast("double"), den.cast("double")),
                               F.lit(0.0)).alias(f"avg_{c}"))
    return plays.groupBy(by).agg(*aggs)


def weighted_audio_means(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Play-weighted mean of each of the 12 audio features per user."""
    plays = counted_plays(history, tracks, AUDIO_FEATURES)
    return weighted_feature_means(plays, "user_id", "playcount", AUDIO_FEATURES)


def listener_profile(history: DataFrame, tracks: DataFrame, min_pct: float = 5.0) -> DataFrame:
    """One row per user: percent of plays in each family, top family, diversity, total plays, weighted audio means.

    All of it comes out of one join and one aggregate. A user with 0 plays gets zeros, and the first family as top.
    """
    plays = counted_plays(history, tracks, ["tags", *AUDIO_FEATURES])
    total, weight = F.sum("playcount"), F.col("playcount")
    means = [F.coalesce(F.try_divide(F.sum(weight * F.col(c)).cast("double"), total.cast("double")), F.lit(0.0)).alias(f"avg_{c}")
             for c in AUDIO_FEATURES]
    family = primary_genre(F.col("tags"), "unknown")
    wide = plays.withColumn("family", family).groupBy("user_id").agg(
        total.alias("total_playcount"), *[F.sum(F.when(F.col("family") == f, weight).otherwise(0)).alias(f) for f in TAG_FAMILIES], *means)
    shares = wide.withColumns({f: _share(F.col(f), F.col("total_playcount")) for f in TAG_FAMILIES})
    ranked = F.array(*[F.struct((-F.col(f)).alias("neg"), F.lit(f).alias("family")) for f in TAG_FAMILIES])
    diversity = sum((F.when(F.col(f) > min_pct, 1).otherwise(0) for f in TAG_FAMILIES[1:]), F.when(F.col(TAG_FAMILIES[0]) > min_pct, 1).otherwise(0))
    return shares.select("user_id", *TAG_FAMILIES, F.array_min(ranked)["family"].alias("top_genre"), diversity.cast("int").alias("genre_diversity"),
                         "total_playcount", *[f"avg_{c}" for c in AUDIO_FEATURES])
