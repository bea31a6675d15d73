"""Listener demographic priors from taste, synthetic demographic draws, and checks against real profiles.

Priors are per-user arrays built with column expressions from the user's top genre family
and play-weighted audio means. Draws use keyed uniforms (seed, purpose, user), so a user's
synthetic row does not depend on partitioning and is the same on every run. Every drawn
row carries ``synthetic = true``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.bands import AGE_BAND_LABELS, AGE_BANDS, age_band
from cadenza.functions.ids import clip, keyed_uniform
from cadenza.operators import taste as taste_ops
from cadenza.operators.catalog import latest_listeners
from cadenza.sources.tables import load

REGIONS = ["Europe", "North America", "Latin America", "Rest of World"]
GENDERS = ["Male", "Female"]

# Priors in percent per top genre family: age bands (18-24 ... 65-100), (Male, Female), regions
# (Europe, North America, Latin America, Rest of World).
GENRE_PRIORS: dict[str, tuple[list[float], list[float], list[float]]] = {
    "rock": ([15, 30, 25, 15, 10, 5], [60, 40], [35, 35, 15, 15]),
    "electronic": ([40, 35, 15, 5, 3, 2], [60, 40], [40, 25, 15, 20]),
    "hip_hop": ([45, 30, 15, 5, 3, 2], [55, 45], [20, 45, 20, 15]),
    "pop": ([35, 30, 15, 10, 5, 5], [35, 65], [30, 30, 20, 20]),
    "classical": ([10, 15, 15, 20, 20, 20], [48, 52], [40, 30, 10, 20]),
    "jazz": ([5, 15, 20, 25, 20, 15], [55, 45], [30, 40, 15, 15]),
    "folk": ([15, 20, 20, 20, 15, 10], [45, 55], [35, 40, 10, 15]),
    "latin": ([30, 30, 20, 10, 5, 5], [40, 60], [15, 20, 55, 10]),
    "rb_soul": ([20, 25, 25, 15, 10, 5], [45, 55], [20, 45, 20, 15]),
    "country": ([15, 20, 25, 20, 15, 5], [48, 52], [15, 60, 15, 10]),
    "religious": ([15, 20, 20, 20, 15, 10], [45, 55], [25, 35, 25, 15]),
    "other": ([30, 30, 15, 10, 10, 5], [50, 50], [27, 28, 22, 23]),
    "unknown": ([30, 30, 15, 10, 10, 5], [50, 50], [27, 28, 22, 23]),
}

# Countries drawn uniformly within each region.
REGION_COUNTRIES: dict[str, list[str]] = {
    "Europe": ["UK", "Germany", "France", "Spain", "Italy", "Sweden", "Netherlands", "Poland"],
    "North America": ["USA", "Canada"],
    "Latin America": ["Brazil", "Mexico", "Argentina", "Colombia", "Chile"],
    "Rest of World": ["Japan", "Australia", "India", "South Korea", "South Africa", "UAE"],
}

# Audio rules on the user's weighted means: (feature, threshold, attribute, positions, multiplier); they stack.
AUDIO_RULES: list[tuple[str, float, str, list[int], float]] = [
    ("energy", 0.7, "age", [0, 1], 1.2),
    ("valence", 0.6, "gender", [1], 1.1),
    ("danceability", 0.7, "region", [2], 1.2),
    ("danceability", 0.7, "region", [0], 1.1),
    ("acousticness", 0.7, "age", [3, 4, 5], 1.15),
    ("speechiness", 0.3, "age", [0, 1], 1.2),
    ("speechiness", 0.3, "region", [1], 1.1),
]

_SIZES = {"age": 6, "gender": 2, "region": 4}
_PART = {"age": 0, "gender": 1, "region": 2}


def _prior(genre: Column, attr: str, i: int) -> Column:
    expr = None
    for g, parts in GENRE_PRIORS.items():
        v = F.lit(float(parts[_PART[attr]][i]))
        expr = F.when(genre == g, v) if expr is None else expr.when(genre == g, v)
    return expr.otherwise(F.lit(float(GENRE_PRIORS["other"][_PART[attr]][i])))


def prior_arrays(profile: DataFrame) -> DataFrame:
    """user_id with normalised ``age``, ``gender`` and ``region`` probability arrays.

    ``profile`` has user_id, top_genre and avg_<feature> columns.
    """
    out = []
    for attr, n in _SIZES.items():
        vals = []
        for i in range(n):
            v = _prior(F.col("top_genre"), attr, i)
            for feat, thr, a, pos, mult in AUDIO_RULES:
                if a == attr and i in pos:
                    v = v * F.when(F.col(f"avg_{feat}") > thr, F.lit(mult)).otherwise(F.lit(1.0))
            vals.append(v)
        total = vals[0]
        for v in vals[1:]:
            total = total + v
        out.append(F.array(*[v / total for v in vals]).alias(attr))
    return profile.select("user_id", *out)


def user_profiles(history: DataFrame, tracks: DataFrame) -> DataFrame:
    top = taste_ops.user_family_shares(history, tracks).select("user_id", "top_genre")
    means = taste_ops.weighted_audio_means(history, tracks)
    return top.join(means, "user_id")


def priors_long(arrays: DataFrame) -> DataFrame:
    labels = {"age": AGE_BAND_LABELS, "gender": GENDERS, "region": REGIONS}
    entries = [F.struct(F.lit(attr).alias("attribute"), F.lit(lab).alias("value"), F.col(attr)[i].alias("probability"))
               for attr, labs in labels.items() for i, lab in enumerate(labs)]
    return arrays.select("user_id", F.explode(F.array(*entries)).alias("e")).select("user_id", "e.*")


def listener_demographic_priors(spark: SparkSession, base: str) -> DataFrame:
    """Per user: age band, gender and region probabilities from top-genre priors and audio rules."""
    return priors_long(prior_arrays(user_profiles(load(spark, base, "history"), load(spark, base, "tracks"))))


def _draw(probs: Column, u: Column, labels: list[str]) -> Column:
    """Label whose cumulative probability first reaches u (the last label absorbs rounding)."""
    expr = None
    cum = F.lit(0.0)
    for i, lab in enumerate(labels[:-1]):
        cum = cum + probs[i]
        expr = F.when(u <= cum, F.lit(lab)) if expr is None else expr.when(u <= cum, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def draw_demographics(arrays: DataFrame, seed: int = 42) -> DataFrame:
    """One synthetic (age_group, age, gender, region, country) per user, drawn from its arrays."""
    uid = F.col("user_id")
    band = _draw(F.col("age"), keyed_uniform(seed, "age_group", uid), AGE_BAND_LABELS)
    gender = _draw(F.col("gender"), keyed_uniform(seed, "gender", uid), GENDERS)
    region = _draw(F.col("region"), keyed_uniform(seed, "region", uid), REGIONS)
    lo = F.element_at(F.create_map(*[x for b, l_, _h in AGE_BANDS for x in (F.lit(b), F.lit(l_))]), F.col("age_group"))
    hi = F.element_at(F.create_map(*[x for b, _l, h in AGE_BANDS for x in (F.lit(b), F.lit(h))]), F.col("age_group"))
    age = (lo + F.floor(keyed_uniform(seed, "age", uid) * (hi - lo + 1))).cast("int")
    countries = F.create_map(*[x for r, cs in REGION_COUNTRIES.items()
                               for x in (F.lit(r), F.array(*[F.lit(c) for c in cs]))])
    clist = F.element_at(countries, F.col("region"))
    country = F.element_at(clist, (F.floor(keyed_uniform(seed, "country", uid) * F.size(clist)) + 1).cast("int"))
    return (arrays.select("user_id", band.alias("age_group"), gender.alias("gender"), region.alias("region"))
            .select("user_id", "age_group", age.alias("age"), "gender", "region", country.alias("country"),
                    F.lit(True).alias("synthetic")))


def assign_listener_demographics(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Synthetic age, gender, region and country per user drawn from their priors (labelled synthetic)."""
    arrays = prior_arrays(user_profiles(load(spark, base, "history"), load(spark, base, "tracks")))
    return draw_demographics(arrays, seed)


# Expected shares: the unweighted mean of the genre priors over the 13 families, in percent.
EXPECTED_AGE_PCT = [sum(p[0][i] for p in GENRE_PRIORS.values()) / len(GENRE_PRIORS) for i in range(6)]
EXPECTED_GENDER_PCT = [sum(p[1][i] for p in GENRE_PRIORS.values()) / len(GENRE_PRIORS) for i in range(2)]


def demographic_distribution_check(spark: SparkSession, base: str) -> DataFrame:
    """Actual age-band and gender shares of listeners next to the shares the genre priors expect."""
    people = latest_listeners(load(spark, base, "listeners"))
    g = F.trim(F.col("gender"))
    wide = people.agg(
        F.count(age_band(F.col("age"))).alias("n_age"),
        *[F.count(F.when(age_band(F.col("age")) == b, 1)).alias(f"a{i}") for i, b in enumerate(AGE_BAND_LABELS)],
        F.count(F.when(g.isin(GENDERS), 1)).alias("n_gender"),
        *[F.count(F.when(g == v, 1)).alias(f"g{i}") for i, v in enumerate(GENDERS)])
    entries = []
    for i, b in enumerate(AGE_BAND_LABELS):
        entries.append(("age", b, F.col(f"a{i}"), F.col("n_age"), EXPECTED_AGE_PCT[i]))
    for i, v in enumerate(GENDERS):
        entries.append(("gender", v, F.col(f"g{i}"), F.col("n_gender"), EXPECTED_GENDER_PCT[i]))
    structs = []
    for attr, val, cnt, tot, exp in entries:
        actual = F.when(tot > 0, F.lit(100.0) * cnt / tot).otherwise(F.lit(0.0))
        structs.append(F.struct(F.lit(attr).alias("attribute"), F.lit(val).alias("value"), actual.alias("actual_pct"),
                                F.lit(exp).alias("expected_pct"), (actual - F.lit(exp)).alias("diff")))
    return wide.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


# (lowest age, highest age, mean, std) of synthetic monthly hours.
HOURS_BY_AGE: list[tuple[int, int, float, float]] = [(13, 24, 30.0, 3.0), (25, 34, 24.0, 3.0), (35, 44, 20.0, 2.0),
                                                     (45, 100, 15.0, 2.0)]


def keyed_normal(seed: int, purpose: str, key: Column) -> Column:
    """Standard normal draw from two keyed uniforms (Box-Muller)."""
    u1 = keyed_uniform(seed, purpose + ":1", key)
    u2 = keyed_uniform(seed, purpose + ":2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def impute_monthly_hours(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Synthetic monthly listening hours per listener by age segment, clipped to [5, 60]."""
    people = latest_listeners(load(spark, base, "listeners"))
    age = F.col("age")
    mean = std = None
    for lo, hi, m, s in HOURS_BY_AGE:
        cond = (age >= lo) & (age <= hi)
        mean = F.when(cond, F.lit(m)) if mean is None else mean.when(cond, F.lit(m))
        std = F.when(cond, F.lit(s)) if std is None else std.when(cond, F.lit(s))
    boost = F.when((F.trim(F.col("gender")) == "Female") & (age < 25), F.lit(1.2)).otherwise(F.lit(1.0))
    hours = (mean + std * keyed_normal(seed, "monthly_hours", F.col("user_id"))) * boost
    return people.select("user_id", clip(hours, 5.0, 60.0).alias("monthly_hours"))
