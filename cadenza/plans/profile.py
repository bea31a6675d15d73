"""Profiling and report jobs: null and cardinality counts, summaries, histograms, fences, top-k.

Summaries are single aggregates over the table whose one wide row is stacked into one row
per column. Statistics that a row-level expression needs (means, fences, bounds) are a
handful of numbers collected from such an aggregate and inlined as literals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.bands import age_band
from cadenza.functions.ids import clip
from cadenza.operators.catalog import catalogue_view, latest_listeners
from cadenza.operators.stats import column_quantiles, grouped_quantiles, iqr_fences, mean_and_pop_std, pairwise_moments, stack
from cadenza.plans.tagging import AGE_BAND_CASE_SQL, LATEST_LISTENERS_CTE_SQL
from cadenza.plans.taste import CATALOGUE_CTE_SQL
from cadenza.sources.tables import AUDIO_FEATURES, CONTINUOUS_9, load, materialize, work_dir, write_table

_TRACK_ALL = ["track_id", "name", "artist", "preview_url", "external_id", "tags", "genre", "year", "duration_ms",
              "playcount", *AUDIO_FEATURES]


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls and their percentage of rows for every column, in one pass."""
    wide = df.agg(F.count("*").alias("__rows"),
                  *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
    return (wide.select("__rows", stack([(c, F.col(c)) for c in df.columns], "column_name", "nulls").alias("e"))
            .select(F.col("e.column_name").alias("column_name"), F.col("e.nulls").alias("nulls"),
                    F.when(F.col("__rows") == 0, F.lit(0.0))
                    .otherwise(F.lit(100.0) * F.col("e.nulls") / F.col("__rows")).alias("pct")))


def null_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Null counts per catalogue column."""
    return null_profile(load(spark, base, "tracks"))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('danceability', 'energy', 'loudness', 'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo') else ''}) AS nulls, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('danceability', 'energy', 'loudness', 'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo') else ''}) / count(*) AS pct FROM tracks"
    for c in _TRACK_ALL)

_CARD_COLS = ["user_id", "music_id", "music", "artist_name"]


def cardinality_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, distinct non-null values and repeated non-null values per column."""
    aggs = [F.count("*").alias("__rows")]
    for c in cols:
        aggs += [F.count(c).alias(f"nn_{c}"), F.countDistinct(c).alias(f"d_{c}")]
    wide = df.agg(*aggs)
    e = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"nn_{c}").alias("nn"), F.col(f"d_{c}").alias("d"))
                            for c in cols])).alias("e")
    return wide.select("__rows", e).select(
        F.col("e.c").alias("column_name"), F.col("__rows").alias("rows"), F.col("e.d").alias("distinct"),
        (F.col("e.nn") - F.col("e.d")).alias("repeated"))


def cardinality_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Cardinality of the key columns of the raw export."""
    return cardinality_profile(load(spark, base, "listening_raw"), _CARD_COLS)


CARDINALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(DISTINCT {c}) AS distinct, "
    f"count({c}) - count(DISTINCT {c}) AS repeated FROM listening_raw" for c in _CARD_COLS)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    aggs, quartiles = [], column_quantiles(df, cols, [0.25, 0.5, 0.75])
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"m_{c}"), F.stddev_samp(x).alias(f"s_{c}"),
                 F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}"),
                 F.array(*[F.lit(q).cast("double") for q in quartiles[c]]).alias(f"q_{c}")]
    wide = df.agg(*aggs)
    e = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("count"), F.col(f"m_{c}").alias("mean"),
        F.col(f"s_{c}").alias("std"), F.col(f"lo_{c}").alias("min"), F.col(f"q_{c}")[0].alias("q1"),
        F.col(f"q_{c}")[1].alias("median"), F.col(f"q_{c}")[2].alias("q3"), F.col(f"hi_{c}").alias("max"))
        for c in cols])).alias("e")
    return wide.select(e).select("e.*")


def describe_audio(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of the 12 audio features."""
    return describe(load(spark, base, "tracks"), AUDIO_FEATURES)


DESCRIBE_AUDIO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max "
    f"FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x FROM tracks)"
    for c in AUDIO_FEATURES)


def year_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tracks per release year and their share of tracks with a year."""
    tracks = load(spark, base, "tracks").where(F.col("year").isNotNull())
    counts = tracks.groupBy("year").agg(F.count("*").alias("tracks"))
    # One row per distinct year: the total over them is a tiny single-partition window.
    return counts.select("year", "tracks",
                         (F.lit(100.0) * F.col("tracks") / F.sum("tracks").over(Window.partitionBy())).alias("pct"))


YEAR_COUNTS_SQL = """SELECT year, count(*) AS tracks, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM tracks WHERE year IS NOT NULL GROUP BY year"""


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over non-null values; the last bin is closed; every bin appears."""
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("m"), F.max("x").alias("M")).first()
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if bounds["m"] is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("tracks"))
    m, big_m = float(bounds["m"]), float(bounds["M"])
    w = (big_m - m) / bins
    idx = (F.lit(0) if w == 0 else
           F.least(F.floor((F.col("x") - F.lit(m)) / F.lit(w)), F.lit(bins - 1)).cast("int"))
    counts = vals.select(idx.alias("bin")).groupBy("bin").agg(F.count("*").alias("tracks"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(m) + F.col("bin") * F.lit(w)).alias("lower"),
                    (F.lit(m) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
                    F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks")))


def tempo_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """30-bin equal-width histogram of tempo."""
    return histogram(load(spark, base, "tracks"), "tempo", bins)


TEMPO_HISTOGRAM_SQL = """
WITH v AS (SELECT tempo AS x FROM tracks WHERE tempo IS NOT NULL AND NOT isnan(tempo)),
b AS (SELECT min(x) AS m, max(x) AS mx, (max(x) - min(x)) / 30 AS w FROM v),
c AS (SELECT CASE WHEN b.w = 0 THEN 0 ELSE least(floor((v.x - b.m) / b.w), 29)::INTEGER END AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT r.bin, b.m + r.bin * b.w AS lower, b.m + (r.bin + 1) * b.w AS upper, coalesce(c.n, 0)::BIGINT AS tracks
FROM (SELECT range::INTEGER AS bin FROM range(30)) r CROSS JOIN b LEFT JOIN c USING (bin)"""


def box_stats_by(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the 1.5·IQR fences) and outlier counts per group."""
    rows = materialize(df.select(group, F.col(value).cast("double").alias("x")).where(
        F.col(group).isNotNull() & F.col("x").isNotNull()), "box_stats")  # read once for each step of the selection
    q = grouped_quantiles(rows, group, "x", [0.25, 0.5, 0.75]).select(
        group, F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"))
    q = q.withColumn("lo", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))) \
         .withColumn("hi", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    per = rows.join(q, group).groupBy(group).agg(
        F.min(F.when(F.col("x") >= F.col("lo"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("hi"), F.col("x"))).alias("whisker_high"),
        F.count(F.when((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi")), 1)).alias("outliers"))
    return q.join(per, group).select(group, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def hours_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of monthly hours per age band, latest profile per listener."""
    latest = latest_listeners(load(spark, base, "listeners"))
    return box_stats_by(latest.select(age_band(F.col("age")).alias("age_group"), "monthly_hours"),
                        "age_group", "monthly_hours")


HOURS_BOX_STATS_SQL = f"""WITH {LATEST_LISTENERS_CTE_SQL},
r AS (SELECT {AGE_BAND_CASE_SQL} AS age_group, monthly_hours AS x FROM ll
      WHERE monthly_hours IS NOT NULL AND NOT isnan(monthly_hours)),
q AS (SELECT age_group, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM r WHERE age_group IS NOT NULL GROUP BY age_group)
SELECT q.age_group, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN r USING (age_group) GROUP BY q.age_group, q1, median, q3"""

_CORR_COLS = [*AUDIO_FEATURES, "playcount"]


def pairwise_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r and pair count for each ordered pair of distinct columns, pairwise complete.

    One pass for the means and one for the centred pairwise moments; a zero deviation or
    fewer than two rows gives null. The result has c·(c−1) rows.
    """
    import math

    mom = pairwise_moments(df, cols)
    rows = []
    for a, ca in enumerate(cols):
        for b, cb in enumerate(cols):
            if a == b:
                continue
            n = mom["n"][a, b]
            r = None
            if n >= 2:
                cov = mom["sxy"][a, b] - mom["sx"][a, b] * mom["sy"][a, b] / n
                va = mom["sxx"][a, b] - mom["sx"][a, b] ** 2 / n
                vb = mom["syy"][a, b] - mom["sy"][a, b] ** 2 / n
                if va > 0 and vb > 0:
                    r = float(max(-1.0, min(1.0, cov / math.sqrt(va * vb))))
            rows.append((ca, cb, int(round(n)), r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")


def audio_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations among the audio features and the catalogue play count."""
    return pairwise_correlations(load(spark, base, "tracks"), _CORR_COLS)


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"


AUDIO_CORRELATIONS_SQL = "WITH t AS (SELECT " + ", ".join(f"{_nn(c)} AS {c}" for c in _CORR_COLS) + " FROM tracks)\n" + \
    " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL "
        f"WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
        f"ELSE greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) * "
        f"stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL)))) END AS r FROM t"
        for a in _CORR_COLS for b in _CORR_COLS if a != b)


def top_tracks(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most-played (title, artist) pairs over distinct history joined to the catalogue."""
    history = load(spark, base, "history").dropDuplicates()
    cat = catalogue_view(load(spark, base, "tracks")).select("track_id", "name", "artist")
    plays = (history.join(cat, "track_id").groupBy("name", "artist")
             .agg(F.sum(F.coalesce(F.col("playcount"), F.lit(0))).alias("plays")))
    return ranked_top(plays, [F.col("plays").desc(), F.col("name").asc_nulls_last(), F.col("artist").asc_nulls_last()],
                      k).select("rank", "name", "artist", F.col("plays").cast("bigint").alias("plays"))


def ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``; a distributed top-k, then a k-row sort."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


TOP_TRACKS_SQL = f"""WITH {CATALOGUE_CTE_SQL}, h AS (SELECT DISTINCT * FROM history),
p AS (SELECT c.name, c.artist, sum(coalesce(h.playcount, 0))::BIGINT AS plays FROM h JOIN cat c USING (track_id)
      GROUP BY c.name, c.artist)
SELECT * FROM (SELECT row_number() OVER (ORDER BY plays DESC, name ASC NULLS LAST, artist ASC NULLS LAST)::INTEGER AS rank,
  name, artist, plays FROM p) WHERE rank <= 10"""

_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def tag_pieces(tags) -> F.Column:
    """Non-empty comma-separated pieces of a tag string, trimmed of white space, case kept."""
    pieces = F.transform(F.split(tags, ","), lambda p: F.regexp_replace(p, _EDGE_SPACE, ""))
    return F.filter(pieces, lambda p: p != "")


def top_tags(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """The ``k`` most frequent individual tags of the catalogue."""
    tracks = load(spark, base, "tracks").where(F.col("tags").isNotNull())
    counts = tracks.select(F.explode(tag_pieces(F.col("tags"))).alias("tag")).groupBy("tag").agg(
        F.count("*").alias("occurrences"))
    return ranked_top(counts, [F.col("occurrences").desc(), F.col("tag").asc()], k).select("rank", "tag", "occurrences")


TOP_TAGS_SQL = r"""
WITH p AS (SELECT regexp_replace(unnest(string_split(tags, ',')), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS tag
           FROM tracks WHERE tags IS NOT NULL),
c AS (SELECT tag, count(*) AS occurrences FROM p WHERE tag <> '' GROUP BY tag)
SELECT * FROM (SELECT row_number() OVER (ORDER BY occurrences DESC, tag ASC)::INTEGER AS rank, tag, occurrences FROM c)
WHERE rank <= 15"""


def heavy_listeners(spark: SparkSession, base: str, k: int = 5, p: float = 0.95) -> DataFrame:
    """The ``k`` users strictly above the ``p`` quantile of per-user total plays."""
    history = load(spark, base, "history").dropDuplicates()
    totals = history.groupBy("user_id").agg(F.sum(F.coalesce(F.col("playcount"), F.lit(0))).alias("total_plays"))
    totals = materialize(totals, "listener_totals")  # read for the threshold and for the ranking
    threshold = column_quantiles(totals, ["total_plays"], [p])["total_plays"][0]
    above = totals.where(F.col("total_plays") > F.lit(threshold))
    return ranked_top(above, [F.col("total_plays").desc(), F.col("user_id").asc()], k).select(
        "rank", "user_id", F.col("total_plays").cast("bigint").alias("total_plays"),
        F.lit(threshold).cast("double").alias("threshold"))


HEAVY_LISTENERS_SQL = """
WITH t AS (SELECT user_id, sum(coalesce(playcount, 0))::BIGINT AS total_plays FROM (SELECT DISTINCT * FROM history)
           GROUP BY user_id),
q AS (SELECT quantile_cont(total_plays::DOUBLE, 0.95) AS threshold FROM t)
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_plays DESC, user_id ASC)::INTEGER AS rank, user_id, total_plays,
  threshold FROM t, q WHERE total_plays > threshold) WHERE rank <= 5"""


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Population z-scores of ``cols``; a constant column gives 0, null stays null."""
    stats = mean_and_pop_std(df, cols)
    out = []
    for c in df.columns:
        if c in cols:
            m, s = stats[c]
            if m is None:
                out.append(F.col(c).cast("double").alias(c))
            elif not s:
                out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def standardize_audio(spark: SparkSession, base: str) -> DataFrame:
    """Z-scores of the 9 continuous audio features."""
    return standardize(load(spark, base, "tracks").select("track_id", *CONTINUOUS_9), CONTINUOUS_9)


STANDARDIZE_AUDIO_SQL = "WITH t AS (SELECT track_id, " + ", ".join(f"{_nn(c)} AS {c}" for c in CONTINUOUS_9) + \
    " FROM tracks) SELECT track_id, " + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in CONTINUOUS_9) + " FROM t"


def cap_outliers(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Each value of ``cols`` clipped into its interquartile fences; null stays null."""
    fences = iqr_fences(df, cols, k)
    return df.select(*[clip(F.col(c), fences[c][2], fences[c][3]).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def cap_audio_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Continuous audio features clipped to their 1.5·IQR fences."""
    return cap_outliers(load(spark, base, "tracks").select("track_id", *CONTINUOUS_9), CONTINUOUS_9)


def _fence_cte(cols: list[str]) -> str:
    return "f AS (SELECT " + ", ".join(
        f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo_{c}, "
        f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi_{c}"
        for c in cols) + " FROM t)"


CAP_AUDIO_OUTLIERS_SQL = "WITH t AS (SELECT track_id, " + ", ".join(f"{_nn(c)} AS {c}" for c in CONTINUOUS_9) + \
    " FROM tracks), " + _fence_cte(CONTINUOUS_9) + " SELECT track_id, " + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL ELSE greatest(lo_{c}, least(hi_{c}, {c})) END AS {c}" for c in CONTINUOUS_9) + \
    " FROM t, f"


def audio_outliers(df: DataFrame, cols: list[str], k: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """(rows strictly outside each feature's fences, per-feature count and share of all rows)."""
    fences = iqr_fences(df, cols, k)
    entries = []
    for c in cols:
        q1, q3, lo, hi = fences[c]
        if lo is None:
            continue
        entries.append(F.when((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.struct(
            F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
            F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence"))))
    spark = df.sparkSession
    if not entries:
        empty = spark.createDataFrame([], "feature string, track_id string, value double, lower_fence double, "
                                          "upper_fence double")
        return empty, spark.createDataFrame([], "feature string, outliers bigint, pct double")
    rows = (df.select("track_id", F.explode(F.array_compact(F.array(*entries))).alias("e"))
            .select("e.feature", "track_id", "e.value", "e.lower_fence", "e.upper_fence"))
    total = df.count()
    report = rows.groupBy("feature").agg(F.count("*").alias("outliers")).withColumn(
        "pct", F.lit(100.0) * F.col("outliers") / F.lit(float(total)))
    return rows, report


def audio_outliers_job(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Tracks outside the 1.5·IQR fences of each continuous audio feature; writes the per-feature report."""
    rows, report = audio_outliers(load(spark, base, "tracks"), CONTINUOUS_9)
    write_table(report, report_path or f"{work_dir(spark, 'audio_outliers')}/{uuid.uuid4().hex}")
    return rows


AUDIO_OUTLIERS_SQL = "WITH t AS (SELECT track_id, " + ", ".join(f"{_nn(c)} AS {c}" for c in CONTINUOUS_9) + \
    " FROM tracks), " + _fence_cte(CONTINUOUS_9) + " " + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, track_id, {c} AS value, lo_{c} AS lower_fence, hi_{c} AS upper_fence FROM t, f "
        f"WHERE {c} < lo_{c} OR {c} > hi_{c}" for c in CONTINUOUS_9)
