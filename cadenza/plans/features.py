"""Feature and report jobs: tag vocabularies, TF-IDF, word vectors, encodings, catalogue/chart
overlap, calibration, distribution summaries, quality counts and play-count reweighting.

Vocabularies (top tags, TF-IDF terms, genre families) are bounded by their parameters and
are the only things collected; per-row work stays in expressions. TF-IDF and embeddings
are computed once per distinct tag text and joined back to rows, since both depend only
on the text.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import genres, text
from cadenza.functions.bands import recency_decay
from cadenza.functions.ids import round_half_even
from cadenza.operators.catalog import catalogue_view
from cadenza.operators.ids import global_positions
from cadenza.operators.stats import column_quantiles
from cadenza.operators.topk import top_k_by_dot
from cadenza.plans.profile import tag_pieces
from cadenza.plans.tagging import CHART_COLUMNS_CTE_SQL, chart_columns
from cadenza.plans.taste import CATALOGUE_CTE_SQL
from cadenza.sources.tables import load, work_dir, write_table


# The default English stop words of Spark ML.
ENGLISH_STOP_WORDS: list[str] = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is
    are was were be been being have has had having do does did doing a an the and but if or because as until
    while of at by for with about against between into through during before after above below to from up down
    in out on off over under again further then once here there when where why how all any both each few more
    most other some such no nor not only own same so than too very s t can will just don should now i'll
    you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
    they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't
    won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
    there's what's when's where's who's why's would
""".split()
VECTOR_SIZE = 100


def tag_vocabulary(tracks: DataFrame, size: int) -> list[str]:
    """The ``size`` most frequent whole tags (ties by tag), as a bounded list."""
    counts = (tracks.where(F.col("tags").isNotNull()).select(F.explode(tag_pieces(F.col("tags"))).alias("tag"))
              .groupBy("tag").count())
    return [r.tag for r in counts.orderBy(F.col("count").desc(), F.col("tag")).limit(size).collect()]


def top_tag_indicators(spark: SparkSession, base: str, size: int = 50) -> DataFrame:
    """(track_id, tag) for each row and each of the 50 commonest tags it carries as a whole piece."""
    tracks = load(spark, base, "tracks")
    vocab = F.array(*[F.lit(t) for t in tag_vocabulary(tracks, size)])
    hits = F.array_intersect(F.array_distinct(F.coalesce(tag_pieces(F.col("tags")), F.array().cast("array<string>"))),
                             vocab)
    return tracks.select("track_id", F.explode(hits).alias("tag"))


_PIECES_SQL = r"""p AS (SELECT track_id, rid, regexp_replace(unnest(string_split(tags, ',')), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS tag
  FROM (SELECT *, row_number() OVER () AS rid FROM tracks) WHERE tags IS NOT NULL)"""
TOP_TAG_INDICATORS_SQL = f"""WITH {_PIECES_SQL},
v AS (SELECT tag FROM p WHERE tag <> '' GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 50)
SELECT track_id, tag FROM (SELECT DISTINCT track_id, rid, tag FROM p WHERE tag IN (SELECT tag FROM v))"""


def _tokens(normalized) -> F.Column:
    return F.filter(text.tokens(normalized), lambda t: F.length(t) >= 2)


def tfidf(rows: DataFrame, text_col: str, terms: int = 300, stop_words: list[str] | None = None) -> DataFrame:
    """(text, term, weight): L2-normalised tf·idf of each distinct text, idf = ln((1+N)/(1+df)) + 1.

    The vocabulary is the ``terms`` tokens with the largest total count over all rows.
    """
    words = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    per_text = rows.groupBy(text_col).agg(F.count("*").alias("n_rows"))
    n_docs = rows.count()
    toks = per_text.select(text_col, "n_rows", F.explode(F.array_except(
        F.coalesce(_tokens(F.col(text_col)), F.array().cast("array<string>")), stop)).alias("term"))
    # array_except drops repeats, so term frequency is counted separately.
    tf = (per_text.select(text_col, "n_rows", F.explode(_tokens(F.col(text_col))).alias("term"))
          .join(toks.select(text_col, "term").distinct(), [text_col, "term"], "left_semi")
          .groupBy(text_col, "n_rows", "term").agg(F.count("*").alias("tf")))
    stats = tf.groupBy("term").agg(F.sum(F.col("tf") * F.col("n_rows")).alias("total"),
                                   F.sum("n_rows").alias("df"))
    vocab = stats.orderBy(F.col("total").desc(), F.col("term")).limit(terms)
    vocab = vocab.select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf"))
    # At most ``terms`` rows.
    raw = tf.join(F.broadcast(vocab), "term").select(text_col, "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = raw.groupBy(text_col).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norms, text_col).select(text_col, "term", (F.col("w") / F.col("norm")).alias("weight")) \
        .where(F.col("weight") > 0)


def tag_tfidf(spark: SparkSession, base: str, terms: int = 300) -> DataFrame:
    """TF-IDF weights of tag tokens per track row over a 300-term vocabulary."""
    rows = load(spark, base, "tracks").select("track_id", text.normalize_text(F.col("tags")).alias("tag_text"))
    weights = tfidf(rows, "tag_text", terms)
    return rows.join(weights, "tag_text").select("track_id", "term", "weight")


def _tfidf_sql() -> str:
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    norm = ("coalesce(trim(regexp_replace(regexp_replace(lower(tags), '[^\\p{L}\\p{Nd}_]', ' ', 'g'), ' +', ' ', 'g')), '')")
    return f"""
WITH r AS (SELECT track_id, row_number() OVER () AS rid, {norm} AS tx FROM tracks),
t AS (SELECT track_id, rid, unnest(string_split(tx, ' ')) AS term FROM r WHERE tx <> ''),
k AS (SELECT * FROM t WHERE length(term) >= 2 AND term NOT IN ({stop})),
tf AS (SELECT track_id, rid, term, count(*) AS tf FROM k GROUP BY ALL),
st AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term),
v AS (SELECT term, ln((1.0 + (SELECT count(*) FROM tracks)) / (1.0 + df)) + 1 AS idf FROM st
      ORDER BY total DESC, term LIMIT 300),
w AS (SELECT track_id, rid, term, tf * idf AS w FROM tf JOIN v USING (term))
SELECT track_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY rid)) AS weight FROM w"""


TAG_TFIDF_SQL = _tfidf_sql()


def load_vectors(lines: DataFrame, size: int = VECTOR_SIZE) -> tuple[DataFrame, DataFrame]:
    """(one vector per word from well-formed lines, the greatest line_no winning; rejected lines)."""
    ok = F.size("vector") == size
    good = (lines.where(ok).groupBy("word").agg(F.max_by("vector", "line_no").alias("vector")))
    rejected = lines.where(~ok).select("line_no", "word", F.size("vector").alias("values"))
    return good, rejected


def load_word_vectors(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Word vectors keyed by word; malformed lines are written to a rejects report."""
    good, rejected = load_vectors(load(spark, base, "word_vectors"))
    write_table(rejected, report_path or f"{work_dir(spark, 'word_vector_rejects')}/{uuid.uuid4().hex}")
    return good


LOAD_WORD_VECTORS_SQL = """SELECT word, arg_max(vector, line_no) AS vector FROM word_vectors
WHERE len(vector) = 100 GROUP BY word"""


def _unit(vec) -> F.Column:
    v = F.transform(vec, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    return F.when(norm > 0, F.transform(v, lambda x: x / norm)).otherwise(F.transform(v, lambda x: x * 0.0))


def vector_search(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten nearest words by cosine for each tag word of the catalogue that has a vector."""
    vectors, _ = load_vectors(load(spark, base, "word_vectors"))
    tracks = load(spark, base, "tracks")
    used = tracks.select(F.explode(text.tokens(text.normalize_text(F.col("tags")))).alias("word")).distinct()
    cands = vectors.select(F.col("word").alias("ckey"), _unit(F.col("vector")).alias("vec"))
    queries = cands.join(used.withColumnRenamed("word", "ckey"), "ckey", "left_semi").withColumnRenamed("ckey", "qkey")
    top = top_k_by_dot(queries, cands, k, exclude_self=True)
    return top.select(F.col("qkey").alias("query"), "rank", F.col("ckey").alias("word"),
                      (F.lit(1.0) - F.col("score")).alias("distance"))


def token_embeddings(rows: DataFrame, text_col: str, vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """(text, embedding): element-wise mean of in-vocabulary token vectors per distinct text, zeros when none."""
    texts = rows.select(text_col).distinct()
    toks = texts.select(text_col, F.explode(text.tokens(F.col(text_col))).alias("word"))
    vec = vectors.select("word", array_to_vector(F.transform("vector", lambda x: x.cast("double"))).alias("v"))
    means = (toks.join(vec, "word").groupBy(text_col).agg(Summarizer.mean(F.col("v")).alias("m"))
             .select(text_col, vector_to_array(F.col("m")).alias("m")))
    zeros = F.array_repeat(F.lit(0.0), size)
    return texts.join(means, text_col, "left").select(text_col, F.coalesce(F.col("m"), zeros).alias("embedding"))


def mean_tag_embedding(spark: SparkSession, base: str) -> DataFrame:
    """Mean word vector of each track row's normalised tag tokens."""
    vectors, _ = load_vectors(load(spark, base, "word_vectors"))
    rows = load(spark, base, "tracks").select("track_id", text.normalize_text(F.col("tags")).alias("tag_text"))
    emb = token_embeddings(rows, "tag_text", vectors)
    return rows.join(emb, "tag_text").select("track_id", "embedding")


def one_hot_vocabulary(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values of ``col`` in ascending order (a bounded category list)."""
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()]


def one_hot(col: F.Column, vocabulary: list[str]) -> F.Column:
    """Array with 1 at the value's position in ``vocabulary``; unseen or null values give all zeros."""
    return F.array(*[F.when(col == F.lit(v), 1).otherwise(0) for v in vocabulary])


def one_hot_genres(spark: SparkSession, base: str) -> DataFrame:
    """Primary genre family of each track row as an indicator array over the sorted family list."""
    fam = load(spark, base, "tracks").select("track_id", genres.primary_genre(F.col("tags")).alias("family"))
    vocab = one_hot_vocabulary(fam, "family")
    return fam.select("track_id", "family", one_hot(F.col("family"), vocab).alias("one_hot"))


def genre_target_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Each track row with the min-max scaled mean catalogue plays of its genre."""
    tracks = load(spark, base, "tracks")
    means = tracks.groupBy("genre").agg(F.avg("playcount").alias("m"))
    bounds = means.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    scaled = (F.lit(0.0) if lo is None or hi == lo else (F.col("m") - F.lit(lo)) / F.lit(hi - lo))
    enc = means.select(F.col("genre").alias("g"), F.when(F.col("m").isNotNull(), scaled).alias("genre_popularity"))
    return tracks.join(enc, tracks["genre"].eqNullSafe(enc["g"]), "left").select("track_id", "genre",
                                                                                  "genre_popularity")


GENRE_TARGET_ENCODING_SQL = """
WITH m AS (SELECT genre, avg(playcount) AS m FROM tracks GROUP BY genre),
b AS (SELECT min(m) AS lo, max(m) AS hi FROM m)
SELECT t.track_id, t.genre, CASE WHEN m.m IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0 ELSE (m.m - b.lo) / (b.hi - b.lo) END
  AS genre_popularity FROM tracks t JOIN m ON t.genre IS NOT DISTINCT FROM m.genre, b"""


def recent_catalog(spark: SparkSession, base: str, year: int = 2010, min_rows: int = 50000,
                   min_pct: float = 40.0) -> DataFrame:
    """Tracks from ``year`` on, or the newest ``min_rows`` tracks when those are too few."""
    tracks = load(spark, base, "tracks").select("track_id", "name", "year")
    counts = tracks.agg(F.count("*").alias("n"), F.count(F.when(F.col("year") >= year, 1)).alias("r")).first()
    if counts["r"] >= min_rows and 100.0 * counts["r"] >= min_pct * counts["n"]:
        return tracks.where(F.col("year") >= year)
    # Whole years are taken as long as they fit; only the year that doesn't fit is put in order.
    left = min_rows
    for y, n in tracks.groupBy("year").count().orderBy(F.col("year").desc_nulls_last()).collect():  # one row a calendar year
        if n > left:
            break
        left -= n
    else:
        return tracks
    newer = F.col("year").isNotNull() if y is None else F.col("year") > y
    some = global_positions(tracks.where(F.col("year").eqNullSafe(F.lit(y))), ["track_id", "name"], "place").where(F.col("place") < left)
    return tracks.where(newer).unionByName(some.drop("place"))


RECENT_CATALOG_SQL = """SELECT track_id, name, year FROM tracks
ORDER BY year DESC NULLS LAST, track_id, name LIMIT 50000"""


def catalog_overlap_pairs(tracks: DataFrame, chart: DataFrame) -> DataFrame:
    """(track_id, row_no, playcount, streams) for catalogue songs matching a chart song on (artist, name)."""
    cat = catalogue_view(tracks).where(F.col("playcount").isNotNull()).select("track_id", "artist", "name", "playcount")
    ch = chart_columns(chart).where(F.col("streams").isNotNull()).select("row_no", "artist", "name", "streams")
    return cat.join(ch, ["artist", "name"]).select("track_id", "row_no", "playcount", "streams")


def catalog_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Songs in both the catalogue and the chart with their play count and streams."""
    return catalog_overlap_pairs(load(spark, base, "tracks"), load(spark, base, "chart"))


def calibrate_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares log-linear map from catalogue plays to chart streams, applied to every catalogue track."""
    tracks, chart = load(spark, base, "tracks"), load(spark, base, "chart")
    pairs = catalog_overlap_pairs(tracks, chart).select(F.log1p("playcount").alias("x"), F.log1p("streams").alias("y"))
    fit = pairs.agg(F.covar_pop("x", "y").alias("c"), F.var_pop("x").alias("v"),
                    F.avg("x").alias("mx"), F.avg("y").alias("my")).first()
    b = fit["c"] / fit["v"] if fit["v"] else 0.0
    a = (fit["my"] or 0.0) - b * (fit["mx"] or 0.0)
    cat = catalogue_view(tracks).where(F.col("playcount").isNotNull())
    return cat.select("track_id", F.lit(a).alias("a"), F.lit(b).alias("b"),
                      F.expm1(F.lit(a) + F.lit(b) * F.log1p("playcount")).alias("calibrated"))


def compare_play_distributions(spark: SparkSession, base: str) -> DataFrame:
    """n, mean, sample std and 95th percentile of history plays, catalogue plays and chart streams."""
    def summary(df: DataFrame, col: str, source: str) -> DataFrame:
        x = F.col(col).cast("double")
        p95 = column_quantiles(df, [col], [0.95])[col][0]
        return df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std")).select(
            F.lit(source).alias("source"), "n", "mean", "std", F.lit(p95).cast("double").alias("p95"))
    return (summary(load(spark, base, "history"), "playcount", "history.playcount")
            .unionByName(summary(load(spark, base, "tracks"), "playcount", "tracks.playcount"))
            .unionByName(summary(load(spark, base, "chart"), "streams", "chart.streams")))


COMPARE_PLAY_DISTRIBUTIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS source, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"quantile_cont({c}::DOUBLE, 0.95) AS p95 FROM {t}"
    for t, c in [("history", "playcount"), ("tracks", "playcount"), ("chart", "streams")])

_UNIT = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence"]
QUALITY_RULES: list[tuple[str, str]] = [
    ("age", "age < 13 OR age > 100"), ("plays", "plays < 0"), ("duration", "duration <= 0"),
    ("release_year", "release_year < 1900 OR release_year > 2025"),
    ("time_signature", "time_signature < 3 OR time_signature > 7"), ("tempo", "tempo <= 0"),
    ("loudness", "loudness > 0"),
    *[(c, f"{c} < 0 OR {c} > 1") for c in _UNIT],
]


def quality_counts(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Per column: nulls and non-null values that break its range rule, in one pass."""
    aggs = []
    for c, bad in rules:
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"m_{c}"),
                 F.count(F.when(F.col(c).isNotNull() & F.expr(bad), 1)).alias(f"o_{c}")]
    wide = df.agg(*aggs)
    e = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("missing"),
                                     F.col(f"o_{c}").alias("out_of_range")) for c, _ in rules]))
    return wide.select(e.alias("e")).select("e.*")


def quality_checks(spark: SparkSession, base: str) -> DataFrame:
    """Missing and out-of-range counts per checked column of the raw export."""
    return quality_counts(load(spark, base, "listening_raw"), QUALITY_RULES)


QUALITY_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR isnan({c}::DOUBLE)) AS missing, "
    f"count(*) FILTER (WHERE NOT ({c} IS NULL OR isnan({c}::DOUBLE)) AND ({bad})) AS out_of_range FROM listening_raw"
    for c, bad in QUALITY_RULES)


def _minmax(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def reweight_by_audio(spark: SparkSession, base: str) -> DataFrame:
    """Play counts scaled up by min-max energy (×1.5 at most) and danceability (×1.3), rounded half to even."""
    rows = load(spark, base, "tracks").where(
        F.col("playcount").isNotNull() & F.col("energy").isNotNull() & F.col("danceability").isNotNull())
    mm = _minmax(rows, ["energy", "danceability"])

    def scaled(c):
        lo, hi = mm[c]
        return F.lit(0.0) if lo is None or hi == lo else (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    adj = F.col("playcount") * (1 + 0.5 * scaled("energy")) * (1 + 0.3 * scaled("danceability"))
    return rows.select("track_id", "playcount", round_half_even(adj).cast("bigint").alias("adjusted"))


REWEIGHT_BY_AUDIO_SQL = """
WITH r AS (SELECT * FROM tracks WHERE playcount IS NOT NULL AND energy IS NOT NULL AND NOT isnan(energy)
  AND danceability IS NOT NULL AND NOT isnan(danceability)),
b AS (SELECT min(energy) AS le, max(energy) AS he, min(danceability) AS ld, max(danceability) AS hd FROM r)
SELECT track_id, playcount, round_even(playcount * (1 + 0.5 * CASE WHEN he = le THEN 0 ELSE (energy - le) / (he - le) END)
  * (1 + 0.3 * CASE WHEN hd = ld THEN 0 ELSE (danceability - ld) / (hd - ld) END), 0)::BIGINT AS adjusted FROM r, b"""

_REWEIGHT_COLS = ["duration_ms", "energy", "danceability", "acousticness", "valence", "tempo"]


def reweight_counts(spark: SparkSession, base: str, as_of: str = "2024-12-31") -> DataFrame:
    """History play counts scaled by the mean z-score of six track features and by recency."""
    history = load(spark, base, "history").dropDuplicates()
    cat = catalogue_view(load(spark, base, "tracks")).select("track_id", "year", *_REWEIGHT_COLS)
    present = F.col("playcount").isNotNull()
    for c in _REWEIGHT_COLS:
        present = present & F.col(c).isNotNull()
    rows = history.join(cat, "track_id").where(present)
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in _REWEIGHT_COLS],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in _REWEIGHT_COLS]).first()
    zs = [((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"])) if stats[f"s_{c}"] else F.lit(0.0)
          for c in _REWEIGHT_COLS]
    mean_z = sum(zs[1:], zs[0]) / F.lit(float(len(zs)))
    decay = F.coalesce(recency_decay(F.col("year"), as_of), F.lit(0.0))
    adj = F.greatest(F.lit(0.0), F.col("playcount") * (1 + 0.2 * mean_z) * (1 + 0.3 * decay))
    return rows.select("user_id", "track_id", "playcount", F.floor(adj).cast("bigint").alias("adjusted"))




_OVERLAP_BODY_SQL = """SELECT c.track_id, cc.row_no, c.playcount, cc.streams FROM cat c
JOIN cc ON c.artist = cc.c_artist AND c.name = cc.c_name WHERE c.playcount IS NOT NULL AND cc.streams IS NOT NULL"""
CATALOG_OVERLAP_SQL = f"WITH {CATALOGUE_CTE_SQL}, {CHART_COLUMNS_CTE_SQL} {_OVERLAP_BODY_SQL}"

CALIBRATE_ENGAGEMENT_SQL = f"""WITH {CATALOGUE_CTE_SQL}, {CHART_COLUMNS_CTE_SQL}, o AS ({_OVERLAP_BODY_SQL}),
f AS (SELECT regr_slope(ln(1 + streams), ln(1 + playcount)) AS b,
  regr_intercept(ln(1 + streams), ln(1 + playcount)) AS a FROM o)
SELECT track_id, a, b, exp(a + b * ln(1 + playcount)) - 1 AS calibrated FROM cat, f WHERE playcount IS NOT NULL"""

VECTOR_SEARCH_SQL = r"""
WITH v AS (SELECT word, arg_max(vector, line_no)::DOUBLE[] AS vector FROM word_vectors WHERE len(vector) = 100 GROUP BY word),
u AS (SELECT word, CASE WHEN sqrt(list_dot_product(vector, vector)) > 0
  THEN list_transform(vector, lambda x: x / sqrt(list_dot_product(vector, vector)))
  ELSE list_transform(vector, lambda x: x * 0.0) END AS u FROM v),
used AS (SELECT DISTINCT unnest(string_split(tx, ' ')) AS word FROM (
  SELECT coalesce(trim(regexp_replace(regexp_replace(lower(tags), '[^\p{L}\p{Nd}_]', ' ', 'g'), ' +', ' ', 'g')), '') AS tx
  FROM tracks) WHERE tx <> ''),
q AS (SELECT * FROM u WHERE word IN (SELECT word FROM used)),
p AS (SELECT q.word AS query, c.word, list_dot_product(q.u, c.u) AS s FROM q, u c WHERE q.word <> c.word),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY s DESC, word) AS rank FROM p)
SELECT query, rank::INTEGER AS rank, word, 1 - s AS distance FROM r WHERE rank <= 10"""

REWEIGHT_COUNTS_SQL = """
WITH {cat}, h AS (SELECT DISTINCT * FROM history),
r AS (SELECT h.user_id, h.track_id, h.playcount, c.year, c.duration_ms::DOUBLE AS duration_ms, c.energy, c.danceability,
  c.acousticness, c.valence, c.tempo FROM h JOIN cat c USING (track_id)
  WHERE h.playcount IS NOT NULL AND c.duration_ms IS NOT NULL AND c.energy IS NOT NULL AND NOT isnan(c.energy)
  AND c.danceability IS NOT NULL AND NOT isnan(c.danceability) AND c.acousticness IS NOT NULL AND NOT isnan(c.acousticness)
  AND c.valence IS NOT NULL AND NOT isnan(c.valence) AND c.tempo IS NOT NULL AND NOT isnan(c.tempo)),
z AS (SELECT *, ({zsum}) / 6.0 AS mz,
  coalesce(exp(-0.5 * datediff('day', make_date(year, 1, 1), DATE '2024-12-31') / 365.25), 0.0) AS decay FROM r)
SELECT user_id, track_id, playcount, floor(greatest(0.0, playcount * (1 + 0.2 * mz) * (1 + 0.3 * decay)))::BIGINT
  AS adjusted FROM z""".format(cat=CATALOGUE_CTE_SQL, zsum=" + ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END"
    for c in _REWEIGHT_COLS))
