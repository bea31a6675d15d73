"""Fuzzy genre matching: labels to families, typed genre text to related keywords, closest valid strings.

The keywords are a table: the label taxonomy followed by the subgenres of the genre report, each with its
family. An index of keyword segments leads each text to the few keywords that can match it well: cut a keyword into k + 1
segments, and k edits leave at least one of them whole. More edits are allowed step by step, until a text's best match can't be beaten.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.fuzzy import similarity
from cadenza.functions.genres import LABEL_TAXONOMY
from cadenza.plans.taxonomy import parse_report_lines
from cadenza.sources.tables import RunTables, load

FAMILY_CUTOFF = 60.0
VOCABULARY = "keyword string, label string, place struct<file:string,line_no:int>"


def keyword_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """(keyword, label, place): the label taxonomy, then further report subgenres by first appearance.

    ``label`` is the keyword's family and ``place`` its position; the taxonomy has no file name and so comes first.
    """
    words = [(k, family) for family, keywords in LABEL_TAXONOMY for k in keywords]
    fixed = spark.createDataFrame([(k, family, ("", i)) for i, (k, family) in enumerate(words)], VOCABULARY)
    entries = parse_report_lines(load(spark, base, "taxonomy_lines"))
    first = entries.groupBy(F.col("subgenre").alias("keyword")).agg(F.min(F.struct("file", "line_no", "family")).alias("f"))
    listed = first.join(fixed, "keyword", "left_anti").select(
        "keyword", F.replace("f.family", F.lit(" "), F.lit("_")).alias("label"), F.struct("f.file", "f.line_no").alias("place"))
    return fixed.unionByName(listed)


def _segments(word: Column, edits: int) -> Column:
    """``word`` cut into ``edits`` + 1 segments of nearly equal length: structs (size, place, segment), empty ones left out."""
    cut = lambda i: F.floor(F.length(word) * i / (edits + 1)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: F.struct(
        (cut(i + 1) - cut(i)).alias("size"), cut(i).alias("place"), F.substring(word, cut(i) + 1, cut(i + 1) - cut(i)).alias("segment")))
    return F.filter(parts, lambda p: p["size"] > 0)


def _pieces(text: Column, size: Column) -> Column:
    """Every piece of ``text`` of the given size (not longer than the text), with its place."""
    return F.transform(F.sequence(F.lit(0), F.length(text) - size),
                       lambda i: F.struct(i.alias("place"), F.substring(text, i + 1, size).alias("segment")))


def _cut_alike(texts: DataFrame, col: str, sizes: DataFrame) -> DataFrame:
    """``texts`` with ``size``, ``place`` and ``segment``: their pieces of each of ``sizes``, which are few as words are short."""
    met = texts.join(F.broadcast(sizes), F.length(col) >= F.col("size"))
    return met.select(*texts.columns, "size", F.explode(_pieces(F.col(col), F.col("size"))).alias("p")).select(*texts.columns, "size", "p.*")


def _containing(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(low, word) where one of the two holds the other."""
    inside = lambda holder, held, a, b: _cut_alike(holder, a, held.select(F.length(b).alias("size")).where("size > 0").distinct()).join(
        held.withColumnRenamed(b, "segment"), "segment").select(F.col(a), F.col("segment").alias(b))
    return inside(texts, words, "low", "word").unionByName(inside(words, texts, "word", "low"))


def _within(texts: DataFrame, words: DataFrame, edits: int) -> DataFrame:
    """(low, word) for all pairs at most ``edits`` apart that share a segment, and some others. Words of at most ``edits`` letters have
    a chance without a shared letter and aren't found here."""
    parts = words.select("word", F.explode(_segments(F.col("word"), edits)).alias("s")).select("word", "s.*").withColumnRenamed("place", "at")
    met = _cut_alike(texts, "low", parts.select("size").distinct()).join(parts, ["size", "segment"])
    return met.where((F.abs(F.col("place") - F.col("at")) <= edits) & (F.abs(F.length("low") - F.length("word")) <= edits)).select("low", "word")


def best_matches(texts: DataFrame, col: str, vocabulary: DataFrame, block: int = 1024, most_edits: int = 4) -> DataFrame:
    """(col, keyword, label, score) of the most similar keyword for each distinct text, case ignored; ties to the earlier one.

    A null text is kept and matches nothing. Texts resembling no keyword, which ``most_edits`` edits don't settle, are compared
    with all keywords in blocks of about ``block``.
    """
    run = RunTables(texts.sparkSession, "fuzzy")
    given = texts.select(col).distinct()
    entries = run.write(vocabulary.select(F.lower("keyword").alias("word"), "place", "label").groupBy("word").agg(
        F.min(F.struct("place", "label")).alias("entry")), "words")
    words, left, settled = entries.select("word"), run.write(given.where(F.col(col).isNotNull()).select(F.lower(col).alias("low")).distinct(), "texts"), None
    rank = F.struct((-similarity(F.col("low"), F.col("word"))).alias("distance"), F.col("entry.place"), "word", F.col("entry.label"))
    for edits in range(1, most_edits + 1):
        pairs = _within(left, words, edits) if edits > 1 else _within(left, words, edits).unionByName(_containing(left, words))
        if edits > 1:
            pairs = pairs.unionByName(held)
        best = pairs.distinct().join(entries, "word").groupBy("low").agg(F.min(rank).alias("best"))
        best = run.write(left.join(best, "low", "left"), f"best{edits}")
        # A keyword not met yet is more than ``edits`` away, and longer than the text by no more than that distance.
        unseen = 100.0 * F.length("low") / (F.length("low") + edits + 1)
        done = F.coalesce(-F.col("best.distance") > unseen, F.lit(False)) & (F.length("low") > edits)
        settled = best.where(done) if settled is None else settled.unionByName(best.where(done))
        held = best.where(~done & F.col("best").isNotNull()).select("low", "best.word")
        left = best.where(~done).select("low")
    parts = max(1, math.ceil(entries.count() / block))
    blocks = entries.groupBy(F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int").alias("part")).agg(F.collect_list(F.struct("word", "entry")).alias("entries"))
    scored = F.transform("entries", lambda e: F.struct((-similarity(F.col("low"), e["word"])).alias("distance"), e["entry"]["place"].alias("place"),
                                                       e["word"].alias("word"), e["entry"]["label"].alias("label")))
    rest = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(blocks, "part").groupBy("low").agg(
        F.min(F.array_min(scored)).alias("best"))
    found = settled.unionByName(rest)
    return given.join(found, F.lower(col) == F.col("low"), "left").select(
        col, F.col("best.word").alias("keyword"), "best.label", (-F.col("best.distance")).alias("score"))


def assign_families(labels: DataFrame, col: str, vocabulary: DataFrame, cutoff: float = FAMILY_CUTOFF) -> DataFrame:
    """Each distinct label with its best keyword, score and family ('other' below ``cutoff``, 'unknown' for null)."""
    return best_matches(labels, col, vocabulary).select(
        F.col(col).alias("label"), "keyword", "score",
        F.when(F.col(col).isNull(), F.lit("unknown")).when(F.col("score") >= cutoff, F.col("label")).otherwise(F.lit("other")).alias("family"))


def fuzzy_genre_family(spark: SparkSession, base: str) -> DataFrame:
    """Family of every distinct catalogue genre label by its most similar taxonomy keyword."""
    return assign_families(load(spark, base, "tracks"), "genre", keyword_vocabulary(spark, base))


def related_genres(queries: DataFrame, vocabulary: DataFrame, col: str = "text") -> DataFrame:
    """For typed genre text: its fuzzy family and every keyword of that family, in vocabulary order."""
    families = assign_families(queries, col, vocabulary).withColumnRenamed("label", col)
    members = vocabulary.groupBy(F.col("label").alias("family")).agg(F.sort_array(F.collect_list(F.struct("place", "keyword"))).alias("k"))
    return families.join(members, "family", "left").select(
        col, "family", "score", F.coalesce("k.keyword", F.array().cast("array<string>")).alias("similar_genres"))


def best_string_match(queries: DataFrame, valid: DataFrame, col: str = "text") -> DataFrame:
    """Closest string of ``valid`` (keyword, place) for each query, case ignored, with its score; no cutoff."""
    return best_matches(queries, col, valid.select("keyword", F.col("keyword").alias("label"), "place")).select(
        col, F.col("label").alias("match"), "score")


def related_genres_job(spark: SparkSession, base: str) -> DataFrame:
    """Family and related keywords of every genre text that users typed."""
    typed = load(spark, base, "genre_queries").select(F.col("typed").alias("text"))
    return related_genres(typed, keyword_vocabulary(spark, base))


def best_string_match_job(spark: SparkSession, base: str) -> DataFrame:
    """Closest valid genre string of every text that users typed."""
    typed = load(spark, base, "genre_queries").select(F.col("typed").alias("text"))
    return best_string_match(typed, keyword_vocabulary(spark, base))
