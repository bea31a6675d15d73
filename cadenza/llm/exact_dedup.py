"""Exact de-duplication by recipes: each text becomes the ordered list of identifiers of its chunks.

Texts are cut where their own content says so, which keeps the chunks of a shared passage alike
wherever it stands. Chunk texts move once, to prove that no two of them share an identifier; from then
on only the short recipes are compared, and long documents stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import RunTables, table_path

SPACES = " \t\n\x0b\x0c\r"
# A chunk ends at two neighbouring characters of this class: the letters and digits whose code is a multiple of four.
_ENDS = "".join(chr(c) for c in range(128) if c % 4 == 0 and chr(c).isalnum())
CHUNK = f"(?s).{{256,2048}}?[{_ENDS}]{{2}}|.{{1,2048}}"


def squeezed(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def chunks(text: Column) -> Column:
    """Content-defined chunks of ``text``, in order; joined they give ``text`` again. Empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, seed: int) -> Column:
    """A 128-bit identifier of a chunk."""
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(F.lit(~seed), chunk).alias("b"))


def verified_seed(texts: DataFrame, identify: Callable[[Column, int], Column] = chunk_id, tries: int = 8) -> int:
    """The first seed under which no two different chunks of ``texts.text`` share an identifier."""
    pieces = texts.select(F.explode(chunks(squeezed(F.col("text")))).alias("chunk"))
    for seed in range(tries):
        contents = pieces.select(identify(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if contents.groupBy("id").count().where("count > 1").isEmpty():
            return seed
    raise RuntimeError(f"chunks share identifiers under {tries} seeds")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     identify: Callable[[Column, int], Column] = chunk_id) -> DataFrame:
    """One row per row of ``docs``: key, keep_id, group_size, kept, text_sha256 (of the text without white space).

    Texts are equal when they are so without ASCII white space; null counts as empty. Of equal texts, the
    row with the most characters in its original text stays, then that with the smallest key; of repeated rows
    with one key, exactly one stays. Null keys are compared like values. Other columns are dropped.
    """
    run = RunTables(docs.sparkSession, "exact_dedup")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    seed = verified_seed(rows, identify)
    plain = squeezed(F.col("text"))
    recipes = run.write(rows.select(
        "key", F.coalesce(F.length("text"), F.lit(0)).alias("points"), F.sha2(plain, 256).alias("text_sha256"),
        F.transform(chunks(plain), lambda c: identify(c, seed)).alias("recipe"),
        F.monotonically_increasing_id().alias("row")), "recipes")
    best = recipes.groupBy("recipe").agg(
        F.min(F.struct((-F.col("points")).alias("p"), "key", "row")).alias("best"), F.count("*").alias("group_size"))
    return recipes.join(best, "recipe").select(
        F.col("key").alias(key), F.col("best.key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the group of equal texts it belongs to and whether it is the one that stays."""
    return duplicate_groups(spark.read.parquet(table_path(base, "documents")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    stay = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"))
    found = docs.withColumn("__text", F.sha2(squeezed(F.col("text")), 256))
    met = found.join(stay, found.doc_id.eqNullSafe(stay["__id"]) & (F.col("__text") == F.col("__sha")))
    # Repeated rows of one key and text meet the same line of the list; the longest original text stays.
    turn = F.row_number().over(Window.partitionBy("__id", "__sha").orderBy(F.length("text").desc_nulls_last()))
    return met.withColumn("__turn", turn).where("__turn = 1").select(*docs.columns)
