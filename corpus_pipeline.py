"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes what the one before it kept and returns the same columns; the last returns token ids. A
stage's result is written before the next one starts, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import bpe, exact_dedup, language, mixing, ngram_join
from cadenza.sources.tables import RunTables, table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.keep_identified(docs)


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its word shingles."""
    return ngram_join.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode them again to prove that nothing is lost."""
    return bpe.encode_documents(docs)


STAGES = [("language", known_language), ("exact duplicates", one_of_equal), ("near duplicates", one_of_similar),
          ("mix", mixed), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    tables, docs = RunTables(spark, "corpus_pipeline"), spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        docs = tables.write(stage(spark, docs, sf_dir), str(i))
        tables.drop(str(i - 1))
    return docs
