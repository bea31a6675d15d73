"""Text quality by a vote of the most similar labelled texts.

A text becomes a vector of its words and word pairs and of surface features: which kinds of characters follow
each other, and how often words repeat. Weighted by rarity and projected on the leading singular vectors of labelled texts (latent
semantic analysis), it is compared with every labelled vector by exact cosine products, block by block. The nearest
neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.pieces import small_batches
from cadenza.sources.tables import table_path

GRAMS, WORDS = 2048, 8192
WIDTH = GRAMS + 2 + WORDS
_BLOCK = 1 << 20
# Kinds of bytes: 0 white space, 1 lower-case or non-ASCII, 2 upper-case, 3 digit; every other symbol is its own kind.
KIND = np.array([0 if c in b" \t\n\x0b\x0c\r" else 1 if c > 127 or chr(c).islower() else 2 if chr(c).isupper()
                 else 3 if chr(c).isdigit() else c for c in range(256)], np.uint32)
# Words are runs of letters and digits, A-Z in lower case.
_SPELLED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def vocabulary(text: str) -> np.ndarray:
    """Square roots of the shares of hashed words and pairs of neighbouring words in a whole text."""
    words = np.fromiter(map(crc32, text.encode("utf-8", "surrogatepass").translate(_SPELLED).split()), np.uint32)
    key = np.concatenate([words, words[:-1] * np.uint32(0x85EBCA6B) + words[1:] + np.uint32(1)])
    mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return np.sqrt(np.bincount(mixed >> np.uint32(19), minlength=WORDS) / max(1, len(key))).astype(np.float32)


def surface(text: str) -> np.ndarray:
    """Square roots of the shares of each feature in a whole text; zeros for an empty one.

    Features are hashed 1- to 4-grams of byte kinds, words equal to the one before, and words seen before.
    """
    data, counts = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), np.zeros(GRAMS)
    for start in range(0, len(data), _BLOCK):
        n = min(_BLOCK, len(data) - start)
        kinds = np.zeros(n + 3, np.uint32)
        got = KIND[data[start:start + n + 3]]
        kinds[:len(got)] = got
        key = np.zeros(n, np.uint32)
        for i in range(4):
            key = (key ^ kinds[i:i + n]) * np.uint32(0x85EBCA6B) + np.uint32(0xC2B2AE35)
            mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(21), minlength=GRAMS)
    words = text.split()
    repeats = [sum(map(eq, words, words[1:])), len(words) - len(set(words))]
    return np.sqrt(np.concatenate([counts / max(1, 4 * len(data)), np.array(repeats) / max(1, len(words))])).astype(np.float32)


def features_of(text: str) -> np.ndarray:
    return np.concatenate([surface(text), vocabulary(text)])


@dataclass
class QualityModel:
    """``project`` maps features to latent ones; ``vectors`` (unit length), ``good`` and ``weight`` are
    the labelled texts; ``share`` of all labelled texts are good."""

    project: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    weight: np.ndarray
    share: float
    neighbours: int = 15

    def latent(self, features: np.ndarray) -> np.ndarray:
        v = features @ self.project
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Share of good votes among the nearest labelled texts; rows without features get the overall share."""
        if not len(self.vectors):
            return np.full(len(features), self.share)
        cosine = self.latent(features) @ self.vectors.T
        k = min(self.neighbours, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        votes = self.weight[near] * np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 8 + 1e-12
        out = np.clip((votes * self.good[near]).sum(1) / votes.sum(1), 0, 1)
        return np.where(features.any(1), out, self.share)


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 1000, dims: int = 48, seed: int = 42) -> QualityModel:
    """Learn from the texts of ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1), at most
    ``per_label`` of each label.

    The sample doesn't depend on how the tables are partitioned. A vote counts for the rows that its text stands for.
    Without any labelled text, the model scores every text 0.5.
    """
    small_batches(docs.sparkSession)
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    counts = dict(known.groupBy("quality").count().collect())
    turn = Window.partitionBy("quality").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    some = known.withColumn("n", F.row_number().over(turn)).where(F.col("n") <= per_label).drop("n")
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("quality", "text")  # at most two samples

    def features(batches):
        import pyarrow as pa
        for batch in batches:
            found = [features_of(x.as_py() or "") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float32()))], names=["good", "features"])

    table = rows.mapInArrow(features, "good int, features array<float>").toArrow()
    x = np.array(table["features"].combine_chunks().values, np.float32).reshape(-1, WIDTH)
    good = table["good"].to_numpy().astype(float)
    if not len(good):
        return QualityModel(np.zeros((WIDTH, 1), np.float32), np.zeros((0, 1), np.float32), good, good, 0.5)
    order = np.lexsort([[crc32(v) for v in x], good])  # tasks may end in any order
    x, good = x[order], good[order]
    rarity = (np.log((1 + len(x)) / (1 + (x > 0).sum(0))) + 1).astype(np.float32)
    centred = x * rarity
    centred -= centred.mean(0)
    squares, left = np.linalg.eigh((centred @ centred.T).astype(float))  # the singular vectors of far more features than texts
    top = [i for i in np.argsort(-squares)[:dims] if squares[i] > 1e-6 * squares[-1]]
    axes = centred.T @ (left[:, top] / np.sqrt(squares[top])).astype(np.float32)
    model = QualityModel(rarity[:, None] * axes, x[:0], good, good, counts.get(1, 0) / sum(counts.values()))
    model.vectors = model.latent(x)
    model.weight = np.where(good == 1, counts.get(1, 0) / max(1, good.sum()), counts.get(0, 0) / max(1, (1 - good).sum()))
    return model


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text", rows: int = 256) -> DataFrame:
    """(key, score) for each row of ``docs``: how likely its whole text is good, from 0 to 1.

    Null and empty texts get the share of good texts among all labelled ones. Repeated rows are scored each;
    other columns are dropped.
    """
    def score(batches):
        import pyarrow as pa
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                found = np.array([features_of(x.as_py() or "") for x in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(found).astype(float))], names=[key, "score"])

    return docs.select(key, text).mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def document_quality(spark: SparkSession, base: str, least: float = 0.3) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; the rest can judge the result."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(base, "labels")).withColumn("quality", F.col("quality").cast("int"))
    model = fit_quality_model(docs, labels.where(~_held_out()))
    return score_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                             (F.col("score") >= least).cast("int").alias("predicted"))
