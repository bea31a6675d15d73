"""Grouping and clustering of subgenre labels by the TF-IDF vectors of their words.

The labels come from the genre-report text (a fixed, small taxonomy), so their vocabulary
is small enough to give every label a dense vector. Near-identical labels are linked by
an exact blocked distance search and grouped as connected components; k-means gives a
fixed number of clusters.
"""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import text
from cadenza.operators.components import connected_components
from cadenza.operators.topk import pairs_within_distance
from cadenza.plans.features import load_vectors, tfidf, token_embeddings
from cadenza.plans.taxonomy import parse_report_lines
from cadenza.sources.tables import load, materialize


def label_vectors(labels: DataFrame) -> DataFrame:
    """(subgenre, vec): L2-normalised TF-IDF over all terms of the labels, no stop words; no terms gives zeros."""
    docs = labels.select("subgenre", text.normalize_text(F.col("subgenre")).alias("doc"))
    n_terms = docs.select(F.explode(text.tokens(F.col("doc")))).distinct().count()
    weights = tfidf(docs, "doc", terms=max(n_terms, 1), stop_words=[])
    vocab = [r.term for r in weights.select("term").distinct().orderBy("term").collect()]  # the labels' words
    per_doc = weights.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("w"))
    dense = F.array(*[F.coalesce(F.col("w")[F.lit(t)], F.lit(0.0)) for t in vocab]) if vocab else F.array(F.lit(0.0))
    return docs.join(per_doc, "doc", "left").select("subgenre", dense.alias("vec"))


def subgenre_labels(spark: SparkSession, base: str) -> DataFrame:
    return parse_report_lines(load(spark, base, "taxonomy_lines")).select("subgenre").distinct()


def group_similar(vectors: DataFrame, max_distance: float = 0.5) -> DataFrame:
    """(subgenre, group_id): single-linkage groups of labels within ``max_distance``, named by their least label."""
    pairs = pairs_within_distance(vectors.select(F.col("subgenre").alias("qkey"), "vec"),
                                  vectors.select(F.col("subgenre").alias("ckey"), "vec"), max_distance)
    comps = connected_components(vectors.select(F.col("subgenre").alias("node")),
                                 pairs.select(F.col("qkey").alias("src"), F.col("ckey").alias("dst")))
    return comps.select(F.col("node").alias("subgenre"), F.col("component").alias("group_id"))


def group_similar_labels(spark: SparkSession, base: str, max_distance: float = 0.5) -> DataFrame:
    """Subgenre labels grouped when their TF-IDF vectors lie within distance 0.5 (single linkage)."""
    return group_similar(label_vectors(subgenre_labels(spark, base)), max_distance)


def cluster_genre_labels(spark: SparkSession, base: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Subgenre labels in k k-means clusters of their TF-IDF vectors (fewer when there are fewer distinct vectors)."""
    vectors = label_vectors(subgenre_labels(spark, base)).withColumn("features", array_to_vector("vec"))
    distinct = vectors.select("vec").distinct().count()
    model = KMeans(k=max(1, min(k, distinct)), seed=seed, maxIter=50).fit(vectors)
    return model.transform(vectors).select("subgenre", F.col("prediction").cast("int").alias("cluster"))


def cluster_vectors(vectors: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """``vectors`` (``features``) with ``cluster``: the leaves of a tree that splits the largest group in two until there are ``k``.

    Equal vectors share a cluster, so there are fewer with fewer distinct vectors. Clusters are numbered from 0 without gaps.
    """
    tree = BisectingKMeans(k=k, seed=seed, maxIter=50, minDivisibleClusterSize=2).fit(vectors)
    found = tree.transform(vectors)
    used = [r[0] for r in found.select("prediction").distinct().orderBy("prediction").collect()]  # k at most
    number = F.array_position(F.array(*[F.lit(c) for c in used]), F.col("prediction")) - 1
    return found.withColumn("cluster", number.cast("int")).drop("prediction")


def genre_label_map(spark: SparkSession, base: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Subgenre labels in ``k`` groups of near meaning, each with its place on a map: the two directions in which meanings spread most.

    A label means the mean vector of its words; labels without known words lie together at zero.
    """
    words, _ = load_vectors(load(spark, base, "word_vectors"))
    labels = subgenre_labels(spark, base).select("subgenre", text.normalize_text(F.col("subgenre")).alias("words"))
    vectors = materialize(labels.join(token_embeddings(labels, "words", words), "words").select(
        "subgenre", array_to_vector("embedding").alias("features")), "label_vectors")
    spots = PCA(k=2, inputCol="features", outputCol="spot").fit(vectors).transform(cluster_vectors(vectors, k, seed))
    spots = spots.select("subgenre", "cluster", vector_to_array("spot").alias("spot"))
    middle = spots.agg(F.avg(F.col("spot")[0]), F.avg(F.col("spot")[1])).first()
    return spots.select("subgenre", "cluster", (F.col("spot")[0] - F.lit(middle[0])).alias("x"), (F.col("spot")[1] - F.lit(middle[1])).alias("y"))
