"""Secrets in texts: candidate strings found by a wide pattern or by the name they are assigned to, false positives removed by a random forest.

The forest judges a candidate by its length, how its characters change kind, how much of it is dictionary
words, the path of the text it stands in and the words before it. It learns from labelled findings. Everything
runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Twelve or more characters of keys and encoded bytes, with a digit among them, not cut out of a longer run.
_ENCODED = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9])[A-Za-z0-9+/_\-]{12,}+={0,2}"
# A place behind an assignment to a name such as password or api_key; the short conditions rule out most places cheaply.
_ASSIGNED = (r"""(?<=[\s=:>"'`])(?<=[=:>]\s{0,4}["'`]?)(?<=(?i:passw|passphrase|pwd|secret|token|key|credential)"""
             r"""[\w\-]{0,20}["'`\]]{0,2}\s{0,4}[=:]{1,3}>?\s{0,4}["'`]?)""")
# What is assigned: all between quotes, or else up to white space, a quote, a closing comma or the next parameter of a URL.
_VALUE = (r"""(?:(?<=")(?:[^"\\\r\n]++|\\.)++|(?<=')(?:[^'\\\r\n]++|\\.)++|(?<=`)(?:[^`\\\r\n]++|\\.)++"""
          r"""|(?<!["'`])(?![=:>])(?:[^\s"'`&,;]++|[,;](?![\s"'`]|$)|&(?![\w.\-]{1,40}=))++)""")
CANDIDATE = f"{_ASSIGNED}{_VALUE}|{_ENCODED}"
# Parts of paths whose keys are mostly made up.
PLAIN_PATHS = r"(?i)test|example|sample|fixture|mock|doc"
_BEFORE = 60


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """(key, path, start, value, before) for each candidate string of each whole text, ``start`` counted from 0.

    ``before`` holds up to 60 characters in front of it. Null and empty texts have no candidates; repeated rows give
    theirs each; without ``path`` all paths are null. Other columns are dropped.
    """
    found = docs.select(
        F.col(key).alias("key"), (F.col(path).cast("string") if path else F.lit(None).cast("string")).alias("path"),
        F.monotonically_increasing_id().alias("row"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.col(text).alias("text")).where(F.size("values") > 0)
    # What lies between the candidates gives their places and surroundings.
    parts = found.withColumn("gaps", F.split("text", CANDIDATE, -1)).select(
        "key", "path", "row", F.posexplode(F.arrays_zip(
            "values", F.transform("gaps", lambda g: F.struct(F.length(g).alias("n"), F.right(g, F.lit(_BEFORE)).alias("before"))).alias("gaps"))))
    so_far = F.sum(F.col("col.gaps.n") + F.coalesce(F.length("col.values"), F.lit(0))).over(Window.partitionBy("row").orderBy("pos"))
    return parts.withColumn("end", so_far).where("col.values is not null").select(
        F.col("key").alias(key), "path", (F.col("end") - F.length("col.values")).alias("start"),
        F.col("col.values").alias("value"), F.col("col.gaps.before").alias("before"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}{2,}"), F.lit(0))


@dataclass
class SecretModel:
    """A trained forest and the dictionary that its coverage feature uses; without a forest, every candidate scores ``always``."""

    forest: RandomForestClassificationModel | None
    dictionary: list[str]
    always: float = 1.0


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    value, size = F.col("value"), F.length("value")
    kinds = value
    for run, one in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        kinds = F.regexp_replace(kinds, run, one)
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    rows = found.withColumns({
        "f_length": size.cast("double"), "f_changes": (F.length(kinds) - 1) / size,
        "f_variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "f_letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")) / size,
        "f_words": 1 - F.length(F.regexp_replace(F.lower(value), known, "")) / size,
        "f_path": F.coalesce(F.col("path").rlike(PLAIN_PATHS), F.lit(False)).cast("double"),
        "f_near": F.slice(F.reverse(_words(F.col("before"))), 1, 3)})
    hashed = HashingTF(numFeatures=64, inputCol="f_near", outputCol="f_hashed").transform(rows)
    return VectorAssembler(inputCols=["f_length", "f_changes", "f_variety", "f_letters", "f_words", "f_path", "f_hashed"],
                           outputCol="features").transform(hashed)


def fit_secret_model(findings: DataFrame, per_label: int = 1000, words: int = 300, trees: int = 40, seed: int = 42) -> SecretModel:
    """Train on ``findings`` (value, before, path, is_secret 0 or 1), at most ``per_label`` of each label.

    The dictionary is the ``words`` commonest longer words around them. Findings of one label only make that label the
    answer for all; without findings no candidate is ruled out.
    """
    turn = Window.partitionBy("is_secret").orderBy(F.xxhash64(F.lit(seed), "value", "before"), "value")
    some = findings.where("value is not null and is_secret in (0, 1)").withColumn("n", F.row_number().over(turn)).where(F.col("n") <= per_label)
    labels = [r[0] for r in some.select("is_secret").distinct().collect()]
    if len(labels) < 2:
        return SecretModel(None, [], float(labels[0]) if labels else 1.0)
    common = (some.select(F.explode(_words(F.col("before"))).alias("word")).where(F.length("word") >= 4)
              .groupBy("word").count().orderBy(F.desc("count"), "word").limit(words))
    dictionary = [r.word for r in common.collect()]
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=trees, maxDepth=8, seed=seed)
    return SecretModel(forest.fit(_features(some, dictionary)), dictionary)


def scan(docs: DataFrame, model: SecretModel, key: str = "doc_id", text: str = "text", path: str | None = None,
         least: float = 0.5) -> DataFrame:
    """(key, start, length, score, is_secret) for every candidate of :func:`candidates`.

    ``score`` is the forest's probability that it is a secret, ``is_secret`` whether that reaches ``least``.
    """
    judged, score = candidates(docs, key, text, path), F.lit(model.always)
    if model.forest:
        judged, score = model.forest.transform(_features(judged, model.dictionary)), vector_to_array("probability")[1]
    return judged.select(key, F.col("start").cast("long").alias("start"), F.length("value").alias("length"),
                         score.alias("score"), (score >= least).alias("is_secret"))
