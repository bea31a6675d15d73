"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams (1 to 4 letters, word ends
marked), and a linear softmax on that average names the language. Averaging and the linear
layer commute, so for prediction each n-gram has one small row of language scores, and a
whole text of any length costs one table look-up for each n-gram. Scores are calibrated on labelled texts kept out
of training, so the confidence below which a text is rejected means what it says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.pieces import small_batches
from cadenza.sources.tables import table_path

BUCKETS = 1 << 16
_BLOCK = 1 << 20


def letter_table() -> np.ndarray:
    """For every code point: its lower-case letter, or 0 when it isn't a letter."""
    return np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)


def subwords(text: str, letters: np.ndarray) -> tuple[np.ndarray, int]:
    """Hash buckets of all 1- to 4-grams of ``text`` that lie in one word (its ends count as characters), and its letters."""
    found, seen, ends = [], 0, len(text) + 1
    for start in range(0, ends, _BLOCK):  # position 0 stands before the first character
        stop = min(start + _BLOCK, ends)
        part = text[max(0, start - 1):stop + 2].encode("utf-32-le", "surrogatepass")
        codes = np.zeros(stop - start + 3, np.uint32)
        got = letters[np.frombuffer(part, np.uint32)]
        codes[start == 0:][:len(got)] = got
        a, b, c, d = (codes[i:i + stop - start] for i in range(4))
        seen += int(np.count_nonzero(a))
        key = np.zeros(stop - start, np.uint32)
        for character, inside in ((a, a > 0), (b, (a > 0) | (b > 0)), (c, b > 0), (d, (b > 0) & (c > 0))):
            key = (key ^ character) * np.uint32(0x85EBCA6B) + np.uint32(0xC2B2AE35)
            mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            found.append((mixed >> np.uint32(16))[inside])
    return np.concatenate(found).astype(np.int32), seen


@dataclass
class LanguageModel:
    """``table``: a row of language scores for each n-gram bucket; ``sharpness`` scales them to calibrated
    probabilities; texts whose best probability is below ``least`` are rejected.

    At 0.4, a rejected text would be named wrongly in three of five cases, while one that is half in one language and
    half in another stays."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.4

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        z = (self.table[grams].mean(0, dtype=np.float64) + self.bias) * self.sharpness
        e = np.exp(z - z.max())
        return e / e.sum()


def train(texts: list[np.ndarray], labels: list[str], dims: int = 16, epochs: int = 4, rate: float = 0.2,
          batch: int = 32, seed: int = 42) -> LanguageModel:
    """Fit by stochastic gradient descent on lists of n-gram buckets; every fifth text only calibrates."""
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    fit, held = order[len(order) // 5:], order[:len(order) // 5]
    emb = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    out, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, done = epochs * -(-len(fit) // batch), 0
    for _ in range(epochs):
        for at in range(0, len(fit), batch):
            rows = fit[at:at + batch]
            step, done = rate * (1 - done / steps), done + 1
            size = np.array([len(texts[i]) for i in rows])
            grams, first = np.concatenate([texts[i] for i in rows]), np.r_[0, np.cumsum(size)[:-1]]
            mean = np.add.reduceat(emb[grams], first) / size[:, None]
            z = mean @ out + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            back = (p @ out.T / size[:, None]).astype(np.float32)
            out -= step * mean.T @ p
            bias -= step * p.sum(0)
            np.add.at(emb, grams, -step * np.repeat(back, size, 0))
        fit = rng.permutation(fit)
    model = LanguageModel(languages, (emb @ out).astype(np.float32), bias.astype(np.float64))
    return calibrate(model, [texts[i] for i in held], y[held]) if len(held) else model


def calibrate(model: LanguageModel, texts: list[np.ndarray], y: np.ndarray) -> LanguageModel:
    """Choose the sharpness under which the probabilities of held-out texts have the least log loss."""
    scores = np.array([model.table[t].mean(0, dtype=np.float64) + model.bias for t in texts])
    scores -= scores.max(1, keepdims=True)

    def loss(sharp: float) -> float:
        return float((np.log(np.exp(sharp * scores).sum(1)) - sharp * scores[np.arange(len(y)), y]).mean())

    model.sharpness = float(min(np.geomspace(0.1, 30, 60), key=loss))
    return model


def fit_language_model(labelled: DataFrame, per_language: int = 400, spans: int = 4, seed: int = 42) -> LanguageModel:
    """Train on at most ``per_language`` rows of each language in ``labelled`` (doc_id, text, lang).

    Each sampled row gives its whole text (n-grams drawn evenly when it has over 2,000) and ``spans`` short pieces,
    so that short texts are learned too. Without any labelled text, the model calls every language ``und``.
    """
    small_batches(labelled.sparkSession)
    turn = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    some = (labelled.where("lang is not null").select("doc_id", "lang").withColumn("n", F.row_number().over(turn))
            .where(F.col("n") <= per_language).select("doc_id"))
    rows = labelled.where("lang is not null").join(F.broadcast(some), "doc_id").select("doc_id", "text", "lang")

    def grams(batches):
        import pyarrow as pa
        letters = letter_table()
        for batch in batches:
            langs, lists = [], []
            for key, text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                rng = np.random.default_rng([seed, abs(hash(key))])
                words = (text or "").split()
                pieces = [text or ""]
                for _ in range(spans if len(words) > 1 else 0):
                    n = int(2 ** rng.uniform(0, 6))
                    at = int(rng.integers(0, max(1, len(words) - n)))
                    pieces.append(" ".join(words[at:at + n]))
                for piece in pieces:
                    found, _ = subwords(piece, letters)
                    if len(found):
                        langs.append(lang)
                        lists.append(np.sort(rng.choice(found, 2000, replace=False)) if len(found) > 2000 else found)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(lists, pa.list_(pa.int32()))],
                                             names=["lang", "grams"])

    found = rows.mapInArrow(grams, "lang string, grams array<int>").toArrow()
    lists = found["grams"].combine_chunks()
    texts = [np.asarray(x.values) for x in lists]
    if not texts:
        return LanguageModel(["und"], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    order = sorted(range(len(texts)), key=lambda i: (found["lang"][i].as_py(), texts[i].tobytes()))  # as tasks may end in any order
    return train([texts[i] for i in order], [found["lang"][i].as_py() for i in order], seed=seed)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, rejected) for each row of ``docs``, from its whole text.

    A text that is null or has no letters is ``und`` with score 0 and rejected. Otherwise ``lang_pred`` is the
    likeliest language and ``score`` its calibrated probability; ``rejected`` says that it is too low to trust.
    Repeated rows are judged each; other columns are dropped.
    """
    def predict(batches):
        import pyarrow as pa
        letters = letter_table()
        for batch in batches:
            langs, scores, out = [], [], []
            for value in batch.column(1):
                found, seen = subwords(value.as_py() or "", letters)
                p = model.probabilities(found) if seen else np.zeros(1)
                langs.append(model.languages[int(p.argmax())] if seen else "und")
                scores.append(float(p.max()))
                out.append(not seen or scores[-1] < model.least)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(out, pa.bool_())], names=[key, "lang_pred", "score", "rejected"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double, rejected boolean")


def _bucket(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest can judge the result."""
    docs = spark.read.parquet(table_path(base, "documents"))
    model = fit_language_model(docs.where(_bucket(4) != 2))
    return identify(docs, model).select("doc_id", (_bucket(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language can't be told, columns unchanged.

    The decision is a function of the text, so it is made next to the row and nothing is shuffled.
    """
    model = fit_language_model(docs)
    at = docs.columns.index("text")

    def keep(batches):
        import pyarrow as pa
        letters = letter_table()
        for batch in batches:
            stay = []
            for value in batch.column(at):
                found, seen = subwords(value.as_py() or "", letters)
                stay.append(bool(seen) and model.probabilities(found).max() >= model.least)
            yield batch.filter(pa.array(stay, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
