"""Drawing documents that resemble a target text collection, by importance resampling over hashed n-grams.

Every run of consecutive words is a feature, filed in a bucket by its CRC-32. Each text is scanned once, keeping the
CRC of everything up to each word. The CRC of any n-gram follows from two of those: appending L bytes multiplies what stood
before by a fixed matrix over GF(2), so shifting the earlier CRC by L bytes and adding it cancels the text in front.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.pieces import small_batches
from cadenza.operators.ids import global_positions
from cadenza.sources.tables import RunTables, table_path

# Words consist of ASCII digits and letters, lower-cased, and of everything beyond ASCII; other bytes separate them.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_POLYNOMIAL = 0xEDB88320
_BLOCK = 1 << 20  # bytes of a text split into words at a time


def shift_tables(bits: int = 31) -> np.ndarray:
    """For each k below ``bits``, four tables of 256 values: what each byte of a CRC becomes when 2^k zero bytes follow."""
    columns = np.array([1 << i for i in range(32)], np.uint32)
    for _ in range(8):
        columns = (columns >> 1) ^ (columns & 1) * np.uint32(_POLYNOMIAL)
    out = np.zeros((bits, 4, 256), np.uint32)
    for k in range(bits):
        for i in range(32):
            out[k, i // 8] ^= np.where(np.arange(256) >> (i % 8) & 1, columns[i], 0).astype(np.uint32)
        columns = _shifted_by(columns, out[k])
    return out


def _shifted_by(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def shifted(crcs: np.ndarray, lengths: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Each CRC as it enters that of a longer text when as many bytes follow as ``lengths`` says."""
    crcs = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(lengths >> k & 1)
        crcs[rows] = _shifted_by(crcs[rows], tables[k])
    return crcs


def _word_blocks(body: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about ``_BLOCK`` bytes at a time."""
    start = 0
    while start < len(body):
        block = body[start:start + _BLOCK].translate(_PLAIN)
        end = start + len(block)
        if end < len(body):  # the last word goes on in the bytes that follow
            while end < len(body) and _PLAIN[body[end]] != 32:
                end += 1
            block = body[start:end].translate(_PLAIN)
        yield block.split()
        start = end


def feature_crcs(body: bytes, longest: int, tables: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(words, CRCs of the n-grams of 1 to ``longest`` words that end in them) for one stretch of ``body`` after another."""
    crc, place = 0, 0
    before, until, begin, end = (np.zeros(0, np.uint32), np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for words in _word_blocks(body):
        starts, ends = [], []
        for word in words:
            starts.append(crc)
            crc = crc32(word, crc)
            ends.append(crc)
            crc = crc32(b" ", crc)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends_at = place + np.cumsum(sizes + 1) - 1
        held = len(before)
        before, until = np.r_[before, np.array(starts, np.uint32)], np.r_[until, np.array(ends, np.uint32)]
        begin, end = np.r_[begin, ends_at - sizes], np.r_[end, ends_at]
        found = []
        for n in range(1, longest + 1):
            last = np.arange(max(held, n - 1), len(before))
            first = last - n + 1
            found.append(until[last] ^ shifted(before[first], end[last] - begin[first], tables))
        yield len(words), np.concatenate(found)
        place = int(end[-1]) + 1 if len(end) else place
        keep = max(0, len(before) - longest + 1)
        before, until, begin, end = before[keep:], until[keep:], begin[keep:], end[keep:]


def bucket_counts(texts: DataFrame, text: str, buckets: int, longest: int = 1) -> np.ndarray:
    """How many n-grams of all ``texts`` fall in each bucket. Null texts have none."""
    def count(batches):
        import pyarrow as pa
        tables, total = shift_tables(), np.zeros(buckets, np.int64)
        for batch in batches:
            for body in batch.column(0):
                for _, crcs in feature_crcs(body.as_py(), longest, tables):
                    total += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.where(F.col(text).isNotNull()).select(F.col(text).cast("binary").alias("body"))
    out = np.zeros(buckets, np.int64)
    for r in rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to every count."""
    size = len(corpus)
    in_corpus, in_target = float(corpus.sum() + size), float(target.sum() + size)
    return [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())]


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10_000, longest: int = 1,
                     least_words: int = 20, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_features, weight, score, rank) for each row of ``docs``; ``rank`` is null for those not drawn.

    The weight is the mean gain of a document's features: how much more common they are in the texts of ``target`` than in
    ``docs``. Adding Gumbel noise drawn from seed and key makes the highest scores a sample without replacement in
    proportion to the weights. ``percent`` of the documents with ``least_words`` or more are drawn, equal scores by smaller
    key. A null text has no features and weight 0; a null key draws its noise from the bare seed and comes first among equal scores;
    repeated rows are ranked each. Without documents or target texts the result is empty or led by noise alone.
    """
    small_batches(docs.sparkSession)
    gains = docs.sparkSession.sparkContext.broadcast(
        np.array(bucket_gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, text, buckets, longest)), np.int64))

    def weigh(batches):
        import pyarrow as pa
        tables = shift_tables()
        for batch in batches:
            words, features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for i, body in enumerate(batch.column(1)):
                for n, crcs in feature_crcs(body.as_py(), longest, tables):
                    words[i] += n
                    features[i] += len(crcs)
                    total[i] += gains.value[crcs % buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                                             names=["key", "words", "n_features", "weight"])

    fields = [T.StructField("key", docs.schema[key].dataType), *[T.StructField(c, T.LongType()) for c in ("words", "n_features", "weight")]]
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = RunTables(docs.sparkSession, "resampling").write(rows.mapInArrow(weigh, T.StructType(fields)).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    long_enough = scored.where(F.col("words") >= least_words)
    drawn = long_enough.count() * percent // 100
    placed = global_positions(long_enough.withColumn("down", -F.col("score")), ["down", "key"], "place").withColumn(
        "rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    columns = [F.col("key").alias(key), "n_features", "weight", "score", "rank"]
    return placed.select(*columns).unionByName(
        scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, columns unchanged. Rows sharing a drawn key all stay; null keys go."""
    drawn = importance_ranks(docs, target, key=key, **settings).where("rank is not null").select(key)
    return docs.join(drawn, key, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_importance(spark: SparkSession, base: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    return importance_ranks(spark.read.parquet(table_path(base, "documents")), spark.read.parquet(table_path(base, "benchmark")))
