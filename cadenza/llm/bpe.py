"""Byte-level BPE encoding and decoding of whole documents with a local rank file."""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.pieces import safe_pieces, small_batches
from cadenza.sources.tables import table_path

# How the text is split before merging: contractions, words, numbers, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (one base64 token and its rank a line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _encoding(ranks: dict[bytes, int]):
    import tiktoken
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(docs: DataFrame, ranks_file: str, text: str = "text", tokens: str = "tokens",
           piece_chars: int = 1 << 17) -> DataFrame:
    """``docs`` with ``tokens`` (array<int>) in place of ``text``: the ranks of its tokens, without special tokens.

    Long texts are encoded in pieces cut at safe boundaries. A null text counts as empty and gets an
    empty list. Other columns are kept; one named like ``tokens`` is replaced.
    """
    small_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    kept = [c for c in docs.columns if c not in (text, tokens)]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(tokens, T.ArrayType(T.IntegerType(), False))])

    def run(batches):
        import numpy as np
        import pyarrow as pa
        encoding = _encoding(ranks.value)
        for batch in batches:
            ids, ends = [], [0]
            for whole in batch.column(len(kept)):
                found = [encoding.encode_ordinary(x) for x in safe_pieces(whole.as_py(), piece_chars)]
                ids += [np.array(x, np.int32) for x in found]
                ends.append(ends[-1] + sum(map(len, found)))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*kept, tokens])

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(text), F.lit("")).alias(text)).mapInArrow(run, schema)


def decode(rows: DataFrame, ranks_file: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``rows`` with ``decoded`` (binary): the bytes that the token ids stand for. Null lists give null.

    Bytes, not text, because a list cut out of a longer one may end inside a character.
    """
    small_batches(rows.sparkSession)
    ranks = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    kept = [c for c in rows.columns if c != decoded]
    at = kept.index(tokens)
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(decoded, T.BinaryType())])

    def run(batches):
        import pyarrow as pa
        encoding = _encoding(ranks.value)
        for batch in batches:
            whole = [None if x is None else encoding.decode_bytes(x) for x in (y.as_py() for y in batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(whole, pa.binary())], names=[*kept, decoded])

    return rows.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)


def _default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, base: str, ranks_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them, to compare runs and prove the round trip."""
    file = ranks_file or _default_ranks()
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    return decode(encode(docs, file), file).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Training rows of ``docs``: token ids in place of the text, and whether decoding them gave the text back."""
    file = ranks_file or _default_ranks()
    rows = docs.withColumn("__sha", F.sha2(F.coalesce("text", F.lit("")), 256))
    return (decode(encode(rows, file), file, decoded="__decoded")
            .withColumn("round_trip", F.sha2("__decoded", 256) == F.col("__sha"))
            .withColumn("n_tokens", F.size("tokens")).drop("__decoded", "__sha"))
