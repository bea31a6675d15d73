"""How many tokens each document has, counted inside Arrow batches that return lengths only."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.pieces import balanced, small_batches
from cadenza.sources.tables import table_path


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 piece_chars: int = 1 << 17, batch_chars: int = 1 << 20) -> DataFrame:
    """(key, n_bytes, n_tokens) of each row of ``docs`` under a byte-level BPE ``tokenizers`` JSON file.

    Special strings inside texts are handled as the file says; nothing is added, truncated or padded.
    Texts go to the tokenizer in batches of about ``batch_chars`` characters, those longer than
    ``piece_chars`` in pieces cut at safe boundaries, so neither many short nor a few huge texts hold up
    a task. A null text counts as empty (0 bytes, 0 tokens); repeated rows are counted each; other columns are dropped.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def lengths(batches):
        import numpy as np
        import pyarrow as pa
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            total = np.zeros(batch.num_rows, np.int64)
            for rows, pieces in balanced((x.as_py() for x in batch.column(2)), piece_chars, batch_chars):
                found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
                np.add.at(total, rows, [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(total)],
                                             names=[key, "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))
    return rows.mapInArrow(lengths, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, base: str, tokenizer_file: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(spark.read.parquet(table_path(base, "documents")), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
