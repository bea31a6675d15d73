"""A uniform random shuffle of a table into shards of exact sizes.

A matrix says how many rows of each partition go to each block of each shard. It follows the multivariate hypergeometric
law, as under a uniform permutation of all rows. Nobody holds the whole matrix: every task works out its own
row from seeded draws that halve the list of partitions. The task deals its rows to the blocks by a random
permutation of exactly those counts, one exchange moves the rows, and each block is permuted again. Blocks are
sized in bytes, so the largest piece that is put in order doesn't grow with the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.pieces import small_batches
from cadenza.sources.tables import RunTables, table_path


def even_sizes(total: int, parts: int) -> np.ndarray:
    """``parts`` sizes that sum to ``total`` and differ by one at most, larger ones first."""
    return np.full(parts, total // parts) + (np.arange(parts) < total % parts)


def draw(rng: np.random.Generator, columns: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` items, drawn from all without replacement, come from each of the ``columns`` (their sizes).

    Each item is first taken independently with the same chance. Given its number, such a set is uniform, and it stays so when
    the few items over ``n`` are taken out, or the few missing ones put in, at random. This is exact for tables of any size.
    """
    total = int(columns.sum())
    if n <= 64:
        spots = rng.choice(total, n, replace=False)
        return np.bincount(np.searchsorted(np.cumsum(columns), spots, side="right"), minlength=len(columns))
    taken = rng.binomial(columns, n / total)
    over = int(taken.sum()) - n
    return taken - draw(rng, taken, over) if over > 0 else taken + draw(rng, columns - taken, -over)


def matrix_row(ends: np.ndarray, columns: np.ndarray, row: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(columns, counts) of the items that ``row`` deals out, for rows that end at the running totals ``ends``.

    All rows together add up to ``columns``, and all ways to deal the items are equally likely.
    """
    low, high, at, left = 0, len(ends), np.arange(len(columns)), columns
    while high - low > 1:
        middle = (low + high) // 2
        first = draw(np.random.default_rng([seed, low, high]), left, int(ends[middle - 1] - (ends[low - 1] if low else 0)))
        if row < middle:
            high, left = middle, first
        else:
            low, left = middle, left - first
        at, left = at[left > 0], left[left > 0]
    return at, left


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size += F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0))
    return size


def _reproducible(df: DataFrame) -> DataFrame:
    """``df`` itself when its partitions are file splits, else a written copy: the counting pass and the
    dealing pass must meet the same partitions, also when a lost task runs again."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    narrow = "FileScan" in plan and not any(x in plan for x in ("Exchange", "Sort", "Join", "Union", "InMemory"))
    return df if narrow else RunTables(df.sparkSession, "shards").write(df, "rows")


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 42, block_bytes: int = 64 << 20) -> DataFrame:
    """``df`` with ``shard`` (0 to shards-1, sizes at most one apart) and ``slot`` (0, 1, ... within the shard).

    Every order of all rows is equally likely. A shard consists of blocks with equal numbers of rows and
    about ``block_bytes`` bytes each; a task orders whole blocks. Nulls, repeated rows and any columns are carried along
    as they are; ``shard`` and ``slot`` replace columns of those names. An empty table stays empty. Write the result
    partitioned by ``shard`` and sorted by ``slot`` to get the shard files.
    """
    small_batches(df.sparkSession)
    df = _reproducible(df.drop("shard", "slot"))
    held = sorted(df.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*"), F.sum(_row_bytes(df))).collect())
    total = sum(n for _, n, _ in held)
    blocks = max(1, min(total // shards, -(-sum(size for *_, size in held) // (shards * block_bytes))))
    # Two numbers for each partition.
    layout = df.sparkSession.sparkContext.broadcast((np.array([p for p, *_ in held]), np.cumsum([n for _, n, _ in held])))
    fields = [*df.schema.fields, T.StructField("__block", T.LongType()), T.StructField("__turn", T.LongType())]

    def deal(batches):
        import pyarrow as pa
        from pyspark import TaskContext
        part, (parts, ends), to, done = TaskContext.get().partitionId(), layout.value, np.zeros(0, np.int64), 0
        rng = np.random.default_rng([seed, part])
        row = int(np.searchsorted(parts, part))
        if row < len(parts) and parts[row] == part:
            sizes = np.concatenate([even_sizes(int(n), blocks) for n in even_sizes(total, shards)])
            to = rng.permutation(np.repeat(*matrix_row(ends, sizes, row, seed)))
        for batch in batches:
            mine = to[done:done + batch.num_rows]
            done += batch.num_rows
            if len(mine) < batch.num_rows:
                raise RuntimeError("the partitions changed between counting and dealing")
            turn = rng.integers(0, 2**63 - 1, len(mine))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mine), pa.array(turn)], names=[f.name for f in fields])
        if done != len(to):
            raise RuntimeError("the partitions changed between counting and dealing")

    # Sizes are even, so the rows before a block in its shard follow from its number.
    shard, block = F.floor(F.col("__block") / blocks), F.col("__block") % blocks
    rows = F.lit(total // shards) + (shard < total % shards).cast("long")
    before = block * F.floor(rows / blocks) + F.least(block, rows % blocks)
    order = Window.partitionBy("__block").orderBy("__turn")
    return df.mapInArrow(deal, T.StructType(fields)).select(
        *df.columns, shard.cast("int").alias("shard"), (before + F.row_number().over(order) - 1).cast("long").alias("slot"))


def document_shards(spark: SparkSession, base: str, shards: int = 16) -> DataFrame:
    """Where each document lies after a uniform shuffle of all documents into shards of equal row counts.

    The places need no texts, so each text is measured where it is read and only the figures are dealt out.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(base, "documents")).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
