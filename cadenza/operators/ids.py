"""Dense integer codes for keys in sorted order, without a single-partition window.

Distinct keys are range-partitioned and sorted inside each partition, so partition i
holds only keys below those of partition i+1. Each row's position inside its partition
plus the row count of all earlier partitions gives its global rank. Only the per-partition
counts (one row per partition) are combined, through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import materialize


def dense_codes(keys: DataFrame, key: str, code: str = "code", start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null ``key`` with ``code`` = start + its rank in ascending order.

    Deterministic under recomputation: the range boundaries, the sort and the partition
    contents depend only on the keys.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    n_parts = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (distinct.repartitionByRange(n_parts, F.col(key)).sortWithinPartitions(key)
               .select(key, F.spark_partition_id().alias("__pid"),
                       F.monotonically_increasing_id().alias("__mono")))
    # monotonically_increasing_id is (partition index << 33) + position in the partition.
    ordered = ordered.withColumn("__pos", F.col("__mono") - F.shiftleft(F.col("__pid").cast("long"), 33))
    ordered = materialize(ordered, "codes")  # written once, so that codes and offsets share their range bounds
    sizes = ordered.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = sizes.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__off"))
    return (ordered.join(F.broadcast(offsets), "__pid")
            .select(key, (F.col("__off") + F.col("__pos") + F.lit(start)).cast("long").alias(code)))


def global_positions(df: DataFrame, order: list[str], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 0-based position of each row in ascending ``order`` (a total order is the caller's job).

    The same range-partition-and-offset scheme as :func:`dense_codes`, without the distinct step.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    ordered = (df.repartitionByRange(n_parts, *[F.col(c) for c in order]).sortWithinPartitions(*order)
               .select(*cols, F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mono")))
    ordered = ordered.withColumn("__pos", F.col("__mono") - F.shiftleft(F.col("__pid").cast("long"), 33))
    # Written once: two plans of this shuffle could draw different range bounds and disagree on the positions.
    ordered = materialize(ordered, "positions")
    sizes = ordered.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = sizes.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__off"))
    return (ordered.join(F.broadcast(offsets), "__pid")
            .select(*cols, (F.col("__off") + F.col("__pos")).cast("long").alias(name)))


def among_first(df: DataFrame, turn: str, keys: list[str], n: int, slices: int = 100_000) -> Column:
    """Condition that holds for exactly the first ``n`` rows of ``df`` by ``turn`` (0 to 1), then ``keys``, which are never null.

    Counts by slices of ``turn`` tell where the last of them lies, so only one slice is sorted and no row moves.
    """
    part = F.floor(F.col(turn) * slices)
    before = 0
    for r in df.groupBy(part.alias("slice")).count().orderBy("slice").collect():
        if before + r["count"] >= n > before:
            order = [turn, *keys]
            last = df.where(part == r.slice).select(*order).orderBy(*order).offset(n - before - 1).first()
            return F.struct(*order) <= F.struct(*[F.lit(last[c]).alias(c) for c in order])
        before += r["count"]
    return F.lit(n > 0)
