"""Near-duplicate embeddings: sign hashing in several tables, exact cosines, connected components.

Vectors on the same side of random hyperplanes share a bucket. The number of hyperplanes grows with the
table, so buckets keep their size, and the number of hash tables follows from it so that a pair at the
threshold is missed with a chance of ``miss`` at most, closer ones more rarely. Equal vectors enter
a bucket once, with their number. Inside a bucket all cosines are exact matrix products in double precision; a pair counts in the first table where it meets.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.linking import components, gathered, local_roots, pair_blocks, runs
from cadenza.llm.pieces import small_batches
from cadenza.sources.tables import RunTables, table_path


def hashing(rows: int, least: float, miss: float, bucket: int) -> tuple[int, int]:
    """(tables, bits a table) for ``rows`` vectors, about ``bucket`` unrelated ones to a bucket."""
    bits = min(30, max(1, round(math.log2(max(2, rows / bucket)))))
    meet = (1 - math.acos(least) / math.pi) ** bits
    return max(1, math.ceil(math.log(miss) / math.log1p(-meet))), bits


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95,
                 miss: float = 1e-5, bucket: int = 256, block: int = 2048, seed: int = 42) -> DataFrame:
    """(key, n_links, component_id, kept), one row for each distinct integer key.

    ``n_links`` is the number of other vectors with a cosine of ``least`` or more, ``component_id`` the
    smallest key reachable by such links, ``kept`` whether that is the row's own. Vectors that are null, empty, zero
    or hold null or non-finite components link with nothing, nor do vectors of different lengths. Of rows that repeat
    a key, the least vector counts. Other columns are dropped; an empty table gives an empty result.
    """
    small_batches(vectors.sparkSession)
    spark, run = vectors.sparkSession, RunTables(vectors.sparkSession, "near_vectors")
    single = vectors.schema[vector].dataType.elementType == T.FloatType()
    rows = vectors.groupBy(F.col(key).cast("long").alias("member")).agg(F.min(vector).alias("v"))
    sound = F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = run.write(rows.select("member", F.when(sound, F.col("v")).alias("v")), "vectors")
    # Equal vectors are compared once: the smallest key stands for all of them and carries their number.
    merged = run.write(rows.where("v is not null and member is not null").groupBy("v").agg(
        F.min("member").alias("member"), F.count("*").alias("copies")), "distinct")
    tables, bits = hashing(merged.count(), least, miss, bucket)

    def sign(batches):
        import pyarrow as pa
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            values, codes = [], []
            for v in batch.column(2):
                x = v.values.to_numpy(zero_copy_only=False)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([seed, len(x)]).standard_normal((len(x), tables * bits))
                sides = (x.astype(float) @ planes[len(x)] > 0).reshape(tables, bits)
                values.append(x.astype("<f4" if single else "<f8").tobytes())
                codes.append(sides @ (1 << np.arange(bits, dtype=np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.binary()), pa.array(codes, pa.list_(pa.int64()))],
                                             names=["member", "copies", "values", "codes"])

    signed = run.write(merged.select("member", "copies", "v").mapInArrow(
        sign, "member long, copies long, values binary, codes array<long>"), "signed")
    buckets = signed.select("member", F.posexplode("codes").alias("t", "code")).select(
        (F.col("t").cast("long") * F.lit(1 << bits) + F.col("code")).alias("group"), "member")
    met = gathered(pair_blocks(buckets, block).join(signed, "member").select("group", "low", "high", "part", "member", "copies", "values", "codes"))

    def compare(batches):
        import pyarrow as pa
        for group in runs(batches, 3):
            table, across = group["group"][0].as_py() >> bits, group["low"][0].as_py() != group["high"][0].as_py()
            raw, part, ids = group["values"].to_pylist(), group["part"].to_numpy(), group["member"].to_numpy()
            copies = group["copies"].to_numpy()
            codes = np.array(group["codes"].combine_chunks().values).reshape(len(ids), tables)
            for size in {len(x) for x in raw}:
                at = np.array([i for i, x in enumerate(raw) if len(x) == size])
                x = np.frombuffer(b"".join(raw[i] for i in at), "<f4" if single else "<f8").reshape(len(at), -1).astype(float)
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                a, b = np.nonzero(np.triu(x @ x.T >= least, 1))
                a, b = at[a], at[b]
                new = part[a] != part[b] if across else np.ones(len(a), bool)
                for earlier in range(table):
                    new &= codes[a, earlier] != codes[b, earlier]
                a, b = a[new], b[new]
                if len(a):
                    links = np.zeros(len(ids), np.int64)
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    root, has = ids[local_roots(len(ids), a, b)], links > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(root[has]), pa.array(links[has])], names=["a", "b", "n"])

    found = run.write(met.mapInArrow(compare, "a long, b long, n long"), "found")
    counts = found.groupBy(F.col("a").alias("member")).agg(F.sum("n").alias("near"))
    parts = components(found.select("a", "b"), run).withColumnRenamed("node", "member")
    groups = merged.join(counts, "member", "left").join(parts, "member", "left").select(
        "v", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "member").alias("component_id"))
    keyed = F.col("member").isNotNull()
    own = F.when(keyed, F.coalesce("component_id", "member"))
    return (rows.join(groups, "v", "left")
            .select(F.col("member").alias(key), F.coalesce(F.when(keyed, F.col("n_links")), F.lit(0)).cast("long").alias("n_links"),
                    own.alias("component_id"), own.eqNullSafe(F.col("member")).alias("kept")))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings, whatever their labels, and the vector of each group that stays."""
    return link_vectors(spark.read.parquet(table_path(base, "embeddings")))
