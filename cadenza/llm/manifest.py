"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

The rows of each group are the leaves of a tree of their own, and the trees' roots are the leaves of a last one. On every
level, nodes stand in runs of ``fanout``. Columns at fixed offsets before and after a node in its run supply its siblings,
and the first node of a run hashes the whole run into the parent. A level is a small share of the one below it and is
written once, so a lost executor costs one level at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.ids import global_positions
from cadenza.sources.tables import RunTables, table_path

PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or a dash when it is null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(start: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to. It is the manifest's root only if nothing was changed."""
    return F.aggregate(proof, start, lambda held, run: digest(run["before"], held, run["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _with_siblings(level: DataFrame, fanout: int) -> DataFrame:
    """``level`` (tree, pos, digest) with ``run``, and the digests ``before`` and ``after`` each node in its run."""
    window = Window.partitionBy("tree", "run").orderBy("pos")
    near = lambda move, offsets: F.concat(*[F.coalesce(move("digest", d).over(window), F.lit("")) for d in offsets])
    return level.withColumn("run", F.floor(F.col("pos") / fanout)).select(
        "*", near(F.lag, range(fanout - 1, 0, -1)).alias("before"), near(F.lead, range(1, fanout)).alias("after"))


def _levels(leaves: DataFrame, fanout: int, run: RunTables, name: str) -> list[DataFrame]:
    """``leaves`` (tree, pos, n, digest; ``n`` nodes in the tree) and each level above them, up to the last root."""
    levels, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        heads = _with_siblings(levels[-1].where("n > 1").select("tree", "pos", "n", "digest"), fanout).where(F.col("pos") % fanout == 0)
        levels.append(run.write(heads.select("tree", F.col("run").alias("pos"), F.ceil(F.col("n") / fanout).alias("n"),
                                             digest(F.col("digest"), F.col("after")).alias("digest")), f"{name}{len(levels)}"))
        most = -(-most // fanout)
    return levels


def _proofs(levels: list[DataFrame], ends: DataFrame, fanout: int, run: RunTables, name: str) -> DataFrame:
    """The lowest of ``levels`` with ``root`` and ``proof``, given those of each tree's own root in ``ends`` (tree, root, proof)."""
    above = None
    for i in reversed(range(len(levels))):
        found = levels[i].where("n = 1").join(ends, "tree")
        if above is not None:
            inner = _with_siblings(levels[i].where("n > 1"), fanout).join(above.withColumnRenamed("pos", "run"), ["tree", "run"])
            found = found.unionByName(inner.withColumn(
                "proof", F.concat(F.array(F.struct("before", "after")), "proof")).drop("run", "before", "after"))
        above = run.write(found.select("tree", "pos", "root", "proof"), f"{name}{i}") if i else found
    return above


def merkle_manifest(docs: DataFrame, columns: list[str], group: str = "source", key: str = "doc_id", fanout: int = 16,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """(key, leaf, subroot, root, proof, and the columns to ``carry``) for each row of ``docs``.

    A leaf covers the row's ``columns``. Per ``group`` (null is one of its own and comes first) leaves ascend by key and are
    hashed ``fanout`` at a time until one is left, the subroot; subroots in the order of their groups give the root in the same way.
    ``proof`` lists, from the leaf upwards, the siblings before and after it in its run. Null keys come first, and rows that share a
    key follow each other in the order of their leaves, so the root doesn't depend on how rows are stored. No rows give no result.
    """
    run = RunTables(docs.sparkSession, "manifest")
    rows = docs.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"),
                       leaf(*[F.col(f"`{c}`") for c in columns]).alias("digest"), F.struct(F.lit(0), *carry).alias("carried"))
    placed = global_positions(rows, ["group", "key", "digest"], "place")
    groups = global_positions(placed.groupBy("group").agg(F.count("*").alias("n"), F.min("place").alias("first")), ["first"], "tree")
    leaves = placed.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("first")).alias("pos"), "n", "digest", "key", "carried")
    leaves = run.write(leaves, "leaves")
    levels = _levels(leaves, fanout, run, "level")
    subroots = levels[0].where("n = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("n = 1").select("tree", "digest"))
    tops = run.write(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                     F.lit(groups.count()).cast("long").alias("n"), "digest"), "subroots")
    top_levels = _levels(tops, fanout, run, "top")
    root = top_levels[-1].where("n = 1").select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    ends = run.write(_proofs(top_levels, root, fanout, run, "topproof").select(
        F.col("pos").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "ends")
    found = _proofs(levels, ends.drop("subroot"), fanout, run, "proof")
    return found.join(ends.select("tree", "subroot"), "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col(f"carried.`{c}`") for c in carry])


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of all documents, and whether it notices that every fifth document or so was put in lower case."""
    docs = spark.read.parquet(table_path(base, "documents"))
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, lowered).otherwise(F.col("text"))
    seen = leaf(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], changed)
    rows = merkle_manifest(docs.withColumn("seen", seen), ["doc_id", "source", "lang", "n_chars", "text"], carry=("seen",))
    return (rows.withColumn("proof_sha256", proof_digest(F.col("proof"))).withColumn("folded_root", folded(F.col("seen"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
