"""What joins that link similar rows have in common: bounded groups, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.tables import RunTables


def pair_blocks(rows: DataFrame, block: int) -> DataFrame:
    """(group, low, high, part, member): ``rows`` (group, member) dealt so that all pairs of a group meet in bounded sets.

    A group is cut into parts of about ``block`` members, and each pair of parts (low, high) makes a set of its own;
    in a set of two parts only pairs across them are new. Groups of one member are left out.
    """
    sizes = rows.groupBy("group").count().where("count > 1").select(
        "group", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("member"), F.col("parts")).cast("int")
    met = rows.join(sizes, "group").withColumn("part", part)
    return met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "member")


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`pair_blocks` with each set's rows next to each other, ordered by member."""
    return rows.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "member")


def runs(batches: Iterable, width: int) -> Iterator:
    """Arrow tables of neighbouring rows that agree in the first ``width`` (integer) columns."""
    import pyarrow as pa

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        keys = [table.column(i).to_numpy() for i in range(width)]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        edges = [0, *cuts.tolist()]
        for a, b in zip(edges, edges[1:]):
            yield table.slice(a, b - a)
        held = table.slice(edges[-1]).combine_chunks()
    if held is not None and held.num_rows:
        yield held


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least index in the component of each of ``n`` nodes linked by pairs (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame, run: RunTables, most_rounds: int = 60) -> DataFrame:
    """(node, component_id) of every node of ``links`` (a, b): the least node that links lead to.

    Each round every node moves to the neighbour of least rank and the graph shrinks to what is left between
    those. Ranks are node numbers in the first round, random ones afterwards, which needs a number of rounds that
    grows with the logarithm of the nodes, whatever the shape. No step gathers the neighbours of a node: their least is
    a combined aggregate, so hubs are harmless.
    """
    tag = uuid.uuid4().hex[:8]
    left, moves = run.write(links.where("a != b").distinct(), f"{tag}-links0"), None
    for step in range(most_rounds):
        if left.isEmpty():
            break
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = lambda c, s=step: F.struct((F.xxhash64(F.lit(s), c) if s else F.col(c)).alias("rank"), F.col(c).alias("node"))
        to = both.groupBy("a").agg(F.min(ranked("b")).alias("best")).select(
            F.col("a").alias("node"), F.least("best", ranked("a"))["node"].alias("to"))
        to = run.write(to, f"{tag}-moves{step}")
        moved = (left.join(to.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                 .join(to.select(F.col("node").alias("b"), F.col("to").alias("y")), "b"))
        left = run.write(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
                         f"{tag}-links{step + 1}")
        if moves is None:
            moves = to
        else:
            moves = run.write(moves.join(to.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left")
                              .select("node", F.coalesce("next", "to").alias("to")), f"{tag}-moved{step}")
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    if moves is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    least = moves.groupBy("to").agg(F.min("node").alias("component_id"))
    return moves.join(least, "to").select("node", "component_id")
