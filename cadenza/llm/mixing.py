"""Mixing overlapping sources to target weights.

Documents are added up by membership pattern (the set of sources they belong to). A min-cost flow on that small
network routes words from patterns to source quotas; reading a pattern once more costs more each time,
so repetition is spread as evenly as the quotas allow. Inside a pattern, documents are then
chosen in a seeded random order, passing over those that don't fit any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import RunTables, table_path

WORD = r"[^\x20\x09-\x0D]+"
_END = (1 << 63) - 1


def words(text: Column) -> Column:
    """Number of words of ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), factor: float = 1.5,
            most: float = 2.0) -> dict[str | None, float]:
    """Target of each source: its share of ``factor`` times all sizes.

    ``weights`` repeat over the sources in code-point order, null last. No target exceeds ``most`` times its
    source's size; what that leaves over is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = factor * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in order if s in free and unit * weight[s] > most * sizes[s]]
        for s in full or [s for s in order if s in free]:
            out[s] = most * sizes[s] if full else unit * weight[s]
            left -= out[s]
            free.discard(s)
    return out


def min_cost_flow(arcs: list[tuple[object, object, int, int]], source: object, sink: object) -> list[int]:
    """Flow on each arc (from, to, capacity, cost) of a cheapest maximum flow, by successive shortest paths."""
    ends, room, price, out = [], [], [], {}
    for a, b, capacity, cost in arcs:
        for x, y, r, c in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(ends))
            ends.append(y)
            room.append(r)
            price.append(c)
    while True:
        cost, via, queue = {source: 0}, {}, [source]
        for node in queue:  # grows while distances fall
            for arc in out.get(node, ()):
                if room[arc] > 0 and cost[node] + price[arc] < cost.get(ends[arc], float("inf")):
                    cost[ends[arc]], via[ends[arc]] = cost[node] + price[arc], arc
                    queue.append(ends[arc])
        if sink not in via:
            return [room[i] for i in range(1, len(room), 2)]
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        pushed = min(room[arc] for arc in path)
        for arc in path:
            room[arc] -= pushed
            room[arc ^ 1] += pushed


def route(sizes: dict[tuple, int], quotas: dict[str | None, float], most: int = 2) -> dict[tuple, int]:
    """Words to take from each membership pattern so that the sources' quotas are met as far as possible."""
    arcs = [("in", ("p", p), n, k) for p, n in sizes.items() for k in range(most)]
    first = len(arcs)
    arcs += [(("p", p), ("s", s), most * n, 0) for p, n in sizes.items() for s in p]
    arcs += [(("s", s), "out", round(q), 0) for s, q in quotas.items()]
    flow = dict.fromkeys(sizes, 0)
    for (_, (_, p), _, _), f in zip(arcs[:first], min_cost_flow(arcs, "in", "out")):
        flow[p] += f
    return flow


def _chosen(rows: DataFrame, goals: dict[tuple, int]) -> dict[tuple, list[tuple[int, int, int]]]:
    """Choose documents of each pattern in random order, each one that still fits into what is left of the goal.

    ``rows`` has sources, turn, slice (the leading bits of turn), size and unit (size of all rows of that turn). The
    result has spans (after, before, room) for each pattern: between two turns, units up to ``room`` are chosen. A span
    ends at a document that doesn't fit. What is left then is less than its size, so a few spans do.
    """
    spans, at = {p: [] for p in goals}, {p: (-1, n) for p, n in goals.items() if n > 0}
    while at:
        now = rows.sparkSession.createDataFrame([(list(p), *x) for p, x in at.items()], "sources array<string>, after long, room long")
        fitting = rows.join(F.broadcast(now), "sources").where("turn > after and unit between 1 and room")
        held = {}
        for r in fitting.groupBy("sources", "slice").agg(F.sum("size").alias("n")).collect():  # at most 4096 a pattern
            held.setdefault(tuple(r.sources), {})[r.slice] = r.n
        full = []
        for p, (after, room) in at.items():
            left = room
            for s in sorted(held.get(p, ())):
                if held[p][s] > left:
                    full.append((list(p), s, left))
                    break
                left -= held[p][s]
            else:
                spans[p].append((after, _END, room))
        if not full:
            break
        # Only the slice in which the room runs out is added up row by row.
        cut = fitting.join(F.broadcast(rows.sparkSession.createDataFrame(full, "sources array<string>, slice int, left long")), ["sources", "slice"])
        running = F.sum("size").over(Window.partitionBy("sources").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0))
        ends = cut.withColumn("n", running).where("n > left").groupBy("sources").agg(
            F.min(F.struct("turn", (F.col("left") - F.col("n") + F.col("unit")).alias("left"))).alias("end")).collect()
        before, at = at, {}
        for r in ends:
            p = tuple(r.sources)
            spans[p].append((before[p][0], r.end.turn, before[p][1]))
            if r.end.left:
                at[p] = (r.end.turn, r.end.left)
    return spans


def mix(docs: DataFrame, quotas: dict[str | None, float], key: str = "doc_id", size: str = "size",
        sources: str = "sources", most: int = 2, seed: int = 42) -> DataFrame:
    """(key, size, sources, passes): how often the mix reads each document, 0 to ``most`` times.

    ``sources`` is the array of sources that a document belongs to (null elements allowed, order and repeats don't
    matter); a null or empty array belongs to none and is never taken. ``quotas`` are words per source. The choice
    depends only on keys, sizes and the seed, so reruns agree; repeated rows of one key share their fate.
    Other columns are dropped. The patterns must be few enough for the driver, as sources are. A pattern misses its
    share by less than the size up to which documents hold half of its words.
    """
    spark, run = docs.sparkSession, RunTables(docs.sparkSession, "mixing")
    member = F.sort_array(F.array_distinct(F.coalesce(F.col(sources), F.array().cast("array<string>"))))
    rows = run.write(docs.select(F.col(key).alias("key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                                 member.alias("sources"), F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1).alias("turn")), "rows")
    sizes = {tuple(r.sources): r.n for r in rows.groupBy("sources").agg(F.sum("size").alias("n")).collect()}
    flow = route(sizes, quotas, most)
    whole = {p: min(most, flow[p] // n) if n else 0 for p, n in sizes.items()}
    rest = {p: flow[p] - whole[p] * n for p, n in sizes.items()}

    repeated = rows.groupBy("sources", "turn").agg(F.count("*").alias("n"), F.sum("size").alias("unit")).where("n > 1").drop("n")
    rows = run.write(rows.join(repeated, ["sources", "turn"], "left").withColumn("unit", F.coalesce("unit", "size"))
                     .withColumn("slice", F.shiftright("turn", 51).cast("int")), "units")

    # The smaller part is chosen, be it taken or left out: then a long document passed over leaves enough others.
    leave = {p: 2 * rest[p] > n for p, n in sizes.items()}
    spans = _chosen(rows, {p: n - rest[p] if leave[p] else rest[p] for p, n in sizes.items()})
    plan = spark.createDataFrame([(list(p), whole[p], leave[p], spans[p]) for p in sizes],
                                 "sources array<string>, whole int, leave boolean, spans array<struct<after: long, before: long, room: long>>")
    chosen = (F.col("unit") > 0) & F.exists("spans", lambda s: (F.col("turn") > s["after"]) & (F.col("turn") < s["before"]) & (F.col("unit") <= s["room"]))
    return (rows.join(F.broadcast(plan), "sources")  # a row for each pattern
            .select(F.col("key").alias(key), "size", "sources", (F.col("whole") + (chosen != F.col("leave")).cast("int")).alias("passes")))


def _weighed(docs: DataFrame) -> tuple[DataFrame, dict, dict]:
    sized = docs.select("doc_id", F.array("source").alias("sources"), words(F.col("text")).alias("size"))
    sized = RunTables(docs.sparkSession, "mixing_sizes").write(sized, "sizes")
    sizes = {r.s: r.n for r in sized.groupBy(F.col("sources")[0].alias("s")).agg(F.sum("size").alias("n")).collect()}
    return sized, sizes, targets(sizes)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes when sources weigh 5, 2, 1 in turn."""
    sized, sizes, quotas = _weighed(spark.read.parquet(table_path(base, "documents")))
    per_source = spark.createDataFrame([([s], n, float(quotas[s])) for s, n in sizes.items()],
                                       "sources array<string>, source_size long, target double")
    return (mix(sized, quotas).join(F.broadcast(per_source), "sources")  # a row for each source
            .select("doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size")).alias("taken"),
                    F.col("sources")[0].alias("source"), "passes"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as :func:`document_mix` reads it, columns unchanged.

    A document without words is no cost to any quota and is left out.
    """
    sized, _, quotas = _weighed(docs)
    taken = mix(sized, quotas).where("passes > 0 and size > 0").select(F.col("doc_id").alias("__id"), F.col("passes").alias("__passes")).distinct()
    met = docs.join(taken, docs.doc_id.eqNullSafe(taken["__id"]))
    return met.withColumn("__pass", F.explode(F.sequence(F.lit(1), "__passes"))).select(*docs.columns)
