"""Connected components of an undirected edge table by iterated min-label propagation.

Each round every node takes the least label among itself and its neighbours — a join of
edges with the current labels and a grouped ``min``, which Spark combines map-side, so a
hub node with many edges is reduced before the shuffle. Rounds stop when no label
changes; each round's labels are written to the shared work folder, cutting the lineage
so a lost executor re-reads one round instead of replaying all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.tables import materialize


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) with component = least node of its connected component.

    ``nodes`` has ``node``; ``edges`` has ``src`` and ``dst`` (either direction, self
    loops allowed). Raises when ``max_rounds`` pass without convergence.
    """
    both = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())
    both = materialize(both, "components")
    labels = materialize(nodes.select("node").distinct().withColumn("component", F.col("node")), "components")
    for _ in range(max_rounds):
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("component").alias("offer"))
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        nxt = (labels.join(best, "node", "left")
               .select("node", F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component")))
                       .alias("component")))
        nxt = materialize(nxt, "components")
        changed = nxt.join(labels.withColumnRenamed("component", "before"), "node") \
            .where(F.col("component") != F.col("before")).limit(1).count()
        labels = nxt
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
