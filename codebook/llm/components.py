"""Connected components of a graph given as a table of links, by randomised contraction.

Each round, every node picks the neighbour (or itself) that comes first in an
order drawn anew for the round, and all nodes with one pick merge.  A constant
share of the nodes is expected to vanish each round, whatever the shape of the
graph, so long chains take a logarithmic number of rounds.  Nodes with very many
links are folded by partial aggregates and never meet in one group.  Each round
is written to the shared folder, so lineage stays short and executors may be lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebook.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for every node of ``links``.

    ``links`` has two columns of 64-bit integers; direction, repeats and loops
    do not matter, and a link with a null end is left out.  Nodes without a
    link to another node do not appear; no links give an empty table.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = staged(links.union(links.select("b", "a")).distinct(), "component-links")
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        def rank(node: str):
            return F.struct(F.xxhash64(F.lit(len(merges)), node), F.col(node).alias("node"))

        picks = edges.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            "a", F.least(F.col("best"), rank("a"))["node"].alias("pick"))
        merges.append(staged(picks, "component-merges"))
        to_a = merges[-1].select("a", F.col("pick").alias("pick_a"))
        to_b = merges[-1].select(F.col("a").alias("b"), F.col("pick").alias("pick_b"))
        edges = staged(edges.join(to_a, "a").join(to_b, "b").where("pick_a <> pick_b")
                       .select(F.col("pick_a").alias("a"), F.col("pick_b").alias("b")).distinct(), "component-links")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    final = merges.pop()
    while merges:
        later = final.select(F.col("a").alias("pick"), F.col("pick").alias("last"))
        final = merges.pop().join(later, "pick", "left").select("a", F.coalesce("last", "pick").alias("pick"))
    least = final.groupBy("pick").agg(F.min("a").alias("component"))
    return final.join(least, "pick").select(F.col("a").alias("node"), "component")
