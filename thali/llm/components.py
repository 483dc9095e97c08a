"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm.shared import shared_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of the undirected ``edges`` (a, b).

    Two steps alternate until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then each hands its smaller ones to
    it. The number of rounds grows with the logarithm of the longest path. Every
    step is written to the shared folder, so both sides of each join are plain
    tables and Spark can split a node with very many neighbours over several
    tasks. Loops from a node to itself are ignored; no edges give no rows.
    """
    def state(df: DataFrame) -> tuple:
        row = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("h")).first()
        return row["n"], row["h"]

    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = edges.where("a <> b").select(larger.alias("node"), smaller.alias("root")).distinct()
    links, before = shared_table(links, "links"), None
    while (now := state(links)) != before and now[0]:
        before = now
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = shared_table(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "least")
        up = shared_table(both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct(), "up")
        least = shared_table(up.groupBy("node").agg(F.min("root").alias("least")), "least")
        down = up.join(least, "node")
        links = shared_table(down.select("node", F.col("least").alias("root"))
                             .union(down.where("root <> least").select("root", "least")).distinct(), "links")
    return links
