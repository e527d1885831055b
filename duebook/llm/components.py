"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.common import written


def _hang_on_least(edges: DataFrame, job: str) -> DataFrame:
    """Per edge (u, v): v together with the least neighbour of u, u itself included.

    The least neighbours are written first. Both sides of the join are then
    plain scans, so adaptive execution can split a node that has very many edges.
    """
    least = written(edges.groupBy("u").agg(F.min("v").alias("m")), job)
    return edges.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) for every node of the edges (a, b): the least node it can reach.

    Large-star links each node's greater neighbours to its least one,
    small-star its smaller neighbours and itself; when neither changes
    anything, every node hangs on the least of its component. The number of
    rounds grows with the logarithm of the graph, each round's edges are
    written to shared storage, and only a row count and a checksum reach the
    driver. Loops and edges with a missing end are ignored.
    """
    current = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    current = written(current, job)
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_least(both, job).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = written(large.where("u != v").distinct(), job)
        small = _hang_on_least(large, job)
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        current = written(small.where("u != v").distinct(), job)
    roots = current.select(F.col("v").alias("u"), "v").distinct()
    return current.unionByName(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
