"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.session import new_work_dir, written


def _joined_to_least(edges: DataFrame) -> DataFrame:
    """Each row (node, other) with the least `other` of its node. A node with very many edges
    has one row on the other side of the join, so Spark can split its own rows."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node")


def components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """For each node of an edge, `node` and `component`, the least node that it can reach.

    Edges count in both directions; loops, repeated edges and edges with a NULL end do no harm
    (the latter connect nothing). Nodes may have any type that sorts. Each round links every
    node's larger neighbours to the least one, then its smaller neighbours, which shortens
    paths fast and never adds edges; rounds end when nothing changes."""
    now = (edges.where(F.col(source) != F.col(target))  # not true of NULLs either
           .select(F.greatest(source, target).alias("node"), F.least(source, target).alias("other")).distinct())
    now, before = written(now, new_work_dir(now.sparkSession, "edges")), None
    while True:
        after = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            break
        before = after
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_joined_to_least(both).where("other > node")
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        smaller = _joined_to_least(larger)
        shorter = (smaller.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
                   .unionByName(smaller.select("node", F.col("least").alias("other"))).distinct())
        now = written(shorter, new_work_dir(shorter.sparkSession, "edges"))
    return (now.select("node", F.col("other").alias("component"))
            .unionByName(now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
