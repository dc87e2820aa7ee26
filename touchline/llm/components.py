"""Connected components of a large edge list, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import scratch_path


def _stored(edges: DataFrame) -> DataFrame:
    """Cut the lineage at a table in the shared checkpoint folder."""
    path = scratch_path(edges.sparkSession, "component-edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns a, b; any direction, repeats allowed) with its component's smallest node.

    Returns (node, component) for every node of an edge between two different
    nodes. Each step reattaches nodes to the smallest neighbour they know of
    (Kiveris et al., 2014), so no component is ever gathered in one place; the
    steps grow with the logarithm of the longest chain. Null ends are ignored.
    """
    # Edges are kept as (a, b) with a > b: b is closer to the component's smallest node.
    edges = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        # Large star: every larger neighbour of a node moves to the smallest node around it.
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                 .distinct())
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        edges = _stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
