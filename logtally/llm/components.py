"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id that ``links`` (columns ``a, b``) joins to a smaller one.

    ``component`` is the smallest id reachable by links; ids missing from the
    result are their own component.  Links in either direction, repeated ones
    and links to oneself are fine; a null end links nothing.

    Alternates two steps until every node has one link, to a node without any:
    every node points its larger neighbours at the smallest node it knows, then
    its smaller ones.  The number of passes grows with the logarithm of the
    longest chain, minima are pre-aggregated, and each pass is cut off by a
    checkpoint.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b")
        .distinct()
        .checkpoint()
    )
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _settled(edges: DataFrame) -> bool:
    """No node has two links upwards, or links both ways."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")), F.struct(F.col("v").alias("id"), F.lit(0).alias("up"))))
    nodes = edges.select(ends.alias("end")).groupBy("end.id").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least"))
    return nodes.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()
