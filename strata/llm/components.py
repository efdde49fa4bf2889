"""Connected components of an edge table, without gathering a node's neighbours anywhere.

Large-star and small-star steps alternate: each node's larger, then its smaller neighbours are
linked to the smallest node it knows. Both are an aggregate and a join, so a hub with very many
links is pre-aggregated like any other key. The edges shrink to one star for each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _relink(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of ``u`` (only the larger ones, or all given) to the least node around ``u``."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    joined = edges.join(least, "u")
    if larger_only:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (u, v): the component is its least node.

    Self-links, repeated edges and either direction are fine; a node without links to others is
    not in the result.
    """
    stars = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _relink(both, larger_only=True).where("u > v").distinct()
        stars = materialize(_relink(large, larger_only=False).where("u > v").distinct(), "stars")
        # Once nothing changes, each component is one star.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                stars.select("v", F.col("v").alias("c")).distinct().toDF("id", "component"))
        before = state
