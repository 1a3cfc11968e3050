"""Connected components of a large graph by alternating star contraction.

Every round points each node at the smallest node of its neighbourhood, first
among its larger neighbours and then among the smaller ones, until every
component is a star around its smallest node. Each half is a partial aggregate
and an equi-join, so a hub with many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.tables import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (long columns ``a``, ``b``) to the smallest node it can reach.

    Returns ``node`` and ``root`` for every node but the roots themselves.
    Loops, repeated edges, nulls and either direction are allowed.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        links = stored(_to_smaller(_to_larger(links)), "links")
    return links


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbourhood."""
    both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node")
    return (moved.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionAll(least.select("node", F.col("least").alias("root"))).distinct())
