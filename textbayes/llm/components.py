"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.tables import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest
    node among it and its neighbours."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(back) if larger else edges
    centre = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = around.join(centre, "a")
    if larger:
        linked = linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = centre.select("a", F.col("low").alias("b"))
        linked = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    return linked.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of
    the links ``a``, ``b`` that isn't its component's smallest itself.

    Large-star and small-star steps alternate until the edges stop changing,
    which takes a number of rounds logarithmic in the graph's size. Each
    round is aggregates and joins over edges; no component is ever gathered
    in one task.
    """
    edges = saved(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = saved(_stars(_stars(edges, larger=True), larger=False), "components")
