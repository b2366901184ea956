"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainscope.session import materialize


def _hang(links: DataFrame, moved: str) -> DataFrame:
    """Hang every node on the smallest of itself and its neighbours, and with it those of its
    neighbours that `moved` selects. `links` has columns `node` and `neighbour`."""
    # Stored, so that both sides of the join are plain tables and the links of a node that has
    # very many can be spread over tasks.
    smallest = materialize(
        links.groupBy("node").agg(F.least(F.min("neighbour"), F.col("node")).alias("smallest"))
    )
    neighbours = links.where(moved).join(smallest, "node").select(F.col("neighbour").alias("node"), "smallest")
    return neighbours.unionByName(smallest).where("node <> smallest").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link, the component being its smallest node.

    `links` has columns `a` and `b`. Every round hangs the larger neighbours of each node, then
    the smaller ones, on the smallest node in sight, until every node hangs on the smallest of its
    component. The number of rounds grows with the logarithm of the graph's size; each stores its
    links and never gathers them in one place.
    """
    stars = materialize(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("smallest"))
        .where("node <> smallest")
        .distinct()
    )
    state = None
    while True:
        down = stars.select("node", F.col("smallest").alias("neighbour"))
        up = stars.select(F.col("smallest").alias("node"), F.col("node").alias("neighbour"))
        large = materialize(_hang(down.unionByName(up), "neighbour > node"))
        down = large.select("node", F.col("smallest").alias("neighbour"))
        stars = materialize(_hang(down, "neighbour < node"))
        last, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("node", "smallest") % 2**40)).first()
        if state == last:
            return stars.select("node", F.col("smallest").alias("component"))
