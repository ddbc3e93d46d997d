"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.storage import stored


def _nearest_minimum(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, whichever is less."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_nearest_minimum(both), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    lows = _nearest_minimum(links)
    moved = links.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lows.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter.  Returns one row ``(node, component)`` per node that
    has a link to another node; rows with a null are ignored.

    Large-star and small-star steps alternate until every node hangs directly on
    its component's smallest node, which takes a number of rounds that grows with
    the logarithm of the graph.  A node with very many links is only ever
    aggregated and joined, so its links can be spread over tasks.  Each round is
    stored in the shared folder, which keeps the plan short.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_small_star(_large_star(links)), "links")
    lows = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(lows)
