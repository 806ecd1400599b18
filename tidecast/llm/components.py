"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import Workspace


def _smaller_first(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _smaller_first(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _smaller_first(moved.unionByName(lowest.select("a", F.col("low").alias("b"))))


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map every node of ``links`` (long columns ``a`` and ``b``) to the smallest
    node that it reaches.

    Alternates the large-star and small-star steps until the links form stars.
    The number of steps grows with the logarithm of the longest chain. Each
    step's links are written to the shared folder, so no step replays the ones
    before it. Nodes without a link to another node are not returned.

    Returns ``node`` and ``component`` (both long).
    """
    current = workspace.store(_smaller_first(links))
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        following = workspace.store(_small_star(_large_star(current)))
        workspace.discard(current)
        current = following
