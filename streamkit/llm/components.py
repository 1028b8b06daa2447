"""Connected components of a link table, found without collecting a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import keep


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of its neighbourhood."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    lowest = down.groupBy("src").agg(F.min("dst").alias("low"))
    moved = down.join(lowest, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.select("src", F.col("low").alias("dst")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map linked nodes to the smallest node of their component: ``(node, component)``.

    ``links`` has the bigint columns ``src`` and ``dst``; direction, repeats and links to
    oneself do not matter.  Only nodes that are not the smallest of their component appear.  Alternates
    two star-forming steps until nothing changes, which takes few rounds even for long
    chains.  Neighbourhoods meet in aggregates and joins only, so a node with very many
    neighbours is split over tasks.
    """
    current = keep(links.where("src != dst").distinct(), "links")
    before, now = None, _signature(current)
    while now[0] and now != before:
        current = keep(_small_star(_large_star(current).distinct()).distinct(), "links")
        before, now = now, _signature(current)
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
