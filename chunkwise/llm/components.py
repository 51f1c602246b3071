"""Connected components of a link table by alternating star contractions.

Each round points every node's larger neighbours, then its smaller ones, at
the smallest node it knows, until the links no longer change: every node then
hangs on the smallest node of its component. The smallest neighbour is found
by a grouped minimum and joined back, so a node with very many links never has
them gathered in one place. Rounds are written to the shared folder, which
keeps the plan short and lets a lost executor cost one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.common import stage


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for links ``a``, ``b`` of longs.

    Nodes without links to others do not appear; direction and repeats of
    links do not matter.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stage(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stage(links.distinct(), "links")
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least)
        )
        links = stage(links.distinct(), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.toDF("node", "component")
