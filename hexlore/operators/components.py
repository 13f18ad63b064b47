"""Connected components of links, in a number of rounds that grows with the logarithm of the longest chain.

Each round first points every node's larger neighbours at its smallest
neighbour, then its smaller ones, until every component is a star around its
smallest node. No node's neighbours are ever gathered in one task: minima are
aggregated, and hubs meet their neighbours in joins that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlore.session import stored


def _pointed(links: DataFrame) -> DataFrame:
    return links.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Returns (``node``, ``component``) for the nodes of ``links`` (``src``, ``dst``).

    The component is its smallest node. Links may repeat, point either way or
    join a node to itself; those with a NULL end are ignored. Nodes without a
    link to another node are left out.
    """
    edges = stored(_pointed(links.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
                            .where("src is not null and dst is not null")), "links")
    before = None
    while True:
        # The state of all links in two numbers; equal states end the rounds.
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("_least"))
        larger = _pointed(both.join(smallest, "high").where("low > high")
                          .select(F.col("low").alias("high"), F.least("high", "_least").alias("low")))
        smallest = larger.groupBy("high").agg(F.min("low").alias("_least"))
        smaller = larger.join(smallest, "high").select(F.col("low").alias("high"), F.col("_least").alias("low"))
        edges = stored(_pointed(smaller.unionByName(smallest.select("high", F.col("_least").alias("low")))), "links")
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
