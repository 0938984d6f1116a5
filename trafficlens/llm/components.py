"""Connected components of a link table, by alternating star contractions.

Every round replaces the links of a node by links to its smallest neighbour,
first for the larger neighbours and then for the smaller ones. Each round is a
grouped minimum and a join, so no component is ever gathered in one place, and
even long chains shrink in a logarithmic number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.batches import stored


def _contract(directed: DataFrame) -> DataFrame:
    """Link the neighbours in (node, near) to the smallest of node and neighbours."""
    least = directed.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("node", "low"))
    return directed.join(least.hint("merge"), "node")  # never broadcast: it grows with the links


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    directed = both.select(F.col("high").alias("node"), F.col("low").alias("near"))
    return (
        _contract(directed)
        .where(F.col("near") > F.col("node"))
        .select(F.col("near").alias("high"), "low")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    directed = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    contracted = _contract(directed)
    near = contracted.select(F.col("near").alias("high"), "low")
    own = contracted.select(F.col("node").alias("high"), "low")
    return near.unionByName(own).where(F.col("high") > F.col("low")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    Links with a null end or between equal ends are ignored; repeated links
    count once. Nodes without links are not in the result.
    """
    clean = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    current = stored(clean.distinct(), "links")
    seen = None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = state
        current = stored(_small_star(_large_star(current)), "links")
