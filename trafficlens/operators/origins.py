"""Where attacks come from: sources looked up in a table of address ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.text import ipv4_to_long
from trafficlens.operators.reports import anomalies

UNKNOWN = "Unknown"
BLOCK_BITS = 16


def attack_origins(classified: DataFrame, ranges: DataFrame) -> DataFrame:
    """Anomalous packets and their distinct sources per country.

    ``ranges`` has ``first`` and ``last`` address as numbers and ``country``; ranges must not overlap.
    Sources in no range, and those that are no IPv4 address, count as ``Unknown``.

    Packets are counted per source first. Sources and ranges are then sorted together within
    blocks of 65,536 addresses, where the last range to start is the only one that can
    hold a source. No source is compared with every range, and no block can outgrow a task.
    """
    counted = (
        anomalies(classified).groupBy("src_ip").agg(F.count(F.lit(1)).alias("packets")).withColumn("at", ipv4_to_long("src_ip"))
    )
    block = lambda address: F.shiftright(address, BLOCK_BITS)
    # A range that spans several blocks is cut at their borders.
    pieces = (
        ranges.where("first <= last")
        .select("first", "last", "country", F.explode(F.sequence(block("first"), block("last"))).alias("block"))
        .select(
            "block",
            F.greatest("first", F.shiftleft("block", BLOCK_BITS)).alias("at"),
            F.struct("last", "country").alias("range"),
        )
    )
    sources = counted.where("at is not null").select(
        block("at").alias("block"), "at", F.struct("src_ip", "packets").alias("source")
    )
    so_far = Window.partitionBy("block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        sources.unionByName(pieces, allowMissingColumns=True)
        .withColumn("range", F.last("range", ignorenulls=True).over(so_far))
        .where("source is not null")
        .select("source.*", F.when(F.col("range.last") >= F.col("at"), F.col("range.country")).alias("country"))
    )
    elsewhere = counted.where("at is null").select("src_ip", "packets", F.lit(None).cast("string").alias("country"))
    return (
        placed.unionByName(elsewhere)
        .groupBy(F.coalesce("country", F.lit(UNKNOWN)).alias("country"))
        .agg(F.sum("packets").alias("packets"), F.count("src_ip").alias("sources"))
    )
