"""Consecutive row numbers over a global order, computed without one big task.

A window with no partition key numbers rows in a single task. Instead we sort
with range partitioning, tag each row with its partition and position, cut the
lineage with a reliable checkpoint (so a lost executor cannot reshuffle the
rows), and add the row counts of all earlier partitions. Only one row per
partition is broadcast to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
BROADCAST_GROUPS = 100_000


def number_rows(
    df: DataFrame,
    order_by: list,
    partition_by: list[str] | None = None,
    name: str = "n",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order_by`` (within ``partition_by``).

    The rows come back in that order, so no second sort is needed. ``order_by``
    should make the order total; ties are numbered in an
    unspecified but fixed order.
    """
    partition_by = list(partition_by or [])
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    ordered = df.orderBy(*[F.col(c) for c in partition_by], *order_by)
    tagged = ordered.withColumn("_tl_mid", F.monotonically_increasing_id()).checkpoint(eager=True)

    part = F.shiftright(F.col("_tl_mid"), _ROW_BITS)
    local = F.col("_tl_mid") - F.shiftleft(part, _ROW_BITS)
    counts = tagged.groupBy(part.alias("_tl_part")).agg(F.count(F.lit(1)).alias("_tl_cnt"))
    # One row per partition: bounded by the partition count, so it is
    # broadcast, and the running sum over it is cheap.
    offsets = counts.select(
        "_tl_part",
        F.coalesce(
            F.sum("_tl_cnt").over(
                Window.orderBy("_tl_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_tl_off"),
    )
    positioned = (
        tagged.withColumn("_tl_part", part)
        .join(F.broadcast(offsets), "_tl_part")
        .withColumn("_tl_pos", F.col("_tl_off") + local + F.lit(1))
    )
    if partition_by:
        firsts = positioned.groupBy(*partition_by).agg(F.min("_tl_pos").alias("_tl_first"))
        # One row per group: broadcast it after a count check, so the rows of
        # a dominant group are not shuffled into one task by the join.
        if firsts.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS:
            firsts = F.broadcast(firsts)
        positioned = positioned.join(firsts, partition_by).withColumn(
            name, F.col("_tl_pos") - F.col("_tl_first") + F.lit(1)
        )
    else:
        positioned = positioned.withColumn(name, F.col("_tl_pos"))
    return positioned.drop("_tl_mid", "_tl_part", "_tl_off", "_tl_pos", "_tl_first")
