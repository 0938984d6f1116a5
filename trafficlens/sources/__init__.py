"""Readers and writers: packet logs, frames, capture files and the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; a file or a folder of parts."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, key: str = "packet_id") -> DataFrame:
    """Hash-partition a batch input over all cores when its scan is much narrower.

    Parsing and scoring are CPU-bound, so a table stored in a few large row
    groups would leave most cores idle. Only when the scan would use at most
    half of the cores is it spread; a large table already scans in many more
    splits than there are cores and is left as it is: no shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores, key)
    return df


def read_spread(spark: SparkSession, data_dir: str, name: str, key: str = "packet_id") -> DataFrame:
    """``read_table`` followed by ``spread``."""
    return spread(read_table(spark, data_dir, name), key)


def id_cuts(df: DataFrame, column: str, fractions: list[float]) -> list[int]:
    """Approximate quantiles of a large integer id column, as exact integers.

    Ids near 2**62 lose their low digits in floating point, so the quantiles
    are taken of the offset from the smallest id and added back in Python.
    """
    from pyspark.sql import functions as F

    low = df.agg(F.min(column)).first()[0]
    if low is None:
        return []
    offsets = df.agg(
        F.percentile_approx((F.col(column) - F.lit(low)).cast("double"), list(fractions)).alias("q")
    ).first()["q"]
    return [low + int(q) for q in offsets or []]
