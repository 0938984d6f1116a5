"""The packet log: typed parsing, CSV exchange and choosing the data source.

A packet log stores every field as text, in arrival order, with ``packet_id``
as the arrival sequence number. Parsing binds columns by name, keeps every
row (replayed copies included) and turns unparseable values into nulls.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.text import parse_int, parse_timestamp
from trafficlens.session import path_exists, run_dir
from trafficlens.sources import spread

log = logging.getLogger("trafficlens")

# The eight stored packet fields, in stored order.
PACKET_FIELDS = [
    "timestamp",
    "src_ip",
    "dst_ip",
    "protocol",
    "src_port",
    "dst_port",
    "packet_size",
    "flags",
]

# Parsed packet rows: arrival id, capturing sensor, then the eight fields.
PARSED_COLUMNS = ["packet_id", "sensor"] + PACKET_FIELDS

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("packet_id", T.LongType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("packet_size", T.IntegerType()),
        T.StructField("flags", T.StringType()),
    ]
)

_TEXT_COLUMNS = ["sensor", "src_ip", "dst_ip", "protocol", "flags"]
_INT_COLUMNS = ["src_port", "dst_port", "packet_size"]

LIVE_CAPTURE = "Live Capture"
SAMPLE_DATA = "Sample Data"
NO_DATA = "No Data"


def _column_or_null(df: DataFrame, name: str, dtype: str = "string"):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def parse_packet_log(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed packet rows from a text packet log, bound by column name.

    Text columns are copied exactly; ``timestamp`` accepts only
    ``yyyy-MM-dd HH:mm:ss``; ports and size accept only signed decimal
    integers. A missing ``sensor`` column (training data) reads as null.
    Columns named in ``keep`` (for example ``label``) pass through.
    """
    cols = [F.col("packet_id").cast("bigint").alias("packet_id")]
    for name in PARSED_COLUMNS[1:]:
        src = _column_or_null(raw, name)
        if name == "timestamp":
            expr = parse_timestamp(src.cast("string"))
        elif name in _INT_COLUMNS:
            expr = parse_int(src.cast("string"))
        else:
            expr = src.cast("string")
        cols.append(expr.alias(name))
    for name in keep or []:
        cols.append(_column_or_null(raw, name).alias(name))
    return raw.select(*cols)


# CSV options that keep text exactly: no trimming, quotes doubled inside
# quoted values, embedded line breaks allowed.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def _numbered(raw: DataFrame) -> DataFrame:
    """Add ``packet_id``: the place of each CSV record over all files, by file name and then row, from 0.

    One task reads each file from its start, so records are in order already. They are stored once with their file
    and row; a table with one line per file then says where each file's numbers begin, and no record is shuffled.
    """
    spark, path = raw.sparkSession, run_dir(raw.sparkSession, "numbered-log")
    placed = raw.select("*", F.col("_metadata.file_path").alias("_tl_file"), F.monotonically_increasing_id().alias("_tl_row"))
    placed.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path)
    files = stored.groupBy("_tl_file").agg(F.min("_tl_row").alias("_tl_first"), F.count(F.lit(1)).alias("_tl_count"))
    earlier = Window.orderBy("_tl_file").rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select("_tl_file", (F.coalesce(F.sum("_tl_count").over(earlier), F.lit(0)) - F.col("_tl_first")).alias("_tl_shift"))
    return stored.join(F.broadcast(begins), "_tl_file").select(
        (F.col("_tl_row") + F.col("_tl_shift")).alias("packet_id"), *(f"`{c}`" for c in raw.columns)
    )


def read_packet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV packet log as text, binding columns by header name.

    Every column reads as a string (no schema is imposed, which would bind by
    position); ``packet_id`` is cast to a number. Empty text reads as null.
    All files must have the same header. Without a ``packet_id`` column the
    records are numbered from 0, by file name and then row; the numbers are stored.
    """
    raw = spark.read.options(**_CSV_OPTIONS, enforceSchema="false").csv(path)
    if "packet_id" not in raw.columns:
        raw = _numbered(raw)
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        if name == "packet_id":
            cols.append(c.cast("bigint").alias(name))
        else:
            cols.append(F.nullif(c, F.lit("")).alias(name))
    return raw.select(*cols)


def append_packet_csv(df: DataFrame, path: str) -> None:
    """Append packet rows to a headered CSV log folder; never overwrites.

    The column layout is fixed when the folder is created. Appending rows with
    another layout is refused, so a reader binding by header name always sees
    one layout per folder.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        existing = spark.read.options(**_CSV_OPTIONS).csv(path).columns
        if existing and existing != df.columns:
            raise ValueError(f"log at {path} has columns {existing}, not {df.columns}")
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def load_packet_source(
    spark: SparkSession, live_path: str, sample_path: str | None = None, fmt: str = "parquet"
) -> tuple[DataFrame, str]:
    """Pick the packet source for reports: the live log, else the sample.

    The live log is used whenever it exists, even when it is empty. With
    neither present the result is an empty table tagged ``No Data``.
    """

    def read(path: str) -> DataFrame:
        return read_packet_csv(spark, path) if fmt == "csv" else spread(spark.read.parquet(path))

    if path_exists(spark, live_path):
        return parse_packet_log(read(live_path)), LIVE_CAPTURE
    if sample_path and path_exists(spark, sample_path):
        return parse_packet_log(read(sample_path)), SAMPLE_DATA
    return spark.createDataFrame([], PARSED_SCHEMA), NO_DATA
