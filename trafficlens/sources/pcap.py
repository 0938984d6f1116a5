"""Splitting landed capture files (classic pcap) into frame rows.

Record boundaries depend on the previous record's length, so the walk is a
short sequential loop per file, run with ``mapInPandas`` on the executors;
Spark spreads the files over tasks and Arrow batches stay bounded by bytes.
Files that are not classic pcap (empty, pcapng, an HTML error page) give no
rows; a record cut short ends its file.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Classic pcap magic numbers as read in file byte order: microsecond and
# nanosecond stamps, big-endian and little-endian writers.
PCAP_MAGIC_MICRO = bytes.fromhex("a1b2c3d4")
PCAP_MAGIC_NANO = bytes.fromhex("a1b23c4d")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("ts_sec", T.LongType()),
        T.StructField("ts_usec", T.LongType()),
        T.StructField("link_type", T.IntegerType()),
        T.StructField("orig_len", T.LongType()),
        T.StructField("frame", T.BinaryType()),
    ]
)

FRAME_COLUMNS = ["file_id", "record_no", "captured_at", "link_type", "orig_len", "frame"]

# The fixed layout of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _make_splitter():
    """Per-batch splitting function; self-contained so executors need no package."""
    import struct

    magics = {
        PCAP_MAGIC_MICRO: (">", 1),
        PCAP_MAGIC_MICRO[::-1]: ("<", 1),
        PCAP_MAGIC_NANO: (">", 1000),
        PCAP_MAGIC_NANO[::-1]: ("<", 1000),
    }
    columns = [f.name for f in RECORD_SCHEMA.fields]

    def records(file_id, content):
        if content is None or len(content) < 24:
            return
        kind = magics.get(bytes(content[:4]))
        if kind is None:
            return
        order, per_micro = kind
        link_type = struct.unpack(order + "I", content[20:24])[0] & 0xFFFF
        header = struct.Struct(order + "IIII")
        offset, number, end = 24, 0, len(content)
        while offset + 16 <= end:
            sec, frac, incl, orig = header.unpack_from(content, offset)
            start = offset + 16
            if start + incl > end:
                return
            yield (file_id, number, sec, frac // per_micro, link_type, orig, bytes(content[start : start + incl]))
            number += 1
            offset = start + incl

    def split(batches):
        for batch in batches:
            rows = []
            for file_id, content in zip(batch["file_id"], batch["content"]):
                rows.extend(records(int(file_id), content))
                if len(rows) >= 10_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    return split


def split_capture_files(files: DataFrame) -> DataFrame:
    """One row per complete record: file, record number, time, link type, lengths, bytes.

    An original length beyond the integer range reads as null; the record stays.
    """
    split = _make_splitter()
    records = files.select("file_id", "content").mapInPandas(split, RECORD_SCHEMA)
    return records.select(
        "file_id",
        "record_no",
        F.timestamp_micros(F.col("ts_sec") * F.lit(1_000_000) + F.col("ts_usec")).alias("captured_at"),
        "link_type",
        F.col("orig_len").try_cast("int").alias("orig_len"),
        "frame",
    )


def damaged_capture_files(files: DataFrame) -> DataFrame:
    """The capture files that are not classic pcap or end within a record, with the ``reason``."""
    magics = [kind[::step].hex().upper() for kind in (PCAP_MAGIC_MICRO, PCAP_MAGIC_NANO) for step in (1, -1)]
    size = F.coalesce(F.octet_length("content"), F.lit(0))
    classic = F.coalesce(F.hex(F.substring("content", 1, 4)).isin(magics), F.lit(False))
    read = split_capture_files(files).groupBy("file_id").agg(F.sum(F.octet_length("frame") + 16).alias("_tl_read"))
    sized = files.select("file_id", "sensor", "path", size.alias("_tl_size"), classic.alias("_tl_classic"))
    reason = F.when(~F.col("_tl_classic"), "not a classic capture file").when(
        F.col("_tl_size") != F.coalesce("_tl_read", F.lit(0)) + 24, "cut short"
    )
    return sized.join(read, "file_id", "left").select("file_id", "sensor", "path", reason.alias("reason")).filter("reason is not null")


def read_landed_captures(spark, folder: str, glob: str = "*.pcap", stream: bool = False) -> DataFrame:
    """Capture files landed in a folder, shaped like the ``capture_files`` table.

    Reads whole files with the ``binaryFile`` source (batch, or as a stream of
    newly landed files). ``file_id`` is a 64-bit hash of the path, ``sensor``
    is the name of the folder holding the file, and ``landed_at`` the file's
    modification time. Each file is one row; ``read_large_captures`` reads files
    that are too large for that.
    """
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA) if stream else spark.read
    files = (
        reader.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.element_at(F.split("path", "/"), -2).alias("sensor"),
        F.col("modificationTime").alias("landed_at"),
        "path",
        "content",
    )
