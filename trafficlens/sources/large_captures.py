"""Reading capture files of any size, each by many tasks.

A record's place follows from the length of the one before it, so a capture is
normally walked from its start. Here every byte range of a file looks for its
first record by itself: a place from which several plausible record headers
follow each other. Frames can hold bytes that look like headers, so a guess counts
only if the range before it ends exactly there; other ranges are walked
again from the right place. The result is that of one walk over the whole file.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.session import shared_dir
from trafficlens.sources.pcap import PCAP_MAGIC_MICRO, PCAP_MAGIC_NANO

RANGE_BYTES = 64 << 20
FILE_HEADER, RECORD_HEADER = 24, 16
CHAIN = 8  # headers in a row that make a place plausible
LONGEST_FRAME = 262_144  # the usual upper limit of what a capture stores of a frame
NEAR_SECONDS = 366 * 86_400  # a capture's records lie within a year of its first one
TASK_BYTES = 64 << 20  # small ranges share a task, as starting one takes longer than reading them
MOST_TASKS = 10_000
BATCH_BYTES = 8 << 20

MARK_SCHEMA = "path string, length long, begin long, end long, first long, next long, records long"
RECORD_SCHEMA = "path string, record_no long, ts_sec long, ts_usec long, link_type int, orig_len long, frame binary"


def storage_of(path: str) -> tuple[FileSystem, str]:
    """The file system that holds a path, a local disk or any storage that pyarrow knows, and the path there."""
    if urlsplit(path).scheme in ("", "file"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def open_capture(path: str) -> BinaryIO:
    """Open a file for reading."""
    system, inner = storage_of(path)
    return system.open_input_file(inner)


class Capture:
    """One open capture file: its byte order, stamps and link type, and walks over parts of it."""

    def __init__(self, file: BinaryIO, length: int):
        self.file, self.length = file, length
        head = file.read(FILE_HEADER + RECORD_HEADER)
        self.order = next((o for o in "<>" if self._magic(head, o) in (PCAP_MAGIC_MICRO, PCAP_MAGIC_NANO)), None)
        self.classic = self.order is not None and len(head) >= FILE_HEADER
        if self.classic:
            self.nano = self._magic(head, self.order) == PCAP_MAGIC_NANO
            self.link_type = struct.unpack_from(self.order + "I", head, 20)[0] & 0xFFFF
            self.header = struct.Struct(self.order + "IIII")
            self.since = self.header.unpack_from(head, FILE_HEADER)[0] if len(head) == FILE_HEADER + RECORD_HEADER else 0

    @staticmethod
    def _magic(head: bytes, order: str) -> bytes:
        return head[:4] if order == ">" else head[3::-1]

    def read(self, begin: int, end: int) -> bytes:
        self.file.seek(begin)
        return self.file.read(max(0, min(end, self.length) - begin))

    def _plausible(self, data: bytes, at: int) -> bool:
        for _ in range(CHAIN):
            if at + RECORD_HEADER > len(data):
                return True
            sec, fraction, stored, original = self.header.unpack_from(data, at)
            if not (
                0 < stored <= min(original, LONGEST_FRAME)
                and abs(sec - self.since) <= NEAR_SECONDS
                and fraction < (1_000_000_000 if self.nano else 1_000_000)
            ):
                return False
            at += RECORD_HEADER + stored
        return True

    def guess(self, begin: int, end: int) -> int | None:
        """The first place in the range where records seem to start, no further in than a frame is long."""
        if begin == FILE_HEADER:
            return begin
        end = min(end, begin + LONGEST_FRAME + RECORD_HEADER)
        data = self.read(begin, end + CHAIN * LONGEST_FRAME)
        places = range(min(end - begin, len(data) - RECORD_HEADER + 1))
        return next((begin + at for at in places if self._plausible(data, at)), None)

    def walk(self, first: int, end: int, frames: bool = False) -> Iterator[tuple[tuple | None, bytes | None, int]]:
        """Header, frame if wanted, and end of the complete records whose headers start from ``first`` up to ``end``.

        A record that the file cuts short ends the file: it is given without a header.
        """
        data = self.read(first, end + RECORD_HEADER)
        at = first
        while at < end:
            start = at + RECORD_HEADER
            header = self.header.unpack_from(data, at - first) if start <= self.length else None
            if header is None or start + header[2] > self.length:
                yield None, None, self.length
                return
            at = start + header[2]
            inside = at - first <= len(data)
            yield header, (data[start - first : at - first] if inside else self.read(start, at)) if frames else None, at


def _marker(opener: Callable[[str], BinaryIO]):
    """Finds where each range's records start, where the next range's do, and their number."""

    def mark(batches):
        for batch in batches:
            rows = []
            for path, length, begin, end, first in batch[["path", "length", "begin", "end", "first"]].itertuples(index=False):
                with opener(path) as file:
                    capture = Capture(file, length)
                    if not capture.classic:
                        continue
                    first = capture.guess(begin, end) if pd.isna(first) else int(first)
                    after, records = first, 0
                    if first is not None:
                        for header, _, after in capture.walk(first, end):
                            records += header is not None
                rows.append((path, length, begin, end, first, after, records))
            marked = pd.DataFrame(rows, columns=["path", "length", "begin", "end", "first", "next", "records"])
            yield marked.astype({"first": "Int64", "next": "Int64"})

    return mark


def _reader(opener: Callable[[str], BinaryIO]):
    """Gives the records of each range, in batches of bounded size."""
    columns = ["path", "record_no", "ts_sec", "ts_usec", "link_type", "orig_len", "frame"]

    def read(batches):
        for batch in batches:
            for path, length, end, first, number in batch[["path", "length", "end", "first", "before"]].itertuples(index=False):
                with opener(path) as file:
                    capture = Capture(file, length)
                    rows, size = [], 0
                    for header, frame, _ in capture.walk(first, end, frames=True):
                        if header is None:
                            break
                        sec, fraction, _, original = header
                        micros = fraction // 1000 if capture.nano else fraction
                        rows.append((path, number, sec, micros, capture.link_type, original, frame))
                        number, size = number + 1, size + len(frame) + 100
                        if size >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=columns)

    return read


def _expected(marks: DataFrame) -> DataFrame:
    """Add where each range's records must start, and how many records come ``before`` them.

    The window holds one row per range of a file.
    """
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    return marks.withColumn("due", F.coalesce(F.max("next").over(earlier), F.lit(FILE_HEADER))).withColumn(
        "before", F.coalesce(F.sum("records").over(earlier), F.lit(0))
    )


def read_large_captures(
    spark: SparkSession,
    folder: str,
    glob: str = "*.pcap",
    range_bytes: int = RANGE_BYTES,
    opener: Callable[[str], BinaryIO] = open_capture,
) -> DataFrame:
    """One row per complete record of all classic capture files below a folder.

    Gives ``path``, ``record_no`` (from 0 in file order), ``captured_at``,
    ``link_type``, ``orig_len`` and ``frame``, as splitting the whole files does. Each task reads ``range_bytes`` of a file at a
    time, so neither a file nor its records need to fit into memory. Executors open the files with ``opener``. Other
    files, empty ones included, give no rows; a record cut short ends its file.
    """
    shared_dir(spark)  # makes sure a checkpoint folder is set
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length")
        .where(F.col("length") > FILE_HEADER)
    )
    begins = F.sequence(F.lit(FILE_HEADER).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "length", F.explode(begins).alias("begin")).select(
        "*", F.least("length", F.col("begin") + range_bytes).alias("end"), F.lit(None).cast("long").alias("first")
    )
    count, size = ranges.agg(F.count("begin"), F.sum(F.col("end") - F.col("begin"))).first()
    tasks = max(1, min(MOST_TASKS, count, max(4 * spark.sparkContext.defaultParallelism, (size or 0) // TASK_BYTES)))
    marks = ranges.repartition(tasks).mapInPandas(_marker(opener), MARK_SCHEMA).checkpoint()
    while True:
        placed = _expected(marks)
        right = F.col("first").eqNullSafe(F.col("due"))
        wrong = placed.where(~right)
        if wrong.isEmpty():
            break
        again = wrong.select("path", "length", "begin", "end", F.col("due").alias("first"))
        walked = again.repartition(tasks).mapInPandas(_marker(opener), MARK_SCHEMA)
        marks = placed.where(right).select(*marks.columns).unionByName(walked).checkpoint()
    records = placed.where("records > 0").repartition(tasks).mapInPandas(_reader(opener), RECORD_SCHEMA)
    return records.select(
        "path",
        F.col("record_no"),
        F.timestamp_micros(F.col("ts_sec") * 1_000_000 + F.col("ts_usec")).alias("captured_at"),
        "link_type",
        F.col("orig_len").try_cast("int").alias("orig_len"),
        "frame",
    )
