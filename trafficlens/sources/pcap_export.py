"""Writing frames as classic capture files that packet tools can open."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.numbering import number_rows
from trafficlens.session import path_exists, python_batches
from trafficlens.sources.large_captures import storage_of

SNAPSHOT_LENGTH = 262_144
WRITE_BYTES = 4 << 20  # content that a writing task holds at once, if no file is larger
# Little-endian magic number, version 2.4, and zero for time zone and accuracy.
FILE_START = "D4C3B2A1" "0200" "0400" "00000000" "00000000"


def _little(value: Column) -> Column:
    """A number from 0 to 2^32 - 1 as four bytes, the lowest first."""
    digits = F.lpad(F.hex(value.cast("bigint")), 8, "0")
    return F.unhex(F.concat(*(F.substring(digits, at, 2) for at in (7, 5, 3, 1))))


def fits_format(captured_at: Column) -> Column:
    """Whether a time can be written: its seconds since 1970 must fit 32 bits without sign."""
    return F.unix_micros(captured_at).between(0, 2**32 * 1_000_000 - 1)


def pack_captures(frames: DataFrame, records: int = 1_000) -> DataFrame:
    """Capture files of up to ``records`` frames, one row each with its whole ``content``.

    The frames of one ``iface`` and ``link_type`` fill their files in ``packet_id`` order. Frames above
    262,144 bytes are cut and keep their original length. Frames whose time does not fit the format take no place.
    """
    captured_at = F.col("captured_at").cast("timestamp")
    stored = F.substring("frame", 1, SNAPSHOT_LENGTH)
    record = F.concat(
        _little(F.unix_seconds(captured_at)),
        _little(F.unix_micros(captured_at) % 1_000_000),
        _little(F.octet_length(stored)),
        _little(F.octet_length("frame")),
        stored,
    )
    group = ["iface", "link_type"]
    packed = frames.where(fits_format(captured_at)).select(*group, "packet_id", record.alias("record"))
    placed = number_rows(packed, [F.col("packet_id")], partition_by=group)
    start = F.concat(F.unhex(F.lit(FILE_START)), _little(F.lit(SNAPSHOT_LENGTH)), _little(F.col("link_type")))
    return (
        placed.groupBy(*group, F.floor((F.col("n") - 1) / records).cast("int").alias("file_no"))
        .agg(F.count(F.lit(1)).cast("int").alias("records"), F.expr("listagg(record) within group (order by n)").alias("body"))
        .select(*group, "file_no", "records", F.concat(start, "body").alias("content"))
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write the ``content`` of every row as a file called ``name`` in a new folder; returns their number.

    Each file appears whole under its name, also when a task is repeated.
    """
    if path_exists(files.sparkSession, folder):
        raise FileExistsError(folder)

    def write(batches):
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                system, path = storage_of(f"{folder}/{name}")
                system.create_dir(path.rpartition("/")[0], recursive=True)
                part = f"{path}.{uuid.uuid4().hex}"
                with system.open_output_stream(part) as out:
                    out.write(content)
                system.move(part, path)
            yield pd.DataFrame({"name": batch["name"]})

    with python_batches(files.sparkSession, WRITE_BYTES):
        return files.select("name", "content").mapInPandas(write, "name string").agg(F.count("name")).first()[0]
