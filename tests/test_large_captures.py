"""Capture files read in byte ranges give the records of one walk over each file.

The captures are made up for the test. Some frames hold the bytes of another
capture, so that places inside them look like records.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.test_pcap import pcap
from trafficlens.sources.large_captures import read_large_captures
from trafficlens.sources.pcap import read_landed_captures, split_capture_files

START = 1780315200


def records(count, seed, longest=300):
    draw = random.Random(seed)
    inner = pcap([(START + i, i, b"\x45" * 9, 9) for i in range(40)], "<")[24:]
    made = []
    for i in range(count):
        frame = inner if i % 23 == 5 else bytes(draw.randrange(256) for _ in range(draw.randrange(longest)))
        made.append((START + i, i, frame, len(frame) + draw.randrange(3)))
    return made


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    (folder / "sensor 1").mkdir()
    contents = {
        "little": pcap(records(400, 1), "<"),
        "big nano": pcap(records(300, 2), ">", nano=True, link_type=101),
        "cut short": pcap(records(200, 3), "<")[:-3],
        "damaged": pcap(records(100, 4), "<") + b"\xff" * 5000 + pcap(records(100, 5), "<")[24:],
        "one long frame": pcap([(START, 0, b"\x45" * 20_000, 20_000), (START + 1, 0, b"", 2**32 - 1)], "<"),
        "no records": pcap([]),
        "short header": pcap([])[:10],
        "page": b"<html><body>502 Bad Gateway</body></html>" * 50,
        "empty": b"",
    }
    for name, content in contents.items():
        (folder / "sensor 1" / f"{name}.pcap").write_bytes(content)
    return str(folder)


@pytest.mark.parametrize("range_bytes", [3_000, 64 << 20])
def test_ranges_give_the_records_of_whole_files(spark, landed, range_bytes):
    columns = ["path", "record_no", "captured_at", "link_type", "orig_len", "frame"]
    files = read_landed_captures(spark, landed)
    whole = split_capture_files(files).join(files.select("file_id", "path"), "file_id").select(*columns)
    ranged = read_large_captures(spark, landed, range_bytes=range_bytes).select(*columns)
    key = lambda row: row[:2]
    assert sorted(map(tuple, ranged.collect()), key=key) == sorted(map(tuple, whole.collect()), key=key)


def test_one_file_is_read_by_many_tasks(spark, landed):
    rows = read_large_captures(spark, landed, glob="little.pcap", range_bytes=5_000)
    assert rows.select(F.spark_partition_id()).distinct().count() > 5


def test_small_ranges_share_tasks(spark, landed):
    ranged = read_large_captures(spark, landed, range_bytes=500)
    assert ranged.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
