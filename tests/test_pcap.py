"""Splitting capture files, checked against a plain Python reading of the same bytes.

The files are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import struct

from trafficlens.sources.pcap import split_capture_files


def pcap(records, order=">", nano=False, link_type=1, snap=65535):
    magic = 0xA1B23C4D if nano else 0xA1B2C3D4
    head = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, snap, link_type)
    body = b""
    for sec, frac, data, orig in records:
        body += struct.pack(order + "IIII", sec, frac, len(data), orig) + data
    return head + body


def files_df(spark, contents):
    rows = [(i + 1, "sensor-t", dt.datetime(2026, 6, 1), f"/landing/{i}.pcap", bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(
        rows, "file_id long, sensor string, landed_at timestamp, path string, content binary"
    )


def test_byte_orders_stamps_and_bad_files(spark):
    recs = [(1780315200, 250000, b"\x45" + b"\x00" * 39, 40), (1780315201, 999999, b"\x45" + b"\x00" * 19, 60)]
    big = pcap(recs, ">")
    little_nano = pcap([(1780315200, 123456789, b"abc", 3)], "<", nano=True, link_type=101)
    cut = pcap(recs, "<")[:-5]
    pcapng = bytes.fromhex("0a0d0d0a") + b"\x00" * 40
    html = b"<html><body>502 Bad Gateway</body></html>"
    out = split_capture_files(files_df(spark, [big, little_nano, cut, pcapng, html, b""])).orderBy(
        "file_id", "record_no"
    ).collect()
    got = [(r.file_id, r.record_no, r.captured_at, r.link_type, r.orig_len, bytes(r.frame)) for r in out]
    t = dt.datetime.fromtimestamp(1780315200, dt.timezone.utc).replace(tzinfo=None)
    assert got == [
        (1, 0, t.replace(microsecond=250000), 1, 40, recs[0][2]),
        (1, 1, (t + dt.timedelta(seconds=1)).replace(microsecond=999999), 1, 60, recs[1][2]),
        (2, 0, t.replace(microsecond=123456), 101, 3, b"abc"),
        (3, 0, t.replace(microsecond=250000), 1, 40, recs[0][2]),
    ]


def test_files_landed_twice_repeat_their_records(spark):
    content = pcap([(1780315200, 0, b"\x45" * 20, 20)])
    out = split_capture_files(files_df(spark, [content, content])).collect()
    assert sorted(r.file_id for r in out) == [1, 2]


def test_landed_capture_folder(spark, tmp_path):
    from trafficlens.sources.pcap import read_landed_captures

    sensor = tmp_path / "sensor-01"
    sensor.mkdir()
    (sensor / "a.pcap").write_bytes(pcap([(1780315200, 0, b"\x45" * 20, 20), (1780315201, 5, b"\x45" * 20, 20)]))
    (sensor / "b.pcap").write_bytes(pcap([(1780315202, 0, b"\x45" * 20, 20)], "<", nano=True))
    (sensor / "notes.txt").write_bytes(b"not a capture")
    files = read_landed_captures(spark, str(tmp_path))
    assert {r["sensor"] for r in files.collect()} == {"sensor-01"}
    assert split_capture_files(files).count() == 3
    streamed = split_capture_files(read_landed_captures(spark, str(tmp_path), stream=True))
    query = (
        streamed.writeStream.format("memory")
        .queryName("landed_records")
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert spark.table("landed_records").count() == 3
