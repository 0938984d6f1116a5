"""Shared logs, attack origins and exported captures, on addresses and frames made up for the test."""

from __future__ import annotations

import datetime as dt
import hmac
import ipaddress
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.operators.origins import attack_origins
from trafficlens.operators.sharing import pseudonym, pseudonyms, share_packets
from trafficlens.plans.capture import export_frames
from trafficlens.sources.large_captures import read_large_captures
from trafficlens.sources.pcap_export import write_files

SECRET = b"made up for this test"


def number(text):
    return int(ipaddress.IPv4Address(text))


def shared_bits(a, b):
    return 32 - (a ^ b).bit_length()


def test_pseudonyms_share_as_many_first_bits_as_addresses():
    draw = random.Random(5)
    for _ in range(2_000):
        a = draw.getrandbits(32)
        b = a ^ draw.getrandbits(draw.randrange(1, 33))
        assert shared_bits(number(pseudonym(SECRET, a)), number(pseudonym(SECRET, b))) == shared_bits(a, b)
    changed = sum(pseudonym(SECRET, a) != pseudonym(b"another secret", a) for a in range(50))
    assert changed == 50


def test_pseudonyms_of_many_addresses_follow_the_bits_before():
    draw = random.Random(6)
    addresses = [0, 2**32 - 1, *(draw.getrandbits(32) for _ in range(500))]
    want = []
    for address in addresses:
        octets, value = address.to_bytes(4, "big"), 0
        for i in range(32):
            flips = int.from_bytes(hmac.digest(SECRET, octets[: i // 8], "sha256"), "big")
            node = 1 << i % 8 | octets[i // 8] >> (8 - i % 8)
            value = value << 1 | (address >> (31 - i) & 1 ^ flips >> node & 1)
        want.append(str(ipaddress.IPv4Address(value)))
    assert pseudonyms(SECRET, np.array(addresses)) == want


def test_shared_packets_hold_no_address(spark):
    rows = [
        (1, "s", None, "10.0.0.1", "010.000.000.001", "TCP", 1, 2, 60, "SA"),
        (1, "s", None, "10.0.0.1", "010.000.000.001", "TCP", 1, 2, 60, "SA"),
        (2, "10.0.0.1", None, None, "10.0.0.300", None, None, None, None, "10.0.0.1"),
        (3, None, None, "10.0.0.2", "", "UDP", 0, 0, 1, ""),
        (None, None, None, None, None, None, None, None, None, None),
    ]
    schema = (
        "packet_id long, sensor string, timestamp timestamp, src_ip string, dst_ip string, protocol string, "
        "src_port int, dst_port int, packet_size int, flags string"
    )
    packets = spark.createDataFrame(rows, schema)
    got = share_packets(packets, SECRET).orderBy(F.col("packet_id").asc_nulls_last()).collect()
    one, two = pseudonym(SECRET, number("10.0.0.1")), pseudonym(SECRET, number("10.0.0.2"))
    assert [(r.src_ip, r.dst_ip, r.flags) for r in got] == [
        (one, one, "SA"), (one, one, "SA"), (None, None, None), (two, None, ""), (None, None, None)
    ]
    assert "sensor" not in got[0]
    assert share_packets(packets.limit(0), SECRET).count() == 0
    with pytest.raises(ValueError):
        share_packets(packets, b"short")


def test_origins_do_not_depend_on_how_ranges_are_cut(spark):
    addresses = ["10.0.0.0", "10.0.0.255", "10.0.1.0", "10.3.255.255", "10.4.0.0", "010.0.0.0", "9.255.255.255", "bad", "1.2.3.256", None]
    rows = [(a, "ANOMALY") for a in addresses for _ in range(3)] + [("10.0.0.7", "NORMAL")]
    packets = spark.createDataFrame(rows, "src_ip string, status string")
    first, middle, last = number("10.0.0.0"), number("10.0.1.0"), number("10.3.255.255")
    schema = "first long, last long, country string"
    whole = [(first, middle - 1, "A"), (middle, last, "B"), (None, None, "C")]
    cut = [(first, first, "A"), (first + 1, middle - 1, "A")] + [(a, min(a + 99_999, last), "B") for a in range(middle, last + 1, 100_000)]
    for ranges in (whole, cut):
        got = attack_origins(packets, spark.createDataFrame(ranges, schema)).collect()
        assert {tuple(r) for r in got} == {("A", 9, 3), ("B", 6, 2), ("Unknown", 15, 4)}
    nowhere = attack_origins(packets, spark.createDataFrame([], schema)).collect()
    assert [tuple(r) for r in nowhere] == [("Unknown", 30, 9)]


def test_exported_frames_come_back_from_the_files(spark, tmp_path):
    start = dt.datetime(2026, 6, 1)
    rows = [(i, start + dt.timedelta(microseconds=i), f"eth/{i % 2}", 1, bytearray(b"\x45" * (i % 50 + 1))) for i in range(100)]
    rows.append((100, start, "eth/0", 1, bytearray(300_000)))
    rows += [(101, dt.datetime(1969, 12, 31, 23, 59, 59), "eth/0", 1, bytearray(5)), (102, dt.datetime(2106, 2, 7, 6, 28, 16), "eth/0", 1, bytearray(5))]
    frames = spark.createDataFrame(rows, "packet_id long, captured_at timestamp, iface string, link_type int, frame binary")
    files = export_frames(frames, str(tmp_path / "out"), records=20).select("iface", "file_no", "records").collect()
    assert sorted(map(tuple, files)) == [("eth/0", 0, 20), ("eth/0", 1, 20), ("eth/0", 2, 11), ("eth/1", 0, 20), ("eth/1", 1, 20), ("eth/1", 2, 10)]
    assert sorted(r.packet_id for r in spark.read.parquet(str(tmp_path / "out/unfit")).collect()) == [101, 102]
    back = read_large_captures(spark, str(tmp_path / "out/files")).collect()
    want = [(r[1], len(r[4]), bytes(r[4][:262_144])) for r in rows[:101]]
    assert sorted((r.captured_at, r.orig_len, bytes(r.frame)) for r in back) == sorted(want)
    with pytest.raises(Exception):
        export_frames(frames, str(tmp_path / "out"))


def test_writing_files_holds_few_of_them_at_once(spark, tmp_path, monkeypatch):
    files = spark.range(0, 40, 1, 1).selectExpr("concat(id, '.pcap') as name", "cast(repeat('x', 1000000) as binary) as content")
    plain = type(files).mapInPandas

    def watched(frame, function, schema):
        def small(batches):
            for batch in batches:
                assert batch["content"].str.len().sum() <= 6_000_000
                yield batch

        return plain(frame, lambda batches: function(small(batches)), schema)

    monkeypatch.setattr(type(files), "mapInPandas", watched)
    assert write_files(files, str(tmp_path / "files")) == 40
    assert sorted(f.stat().st_size for f in (tmp_path / "files").glob("*.pcap")) == [1_000_000] * 40
