"""Late replays, resumed captures, hostile frames and very large dictionaries. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import struct

from pyspark.sql import functions as F
from trafficlens.operators.features import Dictionaries, category_drift, encode_features, fit_dictionaries
from trafficlens.operators.quality import sensor_gaps
from trafficlens.plans.capture import capture_to_log
from trafficlens.session import run_dir
from trafficlens.sources.packets import PARSED_SCHEMA, load_packet_source
from trafficlens.sources.pcap import split_capture_files

DAY = dt.datetime(2026, 6, 1, 12)
IPV4 = bytes.fromhex("45000014000000004001000001020304050607 08".replace(" ", ""))


def packet(number, time=DAY, sensor="a", protocol="TCP", flags="S"):
    return (number, sensor, time, "10.0.0.1", "10.0.0.2", protocol, 1, 2, 60, flags)


def frames_of(spark, rows):
    ids = [(n, DAY + dt.timedelta(seconds=n), iface, 101, IPV4) for n, iface in rows]
    return spark.createDataFrame(ids, "packet_id long, captured_at timestamp, iface string, link_type int, frame binary")


def test_captures_of_two_interfaces_and_lower_ids_all_reach_the_log(spark):
    log = run_dir(spark, "test-log")
    frames = frames_of(spark, [(5, "eth0"), (6, "eth1"), (7, "eth0"), (2, "eth1")])
    assert capture_to_log(frames, log, interface="eth0").count() == 2
    assert {r.packet_id for r in capture_to_log(frames, log, interface="eth1").collect()} == {2, 6}
    assert capture_to_log(frames_of(spark, [(1, "eth0"), (5, "eth0")]), log).count() == 1
    assert sorted(r.packet_id for r in spark.read.parquet(log).collect()) == [1, 2, 5, 6, 7]


def test_capture_record_with_an_impossible_length_stays(spark):
    content = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, 101) + struct.pack("<IIII", 1, 0, len(IPV4), 0xFFFFFFFF) + IPV4
    files = spark.createDataFrame([(1, "s", DAY, "p", content)], "file_id long, sensor string, landed_at timestamp, path string, content binary")
    assert [(r.orig_len, bytes(r.frame)) for r in split_capture_files(files).collect()] == [(None, IPV4)]


def test_large_dictionary_codes_like_a_small_one(spark):
    names = [f"junk fragment {i:05d}" for i in range(12_000)] + ["TCP"] * 50
    parsed = spark.createDataFrame([packet(i, protocol=name) for i, name in enumerate([*names, None, "new"])], PARSED_SCHEMA)
    codes = fit_dictionaries(parsed.filter("protocol != 'new'"))
    many = Dictionaries.from_table(codes)
    assert many.table is not None and "TCP" in many.inline["protocol"]
    order = {name: i for i, name in enumerate(sorted(set(names)))}
    for row in encode_features(parsed, many).collect():
        assert row.protocol_code == order.get(row.protocol, 0) and row.flags_code == 0
    drift = category_drift(parsed, [(1, DAY, many)]).first()
    assert (drift.packets, drift.unseen_protocol, drift.unseen_flags, drift.unseen_either) == (12_052, 2, 0, 2)


def test_csv_without_ids_is_numbered_in_file_and_row_order(spark, tmp_path):
    fields = ["timestamp", "src_ip", "dst_ip", "protocol", "src_port", "dst_port", "packet_size", "flags"]
    for name, first in (("b.csv", 3), ("a.csv", 0)):
        rows = [f"2026-06-01 12:00:00,10.0.0.{i},10.0.0.9,TCP,1,{i},60,S" for i in range(first, first + 3)]
        (tmp_path / name).write_text("\n".join([",".join(fields), *rows]) + "\n")
    parsed, source = load_packet_source(spark, str(tmp_path), fmt="csv")
    assert source == "Live Capture"
    assert sorted((r.packet_id, r.dst_port) for r in parsed.collect()) == [(i, i) for i in range(6)]


def test_sensor_gaps(spark):
    later = DAY + dt.timedelta(minutes=1)
    rows = [packet(1), packet(1), packet(2, sensor="b"), packet(3, later, "b"), packet(4, None, "c")]
    got = sorted(tuple(r) for r in sensor_gaps(spark.createDataFrame(rows, PARSED_SCHEMA)).collect())
    assert got == [("a", later, 1, 1), ("c", DAY, 2, 3), ("c", later, 1, 1)]
