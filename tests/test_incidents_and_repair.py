"""Incidents, feed matches, log repair, model quality and uploaded captures.

All addresses, packets and feeds are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_reports import T, row, table
from trafficlens.operators import reports
from trafficlens.operators.detection import score_packets
from trafficlens.operators.repair import repair_packets
from trafficlens.plans import capture, detection
from trafficlens.plans.common import current_model, parsed_training
from trafficlens.sources import read_table
from trafficlens.sources.models import list_models
from trafficlens.sources.pcap import damaged_capture_files


def after(minutes: float) -> dt.datetime:
    return T + dt.timedelta(minutes=minutes)


def test_a_pause_over_thirty_minutes_starts_a_new_incident(spark):
    night = dt.datetime(2026, 6, 1, 23, 50)
    rows = [
        row(1, dst="10.0.0.9", ts=after(30)),  # arrives before the packet it continues
        row(2, dst="10.0.0.8"),
        row(2, dst="10.0.0.8"),
        row(3, dst=None, ts=after(60)),
        row(4, ts=after(90) + dt.timedelta(seconds=1)),
        row(5, attack="DNS Amplification", ts=after(10)),
        row(6, status="Normal", ts=after(75)),
        row(7, src=None),
        row(8, ts=None),
        row(9, src="10.0.0.3", dst="a", ts=night),
        row(10, src="10.0.0.3", dst="b", ts=night + dt.timedelta(minutes=20)),
    ]
    got = sorted(tuple(r) for r in reports.alert_incidents(table(spark, rows)).collect())
    assert got == [
        ("10.0.0.1", "DNS Amplification", after(10), after(10), 1, 1),
        ("10.0.0.1", "Port Scan", T, after(60), 4, 2),
        ("10.0.0.1", "Port Scan", after(90) + dt.timedelta(seconds=1), after(90) + dt.timedelta(seconds=1), 1, 1),
        ("10.0.0.3", "Port Scan", night, night + dt.timedelta(minutes=20), 2, 2),
    ]
    assert reports.alert_incidents(table(spark, [])).count() == 0


def test_packets_between_two_listed_addresses_match_both(spark):
    rows = [
        row(1, src="203.0.113.1", dst="203.0.113.2"),
        row(2, src="10.0.0.1", dst="203.0.113.1", status="Normal", ts=None),
        row(3, src="203.0.113.1", dst=None, ts=after(5)),
        row(4, src="203.0.113.3", dst="203.0.113.3", ts=None),
        row(5, src="10.0.0.1", dst="10.0.0.2"),
    ]
    feed = spark.createDataFrame([(f"203.0.113.{i}",) for i in (1, 1, 2, 3, 4)], "address string")
    got = {r[0]: tuple(r)[1:] for r in reports.threat_feed_matches(table(spark, rows), feed).collect()}
    assert got == {
        "203.0.113.1": (3, 2, 2, T, after(5)),
        "203.0.113.2": (1, 1, 1, T, T),
        "203.0.113.3": (1, 1, 1, None, None),
    }


RAW = "packet_id long, sensor string, timestamp string, src_ip string, dst_ip string, protocol string, src_port string, dst_port string, packet_size string, flags string"


def test_values_in_other_layouts_are_recovered(spark):
    stamps = ["2026-06-01 10:00:00", " 2026-06-01T10:00:00Z", "01/06/2026 10:00:00\t", "1780308000"]
    rows = [(i, " s ", stamp, " 10.0.0.1", "10.0.0.2", "tcp", "4444.0", "+80", "1.2e3", " SA ") for i, stamp in enumerate(stamps)]
    rows.append((9, "s", "2026-02-30 10:00:00", "10.0.0.256", "::1", "broken", "-1", "65536", "0", None))
    rows.append((10, "s", "", None, "10.0.0.2", None, "1.5", "n/a", "1e400", ""))
    got = {r.packet_id: tuple(r)[1:] for r in repair_packets(spark.createDataFrame(rows, RAW)).collect()}
    for i in range(4):
        assert got[i] == (" s ", T, "10.0.0.1", "10.0.0.2", "TCP", 4444, 80, 1200, "SA", "")
    everything = "timestamp, src_ip, dst_ip, protocol, src_port, dst_port, packet_size"
    assert got[9] == ("s", *[None] * 8, everything)
    assert got[10] == ("s", None, None, "10.0.0.2", None, None, None, None, "", everything.replace("dst_ip, ", ""))


def test_texts_are_trimmed_once_for_repair(spark):
    names = ["sensor", "timestamp", "src_ip", "dst_ip", "protocol", "src_port", "dst_port", "packet_size", "flags"]
    raw = spark.range(1).select(F.col("id").alias("packet_id"), *(F.col("id").cast("string").alias(name) for name in names))
    plan = repair_packets(raw)._jdf.queryExecution().analyzed().toString()
    assert plan.count("trim(") == 10  # eight texts, and the time twice as its usual layout is read


def test_model_quality_counts_all_pairs(spark):
    folder = data_dir("sf0.001")
    got = {r.model_id: r for r in detection.model_quality(spark, folder).collect()}
    assert len(got) == len(list_models(spark, folder))
    for model_id, quality in got.items():
        scored = score_packets(parsed_training(spark, folder), current_model(spark, folder, model_id)).collect()
        sides = {"anomaly": [], "normal": []}
        for r in scored:
            sides.get((r.label or "").strip().lower(), []).append((round(r.anomaly_score, 9), r.prediction == -1))
        bad, good = sides["anomaly"], sides["normal"]
        won = sum((a > b) + (a == b) / 2 for a, _ in bad for b, _ in good)
        hits = sum(flag for _, flag in bad)
        assert quality.auc == pytest.approx(won / len(bad) / len(good), abs=1e-9)
        assert quality.precision == pytest.approx(hits / (hits + sum(flag for _, flag in good)))
        assert quality.recall == pytest.approx(hits / len(bad))


def test_uploaded_captures_are_scored_and_damaged_files_listed(spark):
    folder = data_dir("sf0.01")
    files, records = read_table(spark, folder, "capture_files"), capture.split_capture_files(spark, folder)
    packets = capture.analyze_capture_files(spark, folder)
    assert 0 < packets.count() <= records.count()
    assert packets.join(records, ["file_id", "record_no"]).where("packet_size != orig_len").count() == 0
    assert packets.where("sensor is null or status is null or attack_type is null").count() == 0
    damaged = {r.file_id: r.reason for r in damaged_capture_files(files).collect()}
    head = {r.file_id: bytes(r.content[:4]) for r in files.select("file_id", "content").collect()}
    classic = {bytes.fromhex(m) for m in ("a1b2c3d4", "d4c3b2a1", "a1b23c4d", "4d3cb2a1")}
    assert {f for f, reason in damaged.items() if reason != "cut short"} == {f for f, magic in head.items() if magic not in classic}
