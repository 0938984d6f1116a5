"""Reports on small classified tables built here, with the awkward cases.

All addresses and rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.conftest import data_dir
from trafficlens.operators import filters, reports
from trafficlens.plans.dashboard import CLASSIFIED_COLUMNS, refresh_dashboard
from trafficlens.sources import table_path
from trafficlens.sources.models import has_model, list_models

SCHEMA = (
    "packet_id long, sensor string, timestamp timestamp, src_ip string, dst_ip string, protocol string, "
    "src_port int, dst_port int, packet_size int, flags string, model_id long, anomaly_score double, "
    "prediction int, status string, attack_type string, data_source string"
)
T = dt.datetime(2026, 6, 1, 10, 0, 0)


def row(pid, src="10.0.0.1", dst="10.0.0.2", status="ANOMALY", attack="Port Scan", port=80, size=60, ts=T, proto="TCP"):
    pred = -1 if status == "ANOMALY" else 1
    return (pid, "s1", ts, src, dst, proto, 40000, port, size, "S", 1, 0.6, pred, status, attack, "Live Capture")


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_table(spark):
    empty = table(spark, [])
    assert tuple(reports.traffic_summary(empty).first()) == (0, 0, 0, 0.0, 0.0)
    assert tuple(reports.threat_level(empty).first()) == (0.0, "ALL CLEAR", 0.0)
    assert tuple(reports.alert_summary(empty).first()) == (0, 0, 0)
    assert reports.attack_distribution(empty).count() == 0
    assert reports.size_histogram(empty).count() == 0
    assert reports.top_sources(empty).count() == 0
    assert [tuple(r) for r in filters.filter_options(empty).collect()] == [
        ("attack_type", 0, "All"),
        ("protocol", 0, "All"),
        ("status", 0, "All"),
    ]


def test_no_anomalies_and_null_fields(spark):
    rows = [row(1, status="Normal", attack="Normal"), row(2, src=None, dst=None, status="Normal", attack="Normal", ts=None)]
    t = table(spark, rows)
    assert tuple(reports.traffic_summary(t).first()) == (2, 2, 0, 100.0, 0.0)
    assert reports.source_attack_types(t).count() == 0
    assert reports.traffic_timeline(t).count() == 1
    assert [tuple(r) for r in reports.status_distribution(t).collect()] == [("Normal", 2)]


def test_all_sizes_equal_give_one_bin(spark):
    t = table(spark, [row(i, size=500, status="Normal" if i % 2 else "ANOMALY") for i in range(6)])
    got = sorted(tuple(r) for r in reports.size_histogram(t).collect())
    assert got == [(0, "ANOMALY", 500, 500, 3), (0, "Normal", 500, 500, 3)]


def test_tie_at_rank_ten_breaks_by_address(spark):
    rows = []
    pid = 0
    for i in range(12):
        for _ in range(2 if i < 9 else 1):
            pid += 1
            rows.append(row(pid, src=f"192.0.2.{i + 10}"))
    top = reports.top_sources(table(spark, rows)).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert top[9]["src_ip"] == "192.0.2.19" and top[9]["anomalies"] == 1


def test_first_ports_in_arrival_order_not_numeric(spark):
    ports = [443, 22, 8080, 22, 21, 3389, 25, 80]
    rows = [row(i + 1, dst="10.9.9.9", port=p) for i, p in enumerate(ports)] + [row(99, dst="10.9.9.9", port=None)]
    t = table(spark, rows)
    got = reports.target_ports(t).first()
    assert (got["anomalies"], got["ports"]) == (9, "443, 22, 8080, 21, 3389")
    only_null = table(spark, [row(1, dst="10.1.1.1", port=None)])
    assert reports.target_ports(only_null).first()["ports"] == ""
    assert reports.top_targets(t).first()["ports"] == "443, 22, 8080, 21, 3389"


def test_attack_types_in_first_seen_order(spark):
    rows = [row(5, attack="Port Scan"), row(3, attack="Large Transfer"), row(9, attack="Port Scan"), row(4, attack="Suspicious Port")]
    got = reports.source_attack_types(table(spark, rows)).first()
    assert (got["anomalies"], got["attack_types"]) == (4, "Large Transfer, Suspicious Port, Port Scan")


def test_browser_filters(spark):
    rows = [row(1), row(2, proto="UDP"), row(3, status="Normal", attack="Normal"), row(4, proto="tcp")]
    t = table(spark, rows)
    cols = CLASSIFIED_COLUMNS[:10]
    assert filters.packet_log_view(t, cols).count() == 4
    assert [r["packet_id"] for r in filters.packet_log_view(t, cols, protocol="TCP", status="ANOMALY").collect()] == [1]
    assert filters.packet_log_view(t, cols, protocol="UDP", status="Normal").count() == 0
    assert filters.packet_log_view(t, cols, protocol="ICMP").count() == 0
    assert tuple(filters.filter_counts(t, protocol="TCP").first()) == (2, 4)
    options = [tuple(r) for r in filters.filter_options(t).filter("filter_name = 'protocol'").collect()]
    assert options == [("protocol", 0, "All"), ("protocol", 1, "TCP"), ("protocol", 2, "UDP"), ("protocol", 3, "tcp")]


@pytest.mark.parametrize("share, label", [(0, "ALL CLEAR"), (4, "LOW RISK"), (5, "MEDIUM — Suspicious Activity"), (30, "CRITICAL — Under Attack")])
def test_threat_bands_from_tables(spark, share, label):
    rows = [row(i, status="ANOMALY" if i < share else "Normal") for i in range(100)]
    assert reports.threat_level(table(spark, rows)).first()["threat_level"] == label


def test_refresh_trains_only_when_no_model_exists(spark):
    src = data_dir("sf0.001")
    store = tempfile.mkdtemp(prefix="store-")
    out = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "t")
    assert not has_model(spark, store)
    t = refresh_dashboard(spark, table_path(src, "packet_log"), None, store, out, table_path(src, "training_packets"))
    assert has_model(spark, store)
    assert t.count() == spark.read.parquet(table_path(src, "packet_log")).count()
    assert {r["status"] for r in t.select("status").distinct().collect()} <= {"Normal", "ANOMALY"}
    models = list_models(spark, store)
    refresh_dashboard(spark, table_path(src, "packet_log"), None, store, out + "2", table_path(src, "training_packets"))
    assert len(models) == 1 and list_models(spark, store) == models


def test_refresh_without_model_or_training_is_unknown(spark):
    src = data_dir("sf0.001")
    store = tempfile.mkdtemp(prefix="store-")
    out = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "t")
    t = refresh_dashboard(spark, table_path(src, "packet_log"), None, store, out)
    assert {(r["prediction"], r["status"], r["attack_type"]) for r in t.collect()} == {(0, "Unknown", "Normal")}
    assert reports.threat_level(t).first()["threat_level"] == "ALL CLEAR"


def test_busiest_window_per_source_prefers_the_earliest_tie(spark):
    minute = dt.timedelta(minutes=1)
    rows = [
        row(1, src="192.0.2.5", ts=T),
        row(2, src="192.0.2.5", ts=T + 2 * minute),
        row(3, src="192.0.2.5", ts=T + 20 * minute),
        row(4, src="192.0.2.5", ts=T + 22 * minute),
        row(5, src="192.0.2.6", ts=T + 1 * minute),
        row(6, src="192.0.2.6", ts=T + 1 * minute, status="Normal", attack="Normal"),
        row(7, src="192.0.2.6", ts=None),
    ]
    got = {r["src_ip"]: (r["window_start"], r["window_end"], r["anomalies"]) for r in reports.alert_bursts(table(spark, rows)).collect()}
    assert got["192.0.2.5"] == (T - 2 * minute, T + 3 * minute, 2)
    assert got["192.0.2.6"] == (T - 3 * minute, T + 2 * minute, 1)
