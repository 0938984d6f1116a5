"""Attack naming rules, threat bands, parsing and filters on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trafficlens.functions import rules, text
from trafficlens.operators import filters, reports

# status, protocol, src_port, dst_port, packet_size, flags, expected attack type
CASES = [
    ("Normal", "TCP", 80, 4444, 100, "S", "Normal"),
    ("Unknown", "TCP", 80, 80, 100, "A", "Normal"),
    (None, None, None, None, None, None, "Normal"),
    ("ANOMALY", None, None, None, None, None, "Unknown Anomaly"),
    ("ANOMALY", "ICMP", None, None, 1001, None, "Ping of Death"),
    ("ANOMALY", "ICMP", None, None, 1000, None, "Unknown Anomaly"),
    ("ANOMALY", "icmp", None, None, 2000, None, "Ping of Death"),
    ("ANOMALY", "TCP", 50000, 22, 60, "S", "Port Scan"),
    ("ANOMALY", "TCP", 50000, 22, 61, "S", "Unknown Anomaly"),
    ("ANOMALY", "TCP", 50000, 22, 40, "A", "Unknown Anomaly"),
    ("ANOMALY", "UDP", 50000, 22, 40, "S", "Unknown Anomaly"),
    ("ANOMALY", "TCP", 50000, 22, 40, " S", "Unknown Anomaly"),
    ("ANOMALY", "TCP", 80, 4444, 1001, "PA", "Data Exfiltration"),
    ("ANOMALY", "TCP", 80, 4444, 1000, "PA", "Suspicious Port"),
    ("ANOMALY", "TCP", 50000, 443, 5001, "PA", "Large Transfer"),
    ("ANOMALY", "TCP", 50000, 443, 5000, "PA", "Unknown Anomaly"),
    ("ANOMALY", "UDP", 50000, 53, 201, "", "DNS Anomaly"),
    ("ANOMALY", "UDP", 50000, 53, 200, "", "Unknown Anomaly"),
    ("ANOMALY", "TCP", 50000, 53, 500, "", "Unknown Anomaly"),
    ("ANOMALY", "TCP", 54321, 22, 40, "S", "Port Scan"),
    ("ANOMALY", "TCP", 4444, 50000, 9000, "PA", "Data Exfiltration"),
    ("ANOMALY", "UDP", 5555, 53, 500, "", "Suspicious Port"),
    ("ANOMALY", "UDP", 50000, 53, 6000, "", "Large Transfer"),
    ("ANOMALY", "UDP", 53, 50000, 500, "", "Unknown Anomaly"),
]

SCHEMA = "status string, protocol string, src_port int, dst_port int, packet_size int, flags string"


def test_classification_table(spark):
    df = spark.createDataFrame([c[:-1] for c in CASES], SCHEMA)
    got = [r["attack_type"] for r in reports.classify_attacks(df).collect()]
    assert got == [c[-1] for c in CASES]


@pytest.mark.parametrize("port", rules.SUSPICIOUS_PORTS)
def test_every_listed_port_on_either_side(spark, port):
    df = spark.createDataFrame(
        [("ANOMALY", "TCP", port, 50000, 100, "A"), ("ANOMALY", "TCP", 50000, port, 100, "A")], SCHEMA
    )
    assert {r["attack_type"] for r in reports.classify_attacks(df).collect()} == {"Suspicious Port"}


@pytest.mark.parametrize(
    "pct, label",
    [
        (0.0, rules.THREAT_ALL_CLEAR),
        (4.9, rules.THREAT_LOW),
        (5.0, rules.THREAT_MEDIUM),
        (15.0, rules.THREAT_HIGH),
        (29.99, rules.THREAT_HIGH),
        (30.0, rules.THREAT_CRITICAL),
        (100.0, rules.THREAT_CRITICAL),
    ],
)
def test_threat_bands(spark, pct, label):
    row = spark.range(1).select(rules.threat_band(F.lit(pct)).alias("b"), rules.threat_gauge(F.lit(pct)).alias("g")).first()
    assert row["b"] == label
    assert row["g"] == min(pct * 2, 100.0)


def test_strict_parsing(spark):
    values = [" 443 ", "+80", "-1", "4444.0", "n/a", "1.2e3", "", None, "99999999999", "0443"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.parse_int("v")).collect()]
    assert got == [443, 80, -1, None, None, None, None, None, None, 443]
    stamps = ["2026-06-01 00:00:06", " 2026-06-01 00:00:06\t", "2026-06-01T00:00:06Z", "1780272006", "01/06/2026 00:00:06", "2026-02-30 00:00:00", "", None]
    df = spark.createDataFrame([(v,) for v in stamps], "v string")
    got = [r[0] for r in df.select(text.parse_timestamp("v")).collect()]
    assert got[0] == got[1] and got[0] is not None
    assert got[2:] == [None] * 6


def test_flag_normalisation_and_addresses(spark):
    df = spark.createDataFrame([(" PA\t",), ("",), (None,), ("\n",)], "f string")
    assert [r[0] for r in df.select(text.normalize_flags("f")).collect()] == ["PA", "NONE", "NONE", "NONE"]
    addrs = ["10.1.2.3", "010.1.2.3", "198.18.300.7", "10.1.2", " 10.1.2.3", "fe80::1", None, ""]
    df = spark.createDataFrame([(a,) for a in addrs], "a string")
    got = [r[0] for r in df.select(text.is_dotted_ipv4("a")).collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_traffic_filter_keywords(spark):
    rows = [
        (1, "TCP", 443, 5000, "10.0.0.5", "198.51.100.1"),
        (2, "tcp", 5000, 443, "198.51.100.1", "10.9.9.9"),
        (3, " TCP", 443, 5000, "10.0.0.5", "198.51.100.1"),
        (4, "TCP", 443, 5000, "11.0.0.5", "198.51.100.1"),
        (5, "TCP", None, 443, "10.0.0.5 ", "10.0.0.6"),
        (6, "UDP", 443, 443, "10.0.0.5", "10.0.0.6"),
    ]
    df = spark.createDataFrame(rows, "packet_id long, protocol string, src_port int, dst_port int, src_ip string, dst_ip string")
    out = filters.traffic_filter(df, protocol="TCP", port=443, network="10.0.0.0/8")
    assert sorted(r["packet_id"] for r in out.collect()) == [1, 2, 5]
    only_src = filters.traffic_filter(df, port=443, side="src")
    assert sorted(r["packet_id"] for r in only_src.collect()) == [1, 3, 4, 6]


def test_interface_keyword(spark):
    frames_like = spark.createDataFrame([(1, "eth0"), (2, "ens5"), (3, None)], "packet_id long, iface string")
    assert [r[0] for r in filters.traffic_filter(frames_like, interface="ens5").collect()] == [2]
    logs_like = spark.createDataFrame([(1, "sensor-01-a"), (2, "sensor-02-b")], "packet_id long, sensor string")
    assert [r[0] for r in filters.traffic_filter(logs_like, interface="sensor-01-a").collect()] == [1]
