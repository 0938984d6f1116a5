"""Data-quality checks: how many rows break each domain rule.

One aggregation computes every rule's count in a single pass; the wide row is
then unpivoted into (rule, violations). Nothing is removed from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import is_dotted_ipv4

PROTOCOLS = ["TCP", "UDP", "ICMP", "OTHER"]
LABELS = ["normal", "anomaly"]


def _port_bad(c: str):
    return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 65535)


def packet_rules() -> list[tuple[str, F.Column]]:
    """(rule name, violation predicate) over parsed packet rows."""
    proto = F.col("protocol")
    icmp_port_bad = (proto == "ICMP") & (
        F.col("src_port").isNull() | (F.col("src_port") != 0) | F.col("dst_port").isNull() | (F.col("dst_port") != 0)
    )
    return [
        ("protocol_domain", proto.isNull() | ~proto.isin(PROTOCOLS)),
        ("src_port_range", _port_bad("src_port")),
        ("dst_port_range", _port_bad("dst_port")),
        ("size_positive", F.col("packet_size").isNull() | (F.col("packet_size") <= 0)),
        ("src_ip_dotted", ~is_dotted_ipv4("src_ip")),
        ("dst_ip_dotted", ~is_dotted_ipv4("dst_ip")),
        ("timestamp_parse", F.col("timestamp").isNull()),
        ("icmp_ports", F.coalesce(icmp_port_bad, F.lit(False))),
    ]


def label_rule() -> tuple[str, F.Column]:
    label = F.col("label")
    return ("label_domain", label.isNotNull() & ~label.isin(LABELS))


def violation_counts(parsed: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """One row per rule with its violation count, zero counts included."""
    wide = parsed.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules])
    names = [name for name, _ in rules]
    return wide.unpivot([], names, "rule", "violations").select("rule", F.col("violations").cast("bigint"))


def validate_packets(parsed: DataFrame) -> DataFrame:
    return violation_counts(parsed, packet_rules())


def validate_training(parsed: DataFrame) -> DataFrame:
    return violation_counts(parsed, packet_rules() + [label_rule()])


def sensor_gaps(parsed: DataFrame) -> DataFrame:
    """Minutes in which a sensor logged nothing while others did.

    One row per ``sensor`` and ``minute``, with how many other sensors logged
    and how many packets. Packets without a time count in no minute. Only the
    grouped minutes are compared with the list of sensors.
    """
    everyone = parsed.agg(F.collect_set("sensor")).scalar()
    minutes = (
        parsed.filter(F.col("timestamp").isNotNull() & F.col("sensor").isNotNull())
        .groupBy(F.date_trunc("minute", "timestamp").alias("minute"), "sensor")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("minute")
        .agg(F.collect_set("sensor").alias("present"), F.sum("n").alias("other_packets"))
    )
    return minutes.select(
        F.explode(F.array_except(everyone, F.col("present"))).alias("sensor"),
        "minute",
        F.size("present").cast("bigint").alias("other_sensors"),
        "other_packets",
    )
