"""Dashboard report jobs: each reads the persisted classified table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import filters, reports
from trafficlens.plans.common import DESCRIPTIONS
from trafficlens.plans.dashboard import classified_table
from trafficlens.sources import read_table
from trafficlens.sources.packets import PARSED_COLUMNS

# The log browser's filter settings for the standing report.
BROWSER_PROTOCOL = "TCP"
BROWSER_STATUS = "ANOMALY"
BROWSER_ATTACK = "All"


def classify_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack type of every logged packet, with the inputs the rules read."""
    return classified_table(spark, data_dir).select(
        "packet_id", "status", "protocol", "src_port", "dst_port", "packet_size", "flags", "attack_type"
    )


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts: total, normal and anomalous packets with their shares."""
    return reports.traffic_summary(classified_table(spark, data_dir))


def threat_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall anomaly share banded into a threat label, with the 0-100 gauge."""
    return reports.threat_level(classified_table(spark, data_dir))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly count with exact distinct attack types and sources among them."""
    return reports.alert_summary(classified_table(spark, data_dir))


def approx_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert headline with HyperLogLog distinct counts, as a stream can keep them."""
    return reports.approx_alert_summary(classified_table(spark, data_dir))


def attack_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies per attack type, largest first, with shares of all anomalies."""
    return reports.attack_distribution(classified_table(spark, data_dir))


def attack_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack counts with the plain description of each attack type."""
    return reports.attack_details(classified_table(spark, data_dir), read_table(spark, data_dir, DESCRIPTIONS))


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """All packets per protocol text as stored, largest first, with shares."""
    return reports.protocol_distribution(classified_table(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """All packets per verdict status, largest first."""
    return reports.status_distribution(classified_table(spark, data_dir))


def traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets per minute and status, for the traffic timeline."""
    return reports.traffic_timeline(classified_table(spark, data_dir))


def attack_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies per minute and attack type, for the attack timeline."""
    return reports.attack_timeline(classified_table(spark, data_dir))


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packet sizes per status in 30 shared equal-width bins."""
    return reports.size_histogram(classified_table(spark, data_dir))


def source_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anomalous source: its anomalies and attack types in first-seen order."""
    return reports.source_attack_types(classified_table(spark, data_dir))


def target_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anomalous destination: its anomalies and first five ports hit."""
    return reports.target_ports(classified_table(spark, data_dir))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sources with the most anomalies."""
    return reports.top_sources(classified_table(spark, data_dir))


def top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten destinations with the most anomalies."""
    return reports.top_targets(classified_table(spark, data_dir))


def hourly_threat_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets, anomalies, share and threat band per UTC hour."""
    return reports.hourly_threat_levels(classified_table(spark, data_dir))


def sensor_threat_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets, anomalies, share and threat band per capturing sensor."""
    return reports.sensor_threat_levels(classified_table(spark, data_dir))


def sensor_attack_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies per sensor and attack type, with shares of the sensor's anomalies."""
    return reports.sensor_attack_breakdown(classified_table(spark, data_dir))


def alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flagged packet with its fields and attack type, in arrival order."""
    return reports.alert_table(classified_table(spark, data_dir), PARSED_COLUMNS)


def packet_log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packet-log browser with its standing filters (TCP, ANOMALY, any attack)."""
    return filters.packet_log_view(
        classified_table(spark, data_dir), PARSED_COLUMNS, BROWSER_PROTOCOL, BROWSER_STATUS, BROWSER_ATTACK
    )


def filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets passing the browser's standing filters beside the total."""
    return filters.filter_counts(classified_table(spark, data_dir), BROWSER_PROTOCOL, BROWSER_STATUS, BROWSER_ATTACK)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The browser's filter options: 'All', then each column's values in order."""
    return filters.filter_options(classified_table(spark, data_dir))


def alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each anomalous source's busiest five-minute window, sliding by a minute."""
    return reports.alert_bursts(classified_table(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies folded into incidents: runs of one source and attack type without a pause over 30 minutes."""
    return reports.alert_incidents(classified_table(spark, data_dir))
