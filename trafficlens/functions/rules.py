"""Attack naming rules, verdict labels and threat bands.

The rules only name what the model flagged; a packet the model passed stays
``Normal`` whatever its ports. The first matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions import col_of

# Ports tied to common backdoors and trojans; a packet touching one on either
# side is suspicious.
SUSPICIOUS_PORTS = (1337, 4444, 5555, 6666, 6667, 12345, 31337, 54321)

# Attack class names, in the order the rules test them.
PING_OF_DEATH = "Ping of Death"
PORT_SCAN = "Port Scan"
DATA_EXFILTRATION = "Data Exfiltration"
SUSPICIOUS_PORT = "Suspicious Port"
LARGE_TRANSFER = "Large Transfer"
DNS_ANOMALY = "DNS Anomaly"
UNKNOWN_ANOMALY = "Unknown Anomaly"
NORMAL = "Normal"

# Verdict labels: prediction 1 is normal, -1 anomalous, 0 means no model.
STATUS_NORMAL = "Normal"
STATUS_ANOMALY = "ANOMALY"
STATUS_UNKNOWN = "Unknown"

# Threat bands over the anomaly percentage: exactly 0, below 5, below 15,
# below 30, and 30 or more. The dash is U+2014.
THREAT_ALL_CLEAR = "ALL CLEAR"
THREAT_LOW = "LOW RISK"
THREAT_MEDIUM = "MEDIUM — Suspicious Activity"
THREAT_HIGH = "HIGH — Active Threats"
THREAT_CRITICAL = "CRITICAL — Under Attack"


def touches_ports(src_port, dst_port, ports=SUSPICIOUS_PORTS) -> Column:
    """True when either port is in ``ports``; null ports never match."""
    ports = list(ports)
    return F.coalesce(col_of(src_port).isin(ports), F.lit(False)) | F.coalesce(
        col_of(dst_port).isin(ports), F.lit(False)
    )


def classify_attack(
    status="status",
    protocol="protocol",
    src_port="src_port",
    dst_port="dst_port",
    packet_size="packet_size",
    flags="flags",
    suspicious_ports=SUSPICIOUS_PORTS,
    ping_size=1000,
    scan_size=60,
    exfil_size=1000,
    large_size=5000,
    dns_size=200,
) -> Column:
    """The attack type as one ``CASE WHEN`` chain.

    Protocol is compared upper-cased, flags exactly as stored (so ``' S'`` is
    not a SYN), and the numeric fields with null as 0.
    """
    proto = F.upper(col_of(protocol))
    flg = col_of(flags)
    sport = F.coalesce(col_of(src_port), F.lit(0))
    dport = F.coalesce(col_of(dst_port), F.lit(0))
    size = F.coalesce(col_of(packet_size), F.lit(0))
    suspicious = touches_ports(sport, dport, suspicious_ports)
    return (
        F.when(~col_of(status).eqNullSafe(STATUS_ANOMALY), F.lit(NORMAL))
        .when((proto == "ICMP") & (size > ping_size), F.lit(PING_OF_DEATH))
        .when((proto == "TCP") & (flg == "S") & (size <= scan_size), F.lit(PORT_SCAN))
        .when(suspicious & (size > exfil_size), F.lit(DATA_EXFILTRATION))
        .when(suspicious, F.lit(SUSPICIOUS_PORT))
        .when(size > large_size, F.lit(LARGE_TRANSFER))
        .when((proto == "UDP") & (dport == 53) & (size > dns_size), F.lit(DNS_ANOMALY))
        .otherwise(F.lit(UNKNOWN_ANOMALY))
    )


def status_of(prediction="prediction") -> Column:
    """1 -> ``Normal``, -1 -> ``ANOMALY``, anything else -> ``Unknown``."""
    p = col_of(prediction)
    return (
        F.when(p == 1, F.lit(STATUS_NORMAL))
        .when(p == -1, F.lit(STATUS_ANOMALY))
        .otherwise(F.lit(STATUS_UNKNOWN))
    )


def share_pct(part, whole) -> Column:
    """``part / whole * 100`` as a double, or 0 when ``whole`` is 0 or null."""
    return F.coalesce(
        F.try_divide(col_of(part).cast("double"), col_of(whole).cast("double")) * F.lit(100.0),
        F.lit(0.0),
    )


def threat_band(pct) -> Column:
    """Threat label of an unrounded anomaly percentage."""
    p = col_of(pct)
    return (
        F.when(p == 0, F.lit(THREAT_ALL_CLEAR))
        .when(p < 5, F.lit(THREAT_LOW))
        .when(p < 15, F.lit(THREAT_MEDIUM))
        .when(p < 30, F.lit(THREAT_HIGH))
        .otherwise(F.lit(THREAT_CRITICAL))
    )


def threat_gauge(pct) -> Column:
    """Gauge needle 0-100: twice the anomaly percentage, capped at 100."""
    return F.least(col_of(pct) * F.lit(2.0), F.lit(100.0))
