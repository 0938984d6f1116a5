"""Console lines printed by the capture tool, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions import col_of

ALERT_PREFIX = "  ⚠ ANOMALY DETECTED: "
ARROW = " → "


def _text(c) -> Column:
    """The value as decimal text, with null as the empty string."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def alert_line(
    src_ip="src_ip", dst_ip="dst_ip", dst_port="dst_port", protocol="protocol", packet_size="packet_size"
) -> Column:
    """``'  ⚠ ANOMALY DETECTED: src → dst:port (PROTO, N bytes)'``."""
    return F.concat(
        F.lit(ALERT_PREFIX),
        _text(src_ip),
        F.lit(ARROW),
        _text(dst_ip),
        F.lit(":"),
        _text(dst_port),
        F.lit(" ("),
        _text(protocol),
        F.lit(", "),
        _text(packet_size),
        F.lit(" bytes)"),
    )


def packet_line(
    n="n",
    protocol="protocol",
    src_ip="src_ip",
    src_port="src_port",
    dst_ip="dst_ip",
    dst_port="dst_port",
    packet_size="packet_size",
) -> Column:
    """``'[#n] PROTO src:sport → dst:dport (N bytes)'``."""
    return F.concat(
        F.lit("[#"),
        _text(n),
        F.lit("] "),
        _text(protocol),
        F.lit(" "),
        _text(src_ip),
        F.lit(":"),
        _text(src_port),
        F.lit(ARROW),
        _text(dst_ip),
        F.lit(":"),
        _text(dst_port),
        F.lit(" ("),
        _text(packet_size),
        F.lit(" bytes)"),
    )
