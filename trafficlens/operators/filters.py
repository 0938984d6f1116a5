"""Row filters: capture-filter predicates and the packet log browser.

All of them are plain ``filter`` expressions, so Catalyst merges them and
pushes what it can into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.rules import SUSPICIOUS_PORTS
from trafficlens.functions.text import in_network
from trafficlens.operators.numbering import number_rows

ALL = "All"
FILTER_COLUMNS = ("protocol", "status", "attack_type")
OPTIONS_SCHEMA = "filter_name string, rank int, option string"
SMALL_OPTIONS = 10_000


def traffic_filter(
    df: DataFrame,
    protocol: str | None = None,
    port: int | None = None,
    network: str | None = None,
    host: str | None = None,
    side: str = "either",
    interface: str | None = None,
) -> DataFrame:
    """Keep packets matching every given keyword, like a capture filter.

    ``protocol`` ignores case (white space is not ignored); ``port``, ``host``
    and ``network`` (CIDR text) match the source, the destination or either
    end (``side`` = ``src``, ``dst`` or ``either``); ``interface`` matches the
    capturing interface (``iface`` of frames) or, for a packet log, the
    capturing ``sensor``. Null and malformed values never match.
    """
    ends = {"src": ["src"], "dst": ["dst"], "either": ["src", "dst"]}[side]
    cond = F.lit(True)
    if interface is not None:
        where = "iface" if "iface" in df.columns else "sensor"
        cond = cond & F.coalesce(F.col(where) == F.lit(interface), F.lit(False))
    if protocol is not None:
        cond = cond & F.coalesce(F.lower(F.col("protocol")) == protocol.lower(), F.lit(False))
    if port is not None:
        cond = cond & _any([F.coalesce(F.col(f"{e}_port") == F.lit(int(port)), F.lit(False)) for e in ends])
    if network is not None:
        cond = cond & _any([in_network(F.col(f"{e}_ip"), network) for e in ends])
    if host is not None:
        cond = cond & _any([F.coalesce(F.col(f"{e}_ip") == F.lit(host), F.lit(False)) for e in ends])
    return df.filter(cond)


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def suspicious_port_packets(parsed: DataFrame, ports=SUSPICIOUS_PORTS) -> DataFrame:
    """Packets touching a listed port on either side, flagged or not."""
    ports = [int(p) for p in ports]
    src = F.coalesce(F.col("src_port").isin(ports), F.lit(False))
    dst = F.coalesce(F.col("dst_port").isin(ports), F.lit(False))
    side = F.when(src & dst, F.lit("both")).when(src, F.lit("source")).otherwise(F.lit("destination"))
    return parsed.filter(src | dst).select(
        "packet_id", "src_ip", "dst_ip", "src_port", "dst_port", "packet_size", side.alias("side")
    )


def browser_condition(protocol: str = ALL, status: str = ALL, attack_type: str = ALL):
    """AND of exact equalities; ``All`` switches a filter off; null never matches."""
    cond = F.lit(True)
    for name, value in (("protocol", protocol), ("status", status), ("attack_type", attack_type)):
        if value != ALL:
            cond = cond & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    return cond


def packet_log_view(
    classified: DataFrame, columns: list[str], protocol: str = ALL, status: str = ALL, attack_type: str = ALL
) -> DataFrame:
    """Classified packets narrowed by the three filters, in arrival order."""
    return (
        classified.filter(browser_condition(protocol, status, attack_type))
        .select(*columns, "status", "attack_type")
        .orderBy("packet_id")
    )


def filter_counts(classified: DataFrame, protocol: str = ALL, status: str = ALL, attack_type: str = ALL) -> DataFrame:
    """Rows passing the filters beside the total, in one pass."""
    return classified.agg(
        F.count_if(browser_condition(protocol, status, attack_type)).alias("matching"),
        F.count(F.lit(1)).alias("total"),
    )


def filter_options(classified: DataFrame) -> DataFrame:
    """``All`` at rank 0, then each column's distinct non-null values ascending.

    Up to ``SMALL_OPTIONS`` values are sorted on the driver after a size
    check; beyond that they are numbered with a distributed row numbering, so
    even a column full of distinct junk never lands in one task.
    """
    spark = classified.sparkSession
    values = classified.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("filter_name"), F.col(c).cast("string").alias("option")) for c in FILTER_COLUMNS])
        ).alias("kv")
    ).select("kv.filter_name", "kv.option")
    distinct = values.filter(F.col("option").isNotNull()).distinct()
    alls = [(c, 0, ALL) for c in FILTER_COLUMNS]
    head = distinct.limit(SMALL_OPTIONS + 1).collect()
    if len(head) <= SMALL_OPTIONS:
        by_name: dict[str, list[str]] = {}
        for r in head:
            by_name.setdefault(r["filter_name"], []).append(r["option"])
        rows = alls + [(n, i + 1, o) for n, opts in by_name.items() for i, o in enumerate(sorted(opts))]
        return spark.createDataFrame(rows, OPTIONS_SCHEMA).orderBy("filter_name", "rank")
    ranked = number_rows(distinct, [F.col("option")], partition_by=["filter_name"], name="rank")
    return spark.createDataFrame(alls, OPTIONS_SCHEMA).unionByName(
        ranked.select("filter_name", F.col("rank").cast("int"), "option")
    ).orderBy("filter_name", "rank")
