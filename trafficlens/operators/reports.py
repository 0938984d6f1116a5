"""Dashboard reports over the classified packet table.

Every report reads the same classified table (packet fields, verdict and
attack type), is a lazy DataFrame, and counts replayed copies like any other
row. Aggregations are grouped first, so a hot key (a gateway sending a third
of the traffic) is combined on each partition before any shuffle. Shares use
a scalar subquery over the grouped result, never a single-partition window
over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.rules import (
    STATUS_ANOMALY,
    classify_attack,
    share_pct,
    threat_band,
    threat_gauge,
)

BROADCAST_LOOKUP_ROWS = 100_000


def classify_attacks(scored: DataFrame, **rule_params) -> DataFrame:
    """Append ``attack_type`` by the ordered rules; unflagged packets stay ``Normal``."""
    return scored.withColumn("attack_type", classify_attack(**rule_params))


def anomalies(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == STATUS_ANOMALY)


def traffic_summary(classified: DataFrame) -> DataFrame:
    """Total, normal and anomalous packets with unrounded percentage shares."""
    counts = classified.agg(
        F.count(F.lit(1)).alias("total_packets"),
        F.count_if(F.col("prediction") == 1).alias("normal_packets"),
        F.count_if(F.col("prediction") == -1).alias("anomaly_packets"),
    )
    return counts.select(
        "total_packets",
        "normal_packets",
        "anomaly_packets",
        share_pct("normal_packets", "total_packets").alias("normal_pct"),
        share_pct("anomaly_packets", "total_packets").alias("anomaly_pct"),
    )


def threat_level(classified: DataFrame) -> DataFrame:
    """Band the overall anomaly share; gauge is twice the share, capped at 100."""
    return traffic_summary(classified).select(
        "anomaly_pct",
        threat_band("anomaly_pct").alias("threat_level"),
        threat_gauge("anomaly_pct").alias("gauge"),
    )


def alert_summary(classified: DataFrame) -> DataFrame:
    """Anomaly count and exact distinct attack types and sources among them."""
    return anomalies(classified).agg(
        F.count(F.lit(1)).alias("anomaly_packets"),
        F.count_distinct("attack_type").alias("attack_types"),
        F.count_distinct("src_ip").alias("sources"),
    )


def approx_alert_summary(classified: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As ``alert_summary`` with HyperLogLog++ distinct counts (stream-safe)."""
    return anomalies(classified).agg(
        F.count(F.lit(1)).alias("anomaly_packets"),
        F.approx_count_distinct("attack_type", rsd).alias("attack_types"),
        F.approx_count_distinct("src_ip", rsd).alias("sources"),
    )


def _with_share(counts: DataFrame, count_col: str, out: str) -> DataFrame:
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(out, share_pct(F.col(count_col), total))


def attack_distribution(classified: DataFrame) -> DataFrame:
    """Anomalies per attack type, largest first, with shares of all anomalies."""
    counts = anomalies(classified).groupBy("attack_type").agg(F.count(F.lit(1)).alias("packets"))
    return _with_share(counts, "packets", "share_pct").orderBy(
        F.col("packets").desc(), F.col("attack_type").asc()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """Broadcast a lookup table only after checking that it is small."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attack_details(classified: DataFrame, descriptions: DataFrame) -> DataFrame:
    """``attack_distribution`` counts with each type's description ('' if none)."""
    lookup = broadcast_if_small(
        descriptions.select("attack_type", "description").dropDuplicates(["attack_type"])
    )
    counts = anomalies(classified).groupBy("attack_type").agg(F.count(F.lit(1)).alias("packets"))
    return (
        counts.join(lookup, "attack_type", "left")
        .select("attack_type", "packets", F.coalesce("description", F.lit("")).alias("description"))
        .orderBy(F.col("packets").desc(), F.col("attack_type").asc())
    )


def protocol_distribution(classified: DataFrame) -> DataFrame:
    """Packets per protocol text as stored (nulls left out), with shares."""
    counts = (
        classified.filter(F.col("protocol").isNotNull())
        .groupBy("protocol")
        .agg(F.count(F.lit(1)).alias("packets"))
    )
    return _with_share(counts, "packets", "share_pct").orderBy(
        F.col("packets").desc(), F.col("protocol").asc()
    )


def status_distribution(classified: DataFrame) -> DataFrame:
    """Packets per verdict status, largest first."""
    return (
        classified.filter(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("packets"))
        .orderBy(F.col("packets").desc(), F.col("status").asc())
    )


def valid_timestamps(parsed: DataFrame) -> DataFrame:
    """Rows whose time parsed, with their minute bucket (timelines only)."""
    return parsed.filter(F.col("timestamp").isNotNull()).withColumn(
        "minute", F.date_trunc("minute", F.col("timestamp"))
    )


def traffic_timeline(classified: DataFrame) -> DataFrame:
    """Packets per minute and status; empty minutes are absent."""
    return (
        valid_timestamps(classified)
        .groupBy("minute", "status")
        .agg(F.count(F.lit(1)).alias("packets"))
        .orderBy("minute", "status")
    )


def attack_timeline(classified: DataFrame) -> DataFrame:
    """Anomalies per minute and attack type."""
    return (
        valid_timestamps(anomalies(classified))
        .groupBy("minute", "attack_type")
        .agg(F.count(F.lit(1)).alias("packets"))
        .orderBy("minute", "attack_type")
    )


def size_histogram(classified: DataFrame, bins: int = 30) -> DataFrame:
    """Packet sizes per status in ``bins`` shared equal-width bins.

    ``width = ceil((hi - lo + 1) / bins)``, so all-equal sizes give one bin.
    The bounds are one scalar subquery; the counts one grouped aggregation.
    """
    sized = classified.filter(F.col("packet_size").isNotNull())
    bounds = sized.agg(
        F.struct(
            F.min("packet_size").cast("bigint").alias("lo"), F.max("packet_size").cast("bigint").alias("hi")
        ).alias("b")
    ).scalar()
    framed = sized.select(
        F.col("packet_size").cast("bigint").alias("size"),
        "status",
        bounds["lo"].alias("_lo"),
        F.ceil((bounds["hi"] - bounds["lo"] + F.lit(1)) / F.lit(bins)).cast("bigint").alias("_width"),
    )
    binned = framed.select(
        F.floor((F.col("size") - F.col("_lo")) / F.col("_width")).cast("int").alias("bin"),
        "status",
        "_lo",
        "_width",
    )
    return (
        binned.groupBy("bin", "status", "_lo", "_width")
        .agg(F.count(F.lit(1)).alias("packets"))
        .select(
            "bin",
            "status",
            (F.col("_lo") + F.col("bin") * F.col("_width")).cast("int").alias("bin_start"),
            (F.col("_lo") + F.col("bin") * F.col("_width") + F.col("_width") - 1).cast("int").alias("bin_end"),
            "packets",
        )
        .orderBy("bin", "status")
    )


def _first_seen_list(values: str, order: str) -> F.Column:
    """Join ``values`` of collected structs by ascending ``order``, with ', '."""
    return F.array_join(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order), F.col(values)))),
            lambda s: s[values].cast("string"),
        ),
        ", ",
    )


def source_attack_types(classified: DataFrame) -> DataFrame:
    """Per anomalous source: anomaly count and attack types in first-seen order.

    Rows are first combined per (source, type); at most one struct per attack
    class is then collected per source, so no group grows with the traffic.
    """
    per_type = (
        anomalies(classified)
        .filter(F.col("src_ip").isNotNull())
        .groupBy("src_ip", "attack_type")
        .agg(F.min("packet_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    )
    return per_type.groupBy("src_ip").agg(
        F.sum("n").alias("anomalies"),
        _first_seen_list("attack_type", "first_id").alias("attack_types"),
    )


def _ranked(df: DataFrame, count_col: str, key: str, k: int) -> DataFrame:
    """Top ``k`` rows by count desc, key asc, numbered 1..k (a top-k, then k rows)."""
    top = df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(key).asc())).cast("int")
    )


def top_sources(classified: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sources with the most anomalies, ties by address."""
    ranked = _ranked(source_attack_types(classified), "anomalies", "src_ip", k)
    return ranked.select("rank", "src_ip", "anomalies", "attack_types").orderBy("rank")


def _ports_per_target(classified: DataFrame) -> DataFrame:
    return (
        anomalies(classified)
        .filter(F.col("dst_ip").isNotNull())
        .groupBy("dst_ip", "dst_port")
        .agg(F.min("packet_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    )


def _first_ports(per_port: DataFrame, limit: int) -> DataFrame:
    """First ``limit`` distinct non-null ports per target, by first appearance.

    The ``row_number() <= limit`` filter becomes a per-group limit that Spark
    also applies before the shuffle, so a scanned target with thousands of
    ports ships only ``limit`` rows per partition.
    """
    w = Window.partitionBy("dst_ip").orderBy("first_id", "dst_port")
    firsts = (
        per_port.filter(F.col("dst_port").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= limit)
    )
    return firsts.groupBy("dst_ip").agg(_first_seen_list("dst_port", "first_id").alias("ports"))


def target_ports(classified: DataFrame, limit: int = 5) -> DataFrame:
    """Per anomalous destination: anomaly count and its first ``limit`` ports."""
    per_port = _ports_per_target(classified)
    totals = per_port.groupBy("dst_ip").agg(F.sum("n").alias("anomalies"))
    return totals.join(_first_ports(per_port, limit), "dst_ip", "left").select(
        "dst_ip", "anomalies", F.coalesce("ports", F.lit("")).alias("ports")
    )


def top_targets(classified: DataFrame, k: int = 10, limit: int = 5) -> DataFrame:
    """The ``k`` destinations with the most anomalies and their first ports.

    Ports are looked up only for the ``k`` winners (a broadcast semi join of
    ``k`` rows), not for every destination.
    """
    per_port = _ports_per_target(classified)
    totals = per_port.groupBy("dst_ip").agg(F.sum("n").alias("anomalies"))
    ranked = _ranked(totals, "anomalies", "dst_ip", k)
    winners = per_port.join(F.broadcast(ranked.select("dst_ip")), "dst_ip", "left_semi")
    return (
        ranked.join(_first_ports(winners, limit), "dst_ip", "left")
        .select("rank", "dst_ip", "anomalies", F.coalesce("ports", F.lit("")).alias("ports"))
        .orderBy("rank")
    )


def _threat_rows(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(F.col("status") == STATUS_ANOMALY).alias("anomalies"),
    ).withColumn("anomaly_pct", share_pct("anomalies", "packets")).withColumn(
        "threat_level", threat_band("anomaly_pct")
    )


def hourly_threat_levels(classified: DataFrame) -> DataFrame:
    """Packets, anomalies, share and threat band per UTC hour."""
    timed = classified.filter(F.col("timestamp").isNotNull())
    return _threat_rows(timed.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour"))).orderBy("hour")


def sensor_threat_levels(classified: DataFrame) -> DataFrame:
    """Packets, anomalies, share and threat band per capturing sensor."""
    return _threat_rows(classified.groupBy("sensor")).orderBy("sensor")


def sensor_attack_breakdown(classified: DataFrame) -> DataFrame:
    """Anomalies per (sensor, attack type) with shares of the sensor's anomalies."""
    counts = anomalies(classified).groupBy("sensor", "attack_type").agg(F.count(F.lit(1)).alias("packets"))
    per_sensor = F.sum("packets").over(Window.partitionBy("sensor"))
    return counts.withColumn("share_pct", share_pct(F.col("packets"), per_sensor)).orderBy(
        "sensor", F.col("packets").desc(), "attack_type"
    )


def alert_table(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Every flagged packet with its fields and attack type, in arrival order."""
    return classified.filter(F.col("prediction") == -1).select(*columns, "attack_type").orderBy("packet_id")


def alert_bursts(classified: DataFrame, width: str = "5 minutes", step: str = "1 minute") -> DataFrame:
    """Each anomalous source's busiest sliding window of ``width``, every ``step``.

    Rows are counted per (source, window) with partial aggregation; the peak
    per source is a ``max`` over (count, earlier start), itself an aggregate,
    so a source with a long history never lands in one window partition.
    Ties go to the earliest window.
    """
    flagged = anomalies(classified).filter(F.col("src_ip").isNotNull() & F.col("timestamp").isNotNull())
    per_window = flagged.groupBy("src_ip", F.window("timestamp", width, step).alias("w")).agg(
        F.count(F.lit(1)).alias("anomalies")
    )
    peak = per_window.groupBy("src_ip").agg(
        F.max(
            F.struct(
                F.col("anomalies").alias("anomalies"),
                (-F.unix_micros(F.col("w.start"))).alias("neg_start"),
                F.col("w.start").alias("start"),
                F.col("w.end").alias("end"),
            )
        ).alias("p"),
    )
    return peak.select(
        "src_ip",
        F.col("p.start").alias("window_start"),
        F.col("p.end").alias("window_end"),
        F.col("p.anomalies").alias("anomalies"),
    ).orderBy(F.col("anomalies").desc(), "src_ip")


def alert_incidents(classified: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """One row per unbroken run of a source's anomalies of one attack type.

    A run goes on while each anomaly comes at most ``pause`` after the one before.
    Anomalies are counted per second first, so a busy source sends at most one row per second
    and partition to the task that finds its runs. Their targets are counted by joining anomalies and runs day by day.
    """
    keys = ["src_ip", "attack_type"]
    flagged = anomalies(classified).filter(F.col("src_ip").isNotNull() & F.col("timestamp").isNotNull())
    # Packet times are whole seconds: the added millisecond makes a pause of exactly this length continue the run.
    session = F.session_window("timestamp", f"{pause} 1 millisecond")
    seconds = flagged.groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("packets"))
    runs = seconds.groupBy(*keys, session.alias("_tl_run")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.sum("packets").alias("packets")
    ).drop("_tl_run")
    days = runs.select(*keys, "started_at", "ended_at", F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at"))).alias("_tl_day"))
    hosts = flagged.select(*keys, "timestamp", F.to_date("timestamp").alias("_tl_day"), "dst_ip")
    targets = (
        hosts.join(days, [*keys, "_tl_day"])
        .filter(F.col("timestamp").between(F.col("started_at"), F.col("ended_at")))
        .groupBy(*keys, "started_at")
        .agg(F.count_distinct("dst_ip").alias("targets"))
    )
    return runs.join(targets, [*keys, "started_at"]).select(*keys, "started_at", "ended_at", "packets", "targets")


def threat_feed_matches(classified: DataFrame, feed: DataFrame) -> DataFrame:
    """How often, when and with how many hosts each ``address`` of a threat feed was seen.

    A packet between two listed addresses counts for both.
    """
    ends = F.array_distinct(
        F.array(
            F.struct(F.col("src_ip").alias("address"), F.col("dst_ip").alias("peer")),
            F.struct(F.col("dst_ip").alias("address"), F.col("src_ip").alias("peer")),
        )
    )
    seen = classified.select("timestamp", "status", F.inline(ends)).filter(F.col("address").isNotNull())
    listed = broadcast_if_small(feed.select("address").distinct())
    return (
        seen.join(listed, "address", "left_semi")
        .groupBy("address")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.count_if(F.col("status") == STATUS_ANOMALY).alias("anomalies"),
            F.count_distinct("peer").alias("peers"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
