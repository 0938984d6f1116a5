"""Reference SQL: what each job returns, stated in plain SQL for DuckDB.

The statements read the same Parquet tables, registered as views under their
table names, and the tests compare their rows with the Spark jobs' rows. They
are written for clarity, not speed: the forest walk is unrolled one join per
tree level, and every report recomputes the classified table.
"""

from __future__ import annotations

from trafficlens.functions.rules import SUSPICIOUS_PORTS

_PORTS = ", ".join(str(p) for p in SUSPICIOUS_PORTS)
_WALK_LEVELS = 10


def _trim(c: str) -> str:
    return f"trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _int(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _ts(c: str) -> str:
    t = _trim(c)
    return (
        rf"CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END"
    )


def _flags_norm(c: str) -> str:
    return f"coalesce(nullif({_trim(c)}, ''), 'NONE')"


def _parsed(table: str, sensor: str = "sensor", extra: str = "") -> str:
    return f"""SELECT packet_id, {sensor} AS sensor, {_ts('timestamp')} AS timestamp,
       src_ip, dst_ip, protocol,
       {_int('src_port')} AS src_port, {_int('dst_port')} AS dst_port,
       {_int('packet_size')} AS packet_size, flags{extra}
FROM {table}"""


PARSED_LOG_SQL = _parsed("packet_log")
PARSED_TRAINING_SQL = _parsed("training_packets", "CAST(NULL AS VARCHAR)", ", label")

CURRENT_MODEL_SQL = "SELECT * FROM detector_models ORDER BY trained_at DESC, model_id DESC LIMIT 1"

_C = "CASE WHEN {k} <= 1 THEN 0.0 WHEN {k} = 2 THEN 1.0 ELSE 2.0 * (ln({k} - 1.0) + 0.5772156649) - 2.0 * ({k} - 1.0) / {k} END"


def _scored(parsed_sql: str, models_sql: str) -> str:
    """Rows of ``parsed_sql`` scored under every model of ``models_sql``."""
    levels = []
    for i in range(1, _WALK_LEVELS + 1):
        levels.append(
            f"""w{i} AS (
  SELECT w.model_id, w.x0, w.x1, w.x2, w.x3, w.x4, w.tree_id,
         CASE WHEN n.feature IS NULL THEN w.node_id
              WHEN (CASE n.feature WHEN 0 THEN w.x0 WHEN 1 THEN w.x1 WHEN 2 THEN w.x2
                                   WHEN 3 THEN w.x3 ELSE w.x4 END) <= n.threshold
              THEN 2 * w.node_id + 1 ELSE 2 * w.node_id + 2 END AS node_id
  FROM w{i - 1} w JOIN nodes n
    ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id)"""
        )
    walk = ",\n".join(levels)
    return f"""WITH models AS ({models_sql}),
codes AS (SELECT DISTINCT c.model_id, c.feature, c.value, c.code
          FROM category_codes c JOIN models m ON m.model_id = c.model_id),
nodes AS (SELECT DISTINCT n.model_id, n.tree_id, n.node_id, n.feature, n.threshold, n.n_samples
          FROM forest_nodes n JOIN models m ON m.model_id = n.model_id),
p AS ({parsed_sql}),
f AS (
  SELECT p.*, m.model_id, m.cutoff, m.sample_size,
         coalesce(pc.code, 0) AS x0, coalesce(p.src_port, 0) AS x1, coalesce(p.dst_port, 0) AS x2,
         coalesce(p.packet_size, 0) AS x3, coalesce(fc.code, 0) AS x4
  FROM p CROSS JOIN models m
  LEFT JOIN codes pc ON pc.model_id = m.model_id AND pc.feature = 'protocol' AND pc.value = p.protocol
  LEFT JOIN codes fc ON fc.model_id = m.model_id AND fc.feature = 'flags'
                    AND fc.value = {_flags_norm('p.flags')}
),
vec AS (SELECT DISTINCT model_id, x0, x1, x2, x3, x4 FROM f),
w0 AS (SELECT v.*, t.tree_id, 0 AS node_id
       FROM vec v JOIN (SELECT DISTINCT model_id, tree_id FROM nodes) t ON t.model_id = v.model_id),
{walk},
leaf AS (
  SELECT w.model_id, w.x0, w.x1, w.x2, w.x3, w.x4,
         floor(log2(w.node_id + 1)) + {_C.format(k='CAST(n.n_samples AS DOUBLE)')} AS h
  FROM w{_WALK_LEVELS} w JOIN nodes n
    ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
),
score AS (
  SELECT l.model_id, l.x0, l.x1, l.x2, l.x3, l.x4,
         power(2.0, -avg(l.h) / max({_C.format(k='CAST(m.sample_size AS DOUBLE)')})) AS anomaly_score
  FROM leaf l JOIN models m ON m.model_id = l.model_id
  GROUP BY l.model_id, l.x0, l.x1, l.x2, l.x3, l.x4
)
SELECT f.* EXCLUDE (cutoff, sample_size, x0, x1, x2, x3, x4), s.anomaly_score,
       CASE WHEN s.anomaly_score > f.cutoff THEN -1 ELSE 1 END AS prediction,
       CASE WHEN s.anomaly_score > f.cutoff THEN 'ANOMALY' ELSE 'Normal' END AS status
FROM f JOIN score s
  ON s.model_id = f.model_id AND s.x0 = f.x0 AND s.x1 = f.x1 AND s.x2 = f.x2 AND s.x3 = f.x3 AND s.x4 = f.x4"""


SCORED_LOG_SQL = _scored(PARSED_LOG_SQL, CURRENT_MODEL_SQL)
SCORED_TRAINING_SQL = _scored(PARSED_TRAINING_SQL, CURRENT_MODEL_SQL)

ATTACK_TYPE_SQL = f"""CASE WHEN status IS DISTINCT FROM 'ANOMALY' THEN 'Normal'
     WHEN upper(protocol) = 'ICMP' AND coalesce(packet_size, 0) > 1000 THEN 'Ping of Death'
     WHEN upper(protocol) = 'TCP' AND flags = 'S' AND coalesce(packet_size, 0) <= 60 THEN 'Port Scan'
     WHEN (coalesce(src_port, 0) IN ({_PORTS}) OR coalesce(dst_port, 0) IN ({_PORTS}))
          AND coalesce(packet_size, 0) > 1000 THEN 'Data Exfiltration'
     WHEN coalesce(src_port, 0) IN ({_PORTS}) OR coalesce(dst_port, 0) IN ({_PORTS}) THEN 'Suspicious Port'
     WHEN coalesce(packet_size, 0) > 5000 THEN 'Large Transfer'
     WHEN upper(protocol) = 'UDP' AND coalesce(dst_port, 0) = 53 AND coalesce(packet_size, 0) > 200
          THEN 'DNS Anomaly'
     ELSE 'Unknown Anomaly' END"""

CLASSIFIED_LOG_SQL = f"""SELECT s.*, {ATTACK_TYPE_SQL} AS attack_type, 'Live Capture' AS data_source
FROM ({SCORED_LOG_SQL}) s"""


def _over_classified(body: str) -> str:
    return f"WITH classified AS ({CLASSIFIED_LOG_SQL})\n{body}"


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} = 0 THEN 0.0 ELSE CAST({part} AS DOUBLE) / {whole} * 100.0 END"


def _band(p: str) -> str:
    return f"""CASE WHEN {p} = 0 THEN 'ALL CLEAR' WHEN {p} < 5 THEN 'LOW RISK'
     WHEN {p} < 15 THEN 'MEDIUM — Suspicious Activity' WHEN {p} < 30 THEN 'HIGH — Active Threats'
     ELSE 'CRITICAL — Under Attack' END"""


_PARSED_COLS = "packet_id, sensor, timestamp, src_ip, dst_ip, protocol, src_port, dst_port, packet_size, flags"
_SCORED_COLS = _PARSED_COLS + ", model_id, anomaly_score, prediction, status"

PARSE_PACKET_LOG_SQL = PARSED_LOG_SQL

VALID_TIMESTAMPS_SQL = f"""SELECT packet_id, timestamp, date_trunc('minute', timestamp) AS minute
FROM ({PARSED_LOG_SQL}) p WHERE timestamp IS NOT NULL"""

_DOTTED = r"'([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])\.([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])\.([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])\.([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])'"


def _dotted(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, {_DOTTED}), false)"


def _in_ten_slash_eight(c: str) -> str:
    return f"({_dotted(c)} AND TRY_CAST(split_part({c}, '.', 1) AS INTEGER) = 10)"


TRAFFIC_FILTER_SQL = f"""SELECT {_PARSED_COLS} FROM ({PARSED_LOG_SQL}) p
WHERE coalesce(lower(protocol) = 'tcp', false)
  AND (coalesce(src_port = 443, false) OR coalesce(dst_port = 443, false))
  AND ({_in_ten_slash_eight('src_ip')} OR {_in_ten_slash_eight('dst_ip')})"""

SUSPICIOUS_PORT_PACKETS_SQL = f"""SELECT packet_id, src_ip, dst_ip, src_port, dst_port, packet_size,
       CASE WHEN coalesce(src_port IN ({_PORTS}), false) AND coalesce(dst_port IN ({_PORTS}), false) THEN 'both'
            WHEN coalesce(src_port IN ({_PORTS}), false) THEN 'source' ELSE 'destination' END AS side
FROM ({PARSED_LOG_SQL}) p
WHERE coalesce(src_port IN ({_PORTS}), false) OR coalesce(dst_port IN ({_PORTS}), false)"""


def _rules(parsed: str, with_label: bool) -> str:
    rules = [
        ("protocol_domain", "protocol IS NULL OR protocol NOT IN ('TCP', 'UDP', 'ICMP', 'OTHER')"),
        ("src_port_range", "src_port IS NULL OR src_port < 0 OR src_port > 65535"),
        ("dst_port_range", "dst_port IS NULL OR dst_port < 0 OR dst_port > 65535"),
        ("size_positive", "packet_size IS NULL OR packet_size <= 0"),
        ("src_ip_dotted", f"NOT {_dotted('src_ip')}"),
        ("dst_ip_dotted", f"NOT {_dotted('dst_ip')}"),
        ("timestamp_parse", "timestamp IS NULL"),
        ("icmp_ports", "protocol = 'ICMP' AND (src_port IS NULL OR src_port <> 0 OR dst_port IS NULL OR dst_port <> 0)"),
    ]
    if with_label:
        rules.append(("label_domain", "label IS NOT NULL AND label NOT IN ('normal', 'anomaly')"))
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT) AS violations FROM ({parsed}) p"
        for name, cond in rules
    )


VALIDATE_PACKETS_SQL = _rules(PARSED_LOG_SQL, False)
VALIDATE_TRAINING_SQL = _rules(PARSED_TRAINING_SQL, True)

_CURRENT_CODES = f"SELECT DISTINCT feature, value, code FROM category_codes WHERE model_id = (SELECT model_id FROM ({CURRENT_MODEL_SQL}))"

ENCODE_FEATURES_SQL = f"""WITH codes AS ({_CURRENT_CODES})
SELECT p.packet_id, p.protocol, p.flags, {_flags_norm('p.flags')} AS flags_norm,
       coalesce(pc.code, 0) AS protocol_code, coalesce(fc.code, 0) AS flags_code
FROM ({PARSED_LOG_SQL}) p
LEFT JOIN codes pc ON pc.feature = 'protocol' AND pc.value = p.protocol
LEFT JOIN codes fc ON fc.feature = 'flags' AND fc.value = {_flags_norm('p.flags')}"""

MODEL_FEATURES_SQL = f"""SELECT packet_id, protocol_code, coalesce(src_port, 0) AS src_port,
       coalesce(dst_port, 0) AS dst_port, coalesce(packet_size, 0) AS packet_size, flags_code
FROM ({ENCODE_FEATURES_SQL.replace('SELECT p.packet_id, p.protocol, p.flags,', 'SELECT p.packet_id, p.protocol, p.flags, p.src_port, p.dst_port, p.packet_size,')}) e"""

UNSEEN_CATEGORIES_SQL = f"""WITH codes AS ({_CURRENT_CODES}),
v AS (SELECT 'protocol' AS feature, protocol AS value FROM ({PARSED_LOG_SQL}) p
      UNION ALL SELECT 'flags', {_flags_norm('flags')} FROM ({PARSED_LOG_SQL}) p)
SELECT v.feature, v.value, CAST(count(*) AS BIGINT) AS packets
FROM v LEFT JOIN codes c ON c.feature = v.feature AND c.value = v.value
WHERE c.code IS NULL
GROUP BY v.feature, v.value"""

FIT_DICTIONARIES_SQL = f"""WITH v AS (
  SELECT DISTINCT 'protocol' AS feature, protocol AS value FROM ({PARSED_TRAINING_SQL}) p WHERE protocol IS NOT NULL
  UNION SELECT DISTINCT 'flags', {_flags_norm('flags')} FROM ({PARSED_TRAINING_SQL}) p)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
FROM v"""

SCORE_PACKET_LOG_SQL = f"SELECT {_SCORED_COLS} FROM ({SCORED_LOG_SQL}) s"

DASHBOARD_REFRESH_SQL = (
    f"SELECT {_SCORED_COLS}, attack_type, data_source FROM ({CLASSIFIED_LOG_SQL}) c"
)

CLASSIFY_ATTACKS_SQL = (
    "SELECT packet_id, status, protocol, src_port, dst_port, packet_size, flags, attack_type "
    f"FROM ({CLASSIFIED_LOG_SQL}) c"
)

ALERT_LINES_SQL = f"""SELECT packet_id,
       '  ⚠ ANOMALY DETECTED: ' || coalesce(src_ip, '') || ' → ' || coalesce(dst_ip, '') || ':'
       || coalesce(CAST(dst_port AS VARCHAR), '') || ' (' || coalesce(protocol, '') || ', '
       || coalesce(CAST(packet_size AS VARCHAR), '') || ' bytes)' AS line
FROM ({SCORED_LOG_SQL}) s WHERE prediction = -1"""

TRAINING_REPORT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE prediction = -1) AS BIGINT) AS predicted_anomalies,
       CAST(count(*) FILTER (WHERE label = 'anomaly') AS BIGINT) AS labelled_anomalies
FROM ({SCORED_TRAINING_SQL}) s"""

LABEL_CONFUSION_SQL = f"""SELECT lower({_trim('label')}) AS label, status, CAST(count(*) AS BIGINT) AS packets
FROM ({SCORED_TRAINING_SQL}) s GROUP BY ALL"""

SCORE_CUTOFF_SQL = f"""WITH s AS ({SCORED_TRAINING_SQL}),
q AS (SELECT quantile_cont(anomaly_score, 0.9) AS cutoff,
             CAST(count(*) AS BIGINT) AS rows FROM s)
SELECT q.cutoff, q.rows, CAST((SELECT count(*) FROM s WHERE anomaly_score > q.cutoff) AS BIGINT) AS above FROM q"""

MODEL_VERSION_COMPARISON_SQL = f"""WITH s AS ({_scored(PARSED_LOG_SQL, 'SELECT * FROM detector_models')})
SELECT m.model_id, CAST(m.trained_at AS TIMESTAMP) AS trained_at, CAST(count(*) AS BIGINT) AS packets,
       CAST(count(*) FILTER (WHERE s.prediction = -1) AS BIGINT) AS anomalies,
       {_pct('count(*) FILTER (WHERE s.prediction = -1)', 'count(*)')} AS anomaly_pct,
       {_band(_pct('count(*) FILTER (WHERE s.prediction = -1)', 'count(*)'))} AS threat_level
FROM detector_models m JOIN s ON s.model_id = m.model_id
GROUP BY m.model_id, m.trained_at"""

NO_MODEL_STATUS_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_packets, CAST(count(*) AS BIGINT) AS unknown_packets,
       0.0 AS anomaly_pct, 'ALL CLEAR' AS threat_level
FROM packet_log"""

RESCORE_VERDICTS_SQL = f"""SELECT DISTINCT packet_id, model_id, anomaly_score, prediction, status
FROM ({SCORED_LOG_SQL}) s"""

IDEMPOTENT_LOG_APPEND_SQL = f"""SELECT DISTINCT {_PARSED_COLS}, CAST(timestamp AS DATE) AS day
FROM ({PARSED_LOG_SQL}) p"""

CSV_ROUNDTRIP_SQL = f"""SELECT packet_id, nullif(sensor, '') AS sensor, timestamp, nullif(src_ip, '') AS src_ip,
       nullif(dst_ip, '') AS dst_ip, nullif(protocol, '') AS protocol, src_port, dst_port, packet_size,
       nullif(flags, '') AS flags
FROM ({PARSED_LOG_SQL}) p"""

TRAFFIC_SUMMARY_SQL = _over_classified(
    f"""SELECT CAST(count(*) AS BIGINT) AS total_packets,
       CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS normal_packets,
       CAST(count(*) FILTER (WHERE prediction = -1) AS BIGINT) AS anomaly_packets,
       {_pct('count(*) FILTER (WHERE prediction = 1)', 'count(*)')} AS normal_pct,
       {_pct('count(*) FILTER (WHERE prediction = -1)', 'count(*)')} AS anomaly_pct
FROM classified"""
)

THREAT_LEVEL_SQL = f"""WITH t AS ({TRAFFIC_SUMMARY_SQL})
SELECT anomaly_pct, {_band('anomaly_pct')} AS threat_level, least(anomaly_pct * 2.0, 100.0) AS gauge FROM t"""

STREAM_SUMMARY_SQL = f"""WITH t AS ({TRAFFIC_SUMMARY_SQL})
SELECT total_packets, anomaly_packets, anomaly_pct, {_band('anomaly_pct')} AS threat_level,
       least(anomaly_pct * 2.0, 100.0) AS gauge FROM t"""

ALERT_SUMMARY_SQL = _over_classified(
    """SELECT CAST(count(*) AS BIGINT) AS anomaly_packets, CAST(count(DISTINCT attack_type) AS BIGINT) AS attack_types,
       CAST(count(DISTINCT src_ip) AS BIGINT) AS sources
FROM classified WHERE status = 'ANOMALY'"""
)

ATTACK_DISTRIBUTION_SQL = _over_classified(
    f"""SELECT attack_type, CAST(count(*) AS BIGINT) AS packets,
       {_pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM classified WHERE status = 'ANOMALY' GROUP BY attack_type
ORDER BY packets DESC, attack_type"""
)

ATTACK_DETAILS_SQL = _over_classified(
    """SELECT c.attack_type, CAST(count(*) AS BIGINT) AS packets, coalesce(max(d.description), '') AS description
FROM classified c LEFT JOIN attack_descriptions d ON d.attack_type = c.attack_type
WHERE c.status = 'ANOMALY' GROUP BY c.attack_type
ORDER BY packets DESC, c.attack_type"""
)

PROTOCOL_DISTRIBUTION_SQL = _over_classified(
    f"""SELECT protocol, CAST(count(*) AS BIGINT) AS packets,
       {_pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM classified WHERE protocol IS NOT NULL GROUP BY protocol
ORDER BY packets DESC, protocol"""
)

STATUS_DISTRIBUTION_SQL = _over_classified(
    """SELECT status, CAST(count(*) AS BIGINT) AS packets FROM classified WHERE status IS NOT NULL
GROUP BY status ORDER BY packets DESC, status"""
)

TRAFFIC_TIMELINE_SQL = _over_classified(
    """SELECT date_trunc('minute', timestamp) AS minute, status, CAST(count(*) AS BIGINT) AS packets
FROM classified WHERE timestamp IS NOT NULL GROUP BY ALL ORDER BY minute, status"""
)

ATTACK_TIMELINE_SQL = _over_classified(
    """SELECT date_trunc('minute', timestamp) AS minute, attack_type, CAST(count(*) AS BIGINT) AS packets
FROM classified WHERE timestamp IS NOT NULL AND status = 'ANOMALY' GROUP BY ALL ORDER BY minute, attack_type"""
)

SIZE_HISTOGRAM_SQL = _over_classified(
    """, s AS (SELECT packet_size, status FROM classified WHERE packet_size IS NOT NULL),
b AS (SELECT CAST(min(packet_size) AS BIGINT) AS lo, CAST(max(packet_size) AS BIGINT) AS hi FROM s),
w AS (SELECT lo, CAST(ceil((hi - lo + 1) / 30.0) AS BIGINT) AS width FROM b)
SELECT CAST(floor((s.packet_size - w.lo) / w.width) AS INTEGER) AS bin, s.status,
       CAST(w.lo + floor((s.packet_size - w.lo) / w.width) * w.width AS INTEGER) AS bin_start,
       CAST(w.lo + floor((s.packet_size - w.lo) / w.width) * w.width + w.width - 1 AS INTEGER) AS bin_end,
       CAST(count(*) AS BIGINT) AS packets
FROM s CROSS JOIN w GROUP BY ALL ORDER BY bin, status"""
)

SOURCE_ATTACK_TYPES_SQL = _over_classified(
    """, t AS (SELECT src_ip, attack_type, min(packet_id) AS first_id, count(*) AS n
           FROM classified WHERE status = 'ANOMALY' AND src_ip IS NOT NULL GROUP BY src_ip, attack_type)
SELECT src_ip, CAST(sum(n) AS BIGINT) AS anomalies,
       string_agg(attack_type, ', ' ORDER BY first_id, attack_type) AS attack_types
FROM t GROUP BY src_ip"""
)

_TARGETS = """, t AS (SELECT dst_ip, dst_port, min(packet_id) AS first_id, count(*) AS n
           FROM classified WHERE status = 'ANOMALY' AND dst_ip IS NOT NULL GROUP BY dst_ip, dst_port),
r AS (SELECT *, row_number() OVER (PARTITION BY dst_ip ORDER BY first_id, dst_port) AS rn
      FROM t WHERE dst_port IS NOT NULL),
ports AS (SELECT dst_ip, string_agg(CAST(dst_port AS VARCHAR), ', ' ORDER BY first_id, dst_port) AS ports
          FROM r WHERE rn <= 5 GROUP BY dst_ip),
totals AS (SELECT dst_ip, CAST(sum(n) AS BIGINT) AS anomalies FROM t GROUP BY dst_ip),
target_ports AS (SELECT totals.dst_ip, anomalies, coalesce(ports.ports, '') AS ports
                 FROM totals LEFT JOIN ports ON ports.dst_ip = totals.dst_ip)"""

TARGET_PORTS_SQL = _over_classified(_TARGETS + "\nSELECT dst_ip, anomalies, ports FROM target_ports")

TOP_SOURCES_SQL = f"""WITH s AS ({SOURCE_ATTACK_TYPES_SQL})
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, src_ip) AS INTEGER) AS rank,
       src_ip, anomalies, attack_types
FROM s ORDER BY anomalies DESC, src_ip LIMIT 10"""

TOP_TARGETS_SQL = _over_classified(
    _TARGETS
    + """
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, dst_ip) AS INTEGER) AS rank,
       dst_ip, anomalies, ports
FROM target_ports ORDER BY anomalies DESC, dst_ip LIMIT 10"""
)


def _threat_rows(key: str, where: str = "") -> str:
    n_anom = "count(*) FILTER (WHERE status = 'ANOMALY')"
    return f"""SELECT {key}, CAST(count(*) AS BIGINT) AS packets, CAST({n_anom} AS BIGINT) AS anomalies,
       {_pct(n_anom, 'count(*)')} AS anomaly_pct, {_band(_pct(n_anom, 'count(*)'))} AS threat_level
FROM classified {where} GROUP BY 1"""


HOURLY_THREAT_LEVELS_SQL = _over_classified(
    _threat_rows("date_trunc('hour', timestamp) AS hour", "WHERE timestamp IS NOT NULL")
)
SENSOR_THREAT_LEVELS_SQL = _over_classified(_threat_rows("sensor"))

SENSOR_ATTACK_BREAKDOWN_SQL = _over_classified(
    f"""SELECT sensor, attack_type, CAST(count(*) AS BIGINT) AS packets,
       {_pct('count(*)', 'sum(count(*)) OVER (PARTITION BY sensor)')} AS share_pct
FROM classified WHERE status = 'ANOMALY' GROUP BY sensor, attack_type"""
)

ALERT_TABLE_SQL = _over_classified(
    f"SELECT {_PARSED_COLS}, attack_type FROM classified WHERE prediction = -1 ORDER BY packet_id"
)

PACKET_LOG_VIEW_SQL = _over_classified(
    f"""SELECT {_PARSED_COLS}, status, attack_type FROM classified
WHERE protocol = 'TCP' AND status = 'ANOMALY' ORDER BY packet_id"""
)

FILTER_COUNTS_SQL = _over_classified(
    """SELECT CAST(count(*) FILTER (WHERE protocol = 'TCP' AND status = 'ANOMALY') AS BIGINT) AS matching,
       CAST(count(*) AS BIGINT) AS total FROM classified"""
)

FILTER_OPTIONS_SQL = _over_classified(
    """, v AS (SELECT DISTINCT 'protocol' AS filter_name, protocol AS option FROM classified WHERE protocol IS NOT NULL
          UNION SELECT DISTINCT 'status', status FROM classified WHERE status IS NOT NULL
          UNION SELECT DISTINCT 'attack_type', attack_type FROM classified WHERE attack_type IS NOT NULL)
SELECT filter_name, CAST(row_number() OVER (PARTITION BY filter_name ORDER BY option) AS INTEGER) AS rank,
       option FROM v
UNION ALL
SELECT name, 0, 'All' FROM (VALUES ('protocol'), ('status'), ('attack_type')) t(name)"""
)

APPROX_ALERT_SUMMARY_SQL = ALERT_SUMMARY_SQL

# ---- frames ---------------------------------------------------------------


def _byte(h: str, offset: str) -> str:
    return f"TRY_CAST(('0x' || substr({h}, 2 * ({offset}) + 1, 2)) AS INTEGER)"


def _u16(h: str, offset: str) -> str:
    return f"({_byte(h, offset)} * 256 + {_byte(h, f'{offset} + 1')})"


_FLAG_LETTERS = "".join(
    f"CASE WHEN (flag_bits & {1 << i}) <> 0 THEN '{letter}' ELSE '' END || " for i, letter in enumerate("FSRPAUECN")
).rstrip(" |")

DECODE_FRAMES_SQL = f"""WITH h AS (
  SELECT packet_id, captured_at, link_type, octet_length(frame) AS n, hex(frame) AS hx FROM frames
), t AS (
  SELECT *, CASE WHEN link_type = 1
                 THEN length(regexp_extract(substr(hx, 25), '^((?:(?:8100|88A8)[0-9A-F]{{4}})*)', 1)) // 8
                 ELSE 0 END AS tags FROM h
), l AS (
  SELECT *, CASE WHEN link_type = 1 THEN 14 + 4 * tags WHEN link_type = 101 THEN 0 END AS l3 FROM t
  WHERE (link_type = 1 AND n >= 14 + 4 * tags AND {_u16('hx', '12 + 4 * tags')} = 2048) OR link_type = 101
), v AS (
  SELECT *, {_byte('hx', 'l3')} // 16 AS version, {_byte('hx', 'l3')} % 16 AS ihl FROM l WHERE n >= l3 + 20
), ip AS (
  SELECT *, l3 + 4 * ihl AS l4, {_byte('hx', 'l3 + 9')} AS proto, {_u16('hx', 'l3 + 6')} & 8191 AS frag
  FROM v WHERE version = 4 AND ihl >= 5 AND n >= l3 + 4 * ihl
), p AS (
  SELECT *, CASE WHEN frag <> 0 THEN 'OTHER' WHEN proto = 6 AND n - l4 >= 20 THEN 'TCP'
                 WHEN proto = 17 AND n - l4 >= 8 THEN 'UDP' WHEN proto = 1 THEN 'ICMP' ELSE 'OTHER' END AS protocol
  FROM ip
), q AS (
  SELECT *, CASE WHEN protocol = 'TCP' THEN {_u16('hx', 'l4 + 12')} & 511 ELSE 0 END AS flag_bits FROM p
)
SELECT packet_id, CAST(date_trunc('second', captured_at) AS TIMESTAMP) AS timestamp,
       concat_ws('.', {_byte('hx', 'l3 + 12')}, {_byte('hx', 'l3 + 13')}, {_byte('hx', 'l3 + 14')}, {_byte('hx', 'l3 + 15')}) AS src_ip,
       concat_ws('.', {_byte('hx', 'l3 + 16')}, {_byte('hx', 'l3 + 17')}, {_byte('hx', 'l3 + 18')}, {_byte('hx', 'l3 + 19')}) AS dst_ip,
       protocol,
       CASE WHEN protocol IN ('TCP', 'UDP') THEN {_u16('hx', 'l4')} ELSE 0 END AS src_port,
       CASE WHEN protocol IN ('TCP', 'UDP') THEN {_u16('hx', 'l4 + 2')} ELSE 0 END AS dst_port,
       CAST(n AS INTEGER) AS packet_size,
       CASE WHEN protocol = 'TCP' THEN {_FLAG_LETTERS} ELSE '' END AS flags
FROM q"""

CAPTURE_LOG_SQL = f"SELECT * FROM ({DECODE_FRAMES_SQL}) d ORDER BY packet_id"

FIRST_FRAMES_SQL = DECODE_FRAMES_SQL.replace(
    "FROM frames\n", "FROM (SELECT * FROM frames ORDER BY packet_id LIMIT 50) f\n"
) + " ORDER BY packet_id"

PACKET_LINES_SQL = f"""SELECT packet_id, CAST(row_number() OVER (ORDER BY packet_id) AS BIGINT) AS n,
       '[#' || CAST(row_number() OVER (ORDER BY packet_id) AS VARCHAR) || '] ' || protocol || ' ' || src_ip || ':'
       || CAST(src_port AS VARCHAR) || ' → ' || dst_ip || ':' || CAST(dst_port AS VARCHAR) || ' ('
       || CAST(packet_size AS VARCHAR) || ' bytes)' AS line
FROM ({DECODE_FRAMES_SQL}) d ORDER BY packet_id"""

STREAM_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS packets FROM ({DECODE_FRAMES_SQL}) d"

_DECODED_AS_LOG = f"""SELECT packet_id, CAST(NULL AS VARCHAR) AS sensor, timestamp, src_ip, dst_ip, protocol,
       src_port, dst_port, packet_size, flags FROM ({DECODE_FRAMES_SQL}) d"""

CAPTURE_DETECT_SQL = f"""SELECT packet_id, src_ip, dst_ip, dst_port, protocol, packet_size, anomaly_score,
       '  ⚠ ANOMALY DETECTED: ' || src_ip || ' → ' || dst_ip || ':' || CAST(dst_port AS VARCHAR) || ' ('
       || protocol || ', ' || CAST(packet_size AS VARCHAR) || ' bytes)' AS line
FROM ({_scored(_DECODED_AS_LOG, CURRENT_MODEL_SQL)}) s WHERE prediction = -1 ORDER BY packet_id"""

SCAN_SUSPECTS_SQL = f"""SELECT src_ip, CAST(count(*) AS BIGINT) AS syn_packets,
       CAST(count(DISTINCT dst_port) AS BIGINT) AS distinct_ports,
       CAST(count(DISTINCT dst_ip) AS BIGINT) AS distinct_targets,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({PARSED_LOG_SQL}) p
WHERE upper(protocol) = 'TCP' AND {_trim('flags')} = 'S' AND src_ip IS NOT NULL AND dst_port IS NOT NULL
GROUP BY src_ip HAVING count(DISTINCT dst_port) >= 20"""

ALERT_BURSTS_SQL = _over_classified(
    """, flagged AS (SELECT src_ip, timestamp FROM classified
                WHERE status = 'ANOMALY' AND src_ip IS NOT NULL AND timestamp IS NOT NULL),
starts AS (SELECT DISTINCT src_ip, time_bucket(INTERVAL 1 MINUTE, timestamp) - INTERVAL (k) MINUTE AS window_start
           FROM flagged CROSS JOIN range(0, 5) r(k)),
counts AS (SELECT s.src_ip, s.window_start, s.window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS anomalies
           FROM starts s JOIN flagged f ON f.src_ip = s.src_ip
            AND f.timestamp >= s.window_start AND f.timestamp < s.window_start + INTERVAL 5 MINUTE
           GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src_ip ORDER BY anomalies DESC, window_start) AS rn FROM counts)
SELECT src_ip, window_start, window_end, CAST(anomalies AS BIGINT) AS anomalies FROM ranked WHERE rn = 1"""
)


def _u32(hx: str, offset: str, little: str) -> str:
    """Unsigned 32-bit value at a byte offset of a hex string, in either byte order."""
    b = [f"substr({hx}, 2 * CAST(({offset}) AS BIGINT) + {2 * i + 1}, 2)" for i in range(4)]
    big = " || ".join(b)
    small = " || ".join(reversed(b))
    return f"CAST(CAST(('0x' || CASE WHEN {little} THEN {small} ELSE {big} END) AS UBIGINT) AS BIGINT)"


SPLIT_CAPTURE_FILES_SQL = f"""WITH RECURSIVE files AS (
  SELECT file_id, octet_length(content) AS n, hex(content) AS hx FROM capture_files
), pcap AS (
  SELECT file_id, n, hx, substr(hx, 1, 8) IN ('D4C3B2A1', '4D3CB2A1') AS little,
         substr(hx, 1, 8) IN ('A1B23C4D', '4D3CB2A1') AS nano
  FROM files WHERE n >= 24 AND substr(hx, 1, 8) IN ('A1B2C3D4', 'D4C3B2A1', 'A1B23C4D', '4D3CB2A1')
), rec AS (
  SELECT file_id, 0 AS record_no, 24 AS off FROM pcap
  WHERE n >= 24 + 16 AND n >= 24 + 16 + {_u32('hx', '24 + 8', 'little')}
  UNION ALL
  SELECT r.file_id, r.record_no + 1, CAST(r.off + 16 + {_u32('p.hx', 'r.off + 8', 'p.little')} AS INTEGER)
  FROM rec r JOIN pcap p ON p.file_id = r.file_id
  WHERE p.n >= r.off + 16 + {_u32('p.hx', 'r.off + 8', 'p.little')} + 16
    AND p.n >= r.off + 16 + {_u32('p.hx', 'r.off + 8', 'p.little')} + 16
              + {_u32('p.hx', f"r.off + 16 + {_u32('p.hx', 'r.off + 8', 'p.little')} + 8", 'p.little')}
)
SELECT r.file_id, CAST(r.record_no AS INTEGER) AS record_no,
       make_timestamp(CAST({_u32('p.hx', 'r.off', 'p.little')} AS BIGINT) * 1000000
         + CAST(CASE WHEN p.nano THEN {_u32('p.hx', 'r.off + 4', 'p.little')} // 1000
                     ELSE {_u32('p.hx', 'r.off + 4', 'p.little')} END AS BIGINT)) AS captured_at,
       CAST({_u32('p.hx', '20', 'p.little')} & 65535 AS INTEGER) AS link_type,
       CAST({_u32('p.hx', 'r.off + 12', 'p.little')} AS INTEGER) AS orig_len,
       unhex(substr(p.hx, 2 * (r.off + 16) + 1, 2 * CAST({_u32('p.hx', 'r.off + 8', 'p.little')} AS INTEGER))) AS frame
FROM rec r JOIN pcap p ON p.file_id = r.file_id"""

MODEL_DRIFT_SQL = f"""WITH p AS ({PARSED_LOG_SQL}),
codes AS (SELECT DISTINCT model_id, feature, value FROM category_codes),
flagged AS (
  SELECT m.model_id,
         NOT EXISTS (SELECT 1 FROM codes c WHERE c.model_id = m.model_id AND c.feature = 'protocol'
                     AND c.value = p.protocol) AS up,
         NOT EXISTS (SELECT 1 FROM codes c WHERE c.model_id = m.model_id AND c.feature = 'flags'
                     AND c.value = {_flags_norm('p.flags')}) AS uf
  FROM p CROSS JOIN (SELECT DISTINCT model_id FROM detector_models) m
)
SELECT f.model_id, CAST(d.trained_at AS TIMESTAMP) AS trained_at, CAST(count(*) AS BIGINT) AS packets,
       CAST(count(*) FILTER (WHERE up) AS BIGINT) AS unseen_protocol,
       CAST(count(*) FILTER (WHERE uf) AS BIGINT) AS unseen_flags,
       CAST(count(*) FILTER (WHERE up OR uf) AS BIGINT) AS unseen_either,
       {_pct('count(*) FILTER (WHERE up OR uf)', 'count(*)')} AS drift_pct
FROM flagged f JOIN detector_models d ON d.model_id = f.model_id
GROUP BY f.model_id, d.trained_at"""


def _le32(value: str) -> str:
    h = f"printf('%08X', CAST({value} AS BIGINT))"
    return f"substr({h}, 7, 2) || substr({h}, 5, 2) || substr({h}, 3, 2) || substr({h}, 1, 2)"


EXPORT_CAPTURES_SQL = f"""WITH f AS (
  SELECT *, epoch_us(captured_at) AS us, least(octet_length(frame), 262144) AS kept,
         row_number() OVER (PARTITION BY iface, link_type ORDER BY packet_id) - 1 AS n
  FROM frames WHERE epoch_us(captured_at) BETWEEN 0 AND 4294967296000000 - 1
)
SELECT iface, link_type, CAST(n // 1000 AS INTEGER) AS file_no, CAST(count(*) AS INTEGER) AS records,
       unhex('D4C3B2A1020004000000000000000000' || '00000400' || {_le32('link_type')}
         || string_agg({_le32('us // 1000000')} || {_le32('us % 1000000')} || {_le32('kept')}
              || {_le32('octet_length(frame)')} || substr(hex(frame), 1, 2 * kept), '' ORDER BY n)) AS content
FROM f GROUP BY iface, link_type, n // 1000"""
