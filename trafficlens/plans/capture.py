"""Capture jobs: decode stored frames, append them to the log, detect and alert.

The packet log written here is a Parquet folder partitioned by capture day,
whose schema is fixed when it is created. A run appends the packets whose
``packet_id`` the log lacks, so a stopped run resumes without loss or
repeats; only the day folders that the frames span are read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.lines import alert_line, packet_line
from trafficlens.operators.decode import PACKET_COLUMNS, decode_frames, first_frames
from trafficlens.operators.detection import SCORE_COLUMNS, score_packets
from trafficlens.operators.numbering import number_rows
from trafficlens.operators.reports import classify_attacks
from trafficlens.plans.common import CAPTURE_FILES, FRAMES, current_model
from trafficlens.plans.dashboard import classified_table
from trafficlens.session import list_dirs, prepare, run_dir
from trafficlens.sources import id_cuts, read_table
from trafficlens.sources.models import NoModelError, has_model
from trafficlens.sources.pcap import FRAME_COLUMNS, damaged_capture_files
from trafficlens.sources.pcap import split_capture_files as split_files
from trafficlens.sources.pcap_export import fits_format, pack_captures, write_files

log = logging.getLogger("trafficlens")

CAPTURE_COUNT = 50

ANALYZED_COLUMNS = ["file_id", "record_no", "sensor", *PACKET_COLUMNS[1:], *SCORE_COLUMNS, "attack_type"]

LOG_SCHEMA = (
    "packet_id bigint, timestamp timestamp, src_ip string, dst_ip string, protocol string, "
    "src_port int, dst_port int, packet_size int, flags string, day date"
)


def decode_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored frame that carries IPv4, decoded into the eight packet fields."""
    prepare(spark)
    return decode_frames(read_table(spark, data_dir, FRAMES))


def first_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture limit: the first 50 frames by id, decoded; non-IPv4 frames drop out."""
    prepare(spark)
    return first_frames(read_table(spark, data_dir, FRAMES), CAPTURE_COUNT)


def packet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture summary line of every decoded frame, numbered in capture order."""
    prepare(spark)
    decoded = decode_frames(read_table(spark, data_dir, FRAMES))
    numbered = number_rows(decoded, [F.col("packet_id")], name="n")
    return numbered.select("packet_id", "n", packet_line().alias("line"))


def _not_logged(decoded: DataFrame, captured_at: DataFrame, log_path: str) -> DataFrame:
    """The decoded rows whose ``packet_id`` the log lacks, reading only the days of the frames' capture times."""
    spark = decoded.sparkSession
    if not any(d.startswith("day=") for d in list_dirs(spark, log_path)):
        return decoded
    stored = spark.read.parquet(log_path).schema.simpleString()
    if stored != decoded.schema.simpleString():
        raise ValueError(f"packet log at {log_path} has schema {stored}")
    first, last = captured_at.agg(F.to_date(F.min("captured_at")), F.to_date(F.max("captured_at"))).first()
    logged = spark.read.schema(decoded.schema).parquet(log_path).filter(F.col("day").between(F.lit(first), F.lit(last)))
    return decoded.join(logged.select("packet_id"), "packet_id", "left_anti").select(*decoded.columns)


def capture_to_log(
    frames: DataFrame, log_path: str, until_packet_id: int | None = None, interface: str | None = None
) -> DataFrame:
    """Decode frames and append the IPv4 packets that the log lacks.

    ``interface`` restricts the capture to frames seen on one interface.
    The rows are first written to a folder of their own, then appended, and
    returned. Whatever part of an append was committed before a stop, the next
    run adds exactly the rest; frames may arrive in any order of their ids.
    """
    spark = frames.sparkSession
    todo = frames if interface is None else frames.filter(F.col("iface") == F.lit(interface))
    if until_packet_id is not None:
        todo = todo.filter(F.col("packet_id") <= F.lit(until_packet_id))
    decoded = decode_frames(todo).select(*PACKET_COLUMNS).withColumn("day", F.to_date("timestamp"))
    ready = run_dir(spark, "captured")
    obs = Observation("capture")
    _not_logged(decoded, todo.select("captured_at"), log_path).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(ready)
    new = spark.read.schema(decoded.schema).parquet(ready)
    new.write.mode("append").partitionBy("day").parquet(log_path)
    log.info("captured %s packets this run", obs.get.get("rows", 0))
    return new.select(*PACKET_COLUMNS)


def capture_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture all stored frames into a new log, stopping once half-way and resuming."""
    prepare(spark)
    frames = read_table(spark, data_dir, FRAMES)
    log_path = run_dir(spark, "capture-log")
    middle = id_cuts(frames, "packet_id", [0.5])
    capture_to_log(frames, log_path, until_packet_id=middle[0] if middle else None)
    capture_to_log(frames, log_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).select(*PACKET_COLUMNS).orderBy("packet_id")


def capture_and_detect(spark: SparkSession, frames: DataFrame, store_dir: str, log_path: str) -> DataFrame:
    """Append decoded frames to the log, then score what was appended and alert.

    Refuses to start without a stored model. One alert per anomalous packet,
    in ``packet_id`` order, with no attack type and no suppression.
    """
    if not has_model(spark, store_dir):
        raise NoModelError(f"no stored model in {store_dir}; train one first")
    model = current_model(spark, store_dir)
    appended = capture_to_log(frames, log_path)
    scored = score_packets(appended.withColumn("sensor", F.lit(None).cast("string")), model)
    return (
        scored.filter(F.col("prediction") == -1)
        .select(
            "packet_id",
            "src_ip",
            "dst_ip",
            "dst_port",
            "protocol",
            "packet_size",
            "anomaly_score",
            alert_line().alias("line"),
        )
        .orderBy("packet_id")
    )


def capture_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture with detection over the stored frames, into a new log, with alert lines."""
    prepare(spark)
    return capture_and_detect(spark, read_table(spark, data_dir, FRAMES), data_dir, run_dir(spark, "capture-log"))


def split_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame rows of every landed capture file, files landed twice included."""
    prepare(spark)
    return split_files(read_table(spark, data_dir, CAPTURE_FILES)).select(*FRAME_COLUMNS)


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live detector's alert line for every anomalous logged packet."""
    classified = classified_table(spark, data_dir)
    return classified.filter(F.col("prediction") == -1).select("packet_id", alert_line().alias("line"))


def analyze_captures(files: DataFrame, store_dir: str, out_path: str, damaged_path: str) -> DataFrame:
    """Score and classify every packet of landed capture files and write the result.

    Sizes are those the packets had when captured, also where the file stores less of them.
    Files that are cut short or not classic pcap are listed in ``damaged_path``;
    their complete records count.
    """
    spark = files.sparkSession
    records = split_files(files).withColumn("packet_id", F.lit(None).cast("bigint"))
    packets = decode_frames(records, keep=["file_id", "record_no", "orig_len"]).withColumn("packet_size", F.col("orig_len"))
    classified = classify_attacks(score_packets(packets, current_model(spark, store_dir)))
    classified.join(files.select("file_id", "sensor"), "file_id").select(*ANALYZED_COLUMNS).write.parquet(out_path)
    damaged_capture_files(files).write.parquet(damaged_path)
    return spark.read.parquet(out_path)


def analyze_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every packet of the landed capture files, scored and classified without a live interface."""
    prepare(spark)
    files = read_table(spark, data_dir, CAPTURE_FILES)
    return analyze_captures(files, data_dir, run_dir(spark, "analyzed-captures"), run_dir(spark, "damaged-captures"))


def export_frames(frames: DataFrame, out_dir: str, records: int = 1_000) -> DataFrame:
    """Write frames as capture files of up to ``records`` records below ``out_dir``, and return the files.

    ``files`` gets one folder per interface with the plain files, ``packed`` the same files as a
    table, and ``unfit`` the frames whose time the format cannot hold.
    """
    frames.where(~fits_format(F.col("captured_at").cast("timestamp"))).write.parquet(f"{out_dir}/unfit")
    pack_captures(frames, records).write.parquet(f"{out_dir}/packed")
    packed = frames.sparkSession.read.parquet(f"{out_dir}/packed")
    name = F.concat(F.url_encode("iface"), F.lit("/"), F.concat_ws("-", "link_type", "file_no"), F.lit(".pcap"))
    written = write_files(packed.select(name.alias("name"), "content"), f"{out_dir}/files")
    log.info("exported %s capture files to %s", written, out_dir)
    return packed


def export_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored frames as standard capture files of 1,000 records, for packet tools."""
    prepare(spark)
    return export_frames(read_table(spark, data_dir, FRAMES), run_dir(spark, "exported-captures"))
