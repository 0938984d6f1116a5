"""The report job: score and classify the live log once and persist it.

Every dashboard report reads the persisted classified table, so all reports
of one refresh see the same verdicts and the forest runs once per refresh,
not once per report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.detection import observe_counts, score_packets, train_model, unscored
from trafficlens.operators.reports import classify_attacks
from trafficlens.plans.common import LOG, TRAINING, current_model
from trafficlens.session import content_signature, path_exists, prepare, run_dir
from trafficlens.sources import table_path
from trafficlens.sources.models import has_model, save_model, store_signature
from trafficlens.sources.packets import PARSED_COLUMNS, load_packet_source, parse_packet_log

log = logging.getLogger("trafficlens")

CLASSIFIED_COLUMNS = PARSED_COLUMNS + [
    "model_id",
    "anomaly_score",
    "prediction",
    "status",
    "attack_type",
    "data_source",
]

_PERSISTED: dict[tuple, str] = {}


def ensure_model(spark: SparkSession, store_dir: str, training_path: str | None) -> bool:
    """Fit and store a model only when the store holds none; True if one exists after."""
    if has_model(spark, store_dir):
        return True
    if training_path is None or not path_exists(spark, training_path):
        return False
    parsed = parse_packet_log(spark.read.parquet(training_path), keep=["label"])
    model, _ = train_model(parsed)
    save_model(spark, model, store_dir)
    return True


def refresh_dashboard(
    spark: SparkSession,
    live_path: str,
    sample_path: str | None,
    store_dir: str,
    out_path: str,
    training_path: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Choose the source, score and classify every row once, write the table.

    The live log is used whenever it exists (even empty), else the sample;
    without a model (and nothing to train on) every row is ``Unknown``. With
    ``fmt="csv"`` both are headered CSV logs, which need no ``packet_id``.
    """
    prepare(spark)
    model_ready = ensure_model(spark, store_dir, training_path)
    parsed, source = load_packet_source(spark, live_path, sample_path, fmt)
    parsed = parsed.select(*PARSED_COLUMNS)
    scored = score_packets(parsed, current_model(spark, store_dir)) if model_ready else unscored(parsed)
    classified = classify_attacks(scored).withColumn("data_source", F.lit(source))
    observed, obs = observe_counts(classified.select(*CLASSIFIED_COLUMNS), "dashboard_refresh")
    observed.write.mode("errorifexists").parquet(out_path)
    counts = obs.get
    log.info("classified %s rows, %s anomalies (%s)", counts.get("rows"), counts.get("anomalies"), source)
    return spark.read.parquet(out_path)


def _refresh_key(spark: SparkSession, data_dir: str) -> tuple:
    return (
        spark.sparkContext.applicationId,
        data_dir,
        content_signature(spark, table_path(data_dir, LOG)),
        store_signature(spark, data_dir),
    )


def classified_table(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """The persisted classified table for a data folder.

    A refresh scores and classifies the live log into a new folder. Without
    ``refresh`` the latest table of this session is reused while the log and
    the model table are unchanged, so the reports of one refresh all read the
    same verdicts. A folder without a model is only read: the model that is then
    fitted on its training table goes to a store of its own.
    """
    prepare(spark)
    key = _refresh_key(spark, data_dir)
    path = _PERSISTED.get(key)
    if refresh or path is None or not path_exists(spark, path):
        path = run_dir(spark, "classified")
        store = data_dir if has_model(spark, data_dir) else run_dir(spark, "models")
        training = table_path(data_dir, TRAINING)
        refresh_dashboard(spark, table_path(data_dir, LOG), training, store, path, training_path=training)
        _PERSISTED[key] = path
    return spark.read.parquet(path)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one refresh of the report job and return the table the reports read."""
    return classified_table(spark, data_dir, refresh=True).select(*CLASSIFIED_COLUMNS)
