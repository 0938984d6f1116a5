"""Detection jobs: encoding, scoring, training, calibration and model checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.rules import share_pct, threat_band
from trafficlens.functions.text import strip_ws
from trafficlens.operators import detection, features, reports
from trafficlens.plans.common import current_model, parsed_log, parsed_training
from trafficlens.session import prepare, run_dir
from trafficlens.sources.keyed import merge_by_key, read_keyed
from trafficlens.sources.models import has_model, list_models, load_model, model_nodes, save_model
from trafficlens.sources.packets import PARSED_COLUMNS

log = logging.getLogger("trafficlens")

SCORED_COLUMNS = PARSED_COLUMNS + detection.SCORE_COLUMNS


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol and flag codes of every logged packet under the current model."""
    model = current_model(spark, data_dir)
    encoded = features.encode_features(parsed_log(spark, data_dir), model.dictionaries)
    return encoded.select("packet_id", "protocol", "flags", "flags_norm", "protocol_code", "flags_code")


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model inputs of every logged packet, in the model's order."""
    model = current_model(spark, data_dir)
    encoded = features.encode_features(parsed_log(spark, data_dir), model.dictionaries)
    return features.model_features(encoded, model.features)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol and flag values of the log that the current model never saw."""
    model = current_model(spark, data_dir)
    return features.unseen_categories(parsed_log(spark, data_dir), model.dictionaries.frame(spark))


def fit_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dictionaries learnt from the training table."""
    return features.fit_dictionaries(parsed_training(spark, data_dir)).orderBy("feature", "code")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a 100-tree isolation forest on the training table; return its nodes.

    The forest is stored with its dictionaries and cutoff as one model in a
    new store, and the node rows are read back from that store.
    """
    prepare(spark)
    store = run_dir(spark, "models")
    parsed = parsed_training(spark, data_dir)
    model, _ = detection.train_model(parsed)
    return model_nodes(spark, store, save_model(spark, model, store)).orderBy("tree_id", "node_id")


def train_detector(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fit dictionaries, forest and cutoff on the training table and store the model.

    The new model gets the next free id and the latest ``trained_at``, so it
    replaces the previous model for scoring. Returns the training counts.
    """
    prepare(spark)
    store = store_dir or run_dir(spark, "models")
    parsed = parsed_training(spark, data_dir)
    model, counts = detection.train_model(parsed)
    save_model(spark, model, store)
    log.info("training counts: %s", counts)
    return spark.createDataFrame(
        [(counts["total_rows"], counts["labelled_anomalies"], counts["predicted_anomalies"], model.n_trees)],
        "total_rows bigint, labelled_anomalies bigint, predicted_anomalies bigint, n_trees int",
    )


def score_log(spark: SparkSession, data_dir: str, out_path: str, model_id: int | None = None) -> DataFrame:
    """Score every logged packet with one stored model and write the scored table."""
    model = current_model(spark, data_dir, model_id)
    scored = detection.score_packets(parsed_log(spark, data_dir), model).select(*SCORED_COLUMNS)
    observed, obs = detection.observe_counts(scored, "score_packet_log")
    observed.write.parquet(out_path)
    counts = obs.get
    log.info("scored %s packets, %s anomalies, model %s", counts.get("rows"), counts.get("anomalies"), model.model_id)
    return spark.read.parquet(out_path)


def score_packet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole log with the current model into a new scored table."""
    return score_log(spark, data_dir, run_dir(spark, "scored"))


def _training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = current_model(spark, data_dir)
    return detection.score_only(parsed_training(spark, data_dir), model)


def score_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 90th-percentile cutoff of the training scores under the current model."""
    model = current_model(spark, data_dir)
    scores = _training_scores(spark, data_dir).persist()
    try:
        cutoff, rows = detection.exact_quantile(scores, "anomaly_score", 1.0 - model.contamination)
        return detection.cutoff_report(scores, cutoff, rows)
    finally:
        scores.unpersist()


def score_cutoff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cutoff in two passes, for training sets too large to rank exactly."""
    model = current_model(spark, data_dir)
    scores = _training_scores(spark, data_dir).persist()
    try:
        cutoff, rows, above = detection.approx_cutoff(scores, "anomaly_score", 1.0 - model.contamination)
    finally:
        scores.unpersist()
    return spark.createDataFrame([(cutoff, rows, above)], "cutoff double, rows bigint, above bigint")


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, rows the current model flags and rows labelled anomaly."""
    scored = detection.score_packets(parsed_training(spark, data_dir), current_model(spark, data_dir))
    return detection.training_report(scored)


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per normalised label and verdict under the current model."""
    scored = detection.score_packets(parsed_training(spark, data_dir), current_model(spark, data_dir))
    return detection.label_confusion(scored).orderBy("label", "status")


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many logged packets each stored model flags, and the threat level.

    One scan of the log scores it under every model at once (one pandas UDF
    per model, evaluated together in the same Python stage) and one
    aggregation counts each model's flags.
    """
    prepare(spark)
    models = [current_model(spark, data_dir, r["model_id"]) for r in list_models(spark, data_dir)]
    cols = []
    base = parsed_log(spark, data_dir)
    for m in models:
        encoded = features.encode_features(base, m.dictionaries)
        inputs = [features.feature_column(f) for f in m.features]
        base = encoded.withColumn(f"_tl_flag_{m.model_id}", (m.score_column(spark, inputs) > F.lit(m.cutoff)).cast("int")).drop(
            "flags_norm", "protocol_code", "flags_code"
        )
        cols.append(f"_tl_flag_{m.model_id}")
    counted = base.agg(F.count(F.lit(1)).alias("packets"), *[F.sum(c).alias(c) for c in cols]).first()
    rows = [
        (m.model_id, m.trained_at, int(counted["packets"]), int(counted[f"_tl_flag_{m.model_id}"] or 0))
        for m in models
    ]
    out = spark.createDataFrame(rows, "model_id bigint, trained_at timestamp, packets bigint, anomalies bigint")
    return (
        out.withColumn("anomaly_pct", share_pct("anomalies", "packets"))
        .withColumn("threat_level", threat_band("anomaly_pct"))
        .orderBy("model_id")
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model, how many logged packets carry protocol or flag values it never saw."""
    prepare(spark)
    models = [current_model(spark, data_dir, r["model_id"]) for r in list_models(spark, data_dir)]
    return features.category_drift(
        parsed_log(spark, data_dir), [(m.model_id, m.trained_at, m.dictionaries) for m in models]
    )


def verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets whose verdict the newest retraining changed, with both scores; none before a second model."""
    prepare(spark)
    stored = list_models(spark, data_dir)[:2]
    parsed = parsed_log(spark, data_dir).drop("sensor")
    if not stored:
        scores = [F.lit(None).cast("double").alias(f"{age}_score") for age in ("old", "new")]
        return parsed.select("*", *scores, *(F.lit("").alias(f"{age}_status") for age in ("old", "new"))).limit(0)
    new, old = stored[0]["model_id"], stored[-1]["model_id"]
    return detection.verdict_changes(parsed, current_model(spark, data_dir, old), current_model(spark, data_dir, new))


def _labelled(parsed: DataFrame) -> DataFrame:
    """The rows labelled as anomaly or normal, in any case, with ``is_anomaly``."""
    label = F.lower(strip_ws("label"))
    return parsed.filter(label.isin("anomaly", "normal")).withColumn("is_anomaly", label == "anomaly")


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each stored model separates labelled anomalies from labelled normal traffic."""
    prepare(spark)
    models = [current_model(spark, data_dir, r["model_id"]) for r in list_models(spark, data_dir)]
    if not models:
        return spark.createDataFrame([], "model_id bigint, trained_at timestamp, auc double, precision double, recall double")
    return detection.model_quality(_labelled(parsed_training(spark, data_dir)), models)


def promote(parsed: DataFrame, store_dir: str) -> DataFrame:
    """Fit a new detector and make it the store's current one only if it is the better one.

    Both are judged by their AUC on the labelled rows whose ``packet_id`` is divisible by
    five, which the new one never sees. A store without a model takes the new one in any case.
    """
    spark = parsed.sparkSession
    held_out = F.col("packet_id") % 5 == 0
    stored = has_model(spark, store_dir)
    current = current_model(spark, store_dir) if stored else None
    new, _ = detection.train_model(parsed.filter(~held_out), model_id=current.model_id + 1 if stored else 1)
    judged = detection.model_quality(_labelled(parsed.filter(held_out)), [new, current] if stored else [new])
    auc = {row["model_id"]: row["auc"] for row in judged.collect()}
    before, after = auc[current.model_id] if stored else None, auc[new.model_id]
    promoted = not stored or (before is not None and after is not None and after > before)
    current_id = current.model_id if stored else None
    if promoted:
        save_model(spark, new, store_dir)
    log.info("new detector has AUC %s, the current one %s: %s", after, before, "promoted" if promoted else "not promoted")
    return spark.createDataFrame(
        [(current_id, before, after, promoted)], "current_model_id bigint, current_auc double, new_auc double, promoted boolean"
    )


def promote_detector(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Retrain safely: the new detector replaces the current one only if it wins on held-out rows.

    Without a ``store_dir`` the detector of ``data_dir`` is copied to a new store and challenged there.
    """
    prepare(spark)
    store = store_dir or run_dir(spark, "models")
    if store_dir is None and has_model(spark, data_dir):
        save_model(spark, load_model(spark, data_dir), store)
    return promote(parsed_training(spark, data_dir), store)


def no_model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline when no model is stored: every packet unscored and ``Unknown``."""
    classified = reports.classify_attacks(detection.unscored(parsed_log(spark, data_dir)))
    counts = classified.agg(
        F.count(F.lit(1)).alias("total_packets"),
        F.count_if((F.col("prediction") == 0) & (F.col("status") == "Unknown")).alias("unknown_packets"),
        F.count_if(F.col("prediction") == -1).alias("_tl_anomalies"),
    )
    return counts.select(
        "total_packets",
        "unknown_packets",
        share_pct("_tl_anomalies", "total_packets").alias("anomaly_pct"),
    ).withColumn("threat_level", threat_band("anomaly_pct"))


def rescore(spark: SparkSession, data_dir: str, verdict_table: str) -> DataFrame:
    """Rescore the log with the newest model and upsert one verdict per packet_id."""
    model = current_model(spark, data_dir)
    unique = parsed_log(spark, data_dir).dropDuplicates(["packet_id"])
    verdicts = detection.score_packets(unique, model).select(
        "packet_id", "model_id", "anomaly_score", "prediction", "status"
    )
    merge_by_key(verdicts, verdict_table, ["packet_id"])
    return read_keyed(spark, verdict_table)


def rescore_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rescoring job twice into one verdict table; the second run changes nothing."""
    table = run_dir(spark, "verdicts")
    rescore(spark, data_dir, table)
    return rescore(spark, data_dir, table)
