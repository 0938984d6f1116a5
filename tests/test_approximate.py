"""Jobs without an exact expected result, checked against brute-force answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trafficlens.plans import detection, reports
from trafficlens.plans.common import current_model, parsed_training
from trafficlens.operators.detection import score_only


def test_approximate_alert_summary_is_close(spark):
    folder = data_dir("sf0.01")
    exact = reports.alert_summary(spark, folder).first()
    approx = reports.approx_alert_summary(spark, folder).first()
    assert approx["anomaly_packets"] == exact["anomaly_packets"]
    for col in ("attack_types", "sources"):
        assert abs(approx[col] - exact[col]) <= max(1, 0.05 * exact[col])


def test_approximate_cutoff_ranks_near_the_ninetieth_percentile(spark):
    folder = data_dir("sf0.01")
    row = detection.score_cutoff_approx(spark, folder).first()
    model = current_model(spark, folder)
    scores = np.array([r[0] for r in score_only(parsed_training(spark, folder), model).select("anomaly_score").collect()])
    assert row["rows"] == len(scores)
    assert scores.min() <= row["cutoff"] <= scores.max()
    assert abs((scores <= row["cutoff"]).mean() - 0.9) <= 0.01
    assert row["above"] == int((scores > row["cutoff"]).sum())


def test_training_job_counts(spark):
    folder = data_dir("sf0.01")
    row = detection.train_detector(spark, folder).first()
    training = spark.read.parquet(f"{folder}/training_packets.parquet")
    assert row["total_rows"] == training.count()
    assert row["labelled_anomalies"] == training.filter(F.col("label") == "anomaly").count()
    assert 0 < row["predicted_anomalies"] <= math.ceil(0.1 * row["total_rows"])
    assert row["n_trees"] == 100


def test_forest_job_returns_whole_trees(spark):
    nodes = detection.fit_forest(spark, data_dir("sf0.001")).collect()
    trees = {r["tree_id"] for r in nodes}
    assert trees == set(range(100))
    roots = [r for r in nodes if r["node_id"] == 0]
    assert len({r["n_samples"] for r in roots}) == 1


def test_approximate_cutoff_steps_below_a_tie_group(spark):
    from trafficlens.operators.detection import approx_cutoff

    # 1,000 rows: 895 low values, 40 equal values at the 90th percentile and
    # 65 high ones; at or below the tie is 93.5%, below it 89.5%.
    values = [float(i) for i in range(895)] + [2000.0] * 40 + [3000.0 + i for i in range(65)]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    cutoff, rows, above = approx_cutoff(df, "s", 0.9)
    share = sum(v <= cutoff for v in values) / rows
    assert rows == 1000 and abs(share - 0.9) <= 0.01
    assert above == sum(v > cutoff for v in values)
