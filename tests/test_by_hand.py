"""Detection and quality reports on a few made-up packets, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.test_model_store import packets
from trafficlens.operators import detection, features
from trafficlens.operators.features import Dictionaries
from trafficlens.operators.repair import repaired_int

T = dt.datetime(2026, 6, 1, 12)
SCORED = "packet_id long, label string, prediction int, status string"


def test_verdict_changes_list_each_packet_once_with_both_scores(spark):
    log = packets(spark, 300).unionByName(packets(spark, 300))  # every packet twice, as in a replay
    old = detection.train_model(packets(spark, 300), model_id=1, n_trees=20)[0]
    new = detection.train_model(packets(spark, 300), model_id=2, n_trees=20, contamination=0.3, seed=7)[0]
    by_id = lambda model: {r.packet_id: r for r in detection.score_packets(log, model).collect()}
    before, after = by_id(old), by_id(new)
    want = {i for i in before if before[i].status != after[i].status}
    got = detection.verdict_changes(log, old, new).collect()
    assert want and sorted(r.packet_id for r in got) == sorted(want)
    for row in got:
        pair = (before[row.packet_id], after[row.packet_id])
        assert (row.old_score, row.new_score) == tuple(p.anomaly_score for p in pair)
        assert (row.old_status, row.new_status) == tuple(p.status for p in pair)
    assert detection.verdict_changes(log, old, old).count() == 0


def test_training_counts_and_label_confusion(spark):
    rows = [(1, "anomaly", -1, "ANOMALY"), (2, " Anomaly ", -1, "ANOMALY"), (3, "normal", 1, "Normal"), (4, None, -1, "ANOMALY"), (5, "benign", 1, "Normal")]
    scored = spark.createDataFrame(rows, SCORED)
    assert tuple(detection.training_report(scored).first()) == (5, 3, 1)
    confusion = {tuple(r) for r in detection.label_confusion(scored).collect()}
    assert confusion == {("anomaly", "ANOMALY", 2), ("normal", "Normal", 1), (None, "ANOMALY", 1), ("benign", "Normal", 1)}


def test_unseen_categories_count_every_packet(spark):
    rows = [(1, "TCP", " S "), (2, "tcp", ""), (3, "tcp", None), (4, None, "XYZ")]
    known = spark.createDataFrame([("protocol", "TCP", 0), ("flags", "S", 1), ("flags", "NONE", 0)], "feature string, value string, code int")
    unseen = features.unseen_categories(spark.createDataFrame(rows, "packet_id long, protocol string, flags string"), known)
    assert {tuple(r) for r in unseen.collect()} == {("protocol", "tcp", 2), ("protocol", None, 1), ("flags", "XYZ", 1)}


def test_packets_without_ids_spread_over_the_lookup(spark):
    codes = spark.createDataFrame([("flags", "A", 0)] + [("protocol", f"fragment-{i}", i) for i in range(300)], "feature string, value string, code int")
    rows = [(None, "fragment-7" if i == 5 else None, "A", i) for i in range(400)]
    table = spark.createDataFrame(rows, "packet_id long, protocol string, flags string, record_no int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        encoded = features.encode_features(table, Dictionaries.from_table(codes, inline_limit=10))
        assert {r.record_no: r.protocol_code for r in encoded.where("protocol_code > 0").collect()} == {5: 7}
        sizes = encoded.groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) == 8 and max(r["count"] for r in sizes) < 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize(
    "text, value",
    [("4444.0", 4444), ("4444.00000000000000001", None), ("1.2e3", 1200), ("1.25e1", None), ("1200e-2", 12), ("1201e-2", None), ("0.000e-9", 0),
     ("1e-400", None), ("1e400", None), ("+80", 80), ("-1", None), ("65536", None), ("8 0", None), ("", None), (None, None)],
)
def test_only_whole_ports_are_repaired(spark, text, value):
    port = partial(repaired_int, least=0, most=65535)
    assert spark.createDataFrame([(text,)], "t string").select(port(F.col("t"))).first()[0] == value
