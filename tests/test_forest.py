"""Isolation forest: a hand-computed tree, fitting laws, calibration and storage."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trafficlens.operators import detection
from trafficlens.operators.features import Dictionaries, encode_features, feature_column, fit_dictionaries
from trafficlens.operators.forest import ForestArrays, ForestModel, average_path_length, fit_forest
from trafficlens.operators.numbering import number_rows
from trafficlens.plans.common import parsed_training
from trafficlens.sources.models import load_model, save_model

PACKET_SCHEMA = "packet_id long, protocol string, src_port int, dst_port int, packet_size int, flags string"


def one_tree_model():
    nodes = pd.DataFrame(
        {
            "tree_id": [0, 0, 0],
            "node_id": [0, 1, 2],
            "feature": pd.array([3, None, None], dtype="Int32"),
            "threshold": [1000.0, np.nan, np.nan],
            "n_samples": [4, 3, 1],
        }
    )
    dictionaries = Dictionaries(inline={"protocol": {"TCP": 1}, "flags": {"A": 0}})
    return ForestModel(
        model_id=7, arrays=ForestArrays.from_nodes(nodes), nodes=nodes, dictionaries=dictionaries,
        sample_size=4, cutoff=0.5, n_trees=1, max_depth=2,
    )


def test_average_path_length_values():
    assert average_path_length(1) == 0.0
    assert average_path_length(2) == 1.0
    assert average_path_length(3) == pytest.approx(1.207392, abs=1e-6)
    assert average_path_length(4) == pytest.approx(1.851656, abs=1e-6)


def test_hand_computed_tree(spark):
    df = spark.createDataFrame(
        [(1, "TCP", 1, 2, 60, "A"), (2, "TCP", 1, 2, 9000, "A"), (3, None, None, None, None, None)], PACKET_SCHEMA
    )
    out = {r["packet_id"]: r for r in detection.score_packets(df, one_tree_model()).collect()}
    assert out[1]["anomaly_score"] == pytest.approx(0.437660, abs=1e-6)
    assert out[2]["anomaly_score"] == pytest.approx(0.687744, abs=1e-6)
    assert (out[1]["prediction"], out[1]["status"]) == (1, "Normal")
    assert (out[2]["prediction"], out[2]["status"]) == (-1, "ANOMALY")
    assert out[3]["anomaly_score"] == pytest.approx(0.437660, abs=1e-6)


def test_unseen_and_null_categories_take_code_zero(spark):
    codes = spark.createDataFrame(
        [("protocol", "ICMP", 0), ("protocol", "TCP", 1), ("flags", "A", 0), ("flags", "NONE", 2)],
        "feature string, value string, code int",
    )
    df = spark.createDataFrame(
        [(1, "tcp", 0, 0, 1, " A "), (2, None, 0, 0, 1, None), (3, "TCP", 0, 0, 1, ""), (4, "OTHER", 0, 0, 1, "R")],
        PACKET_SCHEMA,
    )
    for limit in (10_000, 0):
        d = Dictionaries.from_table(codes, inline_limit=limit)
        got = {r["packet_id"]: (r["protocol_code"], r["flags_code"]) for r in encode_features(df, d).collect()}
        assert got == {1: (0, 0), 2: (0, 2), 3: (1, 2), 4: (0, 0)}


def test_fitted_forest_obeys_the_tree_laws(spark):
    parsed = parsed_training(spark, data_dir("sf0.001"))
    d = Dictionaries.from_table(fit_dictionaries(parsed))
    feats = encode_features(parsed, d).select(
        "packet_id", *[feature_column(f).alias(f"f{i}") for i, f in enumerate(["protocol", "src_port", "dst_port", "packet_size", "flags"])]
    )
    n = feats.count()
    nodes_df, m, cap = fit_forest(feats, [f"f{i}" for i in range(5)], n_trees=20, seed=42)
    nodes = nodes_df.toPandas()
    assert m == min(256, n) and cap == math.ceil(math.log2(m))
    assert sorted(nodes.tree_id.unique()) == list(range(20))
    by_key = {(r.tree_id, r.node_id): r for r in nodes.itertuples()}
    for r in nodes.itertuples():
        depth = int(math.floor(math.log2(r.node_id + 1)))
        assert depth <= cap
        if r.node_id == 0:
            assert r.n_samples == m
        if pd.isna(r.feature):
            assert pd.isna(r.threshold)
        else:
            assert 0 <= r.feature <= 4 and depth < cap
            left, right = by_key[(r.tree_id, 2 * r.node_id + 1)], by_key[(r.tree_id, 2 * r.node_id + 2)]
            assert left.n_samples + right.n_samples == r.n_samples
    again = fit_forest(feats.repartition(5), [f"f{i}" for i in range(5)], n_trees=20, seed=42)[0].toPandas()
    key = ["tree_id", "node_id"]
    pd.testing.assert_frame_equal(
        nodes.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True)
    )


def test_training_flags_about_a_tenth_and_survives_storage(spark):
    parsed = parsed_training(spark, data_dir("sf0.01"))
    model, counts = detection.train_model(parsed, model_id=1, n_trees=100)
    n, flagged = counts["total_rows"], counts["predicted_anomalies"]
    assert n == parsed.count()
    assert 0.05 * n <= flagged <= math.ceil(0.1 * n)
    assert detection.score_packets(parsed, model).filter(F.col("prediction") == -1).count() == flagged
    assert counts["labelled_anomalies"] == parsed.filter(F.col("label") == "anomaly").count()
    store = tempfile.mkdtemp(prefix="store-")
    save_model(spark, model, store)
    loaded = load_model(spark, store)
    assert loaded.cutoff == pytest.approx(model.cutoff)
    before = detection.score_only(parsed, model).withColumnRenamed("anomaly_score", "a")
    after = detection.score_only(parsed, loaded).withColumnRenamed("anomaly_score", "b")
    worst = before.join(after, "packet_id").agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert worst < 1e-12
    planted = spark.createDataFrame(
        [(10**9, "ICMP", 0, 0, 65000, None), (10**9 + 1, "TCP", 50000, 443, 60, "A")], PACKET_SCHEMA
    )
    scores = {r["packet_id"]: r["anomaly_score"] for r in detection.score_only(planted, loaded).collect()}
    assert scores[10**9] > scores[10**9 + 1]


def test_fewer_than_two_rows_is_an_error(spark):
    one = spark.createDataFrame([(1, 1.0, 2.0, 3.0, 4.0, 5.0)], "packet_id long, a double, b double, c double, d double, e double")
    with pytest.raises(ValueError):
        fit_forest(one, ["a", "b", "c", "d", "e"])


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [3.0, 3.0, 3.0], list(np.random.default_rng(3).integers(0, 50, 5001).astype(float))])
def test_exact_quantile_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "s double")
    for bands in (50, 2):
        got, n = detection.exact_quantile(df, "s", 0.9, bands=bands)
        assert n == len(values)
        assert got == pytest.approx(float(np.percentile(values, 90)), abs=1e-12)


def test_row_numbers_follow_the_order(spark):
    rng = np.random.default_rng(5)
    rows = [(str(rng.integers(0, 3)), int(v)) for v in rng.permutation(3000)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    out = number_rows(df, [F.col("v")], partition_by=["g"], name="n").collect()
    for g in {r[0] for r in rows}:
        mine = sorted((r["v"], r["n"]) for r in out if r["g"] == g)
        assert [n for _, n in mine] == list(range(1, len(mine) + 1))
    plain = number_rows(df, [F.col("v")], name="n").collect()
    assert sorted((r["v"], r["n"]) for r in plain) == [(v, i + 1) for i, v in enumerate(sorted(v for _, v in rows))]


def test_dictionaries_agree_on_both_paths(spark):
    parsed = parsed_training(spark, data_dir("odd"))
    small = sorted(tuple(r) for r in fit_dictionaries(parsed).collect())
    large = sorted(tuple(r) for r in fit_dictionaries(parsed, small=0).collect())
    assert small == large and len(small) > 0


def test_ml_estimator_fit_transform_save_load(spark):
    from trafficlens.operators.ml import IsolationForest, IsolationForestModel

    parsed = parsed_training(spark, data_dir("sf0.001"))
    model = IsolationForest(numTrees=30, seed=7).fit(parsed)
    scored = model.transform(parsed)
    assert set(scored.columns) >= {"anomaly_score", "prediction", "status"}
    path = tempfile.mkdtemp(prefix="ml-")
    model.save(path)
    again = IsolationForestModel.load(path).transform(parsed)
    a = {r["packet_id"]: r["anomaly_score"] for r in scored.select("packet_id", "anomaly_score").collect()}
    b = {r["packet_id"]: r["anomaly_score"] for r in again.select("packet_id", "anomaly_score").collect()}
    assert a.keys() == b.keys() and max(abs(a[k] - b[k]) for k in a) < 1e-12


def test_deep_sparse_tree_needs_no_dense_arrays(spark):
    # One chain of splits 30 levels deep: node ids reach 2**31 - 2.
    rows, node = [], 0
    for depth in range(30):
        rows.append((0, node, 3, 1000.0 + depth, 2))
        rows.append((0, 2 * node + 2, None, None, 1))
        node = 2 * node + 1
    rows.append((0, node, None, None, 1))
    nodes = pd.DataFrame(rows, columns=["tree_id", "node_id", "feature", "threshold", "n_samples"])
    nodes["feature"] = nodes["feature"].astype("Int32")
    arrays = ForestArrays.from_nodes(nodes)
    assert len(arrays.feature) == len(nodes) and arrays.max_depth == 30
    model = ForestModel(
        model_id=9, arrays=arrays, nodes=nodes, dictionaries=Dictionaries(inline={"protocol": {}, "flags": {}}),
        sample_size=4, cutoff=0.5, n_trees=1, max_depth=30,
    )
    df = spark.createDataFrame([(1, "TCP", 0, 0, 10, "A"), (2, "TCP", 0, 0, 5000, "A")], PACKET_SCHEMA)
    got = {r["packet_id"]: r["anomaly_score"] for r in detection.score_only(df, model).collect()}
    norm = average_path_length(4)
    assert got[1] == pytest.approx(2 ** (-30 / norm))
    assert got[2] == pytest.approx(2 ** (-1 / norm))


def test_score_one_packet_matches_the_batch(spark):
    model = one_tree_model()
    small = detection.score_one(spark, model, {"packet_id": 1, "protocol": "TCP", "packet_size": 60, "flags": "A"})
    large = detection.score_one(spark, model, {"packet_id": 2, "packet_size": 9000})
    assert small["anomaly_score"] == pytest.approx(0.437660, abs=1e-6) and small["status"] == "Normal"
    assert large["anomaly_score"] == pytest.approx(0.687744, abs=1e-6) and large["prediction"] == -1
