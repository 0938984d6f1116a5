"""The model store: trainings at once, replacement, and promotion of the better detector.

The packets are made up for the tests.
"""

from __future__ import annotations

import random
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from trafficlens.operators.detection import score_only, train_model
from trafficlens.plans.common import current_model
from trafficlens.plans.detection import promote, train_detector
from trafficlens.sources.models import NoModelError, has_model, list_models, load_model, model_nodes, save_model

PACKETS = "packet_id long, timestamp timestamp, sensor string, src_ip string, dst_ip string, protocol string, src_port int, dst_port int, packet_size int, flags string, label string"


def packets(spark, n=600, protocol="TCP"):
    """Web traffic with some huge packets to an unusual port, which are labelled as anomalies."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        odd = rng.random() < 0.05
        port, size = (31337, 60_000 + rng.randrange(5000)) if odd else (443, rng.randrange(60, 1500))
        rows.append((i, None, "s-1", "10.0.0.1", "10.0.0.2", protocol, rng.randrange(30_000, 60_000), port, size, "A", "Anomaly" if odd else "normal"))
    return spark.createDataFrame(rows, PACKETS)


def test_trainings_at_once_give_whole_models(spark):
    store = tempfile.mkdtemp(prefix="store-")
    models = [train_model(packets(spark, n), n_trees=5 + n % 7)[0] for n in (300, 401, 502)]
    with ThreadPoolExecutor(3) as pool:
        ids = list(pool.map(lambda model: save_model(spark, model, store), models))
    assert sorted(ids) == [1, 2, 3]
    for number, model in zip(ids, models):
        loaded = load_model(spark, store, number)
        assert (loaded.n_trees, loaded.cutoff, loaded.training_rows) == (model.n_trees, model.cutoff, model.training_rows)
        assert model_nodes(spark, store, number).count() == len(model.nodes) == len(loaded.nodes)
        rows = packets(spark, 50)
        assert score_only(rows, loaded).collect() == score_only(rows, model).collect()


def test_a_second_training_replaces_the_first(spark, tmp_path):
    folder, store = str(tmp_path), tempfile.mkdtemp(prefix="store-")
    log = packets(spark).select(*(F.col(c).cast("string" if c != "packet_id" else "long") for c in packets(spark).columns if c != "sensor"))
    log.write.parquet(f"{folder}/training_packets.parquet")
    with pytest.raises(NoModelError):
        load_model(spark, store)
    train_detector(spark, folder, store)
    first = current_model(spark, store)
    train_detector(spark, folder, store)
    second = current_model(spark, store)
    assert (first.model_id, second.model_id) == (1, 2) and second.trained_at > first.trained_at
    assert [row["model_id"] for row in list_models(spark, store)] == [2, 1]


def test_only_a_better_detector_is_promoted(spark):
    store = tempfile.mkdtemp(prefix="store-")
    assert not has_model(spark, store)
    first = promote(packets(spark), store).first()
    assert first.promoted and first.current_model_id is None and first.current_auc is None and first.new_auc > 0.9
    again = promote(packets(spark).repartition(7), store).first()
    assert (again.current_model_id, again.promoted) == (1, False) and again.current_auc == again.new_auc == first.new_auc
    assert len(list_models(spark, store)) == 1
    unlabelled = promote(packets(spark).withColumn("label", F.lit(None).cast("string")), store).first()
    assert unlabelled.new_auc is None and not unlabelled.promoted


def test_a_worse_detector_gives_way(spark):
    store = tempfile.mkdtemp(prefix="store-")
    blind = train_model(packets(spark).withColumn("packet_size", F.lit(60)).withColumn("dst_port", F.lit(443)), n_trees=3)[0]
    save_model(spark, blind, store)
    result = promote(packets(spark), store).first()
    assert result.promoted and result.current_model_id == 1 and result.new_auc > result.current_auc
    assert current_model(spark, store).model_id == 2
