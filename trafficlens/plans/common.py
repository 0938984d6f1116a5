"""Inputs shared by the jobs: parsed tables, the current model, run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.session import prepare
from trafficlens.sources import read_spread
from trafficlens.sources.models import load_model, store_signature
from trafficlens.sources.packets import parse_packet_log

LOG = "packet_log"
TRAINING = "training_packets"
FRAMES = "frames"
CAPTURE_FILES = "capture_files"
DESCRIPTIONS = "attack_descriptions"

_MODELS: dict[tuple, object] = {}


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """``packet_log`` parsed into typed rows, spread over all cores."""
    prepare(spark)
    return parse_packet_log(read_spread(spark, data_dir, LOG))


def parsed_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """``training_packets`` parsed, keeping ``label``."""
    prepare(spark)
    return parse_packet_log(read_spread(spark, data_dir, TRAINING), keep=["label"])


def current_model(spark: SparkSession, store_dir: str, model_id: int | None = None):
    """The stored model (latest ``trained_at`` unless named), loaded once per store state."""
    prepare(spark)
    key = (spark.sparkContext.applicationId, store_dir, model_id, store_signature(spark, store_dir))
    model = _MODELS.get(key)
    if model is None:
        model = load_model(spark, store_dir, model_id)
        _MODELS[key] = model
    return model

