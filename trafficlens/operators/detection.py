"""Scoring packets, calibrating the cutoff and training a detector.

A packet is anomalous when its score is strictly above the model's cutoff,
which is frozen at training time as the linearly interpolated
``1 - contamination`` quantile of the training scores.
"""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from trafficlens.functions.rules import status_of
from trafficlens.functions.text import strip_ws
from trafficlens.operators.features import (
    DEFAULT_FEATURES,
    Dictionaries,
    encode_features,
    feature_column,
    fit_dictionaries,
)
from trafficlens.operators.forest import ForestArrays, ForestModel, fit_forest
from trafficlens.sources.packets import PARSED_SCHEMA

log = logging.getLogger("trafficlens")

SCORE_COLUMNS = ["model_id", "anomaly_score", "prediction", "status"]


def score_packets(parsed: DataFrame, model: ForestModel) -> DataFrame:
    """Append ``model_id``, ``anomaly_score``, ``prediction`` and ``status``.

    The input columns are kept unchanged; codes are computed in temporary
    columns and dropped. Encoding is a map literal (or a join for large
    dictionaries) and scoring is a pandas UDF, so the input's partitions are
    kept and building the plan runs no job.
    """
    spark = parsed.sparkSession
    keep = parsed.columns
    encoded = encode_features(parsed, model.dictionaries)
    inputs = [feature_column(f) for f in model.features]
    score = model.score_column(spark, inputs)
    scored = encoded.withColumn("anomaly_score", score)
    cutoff = F.lit(float(model.cutoff))
    return scored.select(
        *keep,
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        "anomaly_score",
        F.when(F.col("anomaly_score") > cutoff, F.lit(-1)).otherwise(F.lit(1)).cast("int").alias("prediction"),
    ).withColumn("status", status_of("prediction"))


def score_only(parsed: DataFrame, model: ForestModel, keep: list[str] | None = None) -> DataFrame:
    """``packet_id`` and ``anomaly_score`` (plus ``keep``), for calibration."""
    encoded = encode_features(parsed, model.dictionaries)
    inputs = [feature_column(f) for f in model.features]
    return encoded.select(
        "packet_id", *(keep or []), model.score_column(parsed.sparkSession, inputs).alias("anomaly_score")
    )


def score_one(spark, model: ForestModel, packet: dict):
    """Score one packet given as a dict of parsed fields; returns its scored Row.

    The same path as a batch: a one-row DataFrame through ``score_packets``.
    Missing fields count as null (0 for numbers, ``NONE`` for flags).
    """
    values = tuple(packet.get(f.name) for f in PARSED_SCHEMA.fields)
    return score_packets(spark.createDataFrame([values], PARSED_SCHEMA), model).first()


def unscored(parsed: DataFrame) -> DataFrame:
    """Fallback without a model: prediction 0 and status ``Unknown`` for every row."""
    return parsed.select(
        *parsed.columns,
        F.lit(None).cast("bigint").alias("model_id"),
        F.lit(None).cast("double").alias("anomaly_score"),
        F.lit(0).alias("prediction"),
    ).withColumn("status", status_of("prediction"))


def observe_counts(scored: DataFrame, name: str = "scored") -> tuple[DataFrame, Observation]:
    """Attach row and anomaly counters that fill in when the frame is written."""
    obs = Observation(name)
    observed = scored.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == -1).alias("anomalies"),
    )
    return observed, obs


def _kth_value(df: DataFrame, v: Column, k: int, bands: int) -> tuple[float, int]:
    """The value with rank ``k`` (from 0) and how many rows are at or below it.

    Each round takes approximate quantiles of the values still in question as the edges of
    bands, counts the rows below and at each edge, and goes on in the one
    band that holds the rank; an edge is itself a value, so every round rules some out.
    """
    low, high = None, None  # the value lies strictly between these
    while True:
        inside = df if low is None else df.filter(v > F.lit(low))
        inside = inside if high is None else inside.filter(v < F.lit(high))
        grid = [i / bands for i in range(bands + 1)]
        edges = sorted(set(inside.agg(F.percentile_approx(v, grid).alias("edges")).first()["edges"]))
        counts = df.agg(
            F.array(*(F.count_if(v < F.lit(e)) for e in edges)).alias("below"),
            F.array(*(F.count_if(v <= F.lit(e)) for e in edges)).alias("upto"),
        ).first()
        for edge, below, upto in zip(edges, counts["below"], counts["upto"]):
            if k < below:
                high = edge
                break
            if k < upto:
                return edge, upto
            low = edge


def exact_quantile(df: DataFrame, column: str, q: float, bands: int = 50) -> tuple[float | None, int]:
    """Linearly interpolated quantile ``q`` of ``column``; returns (value, row count).

    With the n values sorted, p = q(n - 1) and the result is
    ``s[floor p] + (p - floor p)(s[ceil p] - s[floor p])``. The two order
    statistics are found by counting rows in ever narrower bands of values: nothing is sorted, and only
    the ``bands`` counts of each round reach the driver.
    """
    v = F.col(column).cast("double")
    n = int(df.agg(F.count(v).alias("n")).first()["n"])
    if n == 0:
        return None, 0
    p = q * (n - 1)
    k0, k1 = int(math.floor(p)), int(math.ceil(p))
    s0, upto = _kth_value(df, v, k0, bands)
    s1 = s0 if k1 < upto else df.filter(v > F.lit(s0)).agg(F.min(v).alias("next")).first()["next"]
    return s0 + (p - k0) * (s1 - s0), n


def approx_quantile(df: DataFrame, column: str, q: float, accuracy: int = 10_000) -> float | None:
    """One-pass approximate quantile; rank error at most n / accuracy."""
    row = df.agg(F.percentile_approx(F.col(column), q, accuracy).alias("v")).first()
    return None if row["v"] is None else float(row["v"])


def approx_cutoff(
    df: DataFrame, column: str, q: float, accuracy: int = 10_000, spread: float = 0.015, steps: int = 7
) -> tuple[float | None, int, int]:
    """A value whose rank share (rows <= it) is as close to ``q`` as the data allows.

    Two passes, whatever the size: approximate quantiles on a small grid
    around ``q``, then one aggregation that counts, for each candidate, the
    rows at or below it and below it, and finds the largest value below it.
    Many equal scores make the share jump at one value; the value just below
    such a tie group is then a candidate too. Returns (cutoff, rows, rows
    strictly above the cutoff).
    """
    v = F.col(column)
    grid = sorted({min(1.0, max(0.0, q + spread * (2 * i / (steps - 1) - 1))) for i in range(steps)})
    head = df.agg(F.count(v).alias("n"), F.percentile_approx(v, grid, accuracy).alias("c")).first()
    n = int(head["n"])
    if n == 0:
        return None, 0, 0
    candidates = sorted({float(c) for c in head["c"]})
    aggs = []
    for i, c in enumerate(candidates):
        aggs += [
            F.count_if(v <= F.lit(c)).alias(f"le{i}"),
            F.count_if(v < F.lit(c)).alias(f"lt{i}"),
            F.max(F.when(v < F.lit(c), v)).alias(f"pv{i}"),
        ]
    counts = df.agg(*aggs).first()
    options = []
    for i, c in enumerate(candidates):
        options.append((c, int(counts[f"le{i}"])))
        if counts[f"pv{i}"] is not None:
            options.append((float(counts[f"pv{i}"]), int(counts[f"lt{i}"])))
    cutoff, at_or_below = min(options, key=lambda o: (abs(o[1] / n - q), o[0]))
    return cutoff, n, n - at_or_below


def cutoff_report(scores: DataFrame, cutoff: float | None, rows: int) -> DataFrame:
    """One row: the cutoff, the row count and how many score strictly above it."""
    spark = scores.sparkSession
    above = scores.agg(F.count_if(F.col("anomaly_score") > F.lit(cutoff)).alias("a")).first()["a"] if cutoff is not None else 0
    return spark.createDataFrame(
        [(cutoff, int(rows), int(above or 0))], "cutoff double, rows bigint, above bigint"
    )


def training_report(scored: DataFrame) -> DataFrame:
    """Total rows, rows the model flags and rows labelled exactly ``anomaly``."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("prediction") == -1).alias("predicted_anomalies"),
        F.count_if(F.col("label") == "anomaly").alias("labelled_anomalies"),
    )


def label_confusion(scored: DataFrame) -> DataFrame:
    """Rows per (normalised label, status); label is trimmed and lower-cased."""
    return scored.groupBy(F.lower(strip_ws("label")).alias("label"), F.col("status")).agg(
        F.count(F.lit(1)).alias("packets")
    )


def train_model(
    parsed: DataFrame,
    model_id: int | None = None,
    n_trees: int = 100,
    max_samples: int = 256,
    contamination: float = 0.1,
    seed: int = 42,
    features: list[str] = DEFAULT_FEATURES,
) -> tuple[ForestModel, dict[str, int]]:
    """Fit dictionaries, trees and cutoff on parsed training rows.

    Without a ``model_id`` the model gets its id when it is stored.
    Returns the model and the training counts: ``total_rows``,
    ``predicted_anomalies`` (strictly above the cutoff) and
    ``labelled_anomalies`` (label exactly ``anomaly``, when a label column
    exists). The label is never used for fitting. The training rows are
    scored once; cutoff and counts come from those persisted scores.
    """
    dictionaries = Dictionaries.from_table(fit_dictionaries(parsed))
    encoded = encode_features(parsed, dictionaries)
    inputs = [feature_column(f).alias(f"f_{f}") for f in features]
    feats = encoded.select("packet_id", *inputs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nodes_df, m, depth_cap = fit_forest(
            feats, [f"f_{f}" for f in features], n_trees=n_trees, max_samples=max_samples, seed=seed
        )
        nodes = nodes_df.toPandas().sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    finally:
        feats.unpersist()
    model = ForestModel(
        model_id=model_id,
        arrays=ForestArrays.from_nodes(nodes),
        nodes=nodes,
        dictionaries=dictionaries,
        sample_size=m,
        cutoff=None,
        n_trees=n_trees,
        max_depth=depth_cap,
        contamination=contamination,
        random_state=seed,
        trained_at=datetime.now(),
        features=list(features),
    )
    has_label = "label" in parsed.columns
    scores = score_only(parsed, model, keep=["label"] if has_label else None).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cutoff, rows = exact_quantile(scores, "anomaly_score", 1.0 - contamination)
        model.cutoff = float(cutoff)
        model.training_rows = rows
        counted = scores.agg(
            F.count_if(F.col("anomaly_score") > F.lit(model.cutoff)).alias("predicted"),
            (F.count_if(F.col("label") == "anomaly") if has_label else F.lit(0)).alias("labelled"),
        ).first()
    finally:
        scores.unpersist()
    counts = {
        "total_rows": int(rows),
        "predicted_anomalies": int(counted["predicted"]),
        "labelled_anomalies": int(counted["labelled"]),
    }
    log.info("trained model %s: %s", model_id, counts)
    return model, counts


def verdict_changes(parsed: DataFrame, old: ForestModel, new: ForestModel) -> DataFrame:
    """Packets whose status differs between two models, with both scores; one row per ``packet_id``."""
    before = score_packets(parsed, old).select(
        *parsed.columns, F.col("anomaly_score").alias("old_score"), F.col("status").alias("old_status")
    )
    both = score_packets(before, new).filter(F.col("old_status") != F.col("status"))
    return both.dropDuplicates(["packet_id"]).select(
        *parsed.columns, "old_score", F.col("anomaly_score").alias("new_score"), "old_status", F.col("status").alias("new_status")
    )


def model_quality(labelled: DataFrame, models: list[ForestModel]) -> DataFrame:
    """How well each model separates rows with ``is_anomaly`` from the others.

    ``auc`` is the share of (anomaly, normal) pairs in which the anomaly scores higher, a tie
    counting half. Rows are counted per distinct score first; lower-scoring normal rows are then summed within
    bands of scores and over the bands, so no task sees all scores.
    """
    spark = labelled.sparkSession
    scored, names = labelled, []
    for model in models:
        keep = scored.columns
        verdict = F.struct("model_id", F.round("anomaly_score", 9).alias("score"), (F.col("prediction") == -1).alias("flagged"))
        names.append(f"_tl_model_{model.model_id}")
        scored = score_packets(scored, model).select(*keep, verdict.alias(names[-1]))
    counts = (
        scored.select("is_anomaly", F.inline(F.array(*names)))
        .groupBy("model_id", "score")
        .agg(
            F.count_if("is_anomaly").alias("bad"),
            F.count_if(~F.col("is_anomaly")).alias("good"),
            F.count_if("flagged").alias("flagged"),
            F.count_if(F.col("flagged") & F.col("is_anomaly")).alias("hits"),
        )
        .withColumn("band", F.floor(F.col("score") * 1000))
    )
    lower = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_band = F.coalesce(F.sum("good").over(lower.partitionBy("model_id", "band").orderBy("score")), F.lit(0))
    bands = (
        counts.withColumn("won", F.col("bad") * (in_band + F.col("good") / 2))
        .groupBy("model_id", "band")
        .agg(*(F.sum(name).alias(name) for name in ("won", "bad", "good", "flagged", "hits")))
    )
    before = F.coalesce(F.sum("good").over(lower.partitionBy("model_id").orderBy("band")), F.lit(0))
    totals = (
        bands.withColumn("won", F.col("won") + F.col("bad") * before)
        .groupBy("model_id")
        .agg(*(F.sum(name).alias(name) for name in ("won", "bad", "good", "flagged", "hits")))
    )
    stored = spark.createDataFrame([(m.model_id, m.trained_at) for m in models], "model_id bigint, trained_at timestamp")
    return stored.join(totals, "model_id", "left").select(
        "model_id",
        "trained_at",
        F.try_divide("won", F.col("bad").cast("double") * F.col("good")).alias("auc"),
        F.try_divide("hits", "flagged").alias("precision"),
        F.try_divide("hits", "bad").alias("recall"),
    )
