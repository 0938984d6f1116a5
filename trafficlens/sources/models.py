"""The model store: detectors as Parquet tables, each new one committed by a manifest.

A data folder can bring models in three tables, which are only read:

* ``detector_models``  one row per model: parameters, sample size, cutoff
* ``forest_nodes``     one row per tree node
* ``category_codes``   one row per (feature, value) code

A model that is stored here gets a folder with its own nodes and codes, and then
``models/<model_id>.json``: its parameters and the name of that folder. That file is
created in one step and never replaced, so a model is visible whole or not
at all, and of two trainings that end at once each gets an id of its own.

The model with the latest ``trained_at`` is the current one; storing a newly
trained model therefore replaces the previous one for scoring while keeping
history for comparisons. Loading reads only data, never code.
"""

from __future__ import annotations

import json
import logging
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators.features import INLINE_LIMIT, Dictionaries
from trafficlens.operators.forest import NODE_SCHEMA, ForestArrays, ForestModel
from trafficlens.session import content_signature, list_files, path_exists, write_once
from trafficlens.sources import read_table, table_path

log = logging.getLogger("trafficlens")

MODELS = "detector_models"
NODES = "forest_nodes"
CODES = "category_codes"
COMMITTED = "models"

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("training_rows", T.LongType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("contamination", T.DoubleType()),
        T.StructField("cutoff", T.DoubleType()),
        T.StructField("random_state", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)

# A model table is tiny; refuse to pull more rows than this to the driver.
MAX_MODELS = 10_000


class NoModelError(RuntimeError):
    """Raised when a job needs a stored detector and the store has none."""


def _committed(spark: SparkSession, store_dir: str) -> list[int]:
    names = (name.removesuffix(".json") for name in list_files(spark, f"{store_dir}/{COMMITTED}"))
    return [int(name) for name in names if name.isdigit()]


def has_model(spark: SparkSession, store_dir: str) -> bool:
    if _committed(spark, store_dir):
        return True
    path = table_path(store_dir, MODELS)
    return path_exists(spark, path) and not spark.read.parquet(path).select("model_id").isEmpty()


def store_signature(spark: SparkSession, store_dir: str) -> tuple:
    """Changes whenever a model is added to the store."""
    given = (content_signature(spark, table_path(store_dir, name)) for name in (MODELS, NODES, CODES))
    return (*given, content_signature(spark, f"{store_dir}/{COMMITTED}"))


def list_models(spark: SparkSession, store_dir: str) -> list[Row]:
    """All stored model rows, newest first; ``folder`` holds a model's own tables, null if they are the given ones."""
    found = []
    path = table_path(store_dir, MODELS)
    if path_exists(spark, path):
        found.append(spark.read.parquet(path).select(*MODEL_SCHEMA.names).withColumn("folder", F.lit(None).cast("string")))
    if _committed(spark, store_dir):
        manifest = T.StructType([*MODEL_SCHEMA.fields, T.StructField("folder", T.StringType())])
        found.append(spark.read.schema(manifest).json(f"{store_dir}/{COMMITTED}/*.json"))
    if not found:
        return []
    newest = reduce(DataFrame.unionByName, found).orderBy(F.col("trained_at").desc(), F.col("model_id").desc())
    rows = newest.limit(MAX_MODELS + 1).collect()
    if len(rows) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} models in {store_dir}")
    seen, unique = set(), []
    for r in rows:
        if r["model_id"] not in seen:
            seen.add(r["model_id"])
            unique.append(r)
    return unique


def _model_tables(spark: SparkSession, store_dir: str, model: Row) -> tuple[DataFrame, DataFrame]:
    """The node rows and code rows of one listed model."""
    if model["folder"] is not None:
        folder = f"{store_dir}/{COMMITTED}/{model['folder']}"
        return read_table(spark, folder, NODES), read_table(spark, folder, CODES)
    own = F.col("model_id") == F.lit(model["model_id"])
    return read_table(spark, store_dir, NODES).filter(own), read_table(spark, store_dir, CODES).filter(own)


def model_nodes(spark: SparkSession, store_dir: str, model_id: int) -> DataFrame:
    """The stored tree nodes of one model."""
    model = next(row for row in list_models(spark, store_dir) if row["model_id"] == model_id)
    return _model_tables(spark, store_dir, model)[0].select(*NODE_SCHEMA.fieldNames())


def load_model(
    spark: SparkSession,
    store_dir: str,
    model_id: int | None = None,
    inline_limit: int = INLINE_LIMIT,
) -> ForestModel:
    """Load the current model (latest ``trained_at``), or the one named.

    A tree grown from ``sample_size`` rows to depth ``max_depth`` has at most
    ``min(2 * sample_size - 1, 2 ** (max_depth + 1) - 1)`` nodes; the node
    count is checked against that bound before the rows reach the driver.
    """
    models = list_models(spark, store_dir)
    if model_id is not None:
        models = [r for r in models if r["model_id"] == model_id]
    if not models:
        raise NoModelError(f"no stored model in {store_dir}")
    meta = models[0]
    mid = meta["model_id"]
    per_tree = min(2 * int(meta["sample_size"]) - 1, 2 ** (min(int(meta["max_depth"]), 40) + 1) - 1)
    bound = int(meta["n_trees"]) * per_tree
    nodes_df, codes = _model_tables(spark, store_dir, meta)
    nodes = nodes_df.select(*NODE_SCHEMA.fieldNames()).distinct().limit(bound + 1).toPandas()
    if len(nodes) > bound:
        raise ValueError(f"model {mid} has more nodes than its trees can hold")
    if nodes.duplicated(["tree_id", "node_id"]).any():
        raise ValueError(f"model {mid} has differing rows for one tree node")
    dictionaries = Dictionaries.from_table(codes, inline_limit=inline_limit)
    arrays = ForestArrays.from_nodes(nodes)
    return ForestModel(
        model_id=int(mid),
        arrays=arrays,
        nodes=nodes,
        dictionaries=dictionaries,
        sample_size=int(meta["sample_size"]),
        cutoff=float(meta["cutoff"]),
        n_trees=int(meta["n_trees"]),
        max_depth=int(meta["max_depth"]),
        contamination=float(meta["contamination"]),
        random_state=int(meta["random_state"]),
        training_rows=int(meta["training_rows"]),
        trained_at=meta["trained_at"],
        features=list(meta["features"]),
    )


def save_model(spark: SparkSession, model: ForestModel, store_dir: str) -> int:
    """Add a model to the store and return its id; it becomes the current model if it was trained last.

    A model without an id, or whose id the store has used, gets the next free one.
    """
    if model.cutoff is None:
        raise ValueError("a model must have a cutoff before it is stored")
    trained_at = model.trained_at or datetime.now()
    node_rows = [
        (
            int(r.tree_id),
            int(r.node_id),
            None if r.feature is None or r.feature != r.feature else int(r.feature),
            None if r.threshold is None or r.threshold != r.threshold else float(r.threshold),
            int(r.n_samples),
        )
        for r in model.nodes[NODE_SCHEMA.fieldNames()].astype(object).itertuples(index=False)
    ]
    folder = uuid.uuid4().hex
    own = f"{store_dir}/{COMMITTED}/{folder}"
    spark.createDataFrame(node_rows, NODE_SCHEMA).coalesce(1).write.parquet(table_path(own, NODES))
    codes = model.dictionaries.frame(spark).select("feature", "value", F.col("code").cast("int").alias("code"))
    codes.write.parquet(table_path(own, CODES))
    manifest = {
        "trained_at": trained_at.astimezone(timezone.utc).isoformat(),
        "training_rows": int(model.training_rows),
        "n_trees": int(model.n_trees),
        "sample_size": int(model.sample_size),
        "max_depth": int(model.max_depth),
        "contamination": float(model.contamination),
        "cutoff": float(model.cutoff),
        "random_state": int(model.random_state),
        "features": list(model.features),
        "folder": folder,
    }
    given = {row["model_id"] for row in list_models(spark, store_dir) if row["folder"] is None}
    number = model.model_id
    while True:
        used = given.union(_committed(spark, store_dir))
        if number is None or number in used:
            number = max(used, default=0) + 1
        if write_once(spark, f"{store_dir}/{COMMITTED}/{number}.json", json.dumps({"model_id": number} | manifest)):
            break
    model.model_id = number
    log.info("stored model %s in %s", number, store_dir)
    return number
