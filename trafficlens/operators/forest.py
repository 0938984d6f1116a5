"""Isolation Forest: scoring stored trees and growing new ones on Spark.

Trees are stored as node rows: node ``i`` has children ``2i+1`` (values
``<= threshold``) and ``2i+2``; a leaf has a null feature. A row's path length
in one tree is the leaf depth plus ``c(leaf size)``, where ``c`` is the
average path length of an unsuccessful search in a binary search tree; the
score is ``2 ** (-mean path length / c(sample size))``, so higher is more
anomalous (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Scoring runs as a vectorised pandas UDF over Arrow batches: the whole batch
steps down each tree one level at a time without branches (leaves point to
themselves), with the node arrays broadcast once per executor. Growing runs
in parallel over tree ids with ``mapInPandas`` from a bounded, broadcast
sample pool (at most ``n_trees * max_samples`` rows), however large the
training table is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators.features import DEFAULT_FEATURES, Dictionaries

# Euler-Mascheroni constant, as used by the path-length normaliser.
EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("n_samples", T.IntegerType()),
    ]
)


def average_path_length(k):
    """``c(k)``: 0 for k <= 1, 1 for k == 2, else 2(ln(k-1)+gamma) - 2(k-1)/k."""
    k = np.asarray(k, dtype=np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        general = 2.0 * (np.log(k - 1.0) + EULER_GAMMA) - 2.0 * (k - 1.0) / k
    return np.where(k <= 1, 0.0, np.where(k == 2, 1.0, general))


@dataclass
class ForestArrays:
    """Compact node arrays of all trees, prepared for a branch-free walk.

    Nodes are stored once each, ordered by (tree, node id), so the two
    children of a split (ids 2i+1 and 2i+2) sit next to each other: ``child``
    holds the left child's position and the right one is the next. A leaf
    points to itself with threshold ``+inf``, so stepping from a leaf stays
    on it. ``roots`` holds each tree's root position; ``leaf_length`` holds
    depth + c(n_samples) at each node. Memory grows with the number of nodes,
    not with the depth.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    leaf_length: np.ndarray
    roots: np.ndarray
    max_depth: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> ForestArrays:
        if nodes.empty:
            raise ValueError("the forest has no nodes")
        tree_ids = np.sort(nodes["tree_id"].unique())
        tree_index = nodes["tree_id"].map({int(t): i for i, t in enumerate(tree_ids)}).to_numpy(dtype=np.int64)
        node_ids = nodes["node_id"].to_numpy(dtype=np.int64)
        if (node_ids < 0).any():
            raise ValueError("negative node id")
        span = int(node_ids.max()) * 2 + 3
        keys = tree_index * span + node_ids
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        if (np.diff(keys) == 0).any():
            raise ValueError("a node id repeats within a tree")
        feat = nodes["feature"].to_numpy(dtype=np.float64, na_value=np.nan)[order]
        thr = nodes["threshold"].to_numpy(dtype=np.float64, na_value=np.nan)[order]
        samples = nodes["n_samples"].to_numpy(dtype=np.float64)[order]
        ids = node_ids[order]
        tree_of = tree_index[order]
        is_split = ~np.isnan(feat)
        # A split without a threshold never satisfies "value <= threshold",
        # so every row goes right.
        thr = np.where(np.isnan(thr), -np.inf, thr)
        position = np.arange(len(keys), dtype=np.int64)
        left_keys = tree_of * span + 2 * ids + 1
        left = np.searchsorted(keys, left_keys)
        found = (left + 1 < len(keys)) & (keys[np.minimum(left, len(keys) - 1)] == left_keys)
        found &= keys[np.minimum(left + 1, len(keys) - 1)] == left_keys + 1
        if (is_split & ~found).any():
            raise ValueError("a split node is missing a child")
        root_keys = np.arange(len(tree_ids), dtype=np.int64) * span
        roots = np.searchsorted(keys, root_keys)
        if not (keys[np.minimum(roots, len(keys) - 1)] == root_keys).all():
            raise ValueError("a tree has no root node")
        depth = np.floor(np.log2(ids + 1.0))
        return cls(
            feature=np.where(is_split, feat, 0).astype(np.int64),
            threshold=np.where(is_split, thr, np.inf),
            child=np.where(is_split, left, position).astype(np.int64),
            leaf_length=depth + average_path_length(samples),
            roots=roots.astype(np.int64),
            max_depth=int(depth.max()),
        )


def _make_path_sum():
    """Vectorised walk of all trees for a batch; self-contained for shipping."""

    def path_sum(x: np.ndarray, feature, threshold, child, leaf_length, roots, steps: int) -> np.ndarray:
        n = x.shape[0]
        columns = np.ascontiguousarray(x.T).ravel()
        rows = np.arange(n, dtype=np.intp)
        offset = feature * n
        total = np.zeros(n, dtype=np.float64)
        for root in roots:
            node = np.full(n, root, dtype=np.intp)
            for _ in range(steps):
                node = child[node] + (columns[offset[node] + rows] > threshold[node])
            total += leaf_length[node]
        return total

    return path_sum


@dataclass
class ForestModel:
    """A stored detector: trees, dictionaries, cutoff and fitting parameters."""

    model_id: int | None  # None until the model is stored
    arrays: ForestArrays
    nodes: pd.DataFrame
    dictionaries: Dictionaries
    sample_size: int
    cutoff: float | None
    n_trees: int
    max_depth: int
    contamination: float = 0.1
    random_state: int = 42
    training_rows: int = 0
    trained_at: datetime | None = None
    features: list[str] | None = None

    def __post_init__(self):
        if self.features is None:
            self.features = list(DEFAULT_FEATURES)
        norm = float(average_path_length(self.sample_size))
        if norm <= 0:
            raise ValueError("a forest needs a sample size of at least two rows")
        self._norm = norm
        self._scorer = None

    def score_column(self, spark: SparkSession, inputs: list[Column]) -> Column:
        """Anomaly score of the five inputs, given in the model's feature order."""
        if self._scorer is None:
            arrays = self.arrays
            payload = spark.sparkContext.broadcast(
                (
                    arrays.feature,
                    arrays.threshold,
                    arrays.child,
                    arrays.leaf_length,
                    arrays.roots,
                    arrays.max_depth,
                    self._norm,
                )
            )
            path_sum = _make_path_sum()

            @F.pandas_udf("double")
            def forest_score(x0: pd.Series, x1: pd.Series, x2: pd.Series, x3: pd.Series, x4: pd.Series) -> pd.Series:
                feature, threshold, child, leaf_length, roots, steps, norm = payload.value
                x = np.column_stack([s.to_numpy(dtype=np.float64) for s in (x0, x1, x2, x3, x4)])
                total = path_sum(x, feature, threshold, child, leaf_length, roots, steps)
                return pd.Series(np.exp2(-(total / len(roots)) / norm))

            self._scorer = forest_score
        return self._scorer(*inputs)


def fit_forest(
    features: DataFrame,
    input_cols: list[str],
    n_trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    id_col: str = "packet_id",
) -> tuple[DataFrame, int, int]:
    """Grow ``n_trees`` isolation trees; returns (node rows, sample size, depth cap).

    Sampling is by hash rank, so it does not depend on partitioning. A pool
    of at most ``n_trees * max_samples`` rows with the smallest hash of
    ``(seed, id, features)`` is kept by a per-partition top-k; that bound
    holds however large the training table is, so the pool is checked,
    collected and broadcast. Trees are then grown in parallel, one
    ``mapInPandas`` task per slice of tree ids: each tree takes the
    ``m = min(max_samples, n)`` pool rows with the smallest hash of
    ``(seed, tree, id)`` and draws its split choices from a generator seeded
    with ``(seed, tree)``.
    """
    spark = features.sparkSession
    n = features.count()
    if n < 2:
        raise ValueError("an isolation forest needs at least two training rows")
    m = min(max_samples, n)
    depth_cap = int(math.ceil(math.log2(m)))
    pool_size = min(n, n_trees * m)
    x_cols = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(input_cols)]
    hashed = features.select(F.col(id_col).cast("bigint").alias("_tl_id"), *x_cols).withColumn(
        "_tl_h", F.xxhash64(F.lit(seed), F.col("_tl_id"), *[F.col(f"x{i}") for i in range(len(input_cols))])
    )
    pool = hashed.orderBy("_tl_h", "_tl_id").limit(pool_size).toPandas()
    if len(pool) > n_trees * max_samples:
        raise ValueError("training pool exceeds its bound")
    ids = pool["_tl_id"].to_numpy(dtype=np.int64)
    x = pool[[f"x{i}" for i in range(len(input_cols))]].to_numpy(dtype=np.float64)
    payload = spark.sparkContext.broadcast((ids, x))
    grow = _make_grower(payload, m, depth_cap, seed)
    slices = max(1, min(n_trees, spark.sparkContext.defaultParallelism))
    tree_ids = spark.range(0, n_trees, 1, numPartitions=slices).select(F.col("id").cast("int").alias("tree_id"))
    nodes = tree_ids.mapInPandas(grow, schema=NODE_SCHEMA)
    return nodes, m, depth_cap


def _make_grower(payload, m: int, depth_cap: int, seed: int):
    """Per-task tree growing for ``mapInPandas``; self-contained for shipping."""
    mask = np.uint64(0xFFFFFFFFFFFFFFFF)

    def mix(v):
        with np.errstate(over="ignore"):
            v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            return (v ^ (v >> np.uint64(31))) & mask

    def sample(ids, tree_id):
        with np.errstate(over="ignore"):
            salt = mix(np.array([seed * 1_000_003 + tree_id], dtype=np.uint64))[0]
        keys = mix(ids.view(np.uint64) ^ salt)
        return np.lexsort((ids, keys))[:m]

    def grow_one(x, tree_id):
        rng = np.random.default_rng([seed, tree_id])
        out = []
        queue = [(0, np.arange(len(x)))]
        head = 0
        while head < len(queue):
            node_id, rows = queue[head]
            head += 1
            depth = int(math.floor(math.log2(node_id + 1)))
            part = x[rows]
            lo = part.min(axis=0)
            hi = part.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if depth >= depth_cap or len(rows) <= 1 or varying.size == 0:
                out.append((tree_id, node_id, None, None, len(rows)))
                continue
            f = int(varying[rng.integers(varying.size)])
            threshold = float(rng.uniform(lo[f], hi[f]))
            if threshold >= hi[f]:
                threshold = float(np.nextafter(hi[f], lo[f]))
            left = part[:, f] <= threshold
            out.append((tree_id, node_id, f, threshold, len(rows)))
            queue.append((2 * node_id + 1, rows[left]))
            queue.append((2 * node_id + 2, rows[~left]))
        return out

    def grow(batches):
        ids, x = payload.value
        for batch in batches:
            rows = []
            for tree_id in batch["tree_id"].tolist():
                rows.extend(grow_one(x[sample(ids, int(tree_id))], int(tree_id)))
            frame = pd.DataFrame(rows, columns=["tree_id", "node_id", "feature", "threshold", "n_samples"])
            frame["feature"] = frame["feature"].astype("Int32")
            frame["threshold"] = frame["threshold"].astype("float64")
            yield frame

    return grow
