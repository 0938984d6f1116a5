"""The detector as a ``pyspark.ml`` Estimator and Model.

``IsolationForest().fit(packets)`` learns dictionaries, trees and the cutoff;
``model.transform(packets)`` appends ``model_id``, ``anomaly_score``,
``prediction`` and ``status``. Models save to and load from the model store,
so they fit into ML pipelines and persistence.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from trafficlens.operators.detection import score_packets, train_model
from trafficlens.operators.forest import ForestModel
from trafficlens.sources.models import load_model, save_model


class _ForestParams(Params):
    numTrees = Param(Params._dummy(), "numTrees", "number of isolation trees", TypeConverters.toInt)
    maxSamples = Param(Params._dummy(), "maxSamples", "rows drawn per tree", TypeConverters.toInt)
    contamination = Param(
        Params._dummy(), "contamination", "share of training rows above the cutoff", TypeConverters.toFloat
    )
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)
    modelId = Param(Params._dummy(), "modelId", "id given to the fitted model", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(numTrees=100, maxSamples=256, contamination=0.1, seed=42, modelId=1)


class IsolationForest(Estimator, _ForestParams):
    """Unsupervised packet anomaly detector over parsed packet rows."""

    def __init__(self, numTrees: int = 100, maxSamples: int = 256, contamination: float = 0.1, seed: int = 42, modelId: int = 1):
        super().__init__()
        self._set(numTrees=numTrees, maxSamples=maxSamples, contamination=contamination, seed=seed, modelId=modelId)

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        forest, _ = train_model(
            dataset,
            model_id=self.getOrDefault(self.modelId),
            n_trees=self.getOrDefault(self.numTrees),
            max_samples=self.getOrDefault(self.maxSamples),
            contamination=self.getOrDefault(self.contamination),
            seed=self.getOrDefault(self.seed),
        )
        return IsolationForestModel(forest)


class IsolationForestModel(Model, MLWritable, MLReadable):
    """A fitted detector; ``transform`` scores packet rows without a shuffle."""

    def __init__(self, forest: ForestModel | None = None):
        super().__init__()
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score_packets(dataset, self.forest)

    def write(self) -> MLWriter:
        return _StoreWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StoreReader()


class _StoreWriter(MLWriter):
    def __init__(self, instance: IsolationForestModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        save_model(self.sparkSession, self.instance.forest, path)


class _StoreReader(MLReader):
    def load(self, path: str) -> IsolationForestModel:
        return IsolationForestModel(load_model(self.sparkSession, path))
