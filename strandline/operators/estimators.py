"""Dense networks as a ``pyspark.ml`` estimator and model, for use in pipelines."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasProbabilityCol, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions import network_math as nm
from strandline.functions.arrays import argmax, one_hot
from strandline.operators import network as nw
from strandline.session import ship_package


class _NetworkParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasMaxIter, HasStepSize, HasSeed):
    steps = Param(Params._dummy(), "steps", "steps in any order: a number is a dense layer of so many units, a name an activation", TypeConverters.identity)
    loss = Param(Params._dummy(), "loss", "name of the loss", TypeConverters.toString)
    batchSize = Param(Params._dummy(), "batchSize", "rows of an update; 0 for all of them", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(steps=[10, "softmax"], loss="categorical_crossentropy", batchSize=0, maxIter=30, stepSize=0.3, seed=42)

    def classifies(self) -> bool:
        """Whether the outputs are the probabilities of classes."""
        return self.getOrDefault(self.steps)[-1] == "softmax"

    def _features(self, rows: DataFrame) -> Column:
        column = F.col(self.getFeaturesCol())
        return vector_to_array(column) if isinstance(rows.schema[self.getFeaturesCol()].dataType, VectorUDT) else column


class DenseNetwork(Estimator, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a network to a vector or array column of features.

    With ``softmax`` as the last step the label is a class from 0 on, else a number.  Parameters are
    given by name, as in ``DenseNetwork(steps=[20, "tanh", 3, "softmax"], maxIter=50)``.  Rows without a
    label or features are left out of training.
    """

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> DenseNetworkModel:
        steps, label, loss = self.getOrDefault(self.steps), F.col(self.getLabelCol()), self.getOrDefault(self.loss)
        outputs = [step for step in steps if not isinstance(step, str)][-1]
        target = one_hot(label.cast("int"), outputs) if self.classifies() else F.array(label.cast("double"))
        rows = dataset.select(self._features(dataset).alias("features"), F.when(label.isNotNull(), target).alias("target")).dropna()
        first = rows.select(F.size("features")).first()
        if first is None:
            raise ValueError("no rows to train on")
        network = nw.Network.of_steps(first[0], steps, self.getSeed())
        data = nw.training_table(rows)
        if size := self.getOrDefault(self.batchSize):
            network, losses = nw.fit_shuffled(data, network, self.getMaxIter(), self.getStepSize(), loss, size, self.getSeed())
        else:
            fitted, history = nw.fit_full_batch(data, {1: network}, self.getMaxIter(), self.getStepSize(), loss)
            network, losses = fitted[1], history.loss[1]
        return self._copyValues(DenseNetworkModel(network, losses))


class DenseNetworkModel(Model, _NetworkParams, MLWritable, MLReadable):
    """A fitted network; ``losses`` holds the mean training loss of every epoch."""

    def __init__(self, network: nw.Network | None = None, losses: list[float] | None = None):
        super().__init__()
        self.network, self.losses = network, losses or []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """All columns, and behind them the prediction; for classes also the probability of each."""
        ship_package(dataset.sparkSession)
        layers = self.network.layers

        @F.arrow_udf("array<double>")
        def outputs(features):
            import pyarrow as pa

            known = features.drop_null()
            found = nm.predict(layers, nw.matrix(known)) if len(known) else np.zeros((0, 1))
            ends = np.append(0, np.cumsum(features.is_valid().to_numpy(zero_copy_only=False)) * found.shape[1])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()), mask=features.is_null())

        found = outputs(self._features(dataset))
        if not self.classifies():
            return dataset.withColumn(self.getPredictionCol(), found[0])
        scored = dataset.withColumn(self.getProbabilityCol(), found)
        return scored.withColumn(self.getPredictionCol(), argmax(F.col(self.getProbabilityCol())).cast("double"))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: DenseNetworkModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"losses": self.model.losses})
        nw.save_networks(self.sparkSession, {1: self.model.network}, f"{path}/weights")


class _ModelReader(MLReader):
    def load(self, path: str) -> DenseNetworkModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = DenseNetworkModel(nw.load_networks(self.sparkSession.read.parquet(f"{path}/weights"))[1], metadata["losses"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
