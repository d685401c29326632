"""Networks as pipeline stages: fitted, saved, loaded, and scoring the same."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F
from strandline.operators.estimators import DenseNetwork, DenseNetworkModel


@pytest.fixture(scope="module")
def points(spark):
    """Two classes inside and outside a circle; made-up points."""
    rng = np.random.default_rng(1)
    rows = [(float(a), float(b), float(a * a + b * b > 0.5), "kept") for a, b in rng.uniform(-1, 1, (400, 2))]
    return spark.createDataFrame(rows, "a double, b double, label double, probability string")


def test_pipeline_round_trip(points, tmp_path):
    network = DenseNetwork(steps=[12, "tanh", 2, "softmax"], batchSize=16, maxIter=150, stepSize=0.5, featuresCol="scaled", probabilityCol="p")
    stages = [VectorAssembler(inputCols=["a", "b"], outputCol="features"), StandardScaler(inputCol="features", outputCol="scaled"), network]
    Pipeline(stages=stages).write().overwrite().save(str(tmp_path / "pipeline"))
    fitted = Pipeline.load(str(tmp_path / "pipeline")).fit(points)
    fitted.save(str(tmp_path / "fitted"))
    loaded = PipelineModel.load(str(tmp_path / "fitted"))
    one, two = (model.transform(points).select("a", "label", "prediction", "p", "probability").orderBy("a", "b").collect() for model in (fitted, loaded))
    assert one == two and len(loaded.stages[-1].losses) == 150
    assert loaded.stages[-1].losses[-1] < loaded.stages[-1].losses[0]
    assert np.mean([r.label == r.prediction for r in one]) > 0.93 and one[0].probability == "kept"


def test_numbers_and_nulls(points, tmp_path):
    """Real-valued targets with all rows in an update; rows without features get no prediction."""
    rows = points.select(F.when(F.col("a") > -0.9, F.array("a", "b")).alias("features"), (2 * F.col("a") - F.col("b")).alias("label"))
    model = DenseNetwork(steps=[1], loss="squared", maxIter=60, stepSize=0.5).fit(rows)
    model.save(str(tmp_path / "model"))
    for r in DenseNetworkModel.load(str(tmp_path / "model")).transform(rows).collect():
        assert r.prediction is None if r.features is None else abs(r.prediction - r.label) < 0.01


def test_no_rows(points):
    with pytest.raises(ValueError, match="no rows"):
        DenseNetwork().fit(points.select(F.array("a").alias("features"), "label").limit(0))
