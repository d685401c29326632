"""Linear models recover known coefficients and separate separable classes."""

from __future__ import annotations

import numpy as np

from strandline.operators import linear
from strandline.plans import linear as plans


def test_least_squares_recovers_coefficients(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2))
    y = 0.5 + 2 * x[:, 0] - 3 * x[:, 1]
    df = spark.createDataFrame([(r.tolist(), float(t)) for r, t in zip(x, y)], "features array<double>, target double")
    fit = linear.fit_least_squares(df)
    assert abs(fit["bias"] - 0.5) < 1e-9 and np.allclose(fit["weights"], [2, -3])


def test_perceptron_separates_half_planes(spark, sf001):
    r = plans.fit_perceptron(spark, sf001).first()
    assert r.training_errors <= 0.02 * plans.binary_segments(spark, sf001).count()


def test_svm_and_logistic_beat_their_zero_start(spark, sf001):
    svm = plans.fit_linear_svm(spark, sf001).first()
    assert svm.final_loss < 1 and svm.accuracy >= 0.85
    logit = plans.fit_logistic_regression(spark, sf001).first()
    assert logit.final_loss < np.log(2) and logit.accuracy >= 0.85


def test_column_and_block_neurons_agree(spark, sf001):
    data = plans.binary_segments(spark, sf001).limit(100)
    fast = linear.fit_neuron(data, "y", "tanh", "mean_squared_error", epochs=5, alpha=0.1)
    from strandline.functions import activations, losses

    slow = linear.fit_neuron(data, "y", activations.tanh, losses.mean_squared_error, epochs=5, alpha=0.1)
    assert abs(fast["bias"] - slow["bias"]) < 1e-4
    assert np.allclose(fast["weights"], slow["weights"], atol=1e-4)
