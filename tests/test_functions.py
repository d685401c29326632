"""Activation, loss, softmax and hashing expressions against hand-worked values."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from strandline.functions import activations as act
from strandline.functions import losses
from strandline.functions.arrays import argmax, softmax
from strandline.functions.hashing import uniform
from strandline.operators import evaluation as ev

GRID = [-1000.0, -1.0, 0.0, 1.0, 1000.0]
EXPECTED = {
    "linear": [-1000, -1, 0, 1, 1000],
    "sign": [-1, -1, 0, 1, 1],
    "hard_tanh": [-1, -1, 0, 1, 1],
    "tanh": [-1, -0.761594, 0, 0.761594, 1],
    "softsign": [-0.999001, -0.5, 0, 0.5, 0.999001],
    "sigmoid": [0, 0.268941, 0.5, 0.731059, 1],
    "softplus": [0, 0.313262, 0.693147, 1.313262, 1000],
    "relu": [0, 0, 0, 1, 1000],
    "swish": [0, -0.268941, 0, 0.731059, 1000],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_activation_grid(spark, name):
    df = spark.createDataFrame([(GRID,)], "x array<double>")
    got = df.select(act.apply_to_array(F.col("x"), name).alias("y")).first().y
    assert [round(v, 6) for v in got] == [round(v, 6) for v in EXPECTED[name]]
    assert all(isinstance(v, float) for v in got)


def test_sign_and_hard_tanh_differ_at_half(spark):
    df = spark.createDataFrame([(0.5,)], "x double")
    r = df.select(act.sign(F.col("x")).alias("s"), act.hard_tanh(F.col("x")).alias("h")).first()
    assert (r.s, r.h) == (1.0, 0.5)


def test_hard_tanh_slope_at_one(spark):
    df = spark.createDataFrame([([1.0],)], "x array<double>")
    assert round(df.select(act.slopes_of_array(F.col("x"), "hard_tanh")).first()[0][0], 6) == 0.5


LOSS_GRID = [0.01, 0.1, 0.5, 0.9, 0.99]
LOSS_EXPECTED = {
    "mean_squared_error": [0.9801, 0.81, 0.25, 0.01, 0.0001],
    "mean_absolute_error": [0.99, 0.9, 0.5, 0.1, 0.01],
    "hinge": [0.99, 0.9, 0.5, 0.1, 0.01],
    "binary_crossentropy": [4.605170, 2.302585, 0.693147, 0.105361, 0.010050],
    "categorical_crossentropy": [4.605170, 2.302585, 0.693147, 0.105361, 0.010050],
}


@pytest.mark.parametrize("name", sorted(LOSS_EXPECTED))
def test_loss_grid(spark, name):
    df = spark.createDataFrame([([p], [1.0]) for p in LOSS_GRID], "p array<double>, y array<double>")
    got = [r[0] for r in df.select(losses.summed_loss(F.col("p"), F.col("y"), name)).collect()]
    assert [round(v, 6) for v in got] == [round(v, 6) for v in LOSS_EXPECTED[name]]


def test_cross_entropy_tangent_below_epsilon(spark):
    df = spark.createDataFrame([([0.0], [1.0])], "p array<double>, y array<double>")
    assert round(df.select(losses.summed_loss(F.col("p"), F.col("y"), "categorical_crossentropy")).first()[0], 6) == 10.210340


def test_softmax_is_shift_invariant(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [1001.0, 1002.0, 1003.0])], "a array<double>, b array<double>")
    r = df.select(softmax(F.col("a")).alias("a"), softmax(F.col("b")).alias("b")).first()
    assert abs(sum(r.a) - 1) < 1e-12 and all(abs(x - y) < 1e-12 for x, y in zip(r.a, r.b))


def test_soft_vote_is_not_majority(spark):
    preds = spark.createDataFrame(
        [(1, 7, [0.9, 0.1]), (2, 7, [0.4, 0.6]), (3, 7, [0.4, 0.6]), (1, 8, [0.5, 0.5])],
        "model_id int, id bigint, probability array<double>",
    )
    got = {r.id: r for r in ev.soft_vote(preds).collect()}
    assert [round(v, 6) for v in got[7].probability] == [0.566667, 0.433333]
    assert got[7].prediction == 0 and got[8].prediction == 0


def test_uniform_matches_known_value(spark):
    df = spark.createDataFrame([(7,)], "id bigint")
    assert df.select(uniform(42, "split", F.col("id"))).first()[0] == 4140033937978777 / 2**52


def test_argmax_first_on_ties(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],)], "p array<double>")
    assert df.select(argmax(F.col("p"))).first()[0] == 1
