"""Single-unit linear models trained by batch passes over a distributed table.

Input rows hold ``features`` (an array of doubles) and a numeric target.  Each
epoch is one grouped aggregate that sums the update over all rows, so rows
never leave their executors; only the few coefficients travel.  Least squares
is solved exactly from one pass of sufficient statistics (the normal
equations).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.activations import get_activation
from strandline.functions.losses import get_loss


def _dimension(df: DataFrame) -> int:
    return int(df.select(F.max(F.size("features"))).first()[0])


def _score(bias: float, weights: np.ndarray) -> Column:
    z = F.lit(float(bias))
    for j, w in enumerate(weights):
        z = z + F.lit(float(w)) * F.col("features")[j]
    return z


def _perceptron_sums(block: dict, bias: float, weights: np.ndarray) -> np.ndarray:
    """Summed ``(prediction - y)`` and ``(prediction - y) * x`` of one block, then its error count."""
    x, y = block["x"], block["y"][:, 0]
    miss = np.sign(bias + x @ weights) - y
    return np.concatenate([[miss.sum()], miss @ x, [np.count_nonzero(miss)]])


def fit_perceptron(df: DataFrame, target: str = "y", epochs: int = 1000) -> dict:
    """Batch perceptron predicting ``sign(b + w.x)`` on -1/+1 targets, from zero.

    Each epoch subtracts the summed ``(prediction - y) * x`` (and ``prediction - y``
    from the bias); training stops after an epoch that changes nothing, or after
    ``epochs`` epochs (0 means no cap).  Each epoch is one small job over the
    rows cached as NumPy blocks.
    """
    from strandline.operators.network import TrainingBlocks

    rows = df.select(
        F.lit(1).alias("member"),
        F.col("features").cast("array<double>").alias("features"),
        F.array(F.col(target).cast("double")).alias("target"),
        F.lit(1.0).alias("weight"),
        F.lit(True).alias("train"),
    )
    blocks = TrainingBlocks(rows, "perceptron")
    dim = _dimension(df)
    b, w = 0.0, np.zeros(dim)
    run = 0

    def add(a, c):
        return c if a is None else (a if c is None else a + c)

    while epochs == 0 or run < epochs:
        run += 1
        sums = blocks.aggregate(lambda blk, b=b, w=w: _perceptron_sums(blk, b, w), None, add)
        step_b, step_w = sums[0], sums[1 : 1 + dim]
        if step_b == 0 and not step_w.any():
            break
        b, w = b - step_b, w - step_w
    final = blocks.aggregate(lambda blk: _perceptron_sums(blk, b, w), None, add)
    blocks.unpersist()
    return {"bias": float(b), "weights": [float(v) for v in w], "epochs_run": run, "training_errors": int(final[-1])}


def fit_least_squares(df: DataFrame, target: str = "target") -> dict:
    """Exact unregularised least squares ``b + w.x`` from one pass of ``X'X`` and ``X'y``."""
    dim = _dimension(df)
    cols = [F.lit(1.0)] + [F.col("features")[j] for j in range(dim)]
    y = F.col(target).cast("double")
    aggs = []
    for i in range(dim + 1):
        for j in range(i, dim + 1):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
    sums = df.agg(*aggs).first()
    xtx = np.zeros((dim + 1, dim + 1))
    xty = np.zeros(dim + 1)
    for i in range(dim + 1):
        for j in range(i, dim + 1):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"]
        xty[i] = sums[f"xy_{i}"]
    coef = np.linalg.solve(xtx, xty)
    return {"bias": float(coef[0]), "weights": [float(v) for v in coef[1:]]}


def fit_neuron(
    df: DataFrame,
    target: str = "y",
    activation: str | Callable[[Column], Column] = "linear",
    loss: str | Callable[[Column, Column], Column] = "mean_squared_error",
    epochs: int = 800,
    alpha: float = 0.001,
    delta: float = 0.001,
) -> dict:
    """One neuron ``activation(b + w.x)`` trained by batch gradient descent from zero.

    Named activations and losses run on cached NumPy blocks with exact
    gradients (see :class:`strandline.operators.network.TrainingBlocks`).  Any
    other column activation or loss works too: its slopes are central
    differences with step ``delta`` and each epoch is one aggregate.
    Returns the coefficients, ``final_loss`` (mean loss after training) and
    ``accuracy`` (share of rows where ``sign(b + w.x)`` equals the target).
    """
    if isinstance(activation, str) and isinstance(loss, str):
        return _fit_neuron_blocks(df, target, activation, loss, epochs, alpha)
    act = get_activation(activation)
    lossf = get_loss(loss)
    data = df.select("features", F.col(target).cast("double").alias("y")).cache()
    dim = _dimension(data)
    b, w = 0.0, np.zeros(dim)
    d = F.lit(float(delta))
    y = F.col("y")
    for _ in range(epochs):
        z = _score(b, w)
        p = act(z)
        dloss = (lossf(p + d, y) - lossf(p - d, y)) / (F.lit(2.0) * d)
        dact = (act(z + d) - act(z - d)) / (F.lit(2.0) * d)
        g = dloss * dact
        means = data.agg(F.avg(g).alias("b"), *[F.avg(g * F.col("features")[j]).alias(f"w{j}") for j in range(dim)]).first()
        b -= alpha * means["b"]
        w = w - alpha * np.array([means[f"w{j}"] for j in range(dim)])
    z = _score(b, w)
    summary = data.agg(
        F.avg(lossf(act(z), y)).alias("loss"), F.avg((F.signum(z) == y).cast("double")).alias("accuracy")
    ).first()
    data.unpersist()
    return {
        "bias": float(b),
        "weights": [float(v) for v in w],
        "final_loss": float(summary["loss"]),
        "accuracy": float(summary["accuracy"]),
    }


def _fit_neuron_blocks(df: DataFrame, target: str, activation: str, loss: str, epochs: int, alpha: float) -> dict:
    """Named activation and loss: exact gradients on cached NumPy blocks, one small job per epoch."""
    from strandline.operators.network import Network, TrainingBlocks

    rows = df.select(
        F.lit(1).alias("member"),
        F.col("features").cast("array<double>").alias("features"),
        F.array(F.col(target).cast("double")).alias("target"),
        F.lit(1.0).alias("weight"),
        F.lit(True).alias("train"),
    )
    blocks = TrainingBlocks(rows, "neuron")
    dim = _dimension(df)
    net = Network([(np.zeros((1, dim)), np.zeros(1), activation)])
    for _ in range(epochs):
        r = blocks.gradient_pass({1: net}, loss)[1]
        net = net.with_vector(net.vector() - alpha * r.gradient / r.train_weight)
    closing = blocks.gradient_pass({1: net}, loss, with_gradient=False)[1]
    blocks.unpersist()
    w, b, _ = net.layers[0]
    z = _score(float(b[0]), w[0])
    acc = df.agg(F.avg((F.signum(z) == F.col(target).cast("double")).cast("double"))).first()[0]
    return {
        "bias": float(b[0]),
        "weights": [float(v) for v in w[0]],
        "final_loss": closing.train_loss / closing.train_weight,
        "accuracy": float(acc),
    }


def fit_logistic(df: DataFrame, target: str = "label", epochs: int = 300, alpha: float = 1.0) -> dict:
    """Sigmoid with binary cross-entropy on 0/1 labels, batch gradient descent from zero.

    Accuracy counts rows where the probability is at least 0.5 exactly when the label is 1.
    """
    fitted = fit_neuron(df, target, "sigmoid", "binary_crossentropy", epochs, alpha)
    z = _score(fitted["bias"], np.array(fitted["weights"]))
    p = get_activation("sigmoid")(z)
    acc = df.agg(F.avg(((p >= 0.5) == (F.col(target) == 1)).cast("double"))).first()[0]
    fitted["accuracy"] = float(acc)
    return fitted
