"""Per-output losses and their sum over a prediction vector, as column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Loss = Callable[[Column, Column], Column]


def pseudo_log(x: Column, epsilon: float = 0.001) -> Column:
    """ln(x) for x >= epsilon, else the tangent line ln(eps) + (x - eps) / eps.

    The tangent keeps the loss finite and differentiable at and below zero.
    """
    eps = float(epsilon)
    return F.when(x >= F.lit(eps), F.log(x)).otherwise(F.lit(math.log(eps)) + (x - F.lit(eps)) / F.lit(eps))


def mean_squared_error(p: Column, y: Column) -> Column:
    return F.pow(p - y, F.lit(2.0))


def mean_absolute_error(p: Column, y: Column) -> Column:
    return F.abs(p - y)


def hinge(p: Column, y: Column) -> Column:
    margin = F.lit(1.0) - p * y
    return F.when(margin < 0, F.lit(0.0)).otherwise(margin)


def binary_crossentropy(p: Column, y: Column, epsilon: float = 0.0001) -> Column:
    return -y * pseudo_log(p, epsilon) - (F.lit(1.0) - y) * pseudo_log(F.lit(1.0) - p, epsilon)


def categorical_crossentropy(p: Column, y: Column, epsilon: float = 0.0001) -> Column:
    return -y * pseudo_log(p, epsilon)


LOSSES: dict[str, Loss] = {
    "mean_squared_error": mean_squared_error,
    "squared": mean_squared_error,
    "mean_absolute_error": mean_absolute_error,
    "absolute": mean_absolute_error,
    "hinge": hinge,
    "binary_crossentropy": binary_crossentropy,
    "categorical_crossentropy": categorical_crossentropy,
}


def get_loss(name_or_fn: str | Loss) -> Loss:
    if callable(name_or_fn):
        return name_or_fn
    try:
        return LOSSES[name_or_fn]
    except KeyError as exc:
        raise ValueError(f"unknown loss {name_or_fn!r}; choose from {sorted(LOSSES)}") from exc


def summed_loss(prediction: Column, target: Column, loss: str | Loss) -> Column:
    """Loss of a prediction vector against a target vector, summed over outputs."""
    fn = get_loss(loss)
    per_output = F.zip_with(prediction, target, lambda p, y: fn(p.cast("double"), y.cast("double")))
    return F.aggregate(per_output, F.lit(0.0), lambda acc, v: acc + v)
