"""The nine activation functions as Spark column expressions.

Each function maps a double column to a double column and stays inside
whole-stage codegen.  ``apply_to_array`` lifts any of them over an array
column with ``transform``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Activation = Callable[[Column], Column]


def linear(x: Column) -> Column:
    return x.cast("double")


def sign(x: Column) -> Column:
    return F.signum(x).cast("double")


def tanh(x: Column) -> Column:
    return F.tanh(x)


def hard_tanh(x: Column) -> Column:
    """x clamped to [-1, 1]; always a double."""
    return F.when(x < -1, F.lit(-1.0)).when(x > 1, F.lit(1.0)).otherwise(x.cast("double"))


def softsign(x: Column) -> Column:
    return x / (F.lit(1.0) + F.abs(x))


def sigmoid(x: Column) -> Column:
    """Logistic function, evaluated on the side that cannot overflow."""
    return F.when(x < 0, F.exp(x) / (F.lit(1.0) + F.exp(x))).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-x)))


def softplus(x: Column) -> Column:
    """ln(1 + e^x) in the stable form max(x, 0) + log1p(e^-|x|)."""
    return F.when(x > 0, x).otherwise(F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def relu(x: Column) -> Column:
    return F.when(x < 0, F.lit(0.0)).otherwise(x.cast("double"))


def swish(x: Column, beta: float = 1.0) -> Column:
    return x * sigmoid(F.lit(float(beta)) * x)


ACTIVATIONS: dict[str, Activation] = {
    "linear": linear,
    "sign": sign,
    "tanh": tanh,
    "hard_tanh": hard_tanh,
    "softsign": softsign,
    "sigmoid": sigmoid,
    "softplus": softplus,
    "relu": relu,
    "swish": swish,
}


def get_activation(name_or_fn: str | Activation) -> Activation:
    if callable(name_or_fn):
        return name_or_fn
    try:
        return ACTIVATIONS[name_or_fn]
    except KeyError as exc:
        raise ValueError(f"unknown activation {name_or_fn!r}; choose from {sorted(ACTIVATIONS)}") from exc


def apply_to_array(values: Column, activation: str | Activation) -> Column:
    """Apply an activation to every element of an array column, keeping order."""
    fn = get_activation(activation)
    return F.transform(values, lambda v: fn(v.cast("double")))


def slope(fn: Activation, x: Column, delta: float = 0.001) -> Column:
    """Central difference (f(x + d) - f(x - d)) / (2 d)."""
    d = F.lit(float(delta))
    return (fn(x + d) - fn(x - d)) / (F.lit(2.0) * d)


def slopes_of_array(values: Column, activation: str | Activation, delta: float = 0.001) -> Column:
    """Numerical slope of an activation at every element of an array column."""
    fn = get_activation(activation)
    return F.transform(values, lambda v: slope(fn, v.cast("double"), delta))
