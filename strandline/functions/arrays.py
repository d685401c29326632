"""Array helpers: stable softmax, first-maximum argmax, one-hot vectors, summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def softmax(scores: Column) -> Column:
    """exp(s - max s) / sum exp(s - max s), element order kept.

    Higher-order functions run element by element, so the maximum and the sum
    are computed once and passed in as repeated arrays rather than referenced
    inside the lambdas (which would recompute them for every element).
    """
    n = F.size(scores)
    shifted = F.zip_with(scores, F.array_repeat(F.array_max(scores), n), lambda s, m: F.exp(s.cast("double") - m))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, v: acc + v)
    return F.zip_with(shifted, F.array_repeat(total, n), lambda v, t: v / t)


def argmax(values: Column) -> Column:
    """0-based index of the largest element; the first one wins on ties."""
    return (F.array_position(values, F.array_max(values)) - F.lit(1)).cast("int")


def one_hot(label: Column, classes: int = 10) -> Column:
    """Array of ``classes`` doubles with 1.0 at index ``label``."""
    return F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda k: F.when(k == label, F.lit(1.0)).otherwise(F.lit(0.0)))


def array_mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v.cast("double"))
    return total / F.size(values)
