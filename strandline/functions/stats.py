"""Student t tail probabilities without SciPy.

With v degrees of freedom and the angle a = atan(sqrt(v) / |t|), the two-sided
p-value is the integral of sin(x) ** (v - 1) from 0 to a, times twice the
density's constant.  The integrand is smooth, so Gauss-Legendre panels over the
range where it matters give it to about ten digits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)

#: Below exp(-NEGLIGIBLE) of its largest value the integrand is left out.
NEGLIGIBLE = 45.0


def _tail(t: float, dof: float, panels: int) -> float:
    top = math.atan2(math.sqrt(dof), abs(t))
    power = dof - 1.0
    peak = math.log(math.sin(top))
    bottom = math.asin(math.exp(peak - NEGLIGIBLE / power)) if power > 0 else 0.0
    edges = np.linspace(bottom, top, panels + 1)
    half = np.diff(edges)[:, None] / 2
    angles = edges[:-1, None] + half * (1 + _NODES)
    area = float((half * _WEIGHTS * np.exp(power * (np.log(np.sin(angles)) - peak))).sum())
    constant = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(math.pi) / 2
    return 2 * area * math.exp(constant + power * peak)


def student_t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` >= 1 degrees of freedom.

    Raises ArithmeticError if a finer division of the range changes the result.
    """
    rough, fine = _tail(t, dof, 24), _tail(t, dof, 48)
    if abs(rough - fine) > 1e-9 * fine:
        raise ArithmeticError(f"the p-value of t = {t} with {dof} degrees of freedom did not converge")
    return min(fine, 1.0)


def two_sided_p_values(t: pd.Series, dof: pd.Series) -> pd.Series:
    """P-values of a batch; NULL where t or the degrees of freedom are missing or not finite."""
    pairs = zip(t.to_numpy(dtype=float, na_value=np.nan), dof.to_numpy(dtype=float, na_value=np.nan), strict=True)
    values = [student_t_two_sided_p(a, b) if math.isfinite(a) and math.isfinite(b) and b >= 1 else None for a, b in pairs]
    return pd.Series(values, dtype="float64")


def t_test_p_value(t: Column, dof: Column) -> Column:
    """Two-sided p-value column; NULL where t or the degrees of freedom are missing."""
    udf = F.pandas_udf(two_sided_p_values, DoubleType())
    return F.when(t.isNotNull() & dof.isNotNull() & (dof > 0), udf(t.cast("double"), dof.cast("double")))
