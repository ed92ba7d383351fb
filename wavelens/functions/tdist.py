"""Student t quantiles for confidence intervals.

Spark has no t distribution, so the two-sided multiplier is found by
inverting the distribution function.  With t = sqrt(df) * tan(theta),

    P(0 < T < t) = G / sqrt(pi) * integral of cos(u)^(df - 1) for u from 0 to theta,
    G = gamma((df + 1) / 2) / gamma(df / 2).

The integral is concave in theta, so Newton steps that start at zero climb to
the answer without passing it, and the integrand stays smooth all the way,
whatever the degrees of freedom.

The quantile is needed once per report (one number), so it runs as a Pandas
UDF on a one-row DataFrame and never touches respondent rows.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# The UDF below runs on executors; pickling this module by value ships its
# code with the UDF, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nodes and weights of Gauss-Legendre quadrature on [-1, 1].
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def _gamma_ratio(a: float) -> float:
    """gamma(a + 1/2) / gamma(a): its series at a + 1000, carried down by the recurrence."""
    k = np.arange(1000)
    b = a + 1000.0
    series = 1 - 1 / (8 * b) + 1 / (128 * b**2) + 5 / (1024 * b**3) - 21 / (32768 * b**4)
    return math.sqrt(b) * series * math.exp(-np.log1p(0.5 / (a + k)).sum())


def t_quantile(p: float, df: float | int | None) -> float | None:
    """The number t with P(T <= t) = p for Student's t on ``df`` degrees of freedom.

    ``df`` below 1 (or missing) gives None.  ``p`` must lie in (0.5, 1).
    """
    if df is None or (isinstance(df, float) and math.isnan(df)) or df < 1:
        return None
    n = float(df)
    scale = _gamma_ratio(n / 2.0) / math.sqrt(math.pi)

    def density(theta):
        return scale * np.exp((n - 1.0) * 0.5 * np.log1p(-np.sin(theta) ** 2))

    theta = 0.0
    for _ in range(200):
        below = 0.5 * theta * float(np.dot(_WEIGHTS, density(0.5 * theta * (_NODES + 1.0))))
        step = (p - 0.5 - below) / float(density(theta))
        theta += step
        if abs(step) <= 1e-15 * theta:
            break
    return math.tan(theta) * math.sqrt(n)


@F.pandas_udf(DoubleType())
def _t975_udf(df: pd.Series) -> pd.Series:
    return df.map(lambda v: t_quantile(0.975, None if pd.isna(v) else int(v))).astype("float64")


def t975(df: Column | str) -> Column:
    """Column expression: the 0.975 quantile of Student's t on ``df`` degrees of freedom."""
    c = F.col(df) if isinstance(df, str) else df
    return _t975_udf(c.cast("long"))
