"""Straight stretches of a yearly series: where it changed its course, by the cheapest division."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Years that a stretch has at least, and what one more stretch must save, times the logarithm of the number of years.
LEAST_YEARS, PENALTY = 3, 3.0


def line(x: np.ndarray, y: np.ndarray, se: np.ndarray) -> tuple[float, float]:
    """Slope of the best straight line, points weighted by 1 / se^2, and the sum of its squared errors in units of se."""
    w = 1 / se**2
    dx, dy = x - np.average(x, weights=w), y - np.average(y, weights=w)
    slope = (w * dx * dy).sum() / (w * dx * dx).sum()
    return float(slope), float((w * (dy - slope * dx) ** 2).sum())


def divide(x: np.ndarray, y: np.ndarray, se: np.ndarray) -> list[tuple[int, int, float]]:
    """The cheapest division into stretches: first and last point, and slope, of each.

    The best division up to a point is the best one up to some earlier point and one
    more stretch, so each pair of points is fitted once.
    """
    best: list[tuple[float, int, float]] = [(0.0, 0, 0.0)]
    for end in range(1, len(x) + 1):
        options = [(math.inf, 0, 0.0)]
        for start in range(end - LEAST_YEARS + 1):
            if best[start][0] < math.inf:
                slope, error = line(x[start:end], y[start:end], se[start:end])
                options.append((best[start][0] + error + PENALTY * math.log(len(x)), start, slope))
        best.append(min(options))
    found, end = [], len(x)
    while end:
        _, start, slope = best[end]
        found.append((start, end - 1, slope))
        end = start
    return found[::-1]


def trend_stretches(points: DataFrame, series: list[str]) -> DataFrame:
    """The stretches of each series of ``year``, ``pct`` and ``se``: years, yearly change, and whether it ``turned``.

    Points without year, or at 0 or 1, where no error is known, are left
    out; a series needs ``LEAST_YEARS`` others.  A series has one point a year, so
    it fits in one task.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        found = divide(*(rows[c].to_numpy(np.float64) for c in ("year", "pct", "se"))) if len(rows) >= LEAST_YEARS else []
        years, slopes = rows["year"].tolist(), [x[2] for x in found]
        turned = [False, *(np.sign(a) != np.sign(b) for a, b in zip(slopes, slopes[1:], strict=False))][: len(found)]
        out = pd.DataFrame({
            "from_year": [years[a] for a, _, _ in found], "to_year": [years[b] for _, b, _ in found], "slope": slopes, "turned": turned,
        })
        for k, name in enumerate(series):
            out.insert(k, name, rows[name].iloc[0])
        return out

    known = points.where("year is not null and pct > 0 and pct < 1 and se > 0").select(*series, "year", "pct", "se")
    schema = ", ".join([*(f"{x} string" for x in series), "from_year int, to_year int, slope double, turned boolean"])
    return known.groupBy(*series).applyInPandas(fit, schema)
