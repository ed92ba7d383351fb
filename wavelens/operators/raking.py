"""Raking: adjust weights until the sample of every year has the same mix of two traits."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rounding that counts as equal, and rounds of adjustment after which a year is given up.
CLOSE, ROUNDS = 1e-12, 1_000_000


def factors(cells: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Positive factors for the rows and columns of a table that give it these row and column sums, or None if there are none.

    They exist if no set of rows needs more than the columns that it reaches can
    take, and a set that needs just as much has these columns to itself.
    """
    filled = cells > 0
    for size in range(1, len(rows)):
        for some in combinations(range(len(rows)), size):
            reached = filled[list(some)].any(0)
            spare = columns[reached].sum() - rows[list(some)].sum()
            shared = np.delete(filled, some, 0)[:, reached].any()
            if spare < -CLOSE * rows.sum() or spare < CLOSE * rows.sum() and shared:
                return None
    b = np.ones(len(columns))
    for _ in range(ROUNDS):
        a = rows / (cells @ b)
        b = columns / (a @ cells)
        if np.abs(a * (cells @ b) - rows).max() <= CLOSE * rows.sum():
            return a, b
    return None


def _year_factors(cells: Sequence, targets: Sequence) -> list[tuple[str, str, float]] | None:
    """The factor of each pair of categories with weight in one year."""
    whole, (first, second) = sum(x.weight for x in cells), [{x.category: x.share for x in targets if x.trait == k} for k in (0, 1)]
    a_names, b_names = sorted({x.first for x in cells}), sorted({x.second for x in cells})
    table = np.zeros((len(a_names), len(b_names)))
    for x in cells:
        table[a_names.index(x.first), b_names.index(x.second)] = x.weight / whole
    rows, columns = np.array([first[x] for x in a_names]), np.array([second[x] for x in b_names])
    found = factors(table, rows / rows.sum(), columns / columns.sum())
    if found is None:
        return None
    return [(x, y, float(found[0][i] * found[1][j])) for i, x in enumerate(a_names) for j, y in enumerate(b_names)]


def rake(rows: DataFrame, first: str, second: str, year: str = "year", weight: str = "weight") -> DataFrame:
    """The rows with ``raked_weight``: in each year, both traits have the shares that they have over all years.

    A trait that lacks a category in some year has the others scaled up there.  Each
    weight is multiplied by one factor for its year and first trait and one for its year and second
    trait.  A year in which no such factors exist gets null, as does a null weight; zero stays zero.
    The traits must not be null.

    The rows are read twice: to add up weights by year and pair of categories, and to adjust
    them.  Only the few sums are raked, a year at a time.
    """
    pair = [F.col(first).alias("first"), F.col(second).alias("second")]
    sums = rows.where(F.col(weight) > 0).groupBy(F.col(year).alias("year"), *pair).agg(F.sum(weight).alias("weight"))
    traits = F.array(*(F.struct(F.lit(k).alias("trait"), F.col(x).alias("category"), "weight") for k, x in enumerate(("first", "second"))))
    shares = sums.select(F.inline(traits)).groupBy("trait", "category").agg(F.sum("weight").alias("share"))
    targets = shares.agg(F.collect_list(F.struct("trait", "category", "share"))).scalar()
    years = sums.groupBy("year").agg(F.collect_list(F.struct("first", "second", "weight")).alias("cells"))
    solve = F.udf(_year_factors, "array<struct<first: string, second: string, factor: double>>", useArrow=False)
    solved = years.withColumn("targets", targets).select(
        F.col("year").alias("_year"), F.struct(solve("cells", "targets").alias("factors")).alias("_solved")
    )
    adjusted = rows.join(F.broadcast(solved), F.col(year).eqNullSafe(F.col("_year")), "left")
    own = F.filter("_solved.factors", lambda x: (x["first"] == F.col(first)) & (x["second"] == F.col(second)))
    # A weight of zero may have a pair of categories without factor.  It stays, unless its year can't be raked.
    can = F.col("_solved").isNull() | F.col("_solved.factors").isNotNull()
    factor = F.when(F.col(weight) == 0, F.when(can, 1.0)).otherwise(F.get(own, F.lit(0))["factor"])
    return adjusted.select(*rows.columns, (F.col(weight) * factor).alias("raked_weight"))
