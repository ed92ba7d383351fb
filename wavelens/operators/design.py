"""The survey design: stratum sizes over all respondents, and domains within it.

A domain is a subset of respondents analysed inside the full design: the
stratum sizes keep counting every respondent of the stratum, so the domain
filter must come after the design is declared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def survey_design(rows: DataFrame, stratum: str = "year", weight: str = "weight") -> DataFrame:
    """Per stratum: ``n_h`` (all rows, zero weights included) and the weight total.

    A NULL weight anywhere fails the job when the sizes are read.
    """
    sizes = rows.groupBy(stratum).agg(
        F.count(F.lit(1)).alias("n_h"),
        F.sum(weight).alias("total_weight"),
        F.count_if(F.col(weight).isNull()).alias("_null_w"),
    )
    checked = F.when(F.col("_null_w") > 0, F.raise_error(F.lit("design has respondents with a NULL weight")))
    return sizes.select(
        stratum,
        F.coalesce(checked.cast("long"), F.col("n_h")).alias("n_h"),
        "total_weight",
    )


def filter_domain(rows: DataFrame, subset: Column, sizes: DataFrame, stratum: str = "year") -> DataFrame:
    """Rows of the domain with their stratum's full size ``n_h`` attached.

    A NULL stratum matches itself.  The sizes table has one row per stratum; it is joined by key and left to
    the planner, which broadcasts it when its measured size is small.
    """
    sizes = sizes.select(F.col(stratum).alias("_stratum"), "n_h")
    inside = rows.filter(F.coalesce(subset, F.lit(False)))
    return inside.join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum")), "inner").drop("_stratum")
