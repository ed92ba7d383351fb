"""Jobs on all published reports together: errors from redrawn samples, and changes of course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.codes import in_codes, in_range
from wavelens.names import QUESTIONS
from wavelens.operators.redraw import redrawn_shares
from wavelens.operators.segments import trend_stretches
from wavelens.plans.load import prepared_respondents
from wavelens.plans.reports import REPORTS, TOP_BOX, TOP_TWO_BOX, domain, keep_rows, tidy_estimates

SERIES = ["variable", "value", "question"]


def _group(variable: str | Column, value: Column) -> Column:
    """One text for a report's year and category; a null year or category is one of its own."""
    return F.to_json(F.struct(F.col("year").alias("y"), F.lit(variable).alias("r") if isinstance(variable, str) else variable.alias("r"), value.alias("v")))


def replicate_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every published share with its standard error by formula and from redrawn samples."""
    rows = prepared_respondents(spark, base_dir)
    groups = []
    for s in REPORTS:
        value = F.col(s.dimension) if s.dimension else F.lit(None).cast("string")
        groups.append(F.when(domain() & keep_rows(s.keep, value, F.col("year")), _group(s.variable, value)))
    levels = {label: codes for label, codes in (TOP_BOX, TOP_TWO_BOX)}
    measures = {
        f"{question}_{k}": F.when(in_range(item, 1, 5), in_codes(item, codes))
        for question, item in QUESTIONS for k, codes in enumerate(levels.values())
    }
    given = rows.select("path", "case_no", "weight", F.filter(F.array(*groups), lambda x: x.isNotNull()).alias("groups"), *(c.alias(n) for n, c in measures.items()))
    errors = redrawn_shares(given, "groups", list(measures), ["path", "case_no"])

    # The overall report's value is the level of agreement; all others are at the first level.
    level = F.when((F.col("variable") == "total") & (F.col("value") == TOP_TWO_BOX[0]), "1").otherwise("0")
    category = F.when(F.col("variable") != "total", F.col("value"))
    published = tidy_estimates(rows, REPORTS).select("year", *SERIES, "pct", "se").withColumns({
        "group": _group(F.col("variable"), category), "measure": F.concat_ws("_", "question", level),
    })
    found = published.join(errors, ["group", "measure"], "left")
    return found.select("year", *SERIES, "pct", "se", F.when(F.col("pct").isNotNull(), F.col("se_replicate")).alias("se_replicate"))


def trend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The years in which each published series changed its course, and its yearly change in between."""
    return trend_stretches(tidy_estimates(prepared_respondents(spark, base_dir), REPORTS), SERIES)
