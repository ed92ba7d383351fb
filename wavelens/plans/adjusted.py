"""Adjusted shares: what goes with agreement once all other circumstances are held equal.

A weighted logistic model explains agreement by the survey year and every
reported dimension.  The adjusted share of a category is the mean fitted
probability over all respondents, had each of them that category and kept all else.

Respondents with the same circumstances count as one row with their summed
weight, so the model's passes read combinations of categories, not people.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.codes import in_range
from wavelens.functions.recode import NA
from wavelens.names import QUESTIONS
from wavelens.plans.load import prepared_respondents
from wavelens.plans.reports import DIMENSION_REPORTS, domain
from wavelens.session import run_folder

DIMENSIONS = tuple(s.dimension for s in DIMENSION_REPORTS)
YEAR = "year"

#: Keeps rare categories near the mean: the loss gains PENALTY / 2 times each squared term.
PENALTY = 0.001


def combinations(respondents: DataFrame, item: str) -> DataFrame:
    """Valid answers of the domain per combination of categories and answer ``y``: rows ``n`` and weight ``w``."""
    weight = F.coalesce("weight", F.raise_error(F.lit("design has respondents with a NULL weight")).cast("double"))
    rows = respondents.filter(domain() & in_range(item, 1, 5))
    names = [F.coalesce(F.col(c).cast("string"), F.lit(NA)).alias(c) for c in (YEAR, *DIMENSIONS)]
    return rows.select(*names, (F.col(item) == 5).cast("double").alias("y"), weight.alias("w")).groupBy(
        YEAR, *DIMENSIONS, "y"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"))


def _categories(*variables: str) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in variables]))


def fitted_shares(combos: DataFrame) -> DataFrame:
    """(variable, value, adjusted_pct) of every category; ``combos`` is read several times.

    Where the answer never varies the share is that answer; without any weight it is null.
    """
    # One row per category and year: a list as long as the questionnaire, whatever the number of respondents.
    terms = [(r.variable, r.value) for r in combos.select(_categories(YEAR, *DIMENSIONS)).distinct().collect()]
    shown = [t for t in terms if t[0] != YEAR]
    schema = "variable string, value string, adjusted_pct double"
    answers = [r.y for r in combos.filter("w > 0").select("y").distinct().collect()]
    if len(answers) < 2:
        share = answers[0] if answers else None
        return combos.sparkSession.createDataFrame([(*t, share) for t in shown], schema)

    flags = F.array(*[(F.col(name) == value).cast("double") for name, value in terms])
    model = LogisticRegression(
        labelCol="y", weightCol="w", regParam=PENALTY, standardization=False, maxIter=1000, tol=1e-10
    ).fit(combos.select(array_to_vector(flags).alias("features"), "y", "w"))
    effect = dict(zip(terms, map(float, model.coefficients)))

    def own(variable: str) -> Column:
        pairs = [F.lit(x) for (name, value), e in effect.items() if name == variable for x in (value, e)]
        return F.create_map(*pairs)[F.col(variable)]

    scored = combos.select("w", *[own(v).alias(v) for v in (YEAR, *DIMENSIONS)])
    scored = scored.withColumn("odds", reduce(add, [F.col(v) for v in (YEAR, *DIMENSIONS)], F.lit(float(model.intercept))))

    def share(variable: str, value: str) -> Column:
        odds = F.col("odds") - F.col(variable) + F.lit(effect[variable, value])
        return F.sum(F.col("w") / (1 + F.exp(-odds))) / F.sum("w")

    means = scored.agg(*[share(*t).alias(f"s{i}") for i, t in enumerate(shown)])
    return means.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("variable"), F.lit(value).alias("value"), F.col(f"s{i}").alias("adjusted_pct"))
        for i, (name, value) in enumerate(shown)
    ]))) if shown else combos.sparkSession.createDataFrame([], schema)


def adjusted_shares(spark: SparkSession, respondents: DataFrame) -> DataFrame:
    """Per question and category: respondents, plain weighted share and adjusted share of full agreement."""
    parts = []
    for question, item in QUESTIONS:
        folder = run_folder(spark, f"combinations_{question}")
        combinations(respondents, item).write.parquet(folder)
        combos = spark.read.parquet(folder)
        plain = combos.select("y", "n", "w", _categories(*DIMENSIONS)).groupBy("variable", "value").agg(
            F.sum("n").alias("n"), F.try_divide(F.sum(F.col("w") * F.col("y")), F.sum("w")).alias("pct")
        )
        parts.append(plain.join(fitted_shares(combos), ["variable", "value"]).select(
            F.lit(question).alias("question"), "variable", "value", "n", "pct", "adjusted_pct"
        ))
    return reduce(DataFrame.unionByName, parts)


def adjusted_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which circumstances go with boys' agreement once all others are held equal."""
    return adjusted_shares(spark, prepared_respondents(spark, base_dir))
