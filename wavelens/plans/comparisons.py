"""Comparisons between groups and years: the gender gap, change since the charts' anchor years, and what change comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.codes import in_codes, in_range
from wavelens.functions.recode import NA
from wavelens.functions.tdist import t975
from wavelens.names import DOMAIN_ITEM, QUESTIONS
from wavelens.operators.estimate import Measure, ratio_estimates
from wavelens.operators.series import ANCHOR_YEARS
from wavelens.plans.load import prepared_respondents
from wavelens.plans.reports import DIMENSION_REPORTS, REPORTS, TOP_BOX, TOP_TWO_BOX, domain, tidy_estimates

SERIES = ["variable", "value", "question"]


def gender_gaps(respondents: DataFrame) -> DataFrame:
    """Per year, question and agreement level: boys' and girls' shares and their gap with a 95% interval.

    Both groups are estimated in one pass, as parts of one domain with one
    ``df``.  They share no respondent, so the variance of the gap is the sum
    of theirs.  Years without rows of both groups are left out.
    """
    levels = [(q, item, label, codes) for q, item in QUESTIONS for label, codes in (TOP_BOX, TOP_TWO_BOX)]
    measures = [Measure(f"m{i}", in_codes(item, codes), in_range(item, 1, 5)) for i, (_, item, _, codes) in enumerate(levels)]
    est = ratio_estimates(respondents, subset=in_codes(DOMAIN_ITEM, [1, 2]), keys=["year", DOMAIN_ITEM], measures=measures)
    long = est.select(
        "year", "df", F.col(DOMAIN_ITEM).alias("sex"),
        F.inline(F.array(*[
            F.struct(F.lit(q).alias("question"), F.lit(label).alias("value"), F.col(f"m{i}").alias("pct"), F.col(f"m{i}_se").alias("se"))
            for i, (q, _, label, _) in enumerate(levels)
        ])),
    )
    pairs = long.groupBy("year", "question", "value").agg(
        F.max(F.when(F.col("sex") == 1, F.col("pct"))).alias("boys"),
        F.max(F.when(F.col("sex") == 2, F.col("pct"))).alias("girls"),
        F.sqrt(F.sum(F.col("se") * F.col("se"))).alias("_se"),
        F.first("df").alias("_df"),
        F.count(F.lit(1)).alias("_groups"),
    )
    gap = F.col("girls") - F.col("boys")
    half = t975("_df") * F.col("_se")
    return pairs.filter("_groups = 2").select(
        "year", "question", "value", "boys", "girls", gap.alias("gap"), (gap - half).alias("low"), (gap + half).alias("upp")
    )


def change_since(estimates: DataFrame, anchors: tuple[int, ...] = ANCHOR_YEARS) -> DataFrame:
    """Per series and anchor year: its change up to the series' latest year, with a 95% interval.

    ``estimates`` holds one row per series and year with ``pct``, ``se`` and
    ``df``.  Years are independent strata, so their variances add up.
    ``direction`` tells a rise or fall from noise.  A series needs a row for
    the anchor year and one for a later year.
    """
    point = F.struct("year", "pct", "se")
    series = estimates.groupBy(*SERIES).agg(
        F.max_by(point, "year").alias("last"),
        F.first("df").alias("df"),
        *[F.max(F.when(F.col("year") == y, point)).alias(f"at_{y}") for y in anchors],
    )
    pairs = series.select(*SERIES, "df", "last", F.explode(F.array(*[f"at_{y}" for y in anchors])).alias("start"))
    change = F.col("last.pct") - F.col("start.pct")
    half = t975("df") * F.sqrt(F.col("last.se") * F.col("last.se") + F.col("start.se") * F.col("start.se"))
    out = pairs.filter("last.year > start.year").select(
        *SERIES, F.col("start.year").alias("from_year"), F.col("last.year").alias("to_year"),
        F.col("start.pct").alias("pct_from"), F.col("last.pct").alias("pct_to"),
        change.alias("change"), (change - half).alias("low"), (change + half).alias("upp"),
    )
    direction = F.when(F.col("low") > 0, "up").when(F.col("upp") < 0, "down").when(F.col("low").isNotNull(), "flat")
    return out.withColumn("direction", direction)


def change_parts(respondents: DataFrame) -> DataFrame:
    """Per dimension and question: the change of boys' agreement, parted by what it comes from.

    Agreement can rise because boys of the same circumstances agree more
    (``within``), or because circumstances that go with agreement became more
    common (``composition``); the two add up to ``change``.  Compared are the
    first and the last year in which the dimension is known, among respondents
    who gave their category and a valid answer.  A category that only one of
    the years has counts as composition.  A dimension known in one year only has no row.
    """
    weight = F.coalesce("weight", F.raise_error(F.lit("design has respondents with a NULL weight")).cast("double"))
    dimensions = F.array(*[F.struct(F.lit(s.variable).alias("variable"), F.col(s.dimension).alias("value")) for s in DIMENSION_REPORTS])
    questions = F.array(*[F.struct(F.lit(q).alias("question"), F.col(item).alias("code")) for q, item in QUESTIONS])
    rows = respondents.filter(domain() & F.col("year").isNotNull()).select("year", weight.alias("w"), dimensions.alias("d"), questions.alias("q"))
    rows = rows.select("year", "w", "q", F.inline("d")).filter(F.col("value") != NA).select("year", "w", "variable", "value", F.inline("q"))
    cells = rows.filter(in_range("code", 1, 5)).groupBy("variable", "question", "year", "value").agg(
        F.sum("w").alias("w"), F.sum(F.when(F.col("code") == 5, F.col("w")).otherwise(0.0)).alias("agree")
    )
    years = cells.filter("w > 0").groupBy("variable", "question", "year").agg(
        F.sum("w").alias("total"), F.map_from_entries(F.collect_list(F.struct("value", F.struct("w", "agree")))).alias("cells")
    )
    # A row per dimension, question and year by now, each with its few categories.
    ends = years.groupBy("variable", "question").agg(
        F.min_by(F.struct("year", "total", "cells"), "year").alias("a"), F.max_by(F.struct("year", "total", "cells"), "year").alias("b")
    ).filter("a.year < b.year")
    value = F.explode(F.array_union(F.map_keys("a.cells"), F.map_keys("b.cells"))).alias("value")
    pairs = ends.select("variable", "question", "a", "b", value)
    one, two = F.col("a.cells")[F.col("value")], F.col("b.cells")[F.col("value")]
    parts = pairs.select(
        "variable", "question", F.col("a.year").alias("from_year"), F.col("b.year").alias("to_year"),
        F.coalesce(one["w"] / F.col("a.total"), F.lit(0.0)).alias("size_a"), F.coalesce(two["w"] / F.col("b.total"), F.lit(0.0)).alias("size_b"),
        F.coalesce(one["agree"] / one["w"], two["agree"] / two["w"]).alias("pct_a"), F.coalesce(two["agree"] / two["w"], one["agree"] / one["w"]).alias("pct_b"),
    )
    summed = parts.groupBy("variable", "question", "from_year", "to_year").agg(
        F.sum(F.expr("size_a * pct_a")).alias("pct_from"),
        F.sum(F.expr("size_b * pct_b")).alias("pct_to"),
        F.sum(F.expr("(pct_b - pct_a) * (size_a + size_b) / 2")).alias("within"),
        F.sum(F.expr("(size_b - size_a) * (pct_a + pct_b) / 2")).alias("composition"),
    )
    return summed.select("variable", "question", "from_year", "to_year", "pct_from", "pct_to", F.expr("pct_to - pct_from").alias("change"), "within", "composition")


def cohort_changes(eighth: DataFrame, twelfth: DataFrame, grade: str = "IRN_24770") -> DataFrame:
    """Per question and cohort: boys' agreement in grades 8, 10 and 12, and its change with a 95% interval.

    ``eighth`` holds grades 8 and 10 (codes 1 and 2 of ``grade``), ``twelfth``
    grade 12.  A cohort is named for its year in grade 8, and needs boys in
    grades 8 and 12.  Each survey and year is a stratum of its own, so the variances add up.
    """
    level = F.when(F.col(grade) == 1, 8).when(F.col(grade) == 2, 10)
    columns = ["year", "weight", DOMAIN_ITEM, *(item for _, item in QUESTIONS)]
    rows = eighth.select(*columns, level.alias("grade"), F.lit("8th").alias("survey")).unionByName(
        twelfth.select(*columns, F.lit(12).alias("grade"), F.lit("12th").alias("survey"))
    ).withColumns({"stratum": F.struct("survey", "year"), "cohort": F.col("year") - F.col("grade") + 8})
    measures = [Measure(q, in_codes(item, [5]), in_range(item, 1, 5)) for q, item in QUESTIONS]
    ends = ratio_estimates(
        rows, subset=domain() & F.col("grade").isin(8, 12), keys=["cohort", "grade"], measures=measures, stratum="stratum"
    )
    long = ends.select("cohort", "grade", "df", F.inline(F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(q).alias("pct"), F.col(f"{q}_se").alias("se")) for q, _ in QUESTIONS
    ])))
    pairs = long.where("cohort is not null").groupBy("cohort", "question").agg(
        *[F.max(F.when(F.col("grade") == g, F.col("pct"))).alias(f"grade{g}") for g in (8, 12)],
        F.sqrt(F.sum(F.col("se") * F.col("se"))).alias("_se"), F.first("df").alias("_df"), F.count(F.lit(1)).alias("_ends"),
    ).where("_ends = 2")
    # Grade 10 lies between the two and has no part in the interval.
    answers = F.inline(F.array(*[F.struct(F.lit(q).alias("question"), F.col(item).alias("code")) for q, item in QUESTIONS]))
    middle = rows.where(domain() & (F.col("grade") == 10)).select("cohort", "weight", answers).where(in_range("code", 1, 5))
    middle = middle.groupBy("cohort", "question").agg(
        F.try_divide(F.sum(F.when(F.col("code") == 5, F.col("weight")).otherwise(0.0)), F.sum("weight")).alias("grade10")
    )
    change = F.col("grade12") - F.col("grade8")
    half = t975("_df") * F.col("_se")
    return pairs.join(middle, ["cohort", "question"], "left").select(
        "cohort", "question", "grade8", "grade10", "grade12",
        change.alias("change"), (change - half).alias("low"), (change + half).alias("upp"),
    )


def gender_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly gap between girls' and boys' agreement."""
    return gender_gaps(prepared_respondents(spark, base_dir))


def agreement_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every reported series moved between the charts' anchor years and its latest year."""
    return change_since(tidy_estimates(prepared_respondents(spark, base_dir), REPORTS))


def change_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether agreement changed within groups or because the groups' sizes did, per reported dimension."""
    return change_parts(prepared_respondents(spark, base_dir))


def cohort_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether boys of the same age group come to agree more or less between grade 8 and grade 12."""
    return cohort_changes(prepared_respondents(spark, base_dir), prepared_respondents(spark, base_dir, survey="12th"))
