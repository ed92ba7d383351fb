"""The trend reports: boys' agreement with equal job opportunity and equal pay.

Every report estimates, per survey year, the weighted share of respondents
in the domain (sex code 1) who agree with two statements - ``jobop`` (item
07950) and ``eqpay`` (item 07930) - among those with a valid answer (codes
1..5).  The overall report has two agreement levels (code 5, and codes 4-5);
the ten dimension reports split each year by one respondent category at the
top level only.

All eleven reports can be computed in **one pass**: each respondent row is
stacked once per report (a ``Generate`` inside the scan stage, never
shuffled), each stacked row carries its report's filter as a flag, and one
aggregation keyed by (report, year, flag, category) feeds the estimator of
:mod:`wavelens.operators.estimate` with ``scope = variable``, so every
report keeps its own stratum checks and degrees of freedom.  The result is
emitted directly in the tidy shape with ``inline``; no melt-and-pivot
shuffle is needed (the reshaping operators exist separately).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.codes import in_codes, in_range
from wavelens.functions.recode import NA
from wavelens.names import DOMAIN_ITEM, JOBOP_ITEM, QUESTIONS
from wavelens.operators.estimate import Measure, ratio_estimates
from wavelens.session import output_folder, run_folder
from wavelens.sources.report_csv import sink_report_csv

# Year through which the dimension reports keep the unsplit 'NA' baseline.
BASELINE_THROUGH = 2017

# Agreement levels: label and numerator codes (the denominator is codes 1..5).
TOP_BOX = ("Agree", (5,))
TOP_TWO_BOX = ("Mostly agree or agree", (4, 5))


@dataclass(frozen=True)
class ReportSpec:
    """One trend report.

    ``dimension`` is the category column (``None`` for the overall report,
    whose ``value`` is the agreement level); ``keep`` is ``'all'`` (the whole
    domain), ``'known'`` (drop the 'NA' category) or ``'known_or_baseline'``
    (drop 'NA' only after ``BASELINE_THROUGH``).
    """

    name: str
    variable: str
    dimension: str | None
    keep: str
    file: str
    levels: tuple[tuple[str, tuple[int, ...]], ...] = (TOP_BOX,)


REPORTS: tuple[ReportSpec, ...] = (
    ReportSpec("report_total", "total", None, "all", "gender-total.csv", (TOP_BOX, TOP_TWO_BOX)),
    ReportSpec("report_social_media", "hrssocmed", "hrssocmed", "known_or_baseline", "gender-socmed.csv"),
    ReportSpec("report_video", "video", "hrsvideo", "known_or_baseline", "gender-video.csv"),
    ReportSpec("report_gaming", "hrsgaming", "hrsgaming", "known_or_baseline", "gender-gaming.csv"),
    ReportSpec("report_hangout", "ofthang", "ofthang", "known", "gender-hanging.csv"),
    ReportSpec("report_dating", "oftdate", "oftdate", "known", "gender-dating.csv"),
    ReportSpec("report_father_present", "poppres", "poppres", "known", "gender-poppres.csv"),
    ReportSpec("report_mother_education", "momeduc", "momeduc", "known", "gender-momeduc.csv"),
    ReportSpec("report_talk_parents", "talkpar", "talkpar", "known", "gender-parent.csv"),
    ReportSpec("report_religion", "religimp", "religimp", "known", "gender-relig.csv"),
    ReportSpec("report_mode", "mode", "mode", "all", "gender-mode.csv"),
)

SPECS = {s.name: s for s in REPORTS}
DIMENSION_REPORTS = tuple(s for s in REPORTS if s.dimension is not None)

REPORT_COLUMNS = ["year", "variable", "value", "question", "N", "low", "pct", "upp"]
REPORT_SCHEMA = (
    "year int, variable string, value string, question string, N bigint, "
    "low double, pct double, upp double"
)


def domain() -> Column:
    """The analysis domain: sex code 1; a missing code is outside."""
    return in_codes(DOMAIN_ITEM, [1])


def keep_rows(keep: str, value: Column, year: Column) -> Column:
    """Category filter of a report on top of the domain."""
    if keep == "all":
        return F.lit(True)
    known = value != F.lit(NA)
    if keep == "known":
        return known
    if keep == "known_or_baseline":
        return known | (year <= F.lit(BASELINE_THROUGH))
    raise ValueError(f"unknown filter {keep!r}")


def _measures() -> list[tuple[str, str, str, Measure]]:
    """(question, level label, measure name, measure) for both questions and both levels."""
    out = []
    for q, item in QUESTIONS:
        for j, (label, codes) in enumerate((TOP_BOX, TOP_TWO_BOX)):
            name = f"m_{q}_{j}"
            out.append((q, label, name, Measure(name, in_codes(item, codes), in_range(item, 1, 5))))
    return out


def published_measures() -> list[Measure]:
    """The shares of both questions at both levels, as ratios to estimate."""
    return [m for *_, m in _measures()]


def stacked(rows: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """Each respondent once per report: (variable, value, in_report) plus the estimator inputs."""
    entries = []
    for s in specs:
        value = F.col(s.dimension) if s.dimension else F.lit(None).cast("string")
        keep = domain() & F.coalesce(keep_rows(s.keep, value, F.col("year")), F.lit(False))
        entries.append(
            F.struct(F.lit(s.variable).alias("variable"), value.alias("value"), keep.alias("in_report"))
        )
    return rows.select(
        "year", "weight", DOMAIN_ITEM, *[item for _, item in QUESTIONS], F.inline(F.array(*entries))
    )


def wide_estimates(rows: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """Per (variable, year, value): N, df and every measure's ratio and bounds."""
    return ratio_estimates(
        stacked(rows, specs),
        subset=F.col("in_report"),
        keys=["year", "value"],
        measures=published_measures(),
        count=in_range(JOBOP_ITEM, 1, 5),
        scope=["variable"],
    )


def tidy_estimates(rows: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """The tidy rows of several reports with their standard error ``se`` and report-wide ``df``, from one pass."""
    return tidy_rows(wide_estimates(rows, specs), specs)


def tidy_rows(wide: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """One row per question and level instead of a column for each.

    Each wide row (one per report, year and category) expands into one tidy
    row per question and agreement level its report publishes; the overall
    report's ``value`` is the level label.
    """
    names = {(q, label): name for q, label, name, _ in _measures()}
    entries = []
    for s in specs:
        for label, _ in s.levels:
            value = F.lit(label) if s.dimension is None else F.col("value")
            for q, _ in QUESTIONS:
                name = names[(q, label)]
                entries.append(
                    F.when(
                        F.col("variable") == F.lit(s.variable),
                        F.struct(
                            F.col("year"),
                            F.col("variable"),
                            value.alias("value"),
                            F.lit(q).alias("question"),
                            F.col("N"),
                            F.col(f"{name}_low").alias("low"),
                            F.col(name).alias("pct"),
                            F.col(f"{name}_upp").alias("upp"),
                            F.col(f"{name}_se").alias("se"),
                            F.col("df"),
                        ),
                    )
                )
    return wide.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))


def tidy_reports(rows: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """The tidy rows of several reports from one pass over the respondents."""
    return tidy_estimates(rows, specs).select(*REPORT_COLUMNS)


def report(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """One tidy report."""
    return tidy_reports(rows, [spec])


def sort_report(report_df: DataFrame) -> DataFrame:
    """Rows in published order with ``position`` 1..n (year, variable, value, question, bytes).

    A report is small by construction (years x categories x questions), so a
    single ordered window over it is cheap.
    """
    from pyspark.sql import Window

    order = Window.orderBy("year", "variable", "value", "question")
    return report_df.select(F.row_number().over(order).cast("long").alias("position"), *report_df.columns)


# ---------------------------------------------------------------- query jobs


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    from wavelens.plans.load import prepared_respondents

    return prepared_respondents(spark, base_dir)


def publish(spark: SparkSession, base_dir: str, rows: DataFrame, file: str) -> DataFrame:
    """Write a report as its CSV file in the archive's output folder and return its rows, worked out once."""
    stage = run_folder(spark, "report")
    rows.write.parquet(stage)
    rows = spark.read.parquet(stage)
    sink_report_csv(rows, f"{output_folder(spark, base_dir)}/{file}")
    return rows


def _job(name: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return publish(spark, base_dir, report(_prepared(spark, base_dir), SPECS[name]), SPECS[name].file)

    run.__name__ = name
    run.__doc__ = f"The {SPECS[name].variable!r} trend report over the prepared respondents, also written as a CSV file."
    return run


report_total = _job("report_total")
report_social_media = _job("report_social_media")
report_video = _job("report_video")
report_gaming = _job("report_gaming")
report_hangout = _job("report_hangout")
report_dating = _job("report_dating")
report_father_present = _job("report_father_present")
report_mother_education = _job("report_mother_education")
report_talk_parents = _job("report_talk_parents")
report_religion = _job("report_religion")
report_mode = _job("report_mode")


def reports_fused(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten dimension reports from one pass over the respondents."""
    return tidy_reports(_prepared(spark, base_dir), DIMENSION_REPORTS)


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eleven reports stacked into one long table (one pass, every row kept)."""
    return tidy_reports(_prepared(spark, base_dir), REPORTS)


# ------------------------------------------------------------ reference SQL

_KEEP_SQL = {
    "all": "TRUE",
    "known": "r.{dim} <> 'NA'",
    "known_or_baseline": "(r.{dim} <> 'NA' OR r.year <= " + str(BASELINE_THROUGH) + ")",
}


def report_sql(spec: ReportSpec) -> str:
    """Reference SQL of one trend report, over the archive tables."""
    from wavelens.plans.sqltext import recoded_sql, sql_file, with_relations

    levels = ", ".join(f"('{label}', {min(codes)})" for label, codes in spec.levels)
    value = "lv.label" if spec.dimension is None else f"r.{spec.dimension}"
    keep = _KEEP_SQL[spec.keep].format(dim=spec.dimension)
    body = sql_file("trend_report").format(variable=spec.variable, value=value, keep=keep, levels=levels)
    return with_relations(body, recoded=recoded_sql())


# -------------------------------------------------------------- reshaping jobs

_WIDE_MEASURES = ["jobop", "jobop_low", "jobop_upp", "eqpay", "eqpay_low", "eqpay_upp"]


def melt_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The religion wide estimate melted to one row per measure column."""
    from wavelens.operators.reshape import melt_estimates as melt
    from wavelens.plans.estimates import group_summary

    return melt(group_summary(spark, base_dir), ["year", "variable", "value", "N"], _WIDE_MEASURES)


def split_measure_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question and measure of each melted column name."""
    from wavelens.operators.reshape import split_measure_name as split

    return split(melt_estimates(spark, base_dir))


def pivot_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The melted religion estimate spread back into the tidy report shape."""
    from wavelens.operators.reshape import pivot_measures as pivot

    tidy = pivot(melt_estimates(spark, base_dir), ["year", "variable", "value", "N"])
    return tidy.select(*REPORT_COLUMNS)


def sort_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The video report in published order with its position."""
    return sort_report(report_video(spark, base_dir)).select("position", "year", "value", "question")


def report_total_12th(spark: SparkSession, base_dir: str) -> DataFrame:
    """The overall agreement report for the 12th-grade survey."""
    from wavelens.plans.load import prepared_respondents

    rows = report(prepared_respondents(spark, base_dir, survey="12th"), SPECS["report_total"])
    return publish(spark, base_dir, rows, "gender-total-12th.csv")
