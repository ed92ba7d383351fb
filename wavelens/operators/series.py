"""Chart series: a long report regrouped as (question, value) series with their facts.

A series is one question and one category; its points are the yearly rows.
Every operator groups by the series key, so series spread over the cluster
like any other aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.functions.codes import percent_text

SERIES = ["question", "value"]

# Chart priority of the social-media categories, highest first in the legend;
# the stale key '1-5' of older chart pages denotes the '1-4' band.
SOCIAL_MEDIA_PRIORITY = {"NA": 1, "<1": 2, "5+": 3, "1-4": 4}
STALE_KEYS = {"1-5": "1-4"}

# Anchor years the charts annotate.
ANCHOR_YEARS = (2007, 2018)


def series_nest(report: DataFrame) -> DataFrame:
    """Each series' yearly (year, low, pct, upp) points, ascending by year."""
    return report.groupBy(*SERIES).agg(
        F.sort_array(F.collect_list(F.struct("year", "low", "pct", "upp"))).alias("points")
    )


def series_latest(report: DataFrame) -> DataFrame:
    """Latest year of each series and the estimate of that year's row (NULL stays NULL)."""
    return report.groupBy(*SERIES).agg(
        F.max("year").alias("latest_year"),
        F.max_by(F.struct("pct"), "year").getField("pct").alias("latest_pct"),
    )


def series_at_anchor(report: DataFrame, years: Sequence[int] = ANCHOR_YEARS) -> DataFrame:
    """Each series' estimate in each anchor year; NULL when the series has no such year."""
    return report.groupBy(*SERIES).agg(
        *[F.max(F.when(F.col("year") == F.lit(y), F.col("pct"))).alias(f"pct_{y}") for y in years]
    )


def series_peak(report: DataFrame) -> DataFrame:
    """Highest non-NULL estimate per question over every year and series."""
    return report.groupBy("question").agg(F.max("pct").alias("peak_pct"))


def series_order(report: DataFrame, priority: Mapping[str, int] = SOCIAL_MEDIA_PRIORITY) -> DataFrame:
    """Series of each question ranked by category priority, highest first; ties by value bytes."""
    keys = report.select(*SERIES).distinct()
    lookup = F.create_map(*[x for k, v in priority.items() for x in (F.lit(k), F.lit(v))])
    canon = F.create_map(*[x for k, v in STALE_KEYS.items() for x in (F.lit(k), F.lit(v))])
    value = F.coalesce(canon[F.col("value")], F.col("value"))
    ranked = keys.withColumn("priority", F.coalesce(lookup[value], F.lit(0)).cast("int"))
    order = Window.partitionBy("question").orderBy(F.desc("priority"), F.asc("value"))
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def series_select(report: DataFrame, hidden: Sequence[str] = ("1-4",), extremes: Sequence[str] = ("<1", "5+"),
                  baseline: str = "NA") -> DataFrame:
    """Series the chart shows: hidden categories dropped, the baseline unlabelled, extremes flagged."""
    keys = report.select(*SERIES).distinct().filter(~F.col("value").isin(list(hidden)))
    return keys.select(
        *SERIES,
        (F.col("value") != F.lit(baseline)).alias("labelled"),
        F.col("value").isin(list(extremes)).alias("extreme"),
    )


def label_text(display_text: DataFrame, kind: str, locale: str) -> DataFrame:
    """(code, text) for one kind and locale: trimmed text, smallest ``label_id`` per code."""
    rows = display_text.filter((F.col("kind") == F.lit(kind)) & (F.col("locale") == F.lit(locale)))
    best = rows.groupBy("code").agg(F.min(F.struct("label_id", "text")).alias("_b"))
    trimmed = F.regexp_replace(F.col("_b.text"), r"^\s+|\s+$", "")
    return best.select("code", trimmed.alias("text"))


def series_labels(report: DataFrame, display_text: DataFrame, locale: str = "en") -> DataFrame:
    """Display text of each series' question and category, falling back to the code itself.

    The label table has one row per code and kind (tens of rows); it is
    joined by key and the planner broadcasts it on its measured size.
    """
    keys = report.select(*SERIES).distinct()
    q = label_text(display_text, "question", locale).withColumnRenamed("code", "question").withColumnRenamed("text", "question_text")
    v = label_text(display_text, "category", locale).withColumnRenamed("code", "value").withColumnRenamed("text", "value_text")
    out = keys.join(q, "question", "left").join(v, "value", "left")
    return out.select(
        *SERIES,
        F.coalesce("question_text", "question").alias("question_text"),
        F.coalesce("value_text", "value").alias("value_text"),
    )


def chart_series_facts(report: DataFrame, display_text: DataFrame, locale: str = "en") -> DataFrame:
    """Per series: points, latest year and estimate, anchor-year estimates, peak and labels.

    Points, latest and anchor facts come from one aggregation per series; the
    peak is a per-question aggregate joined back by question.
    """
    per = report.groupBy(*SERIES).agg(
        F.sort_array(F.collect_list(F.struct("year", "low", "pct", "upp"))).alias("points"),
        F.max("year").alias("latest_year"),
        F.max_by(F.struct("pct"), "year").getField("pct").alias("latest_pct"),
        *[F.max(F.when(F.col("year") == F.lit(y), F.col("pct"))).alias(f"pct_{y}") for y in ANCHOR_YEARS],
    )
    peak = series_peak(report)
    q = label_text(display_text, "question", locale).select(F.col("code").alias("question"), F.col("text").alias("question_text"))
    out = per.join(peak, "question", "left").join(q, "question", "left")
    return out.select(
        *SERIES, "points", "latest_year", "latest_pct",
        *[f"pct_{y}" for y in ANCHOR_YEARS], "peak_pct",
        percent_text("latest_pct").alias("latest_label"),
        F.coalesce("question_text", "question").alias("question_text"),
    )
