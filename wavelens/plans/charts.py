"""Presentation jobs: chart series and the facts the charts state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavelens.operators import series as S
from wavelens.plans.reports import report_social_media, report_total
from wavelens.sources.tables import Archive


def series_nest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly points of each social-media series."""
    return S.series_nest(report_social_media(spark, base_dir))


def series_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest year and estimate of each social-media series."""
    return S.series_latest(report_social_media(spark, base_dir))


def series_at_anchor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall-report estimates in the anchor years."""
    return S.series_at_anchor(report_total(spark, base_dir))


def series_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest social-media estimate per question, hidden series included."""
    return S.series_peak(report_social_media(spark, base_dir))


def series_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Social-media series ranked by the chart's category priority."""
    return S.series_order(report_social_media(spark, base_dir))


def series_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Social-media series the chart shows, labels and extremes."""
    return S.series_select(report_social_media(spark, base_dir))


def series_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """English display text of each social-media series."""
    return S.series_labels(report_social_media(spark, base_dir), Archive(spark, base_dir).display_text)


def chart_series_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact the overall chart states, per series."""
    return S.chart_series_facts(report_total(spark, base_dir), Archive(spark, base_dir).display_text)
