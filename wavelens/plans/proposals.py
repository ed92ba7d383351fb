"""Jobs that help to look after the archive: items for unmapped columns, and weights for comparable years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.recode import NA
from wavelens.names import DOMAIN_ITEM
from wavelens.operators.raking import rake
from wavelens.operators.suggest import suggest_items
from wavelens.plans.load import prepared_respondents
from wavelens.sources.tables import Archive


def suggest_item_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that unmapped header columns may hold, for an archivist to confirm."""
    archive = Archive(spark, base_dir)
    return suggest_items(archive.file_columns, archive.codebook)


def raked_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights with which every year has the same mix of sex and mother's education."""
    sex = F.when(F.col(DOMAIN_ITEM).isin(1, 2), F.col(DOMAIN_ITEM).cast("string")).otherwise(NA)
    rows = prepared_respondents(spark, base_dir).select("path", "case_no", "year", "weight", sex.alias("sex"), "momeduc")
    return rake(rows, "sex", "momeduc").drop("sex", "momeduc")
