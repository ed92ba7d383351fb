"""Metadata jobs: the archive listing, catalogue and codebook resolved to files and columns.

Each function takes a session and an archive folder and returns the
DataFrame of one resolution step, for inspection and for tests.  They read
only the fixed-size metadata tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.names import REPORT_ITEMS
from wavelens.operators import codebook as cb
from wavelens.operators import harmonize as hz
from wavelens.sources.tables import Archive
from wavelens.sources.tables import scan_codebook as _scan_codebook
from wavelens.sources.tables import scan_wave_catalog as _scan_wave_catalog

SURVEY = "8th"


def _archive(spark: SparkSession, base_dir: str) -> Archive:
    return Archive(spark, base_dir)


def _mapped(a: Archive) -> DataFrame:
    dated = cb.join_codebook_waves(a.codebook, a.waves)
    return cb.join_items_files(cb.select_items(dated, SURVEY, REPORT_ITEMS), cb.scan_file_manifest(a.data_files))


def scan_file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable data files of the archive listing, first study folder per package only."""
    return cb.scan_file_manifest(_archive(spark, base_dir).data_files)


def scan_wave_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wave catalogue with declared types."""
    return _scan_wave_catalog(_archive(spark, base_dir))


def scan_codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """The codebook with its line order, item numbers as zero-padded text."""
    return _scan_codebook(_archive(spark, base_dir))


def build_dataset_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dataset folder code and folder of every catalogue entry."""
    return cb.build_dataset_path(_archive(spark, base_dir).waves)


def canonical_item_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-matching name and canonical item column of every codebook row."""
    return cb.canonical_item_name(_archive(spark, base_dir).codebook)


def join_codebook_waves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every codebook row dated with its catalogue year and survey."""
    a = _archive(spark, base_dir)
    return cb.join_codebook_waves(a.codebook, a.waves)


def sort_codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated codebook in (year, study, form) order, with its position."""
    a = _archive(spark, base_dir)
    return cb.sort_codebook(cb.join_codebook_waves(a.codebook, a.waves))


def select_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mappings of the report items in the 8th-grade survey."""
    a = _archive(spark, base_dir)
    return cb.select_items(cb.join_codebook_waves(a.codebook, a.waves), SURVEY, REPORT_ITEMS)


def join_items_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wanted mappings matched to their data files."""
    return _mapped(_archive(spark, base_dir))


def distinct_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per data file to open."""
    return cb.distinct_files(_mapped(_archive(spark, base_dir)))


def first_per_variable(spark: SparkSession, base_dir: str) -> DataFrame:
    """First mapping of each local variable within each file."""
    return cb.first_per_variable(_mapped(_archive(spark, base_dir)))


def join_file_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file to open with its ordered (varname, irn) list."""
    m = _mapped(_archive(spark, base_dir))
    return cb.join_file_variables(cb.distinct_files(m), cb.first_per_variable(m))


def select_any_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file to open, the wanted names and whether its header has them."""
    a = _archive(spark, base_dir)
    m = _mapped(a)
    return hz.select_any_of(cb.distinct_files(m), cb.first_per_variable(m), a.file_columns)


def require_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files to open that carry a weight column, with the column used."""
    a = _archive(spark, base_dir)
    return hz.require_weight(cb.distinct_files(_mapped(a)), a.file_columns)


def skipped_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files a load drops because they have no weight column."""
    a = _archive(spark, base_dir)
    return hz.skipped_files(cb.distinct_files(_mapped(a)), a.file_columns)


def harmonize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per usable file, the rename of its taken columns to canonical names."""
    a = _archive(spark, base_dir)
    m = _mapped(a)
    weighted = hz.require_weight(cb.distinct_files(m), a.file_columns)
    return hz.harmonize_columns(weighted, cb.first_per_variable(m), a.file_columns)


def read_wave_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest value of every wanted cell of the usable files."""
    from wavelens.plans.extract import by_file
    from wavelens.plans.load import plan_load

    a = by_file(_archive(spark, base_dir))
    names = plan_load(a).colmap.select("path", F.col("source").alias("varname"))
    return hz.latest_cells(a.answers, names).select("path", "case_no", F.inline("latest"))


def tag_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study, dataset and year of each respondent's file."""
    from wavelens.plans.extract import by_file
    from wavelens.plans.load import plan_load, wanted_cells

    a = by_file(_archive(spark, base_dir))
    plan = plan_load(a)
    cells = wanted_cells(a, plan)
    return hz.tag_provenance(cells, plan.weighted)
