"""Codebook resolution: which local columns of which data files hold the wanted items.

The archive is a tree ``package/study/dataset/file``.  The codebook maps a
(study, form, local variable) to a stable item number and the catalogue dates
each (study, form).  Resolving items to files is a chain of small joins over
these fixed-size metadata tables; only its result - the list of files to open
and the columns to take from each - drives the scan of the cell extract.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.functions.codes import ascii_upper, dataset_code, item_column


def list_archive(spark: SparkSession, root: str, content: bool = False) -> DataFrame:
    """List every file below ``root`` as relative ``path``, ``length`` and ``modified``.

    The ``binaryFile`` source reads a file only for its ``content`` column,
    which is left out unless asked for.
    """
    prefix = urlsplit(root).path.rstrip("/") + "/"
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return listing.select(
        F.regexp_replace(F.col("path"), r"^.*?" + _regex_escape(prefix), "").alias("path"),
        F.col("length"),
        F.col("modificationTime").alias("modified"),
        *(["content"] if content else []),
    )


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def scan_file_manifest(data_files: DataFrame) -> DataFrame:
    """One row per readable data file of an archive listing.

    Only paths of exactly four parts count.  Per package only the study
    folder that sorts first (byte order) is used; of its files, those whose
    name ends with ``.dta`` (case-sensitive; ``x.dta.bak`` is not a data file).
    """
    parts = data_files.select(
        "path", F.split("path", "/").alias("_parts")
    ).filter(F.size("_parts") == 4)
    parts = parts.select(
        "path",
        F.col("_parts")[0].alias("package"),
        F.col("_parts")[1].alias("study"),
        F.col("_parts")[2].alias("dataset"),
        F.col("_parts")[3].alias("file"),
    )
    first_study = parts.groupBy("package").agg(F.min("study").alias("study"))
    return (
        parts.join(first_study, ["package", "study"], "left_semi")
        .filter(F.col("file").endswith(".dta"))
        .select("path", "package", "study", "dataset", "file", F.lit("dta").alias("type"))
    )


def build_dataset_path(waves: DataFrame) -> DataFrame:
    """Each catalogue entry's dataset folder code and ``study/dataset`` folder."""
    ds = dataset_code("form")
    return waves.select("study", "form", ds.alias("dataset"), F.concat_ws("/", "study", ds).alias("folder"))


def canonical_item_name(codebook: DataFrame) -> DataFrame:
    """The file-matching (ASCII upper-cased) name and canonical item column of each mapping."""
    return codebook.select(
        "seq",
        ascii_upper("varname").alias("varname_upper"),
        item_column("irn").alias("column_name"),
    )


def unique_waves(waves: DataFrame) -> DataFrame:
    """One catalogue row per (study, form); exact copies collapse to one."""
    return waves.groupBy("study", "form").agg(
        F.min(F.struct("year", "survey")).alias("_w")
    ).select("study", "form", F.col("_w.year").alias("year"), F.col("_w.survey").alias("survey"))


def join_codebook_waves(codebook: DataFrame, waves: DataFrame) -> DataFrame:
    """Date every codebook row with its catalogue year and survey.

    A left join: codebook rows without a catalogue entry keep NULL year and
    survey.
    """
    return codebook.join(unique_waves(waves), ["study", "form"], "left").select(
        "seq", "study", "form", "varname", "irn", "vardesc", "year", "survey"
    )


def sort_codebook(dated: DataFrame) -> DataFrame:
    """The dated codebook with its order as ``position``: year (NULL last), study, form, seq.

    The codebook has a fixed size (thousands of rows), so one ordered window
    over it is cheap; the respondent data never goes through this.
    """
    order = Window.orderBy(F.asc_nulls_last("year"), F.asc("study"), F.asc("form"), F.asc("seq"))
    return dated.select(F.row_number().over(order).cast("long").alias("position"), "seq", "study", "form", "year")


def select_items(dated: DataFrame, survey: str, items: Sequence[str]) -> DataFrame:
    """Codebook mappings of the wanted items (exact text) for one survey, with their dataset code."""
    return dated.filter((F.col("survey") == F.lit(survey)) & F.col("irn").isin(list(items))).select(
        "seq", "year", "study", dataset_code("form").alias("dataset"), "varname", "irn"
    )


def join_items_files(items: DataFrame, manifest: DataFrame) -> DataFrame:
    """Wanted mappings matched to the data files they live in: one row per (path, seq)."""
    files = manifest.select("path", "study", "dataset")
    return files.join(items, ["study", "dataset"], "inner").select("path", "seq", "year", "varname", "irn")


def distinct_files(mapped: DataFrame) -> DataFrame:
    """One row per data file to open, with its earliest year and number of mappings."""
    return mapped.groupBy("path").agg(F.min("year").alias("year"), F.count("*").alias("n_mappings"))


def first_per_variable(mapped: DataFrame) -> DataFrame:
    """Per file and upper-cased variable name, the mapping with the smallest ``seq``."""
    upper = mapped.select("path", ascii_upper("varname").alias("varname"), "irn", "seq")
    best = upper.groupBy("path", "varname").agg(F.min(F.struct("seq", "irn")).alias("_b"))
    return best.select("path", "varname", F.col("_b.irn").alias("irn"), F.col("_b.seq").alias("seq"))


def join_file_variables(files: DataFrame, firsts: DataFrame) -> DataFrame:
    """Each file to open with its (varname, irn) list, ordered by varname."""
    lists = firsts.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("varname", "irn"))).alias("variables")
    )
    return files.join(lists, "path", "left").select(
        "path", "year", F.coalesce("variables", F.array().cast("array<struct<varname:string,irn:string>>")).alias("variables")
    )


def resolved_mappings(
    codebook: DataFrame, waves: DataFrame, data_files: DataFrame, survey: str, items: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The resolution chain: (files to open, first mapping per variable, manifest)."""
    manifest = scan_file_manifest(data_files)
    mapped = join_items_files(select_items(join_codebook_waves(codebook, waves), survey, items), manifest)
    return distinct_files(mapped), first_per_variable(mapped), manifest
