"""Loading: item numbers in, one harmonised row per respondent out.

``plan_load`` resolves the wanted items through the codebook and catalogue
to the files to open and the columns to take from each, and writes that
column map as a table.  The cell extract - the table that grows - is laid out
by data file; the wanted files of it are read once, joined to the map and
folded into respondents by one hash aggregation.  The planner knows the map's
size from its files and broadcasts it when small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.recode import derived_columns
from wavelens.names import BATCH_COLUMN, ID_COLUMN, MODE_COLUMN, REPORT_ITEMS, item_columns
from wavelens.operators.codebook import resolved_mappings
from wavelens.operators.harmonize import (
    finish_respondents,
    harmonize_columns,
    id_columns,
    require_weight,
    respondent_rows,
    select_any_of,
    skipped_files,
)
from wavelens.plans.extract import by_file, files_version
from wavelens.session import metadata_session, output_folder, run_folder
from wavelens.sources.tables import Archive

#: Most bytes of folded respondents that one task takes from the shuffle.  They grow to about eight times that in its memory.
FOLD_BYTES = 24 << 20
#: Parts of the extract whose respondents go to one partition of the shuffle.
FOLD_PARTS = 32


@dataclass
class LoadPlan:
    """Resolved metadata of one load: what to read and how to name it."""

    survey: str
    items: tuple[str, ...]
    weighted: DataFrame    # path, year, weight_column
    skipped: DataFrame     # path, year, reason
    colmap: DataFrame      # path, source, target (NULL target: read, feeds nothing)
    with_id: bool = False

    @property
    def item_targets(self) -> list[str]:
        return item_columns(self.items)

    @property
    def targets(self) -> list[str]:
        return [BATCH_COLUMN, *([ID_COLUMN] if self.with_id else []), "weight", MODE_COLUMN, *self.item_targets]


def resolve_columns(archive: Archive, survey: str, items: Sequence[str], with_id: bool = False) -> tuple[DataFrame, DataFrame]:
    """Lazy resolution: (column map with file year and weight column, skipped files)."""
    files, firsts, _ = resolved_mappings(archive.codebook, archive.waves, archive.data_files, survey, items)
    fc = archive.file_columns
    weighted = require_weight(files, fc)
    renames = harmonize_columns(weighted, firsts, fc)
    wanted = select_any_of(weighted.select("path", "year"), firsts, fc).filter("present")
    colmap = (
        wanted.join(renames.withColumnRenamed("source", "name"), ["path", "name"], "left")
        .join(weighted, "path", "inner")
        .select("path", F.col("name").alias("source"), "target", "year", "weight_column")
    )
    if with_id:
        colmap = colmap.unionByName(id_columns(weighted, fc)).distinct()
    return colmap, skipped_files(files, fc)


def plan_load(
    archive: Archive, survey: str = "8th", items: Sequence[str] = REPORT_ITEMS, with_id: bool = False
) -> LoadPlan:
    """Resolve items to files and columns, once: the result is written under the checkpoint folder and read back.

    ``with_id`` also takes the respondent id, where a file has one.
    """
    spark = archive.spark
    items = tuple(items)
    colmap, skipped = resolve_columns(Archive(metadata_session(spark), archive.base_dir), survey, items, with_id)
    out = run_folder(spark, f"load_plan_{survey}")
    colmap.withColumn("survey", F.lit(survey)).write.parquet(f"{out}/colmap")
    skipped.write.parquet(f"{out}/skipped")
    # All rows have this survey; the filter tells the planner that the map selects, so that it prunes the extract by it.
    written = spark.read.parquet(f"{out}/colmap").where(F.col("survey") == survey)
    return LoadPlan(
        survey=survey,
        items=items,
        weighted=written.select("path", "year", "weight_column").distinct(),
        skipped=spark.read.parquet(f"{out}/skipped"),
        colmap=written.select("path", "source", "target"),
        with_id=with_id,
    )


def wanted_cells(archive: Archive, plan: LoadPlan) -> DataFrame:
    """Extract rows of the taken columns of the usable files."""
    wanted = plan.colmap.select("path", F.col("source").alias("varname"))
    return archive.answers.join(wanted, ["path", "varname"], "left_semi")


def load_respondents(archive: Archive, plan: LoadPlan) -> DataFrame:
    """The harmonised respondent table of a resolved load (lazy)."""
    wide = respondent_rows(archive.answers, plan.colmap, plan.weighted, plan.targets)
    return finish_respondents(wide, plan.item_targets)


def add_derived(respondents: DataFrame) -> DataFrame:
    """Add every derived category and hour column the reports group by.

    One projection: the midpoints are computed in a first ``withColumns``
    and the blended video band reads them in the second.
    """
    cols = derived_columns()
    first = {k: v for k, v in cols.items() if k in ("hrsvideowd", "hrsvideowe")}
    rest = {k: v for k, v in cols.items() if k not in first}
    out = respondents.withColumns(first).withColumns(rest)
    return out.select(*respondents.columns, *cols.keys())


RESPONDENT_COLUMNS = [
    "path", "case_no", "study", "dataset", "year", "V3", "weight", "TABLET",
]


def folding_session(archive: Archive) -> SparkSession:
    """A session whose tasks fold respondents, and sort them by year, within their memory, however large the extract is.

    The shuffle gets more partitions as the extract gets more parts, and a task takes few of them at once.
    """
    spark = archive.spark
    folding = spark.newSession()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folding.conf.set("spark.sql.shuffle.partitions", str(max(partitions, len(archive.answers.inputFiles()) // FOLD_PARTS)))
    folding.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    folding.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(FOLD_BYTES))
    return folding


def stage_respondents(
    archive: Archive,
    out_dir: str,
    survey: str = "8th",
    items: Sequence[str] = REPORT_ITEMS,
    recode: bool = True,
    with_id: bool = False,
    damaged: DataFrame | None = None,
) -> DataFrame:
    """Write the respondent table (partitioned by year) and its skipped files, then read it back.

    The write replaces any earlier table in ``out_dir``.  Reading the written
    table back cuts the lineage: later reports scan compact Parquet and prune
    years by partition instead of re-running the load.  ``damaged`` lists
    files (``path``, ``reason``) whose reason for being skipped is known.
    """
    plan = plan_load(archive, survey, items, with_id)
    # A rebalanced year goes to few tasks, so it becomes few files; a large one is split.
    # Derived columns come after the shuffle, which would carry them otherwise.
    table = load_respondents(replace(archive, spark=folding_session(archive)), plan).hint("rebalance", "year")
    if recode:
        table = add_derived(table)
    table.write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/respondents")
    skipped = plan.skipped
    if damaged is not None:
        known = damaged.select("path", F.col("reason").alias("_known"))
        skipped = skipped.join(known, "path", "left").select("path", "year", F.coalesce("_known", "reason").alias("reason"))
    skipped.write.mode("overwrite").parquet(f"{out_dir}/skipped_files")
    return read_staged(archive.spark, out_dir, table.columns)


def read_staged(spark: SparkSession, out_dir: str, columns: Sequence[str]) -> DataFrame:
    """Read a staged respondent table back with its original column order."""
    back = spark.read.parquet(f"{out_dir}/respondents")
    return back.withColumn("year", F.col("year").cast("int")).select(*columns)


_STAGED: dict[tuple, tuple[str, list[str]]] = {}


def _prepared_key(spark: SparkSession, base_dir: str, survey: str, items: Sequence[str]) -> tuple:
    """What a staged table depends on: the session, the request, and the age and size of the archive's files."""
    base_dir = base_dir.rstrip("/")
    tables = [f"{base_dir}/{name}.parquet" for name in ("answers", "codebook", "data_files", "file_columns", "waves")]
    return (spark.sparkContext.applicationId, base_dir, survey, tuple(items), files_version(spark, *tables))


def prepared_skipped(spark: SparkSession, base_dir: str, survey: str = "8th", items: Sequence[str] = REPORT_ITEMS) -> DataFrame:
    """The files that the staged respondent table had to leave out."""
    prepared_respondents(spark, base_dir, survey, items)
    return spark.read.parquet(f"{_STAGED[_prepared_key(spark, base_dir, survey, items)][0]}/skipped_files")


def prepared_respondents(
    spark: SparkSession, base_dir: str, survey: str = "8th", items: Sequence[str] = REPORT_ITEMS
) -> DataFrame:
    """The recoded respondent table, loaded and written once per session and archive.

    Every report of a session reads the same staged table, so the extract is
    scanned once however many reports run.  When the archive's files change, the
    table is made anew.
    """
    key = _prepared_key(spark, base_dir, survey, items)
    if key not in _STAGED:
        out = run_folder(spark, f"respondents_{survey}")
        df = stage_respondents(by_file(Archive(spark, base_dir)), out, survey, items, recode=True)
        _STAGED[key] = (out, df.columns)
    out, columns = _STAGED[key]
    return read_staged(spark, out, columns)


def forget_prepared() -> None:
    """Drop the memo of staged respondent tables (the files stay where they are)."""
    _STAGED.clear()


def load_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Respondents of the 8th-grade survey for the report items, staged and read back."""
    archive = by_file(Archive(spark, base_dir))
    return stage_respondents(archive, f"{output_folder(spark, base_dir)}/items", recode=False)


def respondents_recoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analysis table that all reports read: loaded respondents plus every derived column, staged once."""
    return prepared_respondents(spark, base_dir)
