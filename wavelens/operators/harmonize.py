"""Harmonisation: from each file's own column names to one respondent schema.

Every yearly file names its columns differently.  For each file to open the
operators here decide which of its header columns to take (``select_any_of``),
whether it can be used at all (``require_weight``), and what each taken
column is called in the stacked table (``harmonize_columns``).  The cell
extract is then read once, keeping only those columns of only those files,
and folded into one wide row per respondent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.functions.codes import integer_text, item_column, path_part, whole_int
from wavelens.names import BATCH_COLUMN, ID_COLUMN, ID_SOURCES, MODE_COLUMN, WEIGHT_SOURCES

DESIGN_NAMES = (BATCH_COLUMN, *WEIGHT_SOURCES, MODE_COLUMN)


def header_names(file_columns: DataFrame) -> DataFrame:
    """Distinct (path, name) pairs of the file headers."""
    return file_columns.select("path", "name").distinct()


def select_any_of(files: DataFrame, firsts: DataFrame, file_columns: DataFrame) -> DataFrame:
    """For every file to open, each wanted name and whether its header has exactly that name.

    Wanted: the design columns (batch code, both weight names, mode) and the
    file's first mapping per variable.  The fixed names are attached with an
    ``explode`` of a literal array, so no join multiplies rows.
    """
    fixed = files.select("path", F.explode(F.array(*[F.lit(n) for n in DESIGN_NAMES])).alias("name"))
    mapped = firsts.join(files.select("path"), "path", "left_semi").select("path", F.col("varname").alias("name"))
    wanted = fixed.unionByName(mapped).distinct()
    header = header_names(file_columns).withColumn("present", F.lit(True))
    return wanted.join(header, ["path", "name"], "left").select(
        "path", "name", F.coalesce("present", F.lit(False)).alias("present")
    )


def weight_columns(files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Per file to open: the weight column its header offers (V5 before ARCHIVE_WT), or NULL."""
    names = header_names(file_columns).filter(F.col("name").isin(list(WEIGHT_SOURCES)))
    flags = names.groupBy("path").agg(
        F.max(F.col("name") == WEIGHT_SOURCES[0]).alias("_has_first"),
        F.max(F.col("name") == WEIGHT_SOURCES[1]).alias("_has_second"),
    )
    return files.join(flags, "path", "left").select(
        "path",
        "year",
        F.when(F.col("_has_first"), F.lit(WEIGHT_SOURCES[0]))
        .when(F.col("_has_second"), F.lit(WEIGHT_SOURCES[1]))
        .alias("weight_column"),
    )


def require_weight(files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Files that carry a weight column, with the column used."""
    return weight_columns(files, file_columns).filter(F.col("weight_column").isNotNull())


def skipped_files(files: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Files a load drops because their header has no weight column."""
    return (
        weight_columns(files, file_columns)
        .filter(F.col("weight_column").isNull())
        .select("path", "year", F.lit("no weight column").alias("reason"))
    )


def harmonize_columns(weighted: DataFrame, firsts: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Per usable file, the rename of each header column that has a canonical name.

    Design columns keep their names, the weight column becomes ``weight``, the
    respondent id ``V4``, and each other mapped variable present in the header
    ``IRN_<item>``; when two variables of a file map to the same item only the
    one with the lower ``seq`` is renamed.  Every source and every target is
    unique per file.
    """
    header = header_names(file_columns).withColumnRenamed("name", "source")
    design = weighted.select(
        "path",
        F.explode(
            F.array(
                F.struct(F.lit(BATCH_COLUMN).alias("source"), F.lit(BATCH_COLUMN).alias("target")),
                F.struct(F.lit(MODE_COLUMN).alias("source"), F.lit(MODE_COLUMN).alias("target")),
                F.struct(F.col("weight_column").alias("source"), F.lit("weight").alias("target")),
            )
        ).alias("_r"),
    ).select("path", "_r.source", "_r.target")
    design = design.join(header, ["path", "source"], "left_semi").unionByName(
        id_columns(weighted, file_columns).select("path", "source", "target")
    )
    items = (
        firsts.join(weighted.select("path"), "path", "left_semi")
        .select("path", F.col("varname").alias("source"), item_column("irn").alias("target"), "seq")
        .join(header, ["path", "source"], "left_semi")
        .join(design.select("path", "source"), ["path", "source"], "left_anti")
    )
    best = items.groupBy("path", "target").agg(F.min(F.struct("seq", "source")).alias("_b"))
    items = best.select("path", F.col("_b.source").alias("source"), "target")
    return design.unionByName(items)


def id_columns(weighted: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Per usable file with a respondent id: the rename of its id column, whichever of its names the file uses."""
    names = header_names(file_columns).filter(F.col("name").isin(list(ID_SOURCES)))
    rank = F.array_position(F.array(*[F.lit(n) for n in ID_SOURCES]), F.col("name"))
    first = names.groupBy("path").agg(F.min_by("name", rank).alias("source"))
    return first.join(weighted, "path").withColumn("target", F.lit(ID_COLUMN))


def _slotted(renames: DataFrame, targets: Sequence[str]) -> DataFrame:
    """The column map with each target as its 1-based position in ``targets`` (0: feeds nothing).

    The position is computed once per map row, so the per-cell aggregation
    compares integers instead of target names.
    """
    slot = F.coalesce(F.array_position(F.array(*[F.lit(t) for t in targets]), F.col("target")), F.lit(0))
    return renames.select("path", F.col("source").alias("varname"), slot.cast("int").alias("_slot"))


def respondent_rows(
    cells: DataFrame,
    renames: DataFrame,
    files: DataFrame,
    targets: Sequence[str],
) -> DataFrame:
    """Fold the cells of the taken columns into one wide row per (path, case_no).

    ``renames`` maps (path, source) to a canonical ``target`` (NULL for a
    column that is read but feeds nothing).  One hash aggregation keyed by the
    respondent does both jobs at once: for each target it keeps the value of
    the cell with the latest ``delivered_at`` (``max_by`` ignores rows of
    other targets, whose ordering is NULL).  The partial aggregation before
    the shuffle collapses a respondent's cells inside each task.
    The two metadata tables are left to the planner, which broadcasts them
    when their measured size is small.
    """
    mapped = cells.join(_slotted(renames, targets), ["path", "varname"], "inner")
    aggs = [
        F.max_by("value", F.when(F.col("_slot") == F.lit(i), F.col("delivered_at"))).alias(t)
        for i, t in enumerate(targets, start=1)
    ]
    wide = mapped.groupBy("path", "case_no").agg(*aggs)
    return wide.join(files.select("path", "year"), "path", "inner")


def finish_respondents(wide: DataFrame, item_targets: Sequence[str]) -> DataFrame:
    """Typed respondent columns: provenance, batch code as text, weight, mode and items."""
    return wide.select(
        "path",
        "case_no",
        path_part("path", 2).alias("study"),
        path_part("path", 3).alias("dataset"),
        F.col("year").cast("int").alias("year"),
        integer_text(BATCH_COLUMN).alias("V3"),
        *([integer_text(ID_COLUMN).cast("long").alias(ID_COLUMN)] if ID_COLUMN in wide.columns else []),
        F.col("weight").cast("double").alias("weight"),
        whole_int(MODE_COLUMN).alias("TABLET"),
        *[whole_int(t).alias(t) for t in item_targets],
    )


def latest_cells(cells: DataFrame, names: DataFrame, key: str = "varname") -> DataFrame:
    """Per respondent, ``latest``: the latest cell of each ``key`` as ``struct(key, value, delivered_at)``.

    ``names`` maps (path, varname) to ``key``.  Each file numbers its own keys, and
    a respondent's cells are folded into as many columns as the widest file
    needs.  So the shuffle carries a row for each respondent, not for each cell.
    A cell without a time has no value.
    """
    of_file = Window.partitionBy("path").orderBy(key)
    numbered = names.select("path", "varname", key).distinct().select("path", "varname", F.col(key).alias("_key"), F.dense_rank().over(of_file).alias("_slot"))
    keys = numbered.groupBy("path").agg(F.array_sort(F.collect_set("_key")).alias("_keys"))
    width = keys.agg(F.max(F.size("_keys"))).first()[0] or 1
    mapped = cells.join(numbered.drop("_key"), ["path", "varname"])
    # A bit for each key that has a cell, since one without a time leaves no other trace.
    aggs = [
        F.bit_or(F.when(F.expr("(_slot - 1) div 64") == k, F.expr("shiftleft(1L, _slot - 1)"))).alias(f"_seen{k}") for k in range(-(-width // 64))
    ]
    for i in range(1, width + 1):
        at = F.when(F.col("_slot") == i, F.col("delivered_at"))
        aggs += [F.max(at).alias(f"_at{i}"), F.max_by("value", at).alias(f"_v{i}")]
    wide = mapped.groupBy("path", "case_no").agg(*aggs).join(keys, "path")
    latest = [
        F.when(F.getbit(f"_seen{(i - 1) // 64}", F.lit((i - 1) % 64)) == 1, F.struct(
            F.get("_keys", F.lit(i - 1)).alias(key), F.col(f"_v{i}").alias("value"), F.col(f"_at{i}").alias("delivered_at")
        ))
        for i in range(1, width + 1)
    ]
    return wide.select("path", "case_no", F.array_compact(F.array(*latest)).alias("latest"))


def tag_provenance(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Study, dataset and year stamped on each respondent seen in the cells."""
    resp = cells.select("path", "case_no").distinct()
    return resp.join(files.select("path", "year"), "path", "inner").select(
        "path", "case_no", path_part("path", 2).alias("study"), path_part("path", 3).alias("dataset"), "year"
    )


def typed_value(target: str, raw: Column) -> Column:
    """A raw cell value converted to its respondent column type."""
    if target == BATCH_COLUMN:
        return integer_text(raw)
    if target == "weight":
        return raw.cast("double")
    return whole_int(raw)


def respondent_updates(
    cells: DataFrame,
    renames: DataFrame,
    files: DataFrame,
    targets: Sequence[str],
) -> DataFrame:
    """Per respondent and target, the latest cell as ``struct(delivered_at, value)``; NULL when no cell.

    Unlike :func:`respondent_rows` this keeps whether a cell arrived at all
    (a struct holding a NULL value differs from no struct), which a merge
    needs to tell "set to NULL" from "unchanged".  Time and value are
    aggregated apart, since Spark sorts all cells to aggregate structs; rows
    tied on the time are exact copies.
    """
    mapped = cells.join(_slotted(renames, targets), ["path", "varname"], "inner")
    aggs = []
    for i, _ in enumerate(targets, start=1):
        at = F.when(F.col("_slot") == F.lit(i), F.col("delivered_at"))
        aggs += [F.max(at).alias(f"_at{i}"), F.max_by("value", at).alias(f"_v{i}")]
    wide = mapped.groupBy("path", "case_no").agg(*aggs)
    cells_of = [
        F.when(F.col(f"_at{i}").isNotNull(), F.struct(F.col(f"_at{i}").alias("at"), F.col(f"_v{i}").alias("v"))).alias(t)
        for i, t in enumerate(targets, start=1)
    ]
    return wide.select("path", "case_no", *cells_of).join(files.select("path", "year"), "path", "inner")
