"""Streaming alarm for data files whose delivery stopped midway.

Each batch adds to a table which cells each respondent got in each delivery, and counts anew how
far the files that it touches had come at each of their deliveries.  Both
are written to a folder of the batch's own, so a batch repeated after a stop
replaces what it wrote before.  A file's latest counts say when it stood still.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.session import exists, run_folder
from wavelens.sources.tables import Archive
from wavelens.streaming.jobs import ANSWERS_FILES, cell_stream, marked_cells

QUIET_DAYS = 7


def arrivals(cells: DataFrame, header: DataFrame) -> DataFrame:
    """Which cells of a file's header each respondent got in each delivery; other cells only tell that there was one."""
    names = header.select("path", F.col("name").alias("varname"), "number")
    return marked_cells(cells, names).groupBy("path", "case_no", F.col("delivered_at").alias("at"), "block").agg(F.bit_or("bit").alias("cells"))


def progress(arrived: DataFrame) -> DataFrame:
    """Per file and time of a delivery: the cells and the respondents that had come by then.

    Cells are counted by time first, so the running sums pass over deliveries, not cells.
    """
    # One shuffle and one order serve both windows.
    respondent = Window.partitionBy("path", "case_no")
    earlier = Window.partitionBy("path", "case_no", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("cells").bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or("cells").over(earlier), F.lit(0).cast("long"))))
    rows = arrived.repartition("path", "case_no").select(
        "path", "at", F.bit_count(fresh).alias("cells"),
        F.min("at").over(respondent).alias("first"), F.row_number().over(respondent.orderBy("block", "at")).alias("row"),
    )
    # A respondent counts once, from their first delivery on.
    steps = rows.select("path", F.inline(F.array(
        F.struct("at", "cells", F.lit(0).alias("respondents")),
        F.struct(F.col("first").alias("at"), F.lit(0).alias("cells"), F.when(F.col("row") == 1, 1).otherwise(0).alias("respondents")),
    ))).groupBy("path", "at").agg(F.sum("cells").alias("cells"), F.sum("respondents").alias("respondents"))
    so_far = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("path", "at", F.sum("cells").over(so_far).alias("n_cells"), F.sum("respondents").over(so_far).alias("n_respondents"))


def stalls_of(history: DataFrame, header: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Deliveries after which an incomplete file got nothing for over ``quiet_days``.

    A file is complete if each respondent has a cell for every column of its
    header.  ``resumed_at`` is null while the file is still waiting, as told by the latest delivery of any file.
    """
    latest = F.lit(history.agg(F.max(F.unix_micros("at"))).first()[0])
    columns = header.groupBy("path").agg(F.countDistinct("name").alias("columns"))
    missing = F.col("n_respondents") * F.col("columns") - F.col("n_cells")
    following = F.lead("at").over(Window.partitionBy("path").orderBy("at"))
    rows = history.withColumn("resumed_at", following).join(columns, "path")
    quiet = F.coalesce(F.unix_micros("resumed_at"), latest) - F.unix_micros("at") > quiet_days * 86_400_000_000
    return rows.where(quiet & (missing > 0)).select("path", F.col("at").alias("stalled_at"), "resumed_at", "n_cells", missing.alias("n_missing"))


def current_history(spark: SparkSession, out: str) -> DataFrame:
    """Each file's progress as its latest batch left it."""
    history = spark.read.parquet(f"{out}/progress")
    newest = history.groupBy("path").agg(F.max("batch").alias("batch"))
    return history.join(newest, ["path", "batch"], "left_semi").drop("batch")


def run_stalls(spark: SparkSession, archive: Archive, source: str, out: str, quiet_days: int = QUIET_DAYS,
               pattern: str = ANSWERS_FILES, max_files: int | None = None) -> None:
    """Process all available extract files, raise alarms after each batch, then stop.

    ``out/alarms`` gets each stall in the first batch that shows it, be it by a file's
    next delivery or by those of other files; later cells may show that an early
    alarm was none, so read the state of things with ``stalls``.  A call
    after a stop goes on from the checkpoint in ``out``.
    """
    header = archive.file_columns.groupBy("path", "name").agg(F.min("position").alias("number"))

    def each(batch: DataFrame, batch_id: int) -> None:
        arrivals(batch, header).write.mode("overwrite").parquet(f"{out}/arrivals/batch={batch_id}")
        touched = spark.read.parquet(f"{out}/arrivals/batch={batch_id}").select("path").distinct()
        arrived = spark.read.parquet(f"{out}/arrivals").where(F.col("batch") <= batch_id).join(touched, "path", "left_semi")
        progress(arrived).write.mode("overwrite").parquet(f"{out}/progress/batch={batch_id}")
        found = stalls_of(current_history(spark, out), header, quiet_days)
        if exists(spark, f"{out}/alarms"):
            earlier = spark.read.schema("path string, stalled_at timestamp, batch long").parquet(f"{out}/alarms").where(F.col("batch") < batch_id)
            found = found.join(earlier, ["path", "stalled_at"], "left_anti")
        found.write.mode("overwrite").parquet(f"{out}/alarms/batch={batch_id}")

    query = (
        cell_stream(spark, source, pattern, max_files)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stalls(spark: SparkSession, archive: Archive, out: str, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """All stalls by what has arrived so far."""
    return stalls_of(current_history(spark, out), archive.file_columns.select("path", "name").distinct(), quiet_days)


def stalled_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data files whose delivery stopped midway for over a week, what they lacked then, and when it went on."""
    archive, out = Archive(spark, base_dir), run_folder(spark, "stalled_deliveries")
    run_stalls(spark, archive, base_dir, out)
    return stalls(spark, archive, out)
