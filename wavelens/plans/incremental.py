"""Published reports kept current from changed respondents alone.

A report is worked out from a few sums for each year and category.  A delivery
changes some respondents; taking their former part out of the sums and
adding their new one gives the sums over all respondents, without reading the
others.  Sums and respondents are kept as numbered versions.  An update reads
earlier versions only and replaces its own, so one that is stopped and
repeated counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.codes import in_range
from wavelens.names import JOBOP_ITEM
from wavelens.operators.estimate import Measure, estimates_of_sums, stratum_sums
from wavelens.operators.harmonize import respondent_updates
from wavelens.plans.extract import by_file
from wavelens.plans.load import LoadPlan, add_derived, plan_load
from wavelens.plans.merge import typed_respondents, write_version
from wavelens.plans.reports import REPORT_COLUMNS, REPORTS, ReportSpec, published_measures, stacked, tidy_rows
from wavelens.session import exists, output_folder, run_folder
from wavelens.sources import report_csv
from wavelens.sources.tables import Archive

#: What identifies a row of a report.
ROW = ["variable", "year", "value", "question"]
#: What identifies a row of sums; those of respondents without a weight are kept apart.
SUM_KEYS = ["variable", "unweighted", "_h", "_f", "year", "value"]


@dataclass
class LiveReports:
    """Reports over all cells delivered so far.

    ``folder`` holds the state, ``output`` the reports' CSV files.
    """

    archive: Archive
    plan: LoadPlan
    folder: str
    output: str
    specs: Sequence[ReportSpec] = REPORTS
    version: int = -1

    def _before(self, table: str, version: int, schema: str) -> DataFrame | None:
        path = f"{self.folder}/{table}"
        if not exists(self.archive.spark, path):
            return None
        return self.archive.spark.read.schema(f"{schema}, version int").parquet(path).where(F.col("version") < version)

    def update(self, cells: DataFrame, version: int) -> None:
        """Take in a delivery of cells, in any order and with any repeats; versions count up from 0.

        The latest cell by delivery time counts, whichever came in first.
        """
        spark, targets = self.archive.spark, self.plan.targets
        write_version(respondent_updates(cells, self.plan.colmap, self.plan.weighted, targets), f"{self.folder}/arrived", version)
        cell = "struct<at: timestamp, v: double>"
        row = ", ".join(f"`{t}`: {cell}" for t in targets)
        arrived = spark.read.schema(", ".join(["path string, case_no long, year int, version int", *(f"`{t}` {cell}" for t in targets)]))
        new = arrived.parquet(f"{self.folder}/arrived").where(F.col("version") == version).select(
            "path", "case_no", "year", F.struct(*targets).alias("new")
        )
        earlier = self._before("respondents", version, f"path string, case_no long, year int, now struct<{row}>, was struct<{row}>")
        if earlier is None:
            merged = new.withColumn("was", F.lit(None).cast(f"struct<{row}>"))
        else:
            # Respondents are laid out by data file: those of files without a new cell are not read.
            touched = earlier.join(new.select("path", "case_no"), ["path", "case_no"], "left_semi")
            latest = touched.groupBy("path", "case_no").agg(F.max_by("now", "version").alias("was"))
            merged = new.join(latest, ["path", "case_no"], "left")
        now = F.struct(*(F.greatest(f"new.{t}", f"was.{t}").alias(t) for t in targets))
        changed = merged.withColumn("now", now).where(~F.col("now").eqNullSafe(F.col("was"))).select("path", "case_no", "year", "now", "was")
        changed.write.mode("overwrite").partitionBy("path").parquet(f"{self.folder}/respondents/version={version}")

        written = spark.read.schema(changed.schema).parquet(f"{self.folder}/respondents/version={version}")
        added, removed = self._sums(written, "now"), self._sums(written.where("was is not null"), "was")
        numbers = [c for c in added.columns if c not in SUM_KEYS]
        parts = [added, removed.select(*SUM_KEYS, *((-F.col(c)).alias(c) for c in numbers))]
        standing = self._before("sums", version, added.schema.simpleString()[7:-1].replace(":", " "))
        if standing is not None:
            newest = standing.agg(F.max("version")).scalar()
            parts.append(standing.where(F.col("version") == newest).drop("version"))
        whole = reduce(DataFrame.unionByName, parts).groupBy(*SUM_KEYS).agg(*(F.sum(c).alias(c) for c in numbers))
        write_version(whole.where("_rows > 0").coalesce(1), f"{self.folder}/sums", version)
        self.version = version

    def _measures(self) -> list[Measure]:
        """The published measures, each with the number of answers behind it."""
        return [replace(m, count=m.denominator & (F.col("weight") != 0)) for m in published_measures()]

    def _sums(self, state: DataFrame, column: str) -> DataFrame:
        rows = add_derived(typed_respondents(state.select("path", "case_no", "year", f"{column}.*"), self.plan))
        return stratum_sums(
            stacked(rows, self.specs).withColumn("unweighted", F.col("weight").isNull()), subset=F.col("in_report"), keys=["year", "value"],
            measures=self._measures(), count=in_range(JOBOP_ITEM, 1, 5), scope=["variable", "unweighted"],
        )

    def _current_sums(self) -> DataFrame:
        return self.archive.spark.read.parquet(f"{self.folder}/sums/version={self.version}")

    def complete(self) -> bool:
        """Whether every respondent has a weight by now."""
        return self._current_sums().where("unweighted").isEmpty()

    def reports(self, provisional: bool = False) -> DataFrame:
        """All reports over the cells so far.

        A respondent without a weight, or alone in a year, fails them.  Provisional
        ones leave out who has no weight yet, and never fail.
        """
        sums, keys = self._current_sums(), [c for c in SUM_KEYS if c != "unweighted"]
        if provisional:
            sums = sums.where(~F.col("unweighted"))
        whole = sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums.columns if c not in SUM_KEYS))
        # Where no answer is left, taking parts away may leave a trace of rounding.
        for i, _ in enumerate(self._measures()):
            whole = whole.withColumns({c: F.when(F.col(f"_N{i}") > 0, F.col(c)).otherwise(0.0) for c in (f"_Sy{i}", f"_Sx{i}", f"_Syy{i}", f"_Sxy{i}", f"_Sxx{i}")})
        wide = estimates_of_sums(whole, keys=["year", "value"], measures=published_measures(), scope=["variable"], strict=not provisional)
        return tidy_rows(wide, self.specs).select(*REPORT_COLUMNS)

    def publish(self, provisional: bool = False) -> DataFrame:
        """Rewrite the CSV file of every report that has changed since an earlier version was published; return all rows."""
        spark, table = self.archive.spark, f"{self.folder}/reports"
        rows = self.reports(provisional)
        earlier = self._before("reports", self.version, rows.schema.simpleString()[7:-1].replace(":", " "))
        write_version(rows, table, self.version)
        rows = spark.read.parquet(f"{table}/version={self.version}")
        changed = rows
        if earlier is not None:
            newest = earlier.agg(F.max("version")).scalar()
            last = earlier.where(F.col("version") == newest).select(*rows.columns)
            changed = rows.exceptAll(last).unionByName(last.exceptAll(rows))
        names = {r.variable for r in changed.select("variable").distinct().collect()}  # one a report
        for spec in self.specs:
            if spec.variable in names:
                report_csv.sink_report_csv(rows.where(F.col("variable") == spec.variable), f"{self.output}/{spec.file}")
        return rows


def incremental_report(spark: SparkSession, base_dir: str, cutoff: str = "2015-01-01 00:00:00") -> DataFrame:
    """All reports over the whole extract, beside what they were before the cells delivered from ``cutoff`` (UTC) on.

    The earlier reports are published first, and then updated from the
    respondents that later cells touch.
    """
    archive = by_file(Archive(spark, base_dir))
    live = LiveReports(archive, plan_load(archive), run_folder(spark, "live_reports"), output_folder(spark, base_dir))
    late = F.col("delivered_at") >= F.lit(f"{cutoff}Z").cast("timestamp")
    live.update(archive.answers.where(~late), 0)
    before = live.publish(provisional=True).select(*(F.col(c).alias(f"_{c}") for c in ROW), F.col("N").alias("N_before"), F.col("pct").alias("pct_before"))
    live.update(archive.answers.where(late), 1)
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW))
    return live.publish().join(before, same, "left").select(*REPORT_COLUMNS, "N_before", "pct_before")
