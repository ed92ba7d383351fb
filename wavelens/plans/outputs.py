"""Output jobs: report CSV files, their read-back, batch writing and label text."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.codes import percent_text
from wavelens.plans.reports import REPORTS, SPECS, report_social_media, report_total, tidy_reports
from wavelens.session import output_folder, run_folder
from wavelens.sources import report_csv


def sink_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the social-media report as CSV and return its lines read back, numbered."""
    report_social_media(spark, base_dir)
    return report_csv.report_lines(spark, f"{output_folder(spark, base_dir)}/{SPECS['report_social_media'].file}")


def scan_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the social-media report as CSV and read it back with the report schema."""
    report_social_media(spark, base_dir)
    return report_csv.scan_report_csv(spark, f"{output_folder(spark, base_dir)}/{SPECS['report_social_media'].file}")


def write_reports(spark: SparkSession, respondents: DataFrame, out_dir: str, skipped: DataFrame | None = None) -> DataFrame:
    """Compute all eleven reports in one pass, write each as its own CSV file.

    The stacked result (about a thousand rows) is written once as Parquet to
    cut its lineage, so the eleven file writes re-read that small table
    instead of re-aggregating the respondents.  Returns one row per report:
    its name, file and row count.
    """
    stage = run_folder(spark, "reports")
    tidy_reports(respondents, REPORTS).write.parquet(stage)
    all_rows = spark.read.parquet(stage)

    def sink(spec) -> None:
        report_csv.sink_report_csv(all_rows.filter(F.col("variable") == spec.variable), f"{out_dir}/{spec.file}")

    # The eleven file writes are small independent jobs; submitting them from
    # a few threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(sink, REPORTS))
    if skipped is not None:
        skipped.write.mode("overwrite").parquet(f"{out_dir}/skipped_files")
    counts = {x["variable"]: x["count"] for x in all_rows.groupBy("variable").count().collect()}
    written = [(spec.name, spec.file, counts.get(spec.variable, 0)) for spec in REPORTS]
    return spark.createDataFrame(written, "report string, file string, rows bigint")


def write_all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch job: load and recode once, write the eleven report CSV files and the skipped files."""
    from wavelens.plans.load import prepared_respondents, prepared_skipped

    respondents = prepared_respondents(spark, base_dir)
    return write_reports(spark, respondents, output_folder(spark, base_dir), prepared_skipped(spark, base_dir))


def format_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each overall-report share as whole-percent label text."""
    return report_total(spark, base_dir).select("year", "value", "question", percent_text("pct").alias("pct_text"))
