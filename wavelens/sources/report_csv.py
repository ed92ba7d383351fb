"""Report CSV files: write one ordered file with a header, read it back typed.

A report is small by construction (years x categories x questions), so it is
written as a single ordered part file: ``repartition(1)`` then
``sortWithinPartitions`` guarantees the line order inside that file.  The
category ``'NA'`` is written as the text ``NA`` and a NULL as an empty
field, and reading back never maps ``NA`` to NULL.  Doubles keep their
shortest round-trip text (up to 17 significant digits).

The part file is written to a folder of its own and takes the final name, in
place of an earlier file, only once it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REPORT_SCHEMA = (
    "year int, variable string, value string, question string, N bigint, "
    "low double, pct double, upp double"
)
REPORT_ORDER = ["year", "variable", "value", "question"]
_CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": '""', "encoding": "UTF-8"}


def sink_report_csv(report: DataFrame, path: str) -> None:
    """Write ``report`` as the CSV file ``path`` in published order, replacing an earlier file."""
    cols = [c.split(" ")[0] for c in REPORT_SCHEMA.split(", ")]
    parts = f"{path}.{uuid.uuid4().hex[:12]}.parts"
    report.select(*cols).repartition(1).sortWithinPartitions(*REPORT_ORDER).write.options(**_CSV_OPTIONS).csv(parts)
    spark = report.sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    folder = hadoop.Path(parts)
    files = folder.getFileSystem(conf)
    written, target = files.globStatus(hadoop.Path(folder, "part-*"))[0].getPath(), files.makeQualified(hadoop.Path(path))
    replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(written, target, replace)
    files.delete(folder, True)


def scan_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report CSV back with the report schema; the text ``NA`` stays a category."""
    return spark.read.options(header="true", nullValue="", encoding="UTF-8").schema(REPORT_SCHEMA).csv(path)


def report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of a written report with their line numbers (1 after the header).

    Lines are read as text in file order, numbered by their position in the
    single part file, and parsed with the report schema.
    """
    text = spark.read.text(path).select(
        F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_id"), "value"
    )
    order = Window.partitionBy("_file").orderBy("_id")
    numbered = text.select("_file", (F.row_number().over(order) - F.lit(1)).cast("long").alias("line_no"), "value")
    data = numbered.filter(F.col("line_no") >= 1)
    parsed = data.select("line_no", F.from_csv("value", REPORT_SCHEMA, {"nullValue": ""}).alias("r"))
    return parsed.select("line_no", "r.*")
