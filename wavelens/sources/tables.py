"""The archive's tables, read with declared types.

An archive folder holds one Parquet table per name:

* ``waves``        - study and form to fielding year and survey.
* ``codebook``     - local variable name to stable item number, in file line order.
* ``data_files``   - listing of the unpacked archive tree.
* ``file_columns`` - header (column names and storage types) of every data file.
* ``answers``      - long extract of every file's cells, one row per cell and release.
* ``display_text`` - chart labels per code and locale.

The catalogue and codebook also exist as CSV files in the original archive;
``read_wave_catalog_csv`` and ``read_codebook_csv`` read those with a declared
schema so that zero-padded item numbers stay text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WAVES_SCHEMA = StructType(
    [
        StructField("study", StringType()),
        StructField("form", IntegerType()),
        StructField("year", IntegerType()),
        StructField("survey", StringType()),
    ]
)

CODEBOOK_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("study", StringType()),
        StructField("form", IntegerType()),
        StructField("varname", StringType()),
        StructField("irn", StringType()),
        StructField("vardesc", StringType()),
    ]
)

DATA_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("length", LongType()),
        StructField("modified", TimestampType()),
    ]
)

FILE_COLUMNS_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("position", IntegerType()),
        StructField("name", StringType()),
        StructField("storage", StringType()),
        StructField("label", StringType()),
    ]
)

ANSWERS_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("case_no", LongType()),
        StructField("varname", StringType()),
        StructField("value", DoubleType()),
        StructField("delivered_at", TimestampType()),
    ]
)

DISPLAY_TEXT_SCHEMA = StructType(
    [
        StructField("label_id", LongType()),
        StructField("kind", StringType()),
        StructField("code", StringType()),
        StructField("locale", StringType()),
        StructField("text", StringType()),
        StructField("sort_rank", IntegerType()),
    ]
)

SCHEMAS = {
    "waves": WAVES_SCHEMA,
    "codebook": CODEBOOK_SCHEMA,
    "data_files": DATA_FILES_SCHEMA,
    "file_columns": FILE_COLUMNS_SCHEMA,
    "answers": ANSWERS_SCHEMA,
    "display_text": DISPLAY_TEXT_SCHEMA,
    "unreadable": StructType([StructField("path", StringType()), StructField("reason", StringType())]),
}

# Fields may hold quotes, line ends and outer spaces; an empty field is null, a quoted empty one is empty text.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_table(spark: SparkSession, base_dir: str, name: str, path: str | None = None) -> DataFrame:
    """Read one archive table, from ``path`` if given, and cast it to its declared schema."""
    schema = SCHEMAS[name]
    # A copy that a job wrote has the declared types, so no file is opened to learn them.
    df = spark.read.schema(schema).parquet(path) if path else spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Archive:
    """Lazy handles on the tables of one archive folder.

    ``cells`` names another table to read the extract from, such as the clean
    cells that a validation wrote.
    """

    spark: SparkSession
    base_dir: str
    cells: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def waves(self) -> DataFrame:
        return self.table("waves")

    @property
    def codebook(self) -> DataFrame:
        return self.table("codebook")

    @property
    def data_files(self) -> DataFrame:
        return self.table("data_files")

    @property
    def file_columns(self) -> DataFrame:
        return self.table("file_columns")

    @property
    def answers(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "answers", self.cells)

    @property
    def display_text(self) -> DataFrame:
        return self.table("display_text")


def scan_wave_catalog(archive: Archive) -> DataFrame:
    """The wave catalogue with declared types, every row kept as given."""
    return archive.waves


def scan_codebook(archive: Archive) -> DataFrame:
    """The codebook's five columns plus its line order ``seq``; nothing trimmed or re-cased."""
    return archive.codebook.select("seq", "study", "form", "varname", "irn", "vardesc")


def read_wave_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue CSV whose header is ``ds,form,year,`` (last name blank).

    The blank column is the survey; a declared schema names it and keeps
    every value as typed, instead of inferring ``_c3``.
    """
    schema = StructType(
        [
            StructField("study", StringType()),
            StructField("form", IntegerType()),
            StructField("year", IntegerType()),
            StructField("survey", StringType()),
        ]
    )
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=True, **CSV_OPTIONS)


def read_codebook_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a codebook CSV (``ds, form, varname, irn, vardesc`` among others) as text.

    Every column is read as a string so that item numbers keep their leading
    zeros; ``form`` is cast to an integer and the line order becomes ``seq``.
    """
    # With multiLine one task reads the file, so the ids follow its lines.
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, **CSV_OPTIONS)
    return raw.select(
        F.monotonically_increasing_id().alias("seq"),
        F.col("ds").alias("study"),
        F.col("form").cast("int").alias("form"),
        F.col("varname"),
        F.col("irn"),
        F.col("vardesc"),
    )
