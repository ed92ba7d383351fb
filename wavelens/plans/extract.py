"""The cell extract laid out by data file, so that a load opens no file that it doesn't want.

The extract arrives as one table.  Its first load writes it once more with a
partition for each data file; later loads of any survey and any items join
the wanted files to it, and Spark skips the partitions of all others.  A new
delivery changes the extract's files, and so gets a layout of its own.
Each task writes the cells it reads, so the extract is never shuffled for it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wavelens.session import exists, output_folder, run_folder
from wavelens.sources.tables import Archive

#: Data files that a task writes side by side; only if its part of the extract has more does it sort the rest by file.
OPEN_FILES = 128
#: Cells of a part.  Cells compress to about a byte, and Spark deals parts to tasks by their bytes, at least 4 MB each: without
#: a bound on rows, a task would fold so many respondents that they don't fit in its memory.
PART_CELLS = 250_000


def files_version(spark: SparkSession, *tables: str) -> str:
    """A digest of the names, sizes and times of the tables' files.  They are listed, not opened."""
    listing = spark.newSession()
    listing.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 60))  # sizes don't matter to a listing
    files = listing.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(tables))
    state = F.xxhash64("path", "length", "modificationTime")
    return "{}-{:016x}".format(*files.agg(F.count("path"), F.bit_xor(state).bitwiseAND((1 << 63) - 1)).first())


def by_file(archive: Archive) -> Archive:
    """The archive with its cells partitioned by data file; written once for each state of the extract."""
    spark = archive.spark
    extract = archive.cells or f"{archive.base_dir.rstrip('/')}/answers.parquet"
    note = f"{output_folder(spark, extract)}/by_file-{files_version(spark, extract)}"
    if not exists(spark, f"{note}/_SUCCESS"):
        # The note comes last and names a folder of its own, so neither a stop nor a second session does harm.
        folder = run_folder(spark, "cells")
        writer = spark.newSession()
        writer.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
        writer.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))
        cells = replace(archive, spark=writer).answers
        cells.write.partitionBy("path").options(compression="zstd", maxRecordsPerFile=PART_CELLS).parquet(folder)
        spark.range(1).select(F.lit(folder).alias("folder")).write.mode("overwrite").parquet(note)
    return replace(archive, cells=spark.read.schema("folder string").parquet(note).first().folder)
