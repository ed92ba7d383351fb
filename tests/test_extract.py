"""Which files a load and a report open."""

import os
from pathlib import Path

from archive_case import ANSWERS, F1, F3, F12, T2, write_archive
from pyspark.sql import functions as F

from wavelens.plans import extract, load
from wavelens.plans.extract import by_file
from wavelens.plans.load import load_respondents, plan_load, prepared_respondents
from wavelens.sources.tables import Archive


def rows(df):
    return sorted(map(str, df.collect()))


def spoil(file):
    """Overwrite a file's content, but neither its size nor its time."""
    state = os.stat(file)
    file.write_bytes(b"x" * state.st_size)
    os.utime(file, ns=(state.st_atime_ns, state.st_mtime_ns))


def test_a_load_opens_only_the_files_it_wants(spark, scratch):
    archive = Archive(spark, write_archive(spark, scratch))
    laid_out = by_file(archive)
    expected = rows(load_respondents(archive, plan_load(archive)))
    files = [x for x in Path(laid_out.cells.removeprefix("file:")).rglob("*.parquet") if not x.name.startswith(".")]
    wanted = [x for x in files if any(path.split("/")[-1] in str(x) for path in (F1, F3))]
    for file in set(files) - set(wanted):
        spoil(file)
    assert len(wanted) == 2 and len(files) == len({row[0] for row in ANSWERS}) == 4
    assert rows(load_respondents(laid_out, plan_load(laid_out))) == expected


def test_the_layout_is_made_once_for_each_delivery(spark, scratch):
    archive = Archive(spark, write_archive(spark, scratch))
    first = by_file(archive)
    assert by_file(archive).cells == first.cells and rows(first.answers) == rows(archive.answers)
    write_archive(spark, scratch, [*ANSWERS, (F12, 2, "V3", 1.0, T2)])
    assert by_file(archive).cells != first.cells


def test_each_part_of_the_extract_is_laid_out_without_a_shuffle(spark, scratch):
    archive = Archive(spark, write_archive(spark, scratch))
    parts = spark.createDataFrame([*ANSWERS, *ANSWERS], archive.answers.schema).coalesce(1)
    for mode in ("overwrite", "append"):
        parts.write.mode(mode).parquet(f"{scratch}/answers.parquet")
    laid_out = by_file(archive)
    files = [x.parent.name for x in Path(laid_out.cells.removeprefix("file:")).rglob("*.parquet") if not x.name.startswith(".")]
    assert len(files) == 2 * len(set(files)) == 8
    assert rows(laid_out.answers) == rows(archive.answers)


def test_no_part_of_the_layout_has_more_cells_than_a_task_can_fold(spark, scratch, monkeypatch):
    monkeypatch.setattr(extract, "PART_CELLS", 2)
    archive = Archive(spark, write_archive(spark, scratch))
    laid_out = by_file(archive)
    parts = laid_out.answers.groupBy(F.input_file_name()).count().collect()
    assert max(x["count"] for x in parts) == 2
    assert rows(laid_out.answers) == rows(archive.answers)


def test_a_larger_extract_is_folded_in_more_tasks(spark, scratch, monkeypatch):
    archive = by_file(Archive(spark, write_archive(spark, scratch)))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    assert load.folding_session(archive).conf.get("spark.sql.shuffle.partitions") == usual
    monkeypatch.setattr(load, "FOLD_PARTS", 1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert load.folding_session(archive).conf.get("spark.sql.shuffle.partitions") == "4"  # one for each part
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_a_second_report_reads_no_row_of_the_extract(spark, scratch):
    write_archive(spark, scratch)
    first = rows(prepared_respondents(spark, scratch))
    for file in Path(scratch).rglob("*.parquet"):
        if file.is_file():
            spoil(file)
    assert rows(prepared_respondents(spark, scratch)) == first
    write_archive(spark, scratch, [x for x in ANSWERS if x[0] != F3])
    assert len(rows(prepared_respondents(spark, scratch))) == 2
