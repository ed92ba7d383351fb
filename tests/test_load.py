"""Loading respondents from a small invented archive with every awkward corner."""

import pytest

from archive_case import F1, F2, F3
from wavelens.operators import codebook as cb
from wavelens.plans.load import load_respondents, plan_load


@pytest.fixture(scope="module")
def archive(tiny_archive):
    return tiny_archive


def test_manifest_keeps_first_study_folder_and_dta_suffix(archive):
    paths = {r.path for r in cb.scan_file_manifest(archive.data_files).collect()}
    assert F1 in paths and F2 in paths and F3 in paths
    assert not any(p.endswith(".bak") or "-R2" in p or p.endswith(".txt") or p.endswith(".pdf") for p in paths)


def test_codebook_rows_without_catalogue_are_kept_then_dropped(archive):
    dated = cb.join_codebook_waves(archive.codebook, archive.waves)
    unmatched = dated.filter("seq = 10").collect()[0]
    assert unmatched.year is None and unmatched.survey is None
    order = cb.sort_codebook(dated).orderBy("position").collect()
    assert order[-1].seq == 10
    assert 10 not in {r.seq for r in cb.select_items(dated, "8th", ["00030"]).collect()}


def test_dataset_codes_pad_to_four_digits(spark):
    df = spark.createDataFrame([("S", 3), ("S", 12)], "study string, form int")
    assert [r.dataset for r in cb.build_dataset_path(df).orderBy("form").collect()] == ["DS0003", "DS0012"]


def test_respondents(archive):
    plan = plan_load(archive)
    rows = {(r.path, r.case_no): r for r in load_respondents(archive, plan).collect()}
    assert set(rows) == {(F1, 1), (F1, 2), (F3, 7), (F3, 8)}
    a = rows[(F1, 1)]
    assert (a.study, a.dataset, a.year, a.V3, a.weight) == ("ARC_00001", "DS0001", 2018, "101", 1.25)
    assert a.IRN_00030 == 1 and a.IRN_07950 == 4 and a.IRN_07930 is None and a.TABLET is None
    b = rows[(F1, 2)]
    assert b.IRN_07950 is None and b.IRN_00030 == 2
    c = rows[(F3, 7)]
    assert (c.year, c.V3, c.weight, c.IRN_00030, c.IRN_07950, c.IRN_07930) == (2019, "-3", 2.0, 1, 3, None)
    assert rows[(F3, 8)].weight == 0.0
    skipped = [(r.path, r.reason) for r in plan.skipped.collect()]
    assert skipped == [(F2, "no weight column")]


def test_load_reads_the_extract_once_and_broadcasts_the_small_map(archive):
    plan = load_respondents(archive, plan_load(archive))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("answers.parquet") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_load_without_broadcasts_gives_the_same_rows(spark, archive):
    expected = sorted(map(str, load_respondents(archive, plan_load(archive)).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(str, load_respondents(archive, plan_load(archive)).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
