"""Which files and columns a load takes, and what the archive holds, on the small invented archive."""

import pytest

from archive_case import F1, F2, F3, T1, T2
from wavelens.operators.harmonize import harmonize_columns
from wavelens.plans import metadata


@pytest.fixture(scope="module")
def run(spark, tiny_archive):
    return lambda job: {tuple(r) for r in job(spark, tiny_archive.base_dir).collect()}


def test_names_of_items(run):
    names = {seq: rest for seq, *rest in run(metadata.canonical_item_name)}
    assert names[1] == ["V10", "IRN_00030"] and names[4] == ["V12 ", "IRN_07930"] and len(names) == 10


def test_files_to_open_and_their_variables(spark, tiny_archive, run):
    assert run(metadata.distinct_files) == {(F1, 2018, 4), (F2, 2018, 1), (F3, 2019, 3)}
    rows = metadata.join_file_variables(spark, tiny_archive.base_dir).collect()
    assert {r.path: (r.year, [tuple(v) for v in r.variables]) for r in rows} == {
        F1: (2018, [("V10", "00030"), ("V11", "07950"), ("V12 ", "07930")]),
        F2: (2018, [("V10", "00030")]),
        F3: (2019, [("V20", "00030"), ("V21", "07950"), ("V22", "07930")]),
    }


def test_wanted_columns_that_a_file_has(run):
    wanted = {
        F1: {"V3": True, "V5": True, "ARCHIVE_WT": False, "TABLET": False, "V10": True, "V11": True, "V12 ": False},
        F2: {"V3": True, "V5": False, "ARCHIVE_WT": False, "TABLET": False, "V10": True},
        F3: {"V3": True, "V5": False, "ARCHIVE_WT": True, "TABLET": False, "V20": True, "V21": True, "V22": False},
    }
    assert run(metadata.select_any_of) == {(path, name, has) for path, names in wanted.items() for name, has in names.items()}


def test_canonical_names_of_columns(run):
    assert run(metadata.harmonize_columns) == {
        (F1, "V3", "V3"), (F1, "V5", "weight"), (F1, "V10", "IRN_00030"), (F1, "V11", "IRN_07950"),
        (F3, "V3", "V3"), (F3, "ARCHIVE_WT", "weight"), (F3, "V20", "IRN_00030"), (F3, "V21", "IRN_07950"),
    }


def test_respondent_ids_and_second_names(spark):
    """An id or weight column under its second name only counts as such when the file lacks the first."""
    weighted = spark.createDataFrame([("a", 2000, "V5"), ("b", 2000, "ARCHIVE_WT")], "path string, year int, weight_column string")
    header = spark.createDataFrame(
        [("a", x) for x in ("V5", "ARCHIVE_WT", "RESPONDENT_ID", "V6", "V8")] + [("b", x) for x in ("ARCHIVE_WT", "V6", "V8")], "path string, name string"
    )
    mapped = [("V6", "00030", 1), ("ARCHIVE_WT", "00090", 2), ("V7", "00310", 3), ("V8", "00310", 4)]
    firsts = spark.createDataFrame([(path, *x) for path in "ab" for x in mapped], "path string, varname string, irn string, seq bigint")
    assert {tuple(r) for r in harmonize_columns(weighted, firsts, header).collect()} == {
        ("a", "V5", "weight"), ("a", "RESPONDENT_ID", "V4"), ("a", "V6", "IRN_00030"), ("a", "ARCHIVE_WT", "IRN_00090"), ("a", "V8", "IRN_00310"),
        ("b", "ARCHIVE_WT", "weight"), ("b", "V6", "V4"), ("b", "V8", "IRN_00310"),
    }


def test_latest_wanted_cells(run):
    first = {(F1, 1, "V3", 101.0, T1), (F1, 1, "V5", 1.25, T2), (F1, 1, "V10", 1.0, T1), (F1, 1, "V11", 4.0, T2)}
    cells = run(metadata.read_wave_cells)
    assert {x for x in cells if x[:2] == (F1, 1)} == first
    assert len(cells) == 16 and (F3, 8, "V21", None, T2) in cells
    assert run(metadata.tag_provenance) == {
        (F1, 1, "ARC_00001", "DS0001", 2018), (F1, 2, "ARC_00001", "DS0001", 2018),
        (F3, 7, "ARC_00002", "DS0001", 2019), (F3, 8, "ARC_00002", "DS0001", 2019),
    }
