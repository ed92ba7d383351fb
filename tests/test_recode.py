"""Truth tables of every recode: each code, NULL, -9 and an out-of-range value."""

import itertools

import pytest

from wavelens.functions.recode import VIDEO_MIDPOINTS, derived_columns

ITEMS = ["TABLET", "IRN_34730", "IRN_34700", "IRN_34770", "IRN_34780", "IRN_05920", "IRN_05925",
         "IRN_00630", "IRN_00090", "IRN_00320", "IRN_25860", "IRN_00380"]
SCHEMA = ", ".join(f"{c} int" for c in ITEMS)
PROBES = [None, -9, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]


def _recode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns({k: v for k, v in derived_columns().items() if k in ("hrsvideowd", "hrsvideowe")}).withColumns(
        {k: v for k, v in derived_columns().items() if k not in ("hrsvideowd", "hrsvideowe")}
    ).collect()


def _single(spark, item, value_of):
    rows = [tuple(code if c == item else None for c in ITEMS) for code in PROBES]
    out = _recode(spark, rows)
    return {code: value_of(r) for code, r in zip(PROBES, out)}


@pytest.mark.parametrize(
    "item,column,table",
    [
        ("TABLET", "mode", {0: "paper", 1: "tablet"}),
        ("IRN_34730", "hrssocmed", {1: "<1", 2: "<1", 3: "1-4", 4: "1-4", 5: "5+", 6: "5+", 7: "5+"}),
        ("IRN_34700", "hrsgaming", {1: "<1", 2: "<1", 3: "1-4", 4: "1-4", 5: "5+", 6: "5+", 7: "5+"}),
        ("IRN_00630", "oftdate", {1: "No", 2: "Yes", 3: "Yes", 4: "Yes", 5: "Yes", 6: "Yes"}),
        ("IRN_00090", "poppres", {0: "Not present", 1: "Present"}),
        ("IRN_00320", "momeduc", {1: "Non-college", 2: "Non-college", 3: "Non-college", 4: "Non-college",
                                  5: "College", 6: "College"}),
        ("IRN_25860", "talkpar", {1: "No", 2: "No", 3: "Yes"}),
        ("IRN_00380", "religimp", {1: "No", 2: "No", 3: "Yes", 4: "Yes"}),
        ("IRN_05920", "ofthang", {1: "No", 2: "No", 3: "No", 4: "Yes", 5: "Yes"}),
        ("IRN_05925", "ofthang", {1: "No", 2: "No", 3: "No", 4: "Yes", 5: "Yes", 6: "Yes"}),
    ],
)
def test_category_truth_tables(spark, item, column, table):
    got = _single(spark, item, lambda r: r[column])
    for code in PROBES:
        assert got[code] == table.get(code, "NA"), (item, code)


def test_midpoints(spark):
    got = _single(spark, "IRN_34770", lambda r: r["hrsvideowd"])
    for code in PROBES:
        assert got[code] == VIDEO_MIDPOINTS.get(code)


def test_video_bands_all_pairs(spark):
    codes = [None, 1, 2, 3, 4, 5, 6, 7, 9]
    pairs = list(itertools.product(codes, codes))
    rows = [tuple(wd if c == "IRN_34770" else we if c == "IRN_34780" else None for c in ITEMS) for wd, we in pairs]
    for (wd, we), r in zip(pairs, _recode(spark, rows)):
        a, b = VIDEO_MIDPOINTS.get(wd), VIDEO_MIDPOINTS.get(we)
        if a is None or b is None:
            assert r["hrsvideo"] == "NA"
            continue
        h = (5 * a + 2 * b) / 7
        assert r["hrsvideo"] == ("4+" if h >= 4 else "2-4" if h >= 2 else "<2"), (wd, we)
    check = {(4, 4): "2-4", (5, 3): "4+", (2, 5): "<2", (3, 4): "2-4", (3, 7): "2-4", (4, 5): "4+", (7, None): "NA"}
    rows = [tuple(wd if c == "IRN_34770" else we if c == "IRN_34780" else None for c in ITEMS) for wd, we in check]
    for (pair, want), r in zip(check.items(), _recode(spark, rows)):
        assert r["hrsvideo"] == want, pair


def test_hangout_newer_version_wins(spark):
    cases = {(5, 1): "No", (5, -9): "Yes", (6, None): "NA", (2, 6): "Yes", (None, 3): "No"}
    rows = [tuple(a if c == "IRN_05920" else b if c == "IRN_05925" else None for c in ITEMS) for a, b in cases]
    for (pair, want), r in zip(cases.items(), _recode(spark, rows)):
        assert r["ofthang"] == want, pair


def test_categories_never_null(spark):
    rows = [tuple(None for _ in ITEMS)]
    (r,) = _recode(spark, rows)
    for c in ["mode", "hrssocmed", "hrsvideo", "hrsgaming", "ofthang", "oftdate", "poppres", "momeduc", "talkpar",
              "religimp"]:
        assert r[c] == "NA"
