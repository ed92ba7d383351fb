"""Report CSV files, chart series and label text."""

import glob
import os

import pytest

from wavelens.functions.codes import percent_text
from wavelens.operators import series as S
from wavelens.sources import report_csv

ROWS = [
    (2017, "hrssocmed", "NA", "jobop", 10, 0.1, 0.2, 0.3),
    (2017, "hrssocmed", "NA", "eqpay", 10, None, None, None),
    (2018, "hrssocmed", "<1", "jobop", 4, 0.25, 0.5, 0.75),
    (2018, "hrssocmed", "5+", "jobop", 5, 0.12345678901234567, 0.2, 0.3),
    (2018, "hrssocmed", "1-4", "jobop", 6, 0.3, 0.9, 1.5),
    (2019, "hrssocmed", "<1", "jobop", 4, 0.2, 0.4, 0.6),
]


@pytest.fixture()
def small_report(spark):
    return spark.createDataFrame(ROWS, report_csv.REPORT_SCHEMA)


def test_csv_round_trip_keeps_na_category_apart_from_null(spark, small_report, scratch):
    path = os.path.join(scratch, "socmed.csv")
    report_csv.sink_report_csv(small_report, path)
    report_csv.sink_report_csv(small_report, path)  # a rerun replaces the file
    assert glob.glob(f"{path}*") == [path] and os.path.isfile(path)
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0] == "year,variable,value,question,N,low,pct,upp"
    assert len(lines) == len(ROWS) + 1
    assert lines[1].startswith("2017,hrssocmed,NA,eqpay,10,,,")
    back = report_csv.scan_report_csv(spark, path).collect()
    assert sorted(map(tuple, back), key=str) == sorted(ROWS, key=str)
    numbered = report_csv.report_lines(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in numbered] == list(range(1, len(ROWS) + 1))
    keys = [(r.year, r.value, r.question) for r in numbered]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1].encode(), k[2].encode()))


def test_percent_text(spark):
    df = spark.createDataFrame([(0.694,), (0.6951,), (0.0004,), (0.695,), (None,)], "pct double")
    got = [r[0] for r in df.select(percent_text("pct")).collect()]
    assert got == ["69%", "70%", "0%", "70%", None]


def test_series_facts(spark, small_report):
    nest = {(r.question, r.value): r.points for r in S.series_nest(small_report).collect()}
    assert [p.year for p in nest[("jobop", "<1")]] == [2018, 2019]
    latest = {(r.question, r.value): (r.latest_year, r.latest_pct) for r in S.series_latest(small_report).collect()}
    assert latest[("eqpay", "NA")] == (2017, None)
    assert latest[("jobop", "<1")] == (2019, 0.4)
    anchor = {(r.question, r.value): (r.pct_2007, r.pct_2018) for r in S.series_at_anchor(small_report).collect()}
    assert anchor[("jobop", "5+")] == (None, 0.2)
    peak = {r.question: r.peak_pct for r in S.series_peak(small_report).collect()}
    assert peak == {"jobop": 0.9, "eqpay": None}
    order = {(r.question, r.value): (r.priority, r.rank) for r in S.series_order(small_report).collect()}
    assert order[("jobop", "1-4")] == (4, 1) and order[("jobop", "NA")] == (1, 4)
    picked = {(r.question, r.value): (r.labelled, r.extreme) for r in S.series_select(small_report).collect()}
    assert ("jobop", "1-4") not in picked
    assert picked[("jobop", "NA")] == (False, False) and picked[("jobop", "5+")] == (True, True)


def test_series_labels_trim_and_fall_back(spark, small_report):
    labels = spark.createDataFrame(
        [(5, "question", "jobop", "en", "  Equal jobs "), (3, "question", "jobop", "en", "Jobs first"),
         (7, "category", "<1", "en", "Under 1 hour"), (8, "category", "<1", "de", "Unter 1 Stunde")],
        "label_id bigint, kind string, code string, locale string, text string",
    )
    got = {(r.question, r.value): (r.question_text, r.value_text) for r in S.series_labels(small_report, labels).collect()}
    assert got[("jobop", "<1")] == ("Jobs first", "Under 1 hour")
    assert got[("eqpay", "NA")] == ("eqpay", "NA")
