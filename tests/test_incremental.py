"""Reports updated from changed respondents equal reports over everything."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from archive_case import ANSWERS, F1, F3, T1, T2, write_archive
from wavelens.plans.incremental import LiveReports, incremental_report
from wavelens.plans.load import load_respondents, add_derived, plan_load
from wavelens.plans.reports import REPORTS, tidy_reports
from wavelens.sources.tables import ANSWERS_SCHEMA, Archive

LATER = T2 + dt.timedelta(days=9)
# Corrections that move a respondent out of the domain and back, change a weight, and take an answer away.
MOVES = [(F1, 1, "V10", 2.0, T2), (F1, 1, "V10", 1.0, LATER), (F1, 2, "V10", 1.0, T2), (F1, 2, "V11", 5.0, T2), (F3, 7, "ARCHIVE_WT", 0.25, T2), (F3, 7, "V21", None, LATER)]


def values(df):
    return {(r.variable, r.year, r.value, r.question): tuple(None if x is None else round(x, 9) for x in (r.N, r.low, r.pct, r.upp)) for r in df.collect()}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return Archive(spark, write_archive(spark, str(tmp_path_factory.mktemp("moves")), [*ANSWERS, *MOVES]))


def test_any_split_of_deliveries_gives_the_same_reports(spark, archive, scratch):
    plan = plan_load(archive)
    expected = values(tidy_reports(add_derived(load_respondents(archive, plan)), REPORTS))
    cells = [*ANSWERS, *MOVES]
    random.Random(4).shuffle(cells)
    live = LiveReports(archive, plan, f"{scratch}/state", f"{scratch}/out")
    for version, part in enumerate((cells[::2], cells[1::2], cells[::3])):  # the last brings nothing new
        for _ in range(1 + (version == 1)):  # one is repeated, as after a stop
            live.update(spark.createDataFrame(part, ANSWERS_SCHEMA), version)
    assert values(live.publish()) == expected
    assert {x for x in os.listdir(f"{scratch}/out") if x.endswith(".csv")} == {s.file for s in REPORTS if s.variable in {k[0] for k in expected}}
    assert spark.read.parquet(f"{scratch}/state/respondents").where("version = 2").isEmpty()


def test_reports_before_and_after_a_cutoff(spark, archive):
    found = incremental_report(spark, archive.base_dir).collect()
    plan = plan_load(archive)
    assert len(found) == tidy_reports(add_derived(load_respondents(archive, plan)), REPORTS).count()
    total = {(r.year, r.value, r.question): r for r in found if r.variable == "total"}
    # By the cutoff, 2018 had one boy with a valid answer of 5; a second joined, and the first one's answer changed.
    first = total[2018, "Agree", "jobop"]
    assert (first.N_before, first.pct_before, first.N) == (1, 1.0, 2) and first.pct == pytest.approx(0.5 / 1.75)
    assert total[2019, "Agree", "jobop"].N_before == 1 and total[2019, "Agree", "jobop"].N == 0


def test_published_files_change_only_with_their_report(spark, archive, scratch):
    live = LiveReports(archive, plan_load(archive), f"{scratch}/state", f"{scratch}/out")
    live.update(archive.answers, 0)
    live.publish()
    written = {x: os.stat(f"{scratch}/out/{x}").st_mtime_ns for x in os.listdir(f"{scratch}/out") if x.endswith(".csv")}
    live.update(archive.answers.where(F.col("delivered_at") == F.lit(T1)), 1)
    live.publish()
    assert {x: os.stat(f"{scratch}/out/{x}").st_mtime_ns for x in written} == written
