"""The load and the eleven reports against their reference SQL run in DuckDB."""

import os

import duckdb
import pytest

from wavelens.plans.load import add_derived, load_respondents, plan_load
from wavelens.plans.reports import REPORTS, report, report_sql
from wavelens.plans.sqltext import respondents_sql
from wavelens.sources.tables import Archive

TABLES = ["waves", "codebook", "data_files", "file_columns", "display_text", "answers"]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive_case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    archive = Archive(spark, folder)
    respondents = load_respondents(archive, plan_load(archive)).cache()
    yield folder, respondents, _duck(folder)
    respondents.unpersist()


def _same(a, b, keys, approx):
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)[list(a.columns)]
    assert len(a) == len(b)
    for c in a.columns:
        x, y = a[c], b[c]
        if c in approx:
            both = x.isna() & y.isna()
            assert (both | ((x - y).abs() <= 1e-9)).all(), c
        else:
            assert ((x == y) | (x.isna() & y.isna())).all(), c


def test_respondents_match_sql(archive_case):
    _, respondents, con = archive_case
    want = con.sql(respondents_sql()).df()
    got = respondents.toPandas()
    _same(got.astype(object), want.astype(object), ["path", "case_no"], {"weight"})


@pytest.mark.parametrize("spec", REPORTS, ids=[s.name for s in REPORTS])
def test_report_matches_sql(archive_case, spec):
    _, respondents, con = archive_case
    if respondents.filter("weight IS NULL").limit(1).count():
        # A design with a missing weight is an error, not an estimate.
        with pytest.raises(Exception, match="NULL weight"):
            report(add_derived(respondents), spec).collect()
        return
    want = con.sql(report_sql(spec)).df()
    got = report(add_derived(respondents), spec).toPandas()
    _same(got, want, ["year", "value", "question"], {"low", "pct", "upp"})
