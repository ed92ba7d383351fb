"""Reports made together, reshaped and charted agree with the single reports."""

import pytest

from wavelens.plans import charts, reports

SINGLE = [
    reports.report_social_media, reports.report_video, reports.report_gaming, reports.report_hangout, reports.report_dating,
    reports.report_father_present, reports.report_mother_education, reports.report_talk_parents, reports.report_religion, reports.report_mode,
]


def rows(table):
    """Sorted rows with shares rounded, since sums may be added up in another order."""
    return sorted((tuple(round(x, 10) if isinstance(x, float) else x for x in r) for r in table.collect()), key=str)


@pytest.fixture(scope="module")
def total(spark, sf0001):
    return rows(reports.report_total(spark, sf0001))


def test_reports_in_one_pass(spark, sf0001, total):
    single = [r for job in SINGLE for r in rows(job(spark, sf0001))]
    assert rows(reports.reports_fused(spark, sf0001)) == sorted(single, key=str)
    assert rows(reports.union_all(spark, sf0001)) == sorted(single + total, key=str)


def test_published_order(spark, sf0001):
    placed = sorted(tuple(r) for r in reports.sort_report_job(spark, sf0001).collect())
    keys = [(year, value.encode(), question) for _, year, value, question in placed]
    assert [x[0] for x in placed] == list(range(1, len(placed) + 1)) and keys == sorted(keys)


def test_chart_facts(spark, sf0001, total):
    found = {(r.question, r.value): r for r in charts.chart_series_facts(spark, sf0001).collect()}
    series = {}
    for year, _, value, question, _, low, pct, upp in sorted(total, key=lambda r: r[0]):
        series.setdefault((question, value), []).append((year, low, pct, upp))
    assert set(found) == set(series)
    for (question, value), points in series.items():
        fact, by_year = found[question, value], {year: pct for year, _, pct, _ in points}
        assert [tuple(p) for p in fact.points] == [pytest.approx(p) for p in points]
        assert (fact.latest_year, fact.latest_pct) == (points[-1][0], pytest.approx(points[-1][2]))
        assert (fact.pct_2007, fact.pct_2018) == (pytest.approx(by_year.get(2007)), pytest.approx(by_year.get(2018)))
        assert fact.peak_pct == pytest.approx(max(p[2] for key, ps in series.items() if key[0] == question for p in ps))
        assert abs(int(fact.latest_label.rstrip("%")) - 100 * fact.latest_pct) <= 0.5 + 1e-9
