"""Group comparisons and the adjusted model against plain computations over small invented rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from wavelens.functions.codes import whole_int
from wavelens.functions.tdist import t_quantile
from wavelens.plans.adjusted import DIMENSIONS, adjusted_shares
from wavelens.plans.comparisons import change_parts, change_since, cohort_changes, gender_gaps

GAP_SCHEMA = "year int, weight double, IRN_00030 int, IRN_07950 int, IRN_07930 int"


def _variance(rows, sex, year):
    """Squared standard error of the share of code 5 among one sex in one year."""
    stratum = [r for r in rows if r[0] == year]
    part = [r for r in stratum if r[2] == sex and r[3] is not None and 1 <= r[3] <= 5]
    total = sum(r[1] for r in part)
    share = sum(r[1] for r in part if r[3] == 5) / total
    scores = [r[1] * ((r[3] == 5) - share) / total for r in part]
    n = len(stratum)
    return share, n / (n - 1) * (sum(u * u for u in scores) - sum(scores) ** 2 / n)


def test_gender_gap(spark):
    rows = [(2018, 1.0, 1, 5, 1), (2018, 2.0, 1, 3, 5), (2018, 1.5, 2, 5, None), (2018, 1.0, 2, 4, None),
            (2018, 1.0, None, 5, 5), (2019, 1.0, 1, 5, 5), (2019, 2.0, 1, 4, 5), (None, 1.0, 1, 5, 5), (None, 2.0, 2, 1, 5)]
    got = {(r.year, r.question, r.value): r for r in gender_gaps(spark.createDataFrame(rows, GAP_SCHEMA)).collect()}
    assert {k[0] for k in got} == {2018, None} and len(got) == 8
    r = got[2018, "jobop", "Agree"]
    (boys, vb), (girls, vg) = _variance(rows, 1, 2018), _variance(rows, 2, 2018)
    half = t_quantile(0.975, 8 - 3) * math.sqrt(vb + vg)
    assert (r.boys, r.girls, r.gap) == pytest.approx((boys, girls, girls - boys))
    assert (r.low, r.upp) == pytest.approx((girls - boys - half, girls - boys + half))
    unanswered = got[2018, "eqpay", "Agree"]
    assert unanswered.girls is None and unanswered.gap is None and unanswered.low is None and unanswered.boys is not None


def test_change_since_anchor_years(spark):
    rows = [(2007, "v", "a", "jobop", 0.5, 0.01, 50), (2018, "v", "a", "jobop", 0.9, 0.01, 50), (2020, "v", "a", "jobop", 0.6, 0.02, 50),
            (None, "v", "a", "jobop", 0.1, 0.01, 50), (2018, "v", "b", "jobop", 0.5, 0.01, 50),
            (2007, "v", "c", "jobop", None, None, 50), (2008, "v", "c", "jobop", 0.5, 0.1, 50)]
    df = spark.createDataFrame(rows, "year int, variable string, value string, question string, pct double, se double, df bigint")
    got = {(r.value, r.from_year): r for r in change_since(df).collect()}
    assert set(got) == {("a", 2007), ("a", 2018), ("c", 2007)}
    r = got["a", 2007]
    half = t_quantile(0.975, 50) * math.hypot(0.01, 0.02)
    assert (r.to_year, r.direction) == (2020, "up") and (r.low, r.upp) == pytest.approx((0.1 - half, 0.1 + half))
    assert got["a", 2018].direction == "down"
    assert got["c", 2007].change is None and got["c", 2007].direction is None


def test_adjusted_shares_match_a_plain_fit(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(400):
        year = [2018, 2019, None][rng.integers(3)]
        levels = [["a", "b", "NA"][rng.integers(3)] if d < 3 else "NA" for d in range(len(DIMENSIONS))]
        agrees = rng.random() < (0.7 if levels[0] == "a" else 0.3)
        rows.append((year, float(rng.integers(0, 4)), 1, 5 if agrees else 2, 5, *levels))
    rows.append((2018, 1.0, 2, 5, 5, *["other"] * len(DIMENSIONS)))
    df = spark.createDataFrame(rows, GAP_SCHEMA + "".join(f", {d} string" for d in DIMENSIONS))
    got = {(r.question, r.variable, r.value): r for r in adjusted_shares(spark, df).collect()}

    rows = rows[:-1]
    terms = sorted({(j, str(r[j])) for r in rows for j in (0, *range(5, len(rows[0])))})
    x = np.array([[1.0, *[str(r[j]) == v for j, v in terms]] for r in rows])
    y, w = np.array([r[3] == 5 for r in rows], float), np.array([r[1] for r in rows])
    penalty = np.diag([0.0] + [0.001] * len(terms))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (w * (p - y)) / w.sum() + penalty @ beta
        beta -= np.linalg.solve((x.T * (w * p * (1 - p))) @ x / w.sum() + penalty, slope)
    assert len(got) == 2 * sum(j > 0 for j, _ in terms)
    for j, v in terms:
        if j == 0:
            continue
        z = x.copy()
        z[:, [i + 1 for i, t in enumerate(terms) if t[0] == j]] = 0
        z[:, terms.index((j, v)) + 1] = 1
        expected = (w / (1 + np.exp(-z @ beta))).sum() / w.sum()
        r = got["jobop", DIMENSIONS[j - 5], v]
        assert r.adjusted_pct == pytest.approx(expected, abs=1e-5)
        mine = np.array([str(row[j]) == v for row in rows])
        assert r.n == mine.sum() and r.pct == pytest.approx((w * y)[mine].sum() / w[mine].sum())
        assert got["eqpay", DIMENSIONS[j - 5], v].adjusted_pct == 1.0


def test_change_within_groups_and_by_their_size(spark):
    others = ["NA"] * (len(DIMENSIONS) - 1)
    # Year, category of the first dimension, weight, answer: 'a' keeps its share of agreement but grows; 'c' is new.
    cells = [(2018, "a", 1.0, 5), (2018, "a", 1.0, 1), (2018, "b", 2.0, 1), (2019, "a", 9.0, 5),
             (2020, "a", 2.0, 5), (2020, "a", 2.0, 1), (2020, "b", 2.0, 5), (2020, "c", 2.0, 5), (2020, "NA", 9.0, 5), (None, "a", 9.0, 5)]
    rows = [(year, w, 1, code, None, value, *others) for year, value, w, code in cells] + [(2020, 5.0, 2, 5, 5, "b", *others)]
    df = spark.createDataFrame(rows, GAP_SCHEMA + "".join(f", {d} string" for d in DIMENSIONS))
    (r,) = change_parts(df).collect()
    assert (r.question, r.from_year, r.to_year, r.pct_from, r.pct_to, r.change) == ("jobop", 2018, 2020, 0.25, 0.75, 0.5)
    # a: 1/2 to 1/2 of the weight; b: 1/2 to 1/4, agreement 0 to 1; c: 0 to 1/4, agreement 1.
    assert (r.within, r.composition) == pytest.approx((0.375, 0.125))


def test_whole_numbers_reach_the_ends_of_the_type(spark):
    df = spark.createDataFrame([(-2147483648.0,), (2147483647.0,), (2147483648.0,), (0.5,)], "v double")
    assert [r[0] for r in df.select(whole_int("v")).collect()] == [-2147483648, 2147483647, None, None]


def test_cohorts_from_grade_8_to_12(spark):
    # Invented respondents: one year without answers to the second question, odd codes and zero weights.
    rng = random.Random(4)
    schema = "year int, weight double, IRN_00030 int, IRN_07950 int, IRN_07930 int, IRN_24770 int"
    eighth = [(y, rng.choice([0.0, 1.0, 2.5]), rng.choice([1, 1, 2, None]), rng.choice([1, 4, 5, 5, None, 9]), None if y == 2003 else rng.choice([2, 5]), g)
              for y in (2001, 2003, 2005) for g in (1, 2, None) for _ in range(30)]
    twelfth = [(y, 1.0 + k % 3, 1 + k % 2, rng.choice([1, 5]), rng.choice([3, 5]), None) for y in (2005, 2007) for k in range(40)]
    found = {(r.cohort, r.question): r for r in cohort_changes(spark.createDataFrame(eighth, schema), spark.createDataFrame(twelfth, schema)).collect()}
    assert found.keys() == {(c, q) for c in (2001, 2003) for q in ("jobop", "eqpay")}  # nobody of 2005 is in grade 12 yet

    def share(rows, item, n_h):
        answered = [(r[1], r[item] == 5) for r in rows if r[item] in range(1, 6)]
        total = sum(w for w, _ in answered)
        if not total:
            return None, None
        pct = sum(w for w, yes in answered if yes) / total
        parts = [w * (yes - pct) / total for w, yes in answered]
        return pct, n_h / (n_h - 1) * (sum(u * u for u in parts) - sum(parts) ** 2 / n_h)

    ends = [("8th", r) for r in eighth if r[2] == 1 and r[5] == 1 and r[1]] + [("12th", r) for r in twelfth if r[2] == 1]
    t = t_quantile(0.975, len(ends) - len({(survey, r[0]) for survey, r in ends}))
    for (cohort, question), row in found.items():
        item = {"jobop": 3, "eqpay": 4}[question]
        one, v1 = share([r for r in eighth if r[0] == cohort and r[5] == 1 and r[2] == 1], item, 90)
        two, _ = share([r for r in eighth if r[0] == cohort + 2 and r[5] == 2 and r[2] == 1], item, 90)
        three, v3 = share([r for r in twelfth if r[0] == cohort + 4 and r[2] == 1], item, 40)
        change = None if one is None else three - one
        half = None if one is None else t * math.sqrt(v1 + v3)
        expected = [one, two, three, change, *([None] * 2 if one is None else [change - half, change + half])]
        assert list(row)[2:] == [None if x is None else pytest.approx(x, abs=1e-9) for x in expected]
