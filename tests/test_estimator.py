"""The ratio estimator on a hand-computed design and its edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from wavelens.functions.codes import in_codes, in_range
from wavelens.functions.tdist import t_quantile
from wavelens.operators.design import survey_design
from wavelens.operators.estimate import Measure, degrees_of_freedom, ratio_estimates

SCHEMA = "year int, weight double, IRN_00030 int, IRN_07950 int"

# Ten respondents in two strata; the domain is sex code 1.
HAND_ROWS = [
    (2018, 1.0, 1, 5), (2018, 2.0, 1, 5), (2018, 1.0, 1, 3), (2018, 1.0, 1, -9), (2018, 1.0, 1, None),
    (2018, 3.0, 2, 5), (2019, 1.0, 1, 5), (2019, 3.0, 1, 4), (2019, 2.0, None, 5), (2019, 1.0, 2, 1),
]
T5 = 2.570581835636


def _measure():
    return Measure("m", in_codes("IRN_07950", [5]), in_range("IRN_07950", 1, 5))


def _estimate(df, keys):
    return ratio_estimates(
        df, subset=in_codes("IRN_00030", [1]), keys=keys, measures=[_measure()],
        count=in_range("IRN_07950", 1, 5),
    )


def test_t_quantile_exact_values():
    assert t_quantile(0.975, 5) == pytest.approx(T5, abs=1e-12)
    assert t_quantile(0.975, 1) == pytest.approx(12.706204736174707, rel=1e-13)
    assert t_quantile(0.975, 2) == pytest.approx(4.302652729749464, rel=1e-13)
    assert t_quantile(0.975, 30) == pytest.approx(2.042272456301238, rel=1e-13)
    # Far out, the quantile approaches z + g1/df (first Cornish-Fisher term).
    assert t_quantile(0.975, 10**6) == pytest.approx(1.9599639845400536 + 2.3722712302985607e-6, abs=1e-11)
    assert t_quantile(0.975, 1000) == pytest.approx(1.9623390808264078, rel=1e-12)
    assert t_quantile(0.975, 0) is None


def test_hand_computed_by_year(spark):
    df = spark.createDataFrame(HAND_ROWS, SCHEMA)
    got = {r.year: r for r in _estimate(df, ["year"]).collect()}
    expect = {2018: (3, 0.75, 21 / 320), 2019: (2, 0.25, 3 / 32)}
    for year, (n, pct, var) in expect.items():
        r = got[year]
        assert r.N == n
        assert r.df == 5
        assert r.m == pytest.approx(pct, abs=1e-15)
        assert r.m_se == pytest.approx(math.sqrt(var), rel=1e-12)
        assert r.m_low == pytest.approx(pct - T5 * math.sqrt(var), abs=1e-9)
        assert r.m_upp == pytest.approx(pct + T5 * math.sqrt(var), abs=1e-9)
    assert got[2018].m_low == pytest.approx(0.091484362, abs=1e-9)
    assert got[2019].m_upp == pytest.approx(1.037076730, abs=1e-9)


def test_hand_computed_pooled_uses_between_stratum_term(spark):
    df = spark.createDataFrame(HAND_ROWS, SCHEMA)
    (r,) = _estimate(df, []).collect()
    assert r.N == 5
    assert r.m == pytest.approx(0.5, abs=1e-15)
    assert r.m_se == pytest.approx(math.sqrt(23 / 320), rel=1e-12)
    assert r.m_low == pytest.approx(-0.189160477, abs=1e-9)
    assert r.m_upp == pytest.approx(1.189160477, abs=1e-9)


def test_stratum_sizes_count_rows_outside_domain(spark):
    df = spark.createDataFrame(HAND_ROWS, SCHEMA)
    sizes = {r.year: r.n_h for r in survey_design(df).collect()}
    assert sizes == {2018: 6, 2019: 4}
    filtered_first = _estimate(df.filter(F.col("IRN_00030") == 1), ["year"]).collect()
    right = {r.year: r.m_se for r in _estimate(df, ["year"]).collect()}
    assert any(abs(r.m_se - right[r.year]) > 1e-6 for r in filtered_first)


def test_degrees_of_freedom_is_one_number(spark):
    df = spark.createDataFrame(HAND_ROWS, SCHEMA)
    (r,) = degrees_of_freedom(df, subset=in_codes("IRN_00030", [1])).collect()
    assert (r.n, r.strata, r.df) == (7, 2, 5)
    assert r.t == pytest.approx(T5, abs=1e-12)


def test_rescaling_weights_changes_nothing(spark):
    df = spark.createDataFrame(HAND_ROWS, SCHEMA)
    a = {r.year: r for r in _estimate(df, ["year"]).collect()}
    b = {r.year: r for r in _estimate(df.withColumn("weight", F.col("weight") * 3.7), ["year"]).collect()}
    for y in a:
        assert b[y].m == pytest.approx(a[y].m, rel=1e-12)
        assert b[y].m_se == pytest.approx(a[y].m_se, rel=1e-9)


def test_zero_denominator_keeps_row_with_null_estimates(spark):
    rows = HAND_ROWS + [(2020, 1.0, 1, None), (2020, 1.0, 2, 5)]
    got = {r.year: r for r in _estimate(spark.createDataFrame(rows, SCHEMA), ["year"]).collect()}
    assert got[2020].N == 0
    assert got[2020].m is None and got[2020].m_low is None and got[2020].m_upp is None


def test_all_top_box_gives_degenerate_interval(spark):
    rows = [(2018, 1.0, 1, 5), (2018, 2.0, 1, 5), (2018, 1.0, 2, 1), (2019, 1.0, 1, 5), (2019, 1.0, 1, 5)]
    got = {r.year: r for r in _estimate(spark.createDataFrame(rows, SCHEMA), ["year"]).collect()}
    assert got[2018].m == got[2018].m_low == got[2018].m_upp == 1.0


def test_null_weight_fails(spark):
    rows = HAND_ROWS + [(2019, None, 2, 1)]
    with pytest.raises(Exception, match="NULL weight"):
        _estimate(spark.createDataFrame(rows, SCHEMA), ["year"]).collect()


def test_single_respondent_stratum_fails(spark):
    rows = HAND_ROWS + [(2021, 1.0, 1, 5)]
    with pytest.raises(Exception, match="single respondent"):
        _estimate(spark.createDataFrame(rows, SCHEMA), ["year"]).collect()


@pytest.mark.parametrize("rows", [[(2018, None, 2, 1)], [(2021, 1.0, 2, 1)]])
def test_broken_design_fails_even_if_only_the_ratio_is_read(spark, rows):
    df = spark.createDataFrame(HAND_ROWS + rows, SCHEMA)
    with pytest.raises(Exception, match="design has"):
        _estimate(df, ["year"]).select("m").collect()


def test_respondents_are_scanned_once(spark, scratch):
    spark.createDataFrame(HAND_ROWS, SCHEMA).write.parquet(f"{scratch}/rows")
    plan = _estimate(spark.read.parquet(f"{scratch}/rows"), ["year"])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1


def test_undated_respondents_are_a_stratum_of_their_own(spark):
    rows = [(None, 1.0, 1, 5), (None, 1.0, 1, 1), (None, 1.0, 2, 1)]
    df = spark.createDataFrame(HAND_ROWS + rows, SCHEMA)
    got = {r.year: r for r in _estimate(df, ["year"]).collect()}
    assert got[None].m == 0.5 and got[None].df == 9 - 3


def test_empty_domain_keeps_its_degrees_of_freedom_row(spark):
    (r,) = degrees_of_freedom(spark.createDataFrame(HAND_ROWS, SCHEMA), subset=F.lit(False)).collect()
    assert (r.n, r.strata, r.df, r.t) == (0, 0, 0, None)
