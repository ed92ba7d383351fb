"""Which items go together, against plain versions over made-up answers."""

import datetime as dt
import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wavelens.operators.dependence import latest_codes, shared_information, strongest_forest
from wavelens.operators.harmonize import latest_cells


def plain_information(rows):
    found = {}
    for a, b in itertools.combinations(range(1, 6), 2):
        both = [(r[a], r[b]) for r in rows if a in r and b in r]
        if both:
            n, pairs, one, two = len(both), Counter(both), Counter(x for x, _ in both), Counter(y for _, y in both)
            value = sum(k / n * math.log(k * n / (one[x] * two[y])) for (x, y), k in pairs.items())
            found[a, b] = (n, value - (len(one) - 1) * (len(two) - 1) / (2 * n))
    return found


def test_information_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        first = int(rng.integers(0, 4))
        row = {1: first, 2: first if rng.random() < 0.7 else 9, 3: int(rng.integers(1, 3)), 4: 7}
        rows.append({k: v for k, v in row.items() if rng.random() < 0.8})
    rows += [{5: 1}, {}]
    table = spark.createDataFrame([([(k, v) for k, v in sorted(r.items())],) for r in rows], "answers array<struct<item int, code int>>")
    found = {(r.a, r.b): (r.n, r.mutual_information) for r in shared_information(table).collect()}
    expected = plain_information(rows)
    assert found.keys() == expected.keys()
    for pair, (n, value) in expected.items():
        assert found[pair][0] == n and abs(found[pair][1] - value) < 1e-12


def test_forest_is_the_best_of_all(spark):
    weights = {(1, 2): 0.5, (1, 3): 0.5, (2, 3): 0.5, (3, 4): -0.1, (2, 4): -0.2, (5, 6): -3.0, (1, 4): -0.1 + 1e-13}
    table = spark.createDataFrame([(*p, w) for p, w in weights.items()], "a int, b int, mutual_information double").repartition(3)
    found = {tuple(r) for r in strongest_forest(table).collect()}
    assert found == {(1, 2), (1, 3), (1, 4), (5, 6)}  # ties go to the smaller numbers
    assert strongest_forest(table.where("a > 9")).collect() == []


def test_latest_whole_codes(spark):
    cells = [("f", 1, "V1", 3.0, 1), ("f", 1, "V1", 2.0, 2), ("f", 1, "V2", 2.5, 1), ("f", 1, "V3", -1.0, 1), ("f", 1, "V4", 0.0, 1),
             ("f", 2, "V1", 4.0, 1), ("f", 2, "V1", None, 2), ("f", 2, "V9", 1.0, 1), ("g", 1, "V1", 1.0, 1)]
    table = spark.createDataFrame(cells, "path string, case_no long, varname string, value double, delivered_at int")
    colmap = spark.createDataFrame([("f", f"V{k}", f"IRN_{k}") for k in range(1, 5)] + [("f", "V9", None)], "path string, source string, target string")
    found = {(r.path, r.case_no): [tuple(x) for x in r.answers] for r in latest_codes(table, colmap, ["IRN_1", "IRN_2", "IRN_3", "IRN_4"]).collect()}
    # The latest cell of respondent 2 is empty; the value before it doesn't count.
    assert found.pop(("f", 1)) == [(1, 2), (4, 0)]
    assert found in ({}, {("f", 2): []})


def test_latest_cells_move_as_respondents(spark):
    times = [dt.datetime(2014, 1, 1), dt.datetime(2015, 1, 1)]
    cells = [(path, case, name, float(case), times[0]) for path in ("f", "g") for case in range(50) for name in ("V1", "V2", "V3")]
    cells += [("f", 1, "V2", None, times[1]), ("f", 1, "V1", 1.0, times[0]), ("g", None, "V1", 7.0, None), ("h", 1, "V1", 7.0, times[0])]
    table = spark.createDataFrame(cells, "path string, case_no long, varname string, value double, delivered_at timestamp")
    names = spark.createDataFrame([("f", "V1"), ("f", "V2"), ("g", "V1"), ("g", "V3"), ("g", "V9")], "path string, varname string")
    latest = latest_cells(table.coalesce(1), names)
    expected = {(p, c, v): (float(c), times[0]) for p, c, v, *_ in cells[:300] if (p, v) in {("f", "V1"), ("f", "V2"), ("g", "V1"), ("g", "V3")}}
    expected |= {("f", 1, "V2"): (None, times[1]), ("g", None, "V1"): (None, None)}
    rows = latest.select("path", "case_no", F.inline("latest")).collect()
    assert len(rows) == len(expected)
    assert {(r.path, r.case_no, r.varname): (r.value, r.delivered_at) for r in rows} == expected
    # No shuffle is keyed by the column's name, which would move every cell by itself.
    plan = latest._jdf.queryExecution().executedPlan().toString()
    keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "case_no" in line]
    assert keyed and not any("varname" in line or "_slot" in line for line in keyed)


def test_codes_move_once_as_respondents(spark):
    table = spark.createDataFrame([("f", 1, "V1", 2.0, 1)], "path string, case_no long, varname string, value double, delivered_at int")
    colmap = spark.createDataFrame([("f", "V1", "IRN_1")], "path string, source string, target string")
    plan = latest_codes(table, colmap, ["IRN_1"])._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "case_no" in line for line in plan.splitlines()) == 1
