"""Item proposals and raked weights against plain computations on small invented rows."""

import math
import re

import numpy as np
import pytest

from wavelens.operators.raking import factors, rake
from wavelens.operators.suggest import suggest_items

CODEBOOK = [
    (1, "S1", 1, "V10", "00030", "Sex of respondent"), (2, "S1", 1, "v11", "0095b", "equal PAY, for women"),
    (3, "S2", 1, "V10", "00030", "sex: one of two"), (4, "S2", 1, "V12", "00040", None), (5, "S2", 2, "V12", "00050", "pay for work, été"),
    (6, "S2", 2, "V13", "0095B", "equal pay"), (7, "S3", 1, "V14 ", "00060", "school grade"), (8, "S3", 2, "V1", "00070", "grade of respondent"),
]
LABELS = ["equal pay for all", "sex", "grade", "Été", "respondent respondent", "unheard word", None, "", "of pay work school sex equal women"]


def plain_scores(label):
    words = lambda x: set(re.findall(r"[^\W_]+", (x or "").lower()))
    described = [(r[4].upper(), words(r[5])) for r in CODEBOOK if r[5] is not None]
    share = lambda rows, w: (sum(w in x for x in rows) + 1) / (len(rows) + 2)
    every = [x for _, x in described]
    known = [w for w in words(label) if any(w in x for x in every)]
    scores = {i: sum(math.log(share([x for j, x in described if j == i], w) / share(every, w)) for w in known) for i, _ in described}
    best = sorted((-round(s, 9), i) for i, s in scores.items() if s > 1e-12)[:3]
    return [(k + 1, i, pytest.approx(-s, abs=1e-8)) for k, (s, i) in enumerate(best)] or [(1, None, None)]


def test_suggested_items(spark):
    path = "P/S1/DS0001/f.dta"
    columns = [(path, k, f"V2{k}", "byte", x) for k, x in enumerate(LABELS)]
    columns += [(path, 90, "V10", "byte", "sex"), (path, 91, "V11", "byte", "pay"), (path, 92, "V5", "float", "weight"), ("P/S3/DS0001/g.dta", 1, "V14", "byte", "school")]
    found = {}
    codebook = spark.createDataFrame(CODEBOOK, "seq long, study string, form int, varname string, irn string, vardesc string")
    table = spark.createDataFrame(columns, "path string, position int, name string, storage string, label string")
    for r in suggest_items(table, codebook).orderBy("path", "position", "rank").collect():
        found.setdefault((r.path, r.position), []).append((r.rank, r.irn, r.score))
    assert found == {(path, k): plain_scores(x) for k, x in enumerate(LABELS)} | {("P/S3/DS0001/g.dta", 1): plain_scores("school")}
    assert suggest_items(table.limit(0), codebook).count() == 0
    assert {r.irn for r in suggest_items(table, codebook.limit(0)).collect()} == {None}


def test_factors_exist_or_not():
    cells = np.array([[3.0, 1.0], [2.0, 4.0]])
    a, b = factors(cells, np.array([0.5, 0.5]), np.array([0.3, 0.7]))
    np.testing.assert_allclose((a[:, None] * cells * b).sum(1), [0.5, 0.5])
    np.testing.assert_allclose((a[:, None] * cells * b).sum(0), [0.3, 0.7])
    corner = np.array([[1.0, 0.0], [1.0, 1.0]])  # the first row can only use the first column
    assert factors(corner, np.array([0.6, 0.4]), np.array([0.5, 0.5])) is None
    assert factors(corner, np.array([0.5, 0.5]), np.array([0.5, 0.5])) is None
    assert factors(corner, np.array([0.4, 0.6]), np.array([0.5, 0.5])) is not None
    assert factors(np.eye(2), np.array([0.5, 0.5]), np.array([0.5, 0.5])) is not None


def test_raked_weights(spark):
    rng = np.random.default_rng(1)
    rows = [(k, int(y), str(rng.choice(["1", "2", "NA"])), str(rng.choice(["a", "b"])), float(rng.random())) for k, y in enumerate(rng.integers(2000, 2004, 400))]
    rows = [(k, None if y == 2003 else y, s, "a" if y == 2001 else m, w) for k, y, s, m, w in rows]
    rows += [(500, 2000, "1", "a", 0.0), (501, 2000, "1", "b", None), (502, 2009, "1", "a", 0.0)]
    # In 2010, all of one sex have one education: their shares can't differ.
    rows += [(600, 2010, "1", "a", 1.0), (601, 2010, "2", "b", 1.0), (602, 2010, "NA", "b", 1.0), (603, 2010, "2", "b", 0.0)]
    found = rake(spark.createDataFrame(rows, "id long, year int, sex string, momeduc string, weight double"), "sex", "momeduc").collect()
    raked = {r.id: r.raked_weight for r in found}
    assert len(found) == len(rows) and raked[500] == raked[502] == 0 and raked[501] is None
    assert [raked[k] for k in (600, 601, 602, 603)] == [None] * 4
    total = sum(r.weight or 0 for r in found)
    for year in (2000, 2001, 2002, None):
        own = [r for r in found if r.year == year and r.weight]
        whole = sum(r.weight for r in own)
        assert sum(r.raked_weight for r in own) == pytest.approx(whole)
        for trait in ("sex", "momeduc"):
            present = {r[trait] for r in own}
            share = {c: sum(r.weight for r in found if r[trait] == c and r.weight) / total for c in present}
            for c in present:
                assert sum(r.raked_weight for r in own if r[trait] == c) / whole == pytest.approx(share[c] / sum(share.values()))
