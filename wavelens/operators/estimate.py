"""Design-based ratio estimation for stratified, weighted designs.

The design: every respondent is its own sampling unit, weighted by
``weight`` and stratified by ``year``; there are no clusters and no finite
population correction.  A report restricts the design to a subset of rows
(the *domain*, possibly with a category filter) but the stratum sizes
``n_h`` always count the whole stratum before any filter.

For one output group and one measure (numerator indicator ``y``,
denominator indicator ``x``), per stratum ``h`` over the group's rows::

    Sy = sum w*y   Sx = sum w*x   Syy = sum w^2*y^2   Sxy = sum w^2*x*y   Sxx = sum w^2*x^2
    X = sum_h Sx,  R = sum_h Sy / X
    U1h = (Sy - R*Sx) / X,  U2h = (Syy - 2R*Sxy + R^2*Sxx) / X^2
    Var = sum_h n_h / (n_h - 1) * (U2h - U1h^2 / n_h),  0 if negative
    low, upp = R -/+ t(0.975, df) * sqrt(Var)

``df`` is one number per report: the subset's rows with non-zero weight
minus the number of strata among them.

Execution: a single scan of the respondent rows feeds one hash aggregation
keyed by (report, stratum, in-subset flag, group keys).  Partial aggregation
collapses rows inside each task before the shuffle, so the shuffle carries a
few sums per group and stratum whatever the number of respondents, and a
skewed year costs nothing extra.  Everything after that aggregation runs on
those few rows: the stratum sizes come from the same aggregate (rows outside
the subset are counted, not summed), and so do the per-report ``df`` and the
design checks, all as window sums; the variance needs one more small
aggregation per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.functions.tdist import t975


@dataclass(frozen=True)
class Measure:
    """A ratio to estimate: name, numerator and denominator indicators (boolean columns)."""

    name: str
    numerator: Column
    denominator: Column
    count: Column | None = field(default=None)


def _b(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _ind(c: Column) -> Column:
    return F.when(_b(c), F.lit(1.0)).otherwise(F.lit(0.0))


def stratum_sums(
    rows: DataFrame,
    *,
    subset: Column,
    keys: Sequence[str],
    measures: Sequence[Measure],
    count: Column | None,
    scope: Sequence[str] = (),
    stratum: str = "year",
    weight: str = "weight",
) -> DataFrame:
    """One aggregation over the rows: per (scope, stratum, in_subset, keys) counts and sums.

    Rows outside the subset are only counted (for the stratum sizes); their
    group keys are NULLed so they fold into one row per stratum.
    """
    w = F.col(weight).cast("double")
    f = _b(subset)
    cols: list[Column] = [F.col(c) for c in scope] + [F.col(stratum).alias("_h"), f.alias("_f")]
    cols += [F.when(f, F.col(k)).alias(k) for k in keys]
    cols.append(w.alias("_w"))
    cols.append(F.when(f, _ind(count) if count is not None else F.lit(0.0)).alias("_n"))
    for i, m in enumerate(measures):
        cols.append(F.when(f, _ind(m.numerator)).alias(f"_y{i}"))
        cols.append(F.when(f, _ind(m.denominator)).alias(f"_x{i}"))
        if m.count is not None:
            cols.append(F.when(f, _ind(m.count)).alias(f"_c{i}"))
    base = rows.select(*cols)
    ww = F.col("_w") * F.col("_w")
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_w").isNull()).alias("_null_w"),
        F.sum("_w").alias("_sum_w"),
        F.count_if(F.col("_f") & (F.col("_w") != F.lit(0.0))).alias("_nz"),
        F.sum("_n").cast("long").alias("_N"),
    ]
    for i, m in enumerate(measures):
        y, x = F.col(f"_y{i}"), F.col(f"_x{i}")
        aggs += [
            F.sum(F.col("_w") * y).alias(f"_Sy{i}"),
            F.sum(F.col("_w") * x).alias(f"_Sx{i}"),
            F.sum(ww * y * y).alias(f"_Syy{i}"),
            F.sum(ww * x * y).alias(f"_Sxy{i}"),
            F.sum(ww * x * x).alias(f"_Sxx{i}"),
        ]
        if m.count is not None:
            aggs.append(F.sum(f"_c{i}").cast("long").alias(f"_N{i}"))
    group = [*scope, "_h", "_f", *keys]
    return base.groupBy(*group).agg(*aggs)


def with_design(sums: DataFrame, scope: Sequence[str], strict: bool = True) -> DataFrame:
    """Add stratum sizes, degrees of freedom and t multipliers to the sums; fail on a broken design.

    All are window sums over the few rows of ``stratum_sums``, so the respondents
    are read once.  A NULL weight anywhere in the design, or a stratum of one
    respondent, fails the job whatever columns are read later: the check is a
    filter.  A NULL stratum is a stratum like any other.  Unless ``strict``, nothing
    fails, and a stratum of one respondent has no standard error.
    """
    stratum, whole = Window.partitionBy(*scope, "_h"), Window.partitionBy(*scope)
    sized = sums.withColumns({
        "_n_h": F.sum("_rows").over(stratum),
        "_in_h": F.sum("_nz").over(stratum),
    })
    facts = sized.withColumns({
        "_bad_w": F.sum("_null_w").over(whole),
        "_least_h": F.min("_n_h").over(whole),
        "_n_all": F.sum("_nz").over(whole),
        "_strata": F.size(F.collect_set(F.when(F.col("_in_h") > 0, F.struct("_h"))).over(whole)),
    })
    sound = (
        F.when(F.col("_bad_w") > 0, F.raise_error(F.lit("design has respondents with a NULL weight")).cast("boolean"))
        .when(F.col("_least_h") < 2, F.raise_error(F.lit("design has a stratum with a single respondent")).cast("boolean"))
        .otherwise(F.lit(True))
    )
    return (facts.filter(sound) if strict else facts).withColumn("_df", (F.col("_n_all") - F.col("_strata")).cast("long"))


def ratio_estimates(
    rows: DataFrame,
    *,
    subset: Column,
    keys: Sequence[str],
    measures: Sequence[Measure],
    count: Column | None = None,
    scope: Sequence[str] = (),
    stratum: str = "year",
    weight: str = "weight",
) -> DataFrame:
    """Ratio, standard error and 95% t interval of each measure per (scope, keys) group.

    Output columns: scope, keys, ``N`` (sum of ``count`` over the group),
    ``df``, and per measure ``m``: ``m`` (ratio), ``m_se``, ``m_low``,
    ``m_upp``, and ``m_N`` when the measure has its own count.  A group whose
    denominator sum is zero keeps its row with NULL estimates.
    """
    if not scope:
        # A single report: a constant report key keeps every join an equi-join.
        rows = rows.withColumn("_report", F.lit(0))
        scope = ["_report"]
    sums = stratum_sums(
        rows, subset=subset, keys=keys, measures=measures, count=count,
        scope=scope, stratum=stratum, weight=weight,
    )
    return estimates_of_sums(sums, keys=keys, measures=measures, scope=scope)


def estimates_of_sums(sums: DataFrame, *, keys: Sequence[str], measures: Sequence[Measure], scope: Sequence[str], strict: bool = True) -> DataFrame:
    """What ``ratio_estimates`` returns, from the result of ``stratum_sums``."""
    keys, scope = list(keys), list(scope)
    per = with_design(sums, scope, strict).filter("_f")
    grp = Window.partitionBy(*scope, *keys)
    n_h = F.col("_n_h").cast("double")
    terms: list[Column] = []
    for i, _ in enumerate(measures):
        X = F.sum(f"_Sx{i}").over(grp)
        R = F.try_divide(F.sum(f"_Sy{i}").over(grp), X)
        u1 = F.try_divide(F.col(f"_Sy{i}") - R * F.col(f"_Sx{i}"), X)
        u2 = F.try_divide(
            F.col(f"_Syy{i}") - F.lit(2.0) * R * F.col(f"_Sxy{i}") + R * R * F.col(f"_Sxx{i}"), X * X
        )
        term = F.try_divide(n_h, n_h - F.lit(1.0)) * (u2 - F.try_divide(u1 * u1, n_h))
        terms.append(term.alias(f"_v{i}"))
    per = per.select("*", *terms)
    aggs: list[Column] = [F.sum("_N").cast("long").alias("N"), F.first("_df").alias("df")]
    for i, m in enumerate(measures):
        aggs += [
            F.try_divide(F.sum(f"_Sy{i}"), F.sum(f"_Sx{i}")).alias(f"_R{i}"),
            F.sum(f"_v{i}").alias(f"_V{i}"),
        ]
        if m.count is not None:
            aggs.append(F.sum(f"_N{i}").cast("long").alias(f"_N{i}"))
    est = per.groupBy(*scope, *keys).agg(*aggs)
    est = est.withColumn("t", F.when(F.col("df") >= 1, t975(F.col("df"))))
    shown = [c for c in scope if c != "_report"]
    out: list[Column] = [F.col(c) for c in shown + keys] + [F.col("N"), F.col("df")]
    for i, m in enumerate(measures):
        r = F.col(f"_R{i}")
        v = F.col(f"_V{i}")
        se = F.when(r.isNotNull(), F.sqrt(F.when(v < F.lit(0.0), F.lit(0.0)).otherwise(v)))
        half = F.col("t") * se
        out += [r.alias(m.name), se.alias(f"{m.name}_se"), (r - half).alias(f"{m.name}_low"), (r + half).alias(f"{m.name}_upp")]
        if m.count is not None:
            out.append(F.col(f"_N{i}").alias(f"{m.name}_N"))
    return est.select(*out)


def degrees_of_freedom(
    rows: DataFrame, *, subset: Column, scope: Sequence[str] = (), stratum: str = "year", weight: str = "weight"
) -> DataFrame:
    """Per report scope: ``n`` subset rows with non-zero weight, ``strata`` among them, ``df`` and ``t``."""
    scope = list(scope)
    if not scope:
        rows = rows.withColumn("_report", F.lit(0))
        scope = ["_report"]
    sums = stratum_sums(rows, subset=subset, keys=[], measures=[], count=None, scope=scope, stratum=stratum, weight=weight)
    # Every report has its respondents outside the subset too, so one without any inside keeps its row.
    facts = with_design(sums, scope).groupBy(*scope).agg(
        F.first("_n_all").cast("long").alias("n"), F.first("_strata").cast("long").alias("strata"), F.first("_df").alias("df")
    )
    facts = facts.withColumn("t", F.when(F.col("df") >= 1, t975(F.col("df"))))
    return facts.drop("_report") if "_report" in scope else facts
