"""Scalar column helpers: code-set membership, whole-number casts and names.

All helpers return :class:`pyspark.sql.Column` expressions, so they run inside
whole-stage code generation on the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The values a 32-bit integer column can hold.
_INT_RANGE = (-2147483648.0, 2147483647.0)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_codes(c: Column | str, codes: Iterable[int]) -> Column:
    """True when the value is one of ``codes``; a NULL value gives false, never NULL."""
    return F.coalesce(col(c).isin(list(codes)), F.lit(False))


def in_range(c: Column | str, lo: int, hi: int) -> Column:
    """True when ``lo <= value <= hi``; NULL gives false."""
    return in_codes(c, range(lo, hi + 1))


def is_whole(c: Column | str) -> Column:
    """True for a finite whole number that fits a 32-bit integer; false for NULL/NaN."""
    v = col(c)
    return F.coalesce(
        ~F.isnan(v) & (v == F.floor(v)) & v.between(*_INT_RANGE), F.lit(False)
    )


def whole_int(c: Column | str) -> Column:
    """The value as an integer when it is a whole number, else NULL (fractions, NaN, NULL)."""
    v = col(c)
    return F.when(is_whole(v), v.cast("int"))


def integer_text(c: Column | str) -> Column:
    """A whole number written as integer text ('417.0' -> '417', '-3.0' -> '-3'); else NULL."""
    v = col(c)
    whole = F.coalesce(~F.isnan(v) & (v == F.floor(v)) & (F.abs(v) < F.lit(9.0e18)), F.lit(False))
    return F.when(whole, v.cast("long").cast("string"))


def ascii_upper(c: Column | str) -> Column:
    """Upper-case ASCII letters only; every other character, spaces included, is kept."""
    return F.translate(col(c), _LOWER, _UPPER)


def dataset_code(form: Column | str) -> Column:
    """Dataset folder code of a form: 'DS' and the form padded to four digits (3 -> 'DS0003')."""
    return F.format_string("DS%04d", col(form))


def item_column(irn: Column | str) -> Column:
    """Canonical column name of an item number: 'IRN_' and the number with ASCII upper case."""
    return F.concat(F.lit("IRN_"), ascii_upper(irn))


def path_part(path: Column | str, index: int) -> Column:
    """The ``index``-th (1-based) '/'-separated part of a relative path."""
    return F.element_at(F.split(col(path), "/"), index)


def measure_question(colname: Column | str) -> Column:
    """Question part of a measure column: 'jobop_low' -> 'jobop', 'eqpay' -> 'eqpay'."""
    c = col(colname)
    return F.when(c.rlike("_(low|upp)$"), F.regexp_extract(c, r"^(.*)_(low|upp)$", 1)).otherwise(c)


def measure_kind(colname: Column | str) -> Column:
    """Measure part of a measure column: 'low', 'upp', or 'pct' for an unsuffixed name."""
    c = col(colname)
    return F.when(c.rlike("_(low|upp)$"), F.regexp_extract(c, r"_(low|upp)$", 1)).otherwise(
        F.lit("pct")
    )


def percent_text(share: Column | str) -> Column:
    """A share as a whole percent for labels: 0.694 -> '69%', 0.6951 -> '70%'; NULL stays NULL.

    100 * share is computed in double and rounded to the nearest integer,
    exact halves upwards, like a chart's percent formatter.
    """
    p = col(share) * F.lit(100.0)
    return F.concat(F.round(p, 0).cast("long").cast("string"), F.lit("%"))
