"""Recodes: answer codes to report categories and hour midpoints.

A categorical recode is a default value followed by ordered rules; each rule
is a condition and the value it assigns, and when several rules match a
respondent the **last** one wins.  Missing answers, invalid codes (such as -9)
and out-of-range codes match no rule and keep the default, the string
``'NA'`` - an ordinary category, never a NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavelens.functions.codes import col, in_codes, in_range

NA = "NA"


def apply_rules(rules: Sequence[tuple[Column, str]], default: str = NA) -> Column:
    """Evaluate ordered ``(condition, value)`` rules where the last match wins.

    Built as one CASE expression over the rules in reverse order, so the
    latest matching rule is tested first.  A NULL condition counts as no match.
    """
    expr = None
    for cond, value in reversed(list(rules)):
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Daily hours bands shared by the social-media and gaming items (codes 1-7).
def _hour_bands(item: str) -> list[tuple[Column, str]]:
    return [
        (in_codes(item, [1, 2]), "<1"),
        (in_codes(item, [3, 4]), "1-4"),
        (in_codes(item, [5, 6, 7]), "5+"),
    ]


# Hour midpoints of the video-hours answer codes 1 to 7.
VIDEO_MIDPOINTS = {1: 0.0, 2: 0.5, 3: 1.5, 4: 3.5, 5: 5.5, 6: 7.5, 7: 10.0}


def hour_midpoint(item: Column | str) -> Column:
    """Hours for a video-hours code (see ``VIDEO_MIDPOINTS``); any other value gives NULL."""
    c = col(item)
    expr = None
    for code, hours in VIDEO_MIDPOINTS.items():
        cond = F.coalesce(c == F.lit(code), F.lit(False))
        expr = F.when(cond, F.lit(hours)) if expr is None else expr.when(cond, F.lit(hours))
    return expr.otherwise(F.lit(None).cast("double"))


def blended_hours(weekday: Column | str, weekend: Column | str) -> Column:
    """Average daily hours from weekday and weekend hours: (5 * weekday + 2 * weekend) / 7."""
    return (F.lit(5.0) * col(weekday) + F.lit(2.0) * col(weekend)) / F.lit(7.0)


def video_band_rules(hours: Column | str) -> list[tuple[Column, str]]:
    """Bands of daily video hours; the two upper rules overlap, so the later one wins at 4."""
    h = col(hours)
    return [
        (h < F.lit(2.0), "<2"),
        (h >= F.lit(2.0), "2-4"),
        (h >= F.lit(4.0), "4+"),
    ]


@dataclass(frozen=True)
class Dimension:
    """A respondent dimension a report splits by: its column and its ordered rules."""

    name: str
    rules: tuple[tuple[Column, str], ...]

    def column(self) -> Column:
        return apply_rules(self.rules)


def mode_rules() -> list[tuple[Column, str]]:
    return [(in_codes("TABLET", [0]), "paper"), (in_codes("TABLET", [1]), "tablet")]


def social_media_rules() -> list[tuple[Column, str]]:
    return _hour_bands("IRN_34730")


def gaming_rules() -> list[tuple[Column, str]]:
    return _hour_bands("IRN_34700")


def hangout_rules() -> list[tuple[Column, str]]:
    # Older item first, newer item after it: a valid newer answer wins.
    return [
        (in_range("IRN_05920", 1, 3), "No"),
        (in_range("IRN_05920", 4, 5), "Yes"),
        (in_range("IRN_05925", 1, 3), "No"),
        (in_range("IRN_05925", 4, 6), "Yes"),
    ]


def dating_rules() -> list[tuple[Column, str]]:
    return [(in_codes("IRN_00630", [1]), "No"), (in_range("IRN_00630", 2, 6), "Yes")]


def father_present_rules() -> list[tuple[Column, str]]:
    return [(in_codes("IRN_00090", [0]), "Not present"), (in_codes("IRN_00090", [1]), "Present")]


def mother_education_rules() -> list[tuple[Column, str]]:
    return [(in_range("IRN_00320", 1, 4), "Non-college"), (in_range("IRN_00320", 5, 6), "College")]


def talk_parents_rules() -> list[tuple[Column, str]]:
    return [(in_range("IRN_25860", 1, 2), "No"), (in_codes("IRN_25860", [3]), "Yes")]


def religion_rules() -> list[tuple[Column, str]]:
    return [(in_range("IRN_00380", 1, 2), "No"), (in_range("IRN_00380", 3, 4), "Yes")]


def video_rules() -> list[tuple[Column, str]]:
    return video_band_rules(blended_hours(hour_midpoint("IRN_34770"), hour_midpoint("IRN_34780")))


# The ten categorical dimensions in the order their columns are added.
DIMENSION_RULES = {
    "mode": mode_rules,
    "hrssocmed": social_media_rules,
    "hrsvideo": video_rules,
    "hrsgaming": gaming_rules,
    "ofthang": hangout_rules,
    "oftdate": dating_rules,
    "poppres": father_present_rules,
    "momeduc": mother_education_rules,
    "talkpar": talk_parents_rules,
    "religimp": religion_rules,
}


def dimension(name: str) -> Column:
    """The recoded category column of one dimension, never NULL."""
    return apply_rules(DIMENSION_RULES[name]())


def derived_columns() -> dict[str, Column]:
    """Every derived column of the analysis table, in output order.

    The hour midpoints are computed once and the video band reads them, so
    Catalyst shares the expression instead of decoding the codes twice.
    """
    return {
        "mode": dimension("mode"),
        "hrssocmed": dimension("hrssocmed"),
        "hrsvideowd": hour_midpoint("IRN_34770"),
        "hrsvideowe": hour_midpoint("IRN_34780"),
        "hrsvideo": apply_rules(video_band_rules(blended_hours("hrsvideowd", "hrsvideowe"))),
        "hrsgaming": dimension("hrsgaming"),
        "ofthang": dimension("ofthang"),
        "oftdate": dimension("oftdate"),
        "poppres": dimension("poppres"),
        "momeduc": dimension("momeduc"),
        "talkpar": dimension("talkpar"),
        "religimp": dimension("religimp"),
    }
