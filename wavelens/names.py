"""Names and code sets shared by the jobs."""

from __future__ import annotations

# Item numbers the trend reports load, in request order: sex, father present,
# father's and mother's education, equal job opportunity, equal pay, grade,
# gaming / social-media / weekday-video / weekend-video hours, importance of
# religion, dating, time with friends (two versions), talks to parents.
REPORT_ITEMS = (
    "00030", "00090", "00310", "00320", "07950", "07930", "24770", "34700",
    "34730", "34770", "34780", "00380", "00630", "05920", "05925", "25860",
)

# Design columns every respondent table carries, before the items.
WEIGHT_SOURCES = ("V5", "ARCHIVE_WT")   # weight column names, in priority order
BATCH_COLUMN = "V3"                     # administrative batch code
ID_COLUMN = "V4"                        # respondent id
ID_SOURCES = ("RESPONDENT_ID", "V6")    # its names, in priority order
MODE_COLUMN = "TABLET"                  # survey mode, 0 paper / 1 tablet

# Valid answer codes per item, for nonresponse profiles.
VALID_CODES = {
    "00030": (1, 2), "00090": (0, 1), "00310": (1, 6), "00320": (1, 6),
    "00630": (1, 6), "05925": (1, 6), "07950": (1, 5), "07930": (1, 5),
    "05920": (1, 5), "24770": (1, 2), "34700": (1, 7), "34730": (1, 7),
    "34770": (1, 7), "34780": (1, 7), "00380": (1, 4), "25860": (1, 3),
}

DOMAIN_ITEM = "IRN_00030"   # sex; code 1 is the analysis domain
JOBOP_ITEM = "IRN_07950"    # equal job opportunity, agreement codes 1..5
EQPAY_ITEM = "IRN_07930"    # equal pay, agreement codes 1..5

QUESTIONS = (("jobop", JOBOP_ITEM), ("eqpay", EQPAY_ITEM))


def item_columns(items: tuple[str, ...] | list[str] = REPORT_ITEMS) -> list[str]:
    return [f"IRN_{i.upper()}" for i in items]
