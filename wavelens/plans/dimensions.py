"""Recode jobs: the derived respondent categories, indicators and report filters.

Each job reads the prepared respondent table (loaded and recoded once per
session) and returns the columns of one recode or filter, keyed by
(path, case_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.codes import in_codes, in_range
from wavelens.functions.recode import DIMENSION_RULES, apply_rules, blended_hours
from wavelens.names import QUESTIONS
from wavelens.operators.design import filter_domain as _filter_domain
from wavelens.operators.design import survey_design as _survey_design
from wavelens.plans.load import prepared_respondents
from wavelens.plans.reports import domain, keep_rows

KEY = ["path", "case_no"]


def _r(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared_respondents(spark, base_dir)


def recode_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ten categorical recodes as one long table: ten rows per respondent.

    The rules are applied to the loaded items here (not read from the
    prepared columns), one ``inline`` of ten (dimension, value) structs.
    """
    rows = _r(spark, base_dir)
    entries = [
        F.struct(F.lit(name).alias("dimension"), apply_rules(rules()).alias("value"))
        for name, rules in DIMENSION_RULES.items()
    ]
    return rows.select(*KEY, "year", F.inline(F.array(*entries)))


def _one(column: str, *extra: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return _r(spark, base_dir).select(*KEY, column, *extra)

    return run


recode_mode = _one("mode")
recode_mode.__doc__ = "Survey mode: 'paper', 'tablet' or 'NA'."
recode_social_media = _one("hrssocmed")
recode_social_media.__doc__ = "Daily social-media hours band."
recode_gaming = _one("hrsgaming")
recode_gaming.__doc__ = "Daily gaming hours band."
recode_hangout = _one("ofthang")
recode_hangout.__doc__ = "Time with friends, newer question version first."
recode_dating = _one("oftdate")
recode_dating.__doc__ = "Whether the respondent dates."
recode_father_present = _one("poppres")
recode_father_present.__doc__ = "Whether a father lives in the household."
recode_mother_education = _one("momeduc")
recode_mother_education.__doc__ = "Mother's education, college or not."
recode_talk_parents = _one("talkpar")
recode_talk_parents.__doc__ = "Whether the respondent talks to parents about problems."
recode_religion = _one("religimp")
recode_religion.__doc__ = "Whether religion is important to the respondent."
recode_midpoints = _one("hrsvideowd", "hrsvideowe")
recode_midpoints.__doc__ = "Weekday and weekend video-hour midpoints."
bin_video_hours = _one("hrsvideo")
bin_video_hours.__doc__ = "Band of blended daily video hours."


def blend_daily_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average daily video hours from the weekday and weekend midpoints."""
    return _r(spark, base_dir).select(*KEY, blended_hours("hrsvideowd", "hrsvideowe").alias("hours"))


def in_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid-answer and agreement indicators of both questions; never NULL."""
    cols = []
    for q, item in QUESTIONS:
        cols += [
            in_range(item, 1, 5).alias(f"{q}_valid"),
            in_codes(item, [5]).alias(f"{q}_agree"),
            in_codes(item, [4, 5]).alias(f"{q}_agree45"),
        ]
    return _r(spark, base_dir).select(*KEY, *cols)


def filter_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domain rows (sex code 1) with the size of their year before the filter."""
    rows = _r(spark, base_dir)
    return _filter_domain(rows, domain(), _survey_design(rows)).select(*KEY, "year", "n_h")


def filter_known_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domain rows with a known religion category."""
    rows = _r(spark, base_dir)
    keep = domain() & keep_rows("known", F.col("religimp"), F.col("year"))
    return rows.filter(keep).select(*KEY, "year", F.col("religimp").alias("value"))


def filter_known_or_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domain rows with a known social-media band, or any band through the baseline year."""
    rows = _r(spark, base_dir)
    keep = domain() & keep_rows("known_or_baseline", F.col("hrssocmed"), F.col("year"))
    return rows.filter(keep).select(*KEY, "year", F.col("hrssocmed").alias("value"))


# ---------------------------------------------------------------- reference SQL
# What the filter jobs return, over the relation `recoded` (the analysis table).

FILTER_DOMAIN_SQL = """
SELECT r.path, r.case_no, r.year, d.n_h
FROM recoded r JOIN (SELECT year, count(*) AS n_h FROM recoded GROUP BY year) d ON d.year = r.year
WHERE r.IRN_00030 = 1
"""

FILTER_KNOWN_LEVEL_SQL = """
SELECT path, case_no, year, religimp AS value FROM recoded WHERE IRN_00030 = 1 AND religimp <> 'NA'
"""

FILTER_KNOWN_OR_BASELINE_SQL = """
SELECT path, case_no, year, hrssocmed AS value
FROM recoded WHERE IRN_00030 = 1 AND (hrssocmed <> 'NA' OR year <= 2017)
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL of the filter jobs over the archive tables, by job name."""
    from wavelens.plans.sqltext import recoded_sql, with_relations

    statements = {
        "filter_domain": FILTER_DOMAIN_SQL,
        "filter_known_level": FILTER_KNOWN_LEVEL_SQL,
        "filter_known_or_baseline": FILTER_KNOWN_OR_BASELINE_SQL,
    }
    return {name: with_relations(sql, recoded=recoded_sql()) for name, sql in statements.items()}
