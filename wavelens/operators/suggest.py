"""Proposals for header columns that the codebook leaves out, from the words of their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.functions.codes import ascii_upper, dataset_code, path_part
from wavelens.names import BATCH_COLUMN, ID_SOURCES, MODE_COLUMN, WEIGHT_SOURCES

#: Columns that describe the survey, not an answer; V1 is the year.
DESIGN_COLUMNS = ("V1", BATCH_COLUMN, *WEIGHT_SOURCES, *ID_SOURCES, MODE_COLUMN)
#: Proposals for a column, at most.
PROPOSALS = 3


def words(text: str) -> Column:
    """The different words of a text: runs of letters and digits in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def unmapped_columns(file_columns: DataFrame, codebook: DataFrame) -> DataFrame:
    """Header columns that no codebook row of their study and form names, without the design columns."""
    mapped = codebook.select("study", dataset_code("form").alias("dataset"), ascii_upper("varname").alias("name"))
    columns = file_columns.where(~F.col("name").isin(*DESIGN_COLUMNS)).select(
        "path", "position", "name", "label", path_part("path", 2).alias("study"), path_part("path", 3).alias("dataset")
    )
    return columns.distinct().join(mapped, ["study", "dataset", "name"], "left_anti").select("path", "position", "name", "label")


def label_scores(labels: DataFrame, codebook: DataFrame) -> DataFrame:
    """The best items for each label: ``rank``, ``irn`` and ``score``, for scores above 0.

    An item's score is the sum, over the label's words, of how much more often the
    item's descriptions have the word than all descriptions: ln(f(item) / f(all)) with
    f = (k + 1) / (n + 2), k of n descriptions having the word.  Words that no
    description has say nothing.

    Labels meet items through the words that they share.  An item that shares none
    can still score where it has few descriptions; its score then depends on their number
    alone, so it is enough to look at as many of the least described items
    as there are sharing ones, and ``PROPOSALS`` more.
    """
    described = codebook.where("vardesc is not null").select(ascii_upper("irn").alias("irn"), words("vardesc").alias("words"))
    total = described.agg(F.count("*") + 2).scalar()
    order = Window.orderBy("n", "irn")  # the codebook's items, a few hundred
    items = described.groupBy("irn").agg((F.count("*") + 2).alias("n")).withColumn("place", F.row_number().over(order))
    counts = described.select("irn", F.explode("words").alias("word")).groupBy("word", "irn").agg((F.count("*") + 1).alias("k"))
    known = counts.groupBy("word").agg((F.sum("k") - F.count("*") + 1).alias("k_all"))

    split = labels.select("label", F.explode(words("label")).alias("word")).join(known, "word")
    common = split.groupBy("label").agg(F.count("*").alias("m"), (F.sum(F.log("k_all")) - F.count("*") * F.log(total)).alias("usual"))
    sharing = split.select("label", "word").join(counts, "word").groupBy("label", "irn").agg(F.sum(F.log("k")).alias("gain"), F.lit(True).alias("shares"))
    tried = sharing.groupBy("label").count().join(common.select("label"), "label", "right").select(
        "label", F.explode(F.sequence(F.lit(1), (F.coalesce("count", F.lit(0)) + PROPOSALS).cast("int"))).alias("place")
    )
    others = tried.join(items.select("place", "irn"), "place").select("label", "irn", F.lit(0.0).alias("gain"), F.lit(False).alias("shares"))
    candidates = sharing.unionByName(others).groupBy("label", "irn").agg(F.max_by("gain", "shares").alias("gain"))

    scored = candidates.join(common, "label").join(items.select("irn", "n"), "irn")
    scored = scored.withColumn("score", F.col("gain") - F.col("m") * F.log("n") - F.col("usual")).where("score > 1e-12")
    best = Window.partitionBy("label").orderBy(F.desc(F.round("score", 9)), "irn")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PROPOSALS).select("label", "rank", "irn", "score")


def suggest_items(file_columns: DataFrame, codebook: DataFrame) -> DataFrame:
    """Up to three items for every unmapped header column, the likeliest first; a row without item where none fits."""
    columns = unmapped_columns(file_columns, codebook)
    found = label_scores(columns.select("label").where("label is not null").distinct(), codebook)
    return columns.join(found, "label", "left").select("path", "position", "name", F.coalesce("rank", F.lit(1)).alias("rank"), "irn", "score")
