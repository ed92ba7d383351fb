"""How much the answers to one item tell about those to another, and the strongest links among all items."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelens.operators.harmonize import latest_cells


def latest_codes(cells: DataFrame, colmap: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Per respondent, ``answers``: the code of each item answered, by the item's place in ``targets``.

    Codes are whole and not negative.  The number of items doesn't widen any
    aggregation, only that of the columns of a single file.
    """
    place = F.array_position(F.array(*map(F.lit, targets)), F.col("target")).cast("int")
    wanted = colmap.select("path", F.col("source").alias("varname"), place.alias("item")).where("item > 0")
    codes = F.filter("latest", lambda x: (x["value"] >= 0) & (x["value"] == F.floor(x["value"])) & (x["value"] < 1 << 31))
    answers = F.transform(codes, lambda x: F.struct(x["item"].alias("item"), x["value"].cast("int").alias("code")))
    return latest_cells(cells, wanted, "item").select("path", "case_no", answers.alias("answers")).where(F.size("answers") > 0)


def shared_information(answers: DataFrame) -> DataFrame:
    """Mutual information of every two items (``a`` < ``b``) that some respondent has both of.

    It is less what chance alone gives items with as many codes, so it may be
    negative.  Respondents are counted by pairs of codes inside each task, so the
    shuffle carries a row for each pair of codes, however many respondents there are.
    """
    one = answers.select("answers", F.posexplode("answers").alias("at", "one"))
    # A respondent's pairs: each answer with those behind it.
    both = one.select("one", F.explode(F.slice("answers", F.col("at") + 2, F.size("answers"))).alias("two"))
    counts = both.groupBy(
        F.col("one.item").alias("a"), F.col("two.item").alias("b"), F.col("one.code").alias("x"), F.col("two.code").alias("y")
    ).agg(F.count(F.lit(1)).alias("n_xy"))
    counts = counts.withColumns({
        "n": F.sum("n_xy").over(Window.partitionBy("a", "b")),
        "n_x": F.sum("n_xy").over(Window.partitionBy("a", "b", "x")),
        "n_y": F.sum("n_xy").over(Window.partitionBy("a", "b", "y")),
    })
    term = F.expr("n_xy / n * (ln(n_xy) + ln(n) - ln(n_x) - ln(n_y))")
    chance = (F.countDistinct("x") - 1) * (F.countDistinct("y") - 1) / (2 * F.first("n"))
    return counts.groupBy("a", "b").agg(F.first("n").alias("n"), (F.sum(term) - chance).alias("mutual_information"))


def strongest_forest(pairs: DataFrame, weight: str = "mutual_information", digits: int = 9) -> DataFrame:
    """The pairs (``a``, ``b``) that link as many items as possible without a cycle, with the greatest total weight.

    Weights equal to ``digits`` places count as ties, which go to the smaller ``a``, then ``b``.
    A pair that closes a cycle of better ones in any part of the table does so in
    the whole, so each task keeps only its own forest; the last one gets a
    forest per task, not all pairs.
    """

    def forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"a": [], "b": [], "w": []}).astype({"a": "int32", "b": "int32"})
        for batch in batches:
            rows = pd.concat([kept, batch]).sort_values(["w", "a", "b"], ascending=[False, True, True])
            group, chosen = {}, []
            for a, b in zip(rows["a"], rows["b"], strict=True):
                ends = []
                for item in (a, b):
                    while group.get(item, item) != item:
                        item = group[item]
                    ends.append(item)
                chosen.append(ends[0] != ends[1])
                group[ends[0]] = ends[1]
            kept = rows[chosen]
        yield kept

    schema = "a int, b int, w double"
    rows = pairs.select("a", "b", F.round(weight, digits).alias("w"))
    return rows.mapInPandas(forest, schema).repartition(1).mapInPandas(forest, schema).select("a", "b")
