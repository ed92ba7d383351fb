"""Line dedup: removal of passages of several lines that stand in other documents too."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.session import run_folder


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def pairs(text: Column) -> Column:
    """A digest of every two neighbouring lines: the first 16 bytes of their SHA-256."""

    def digests(rows: Column) -> Column:
        firsts = F.slice(rows, 1, F.size(rows) - 1)
        return F.transform(firsts, lambda line, k: F.unhex(F.substring(F.sha2(F.concat_ws("\n", line, F.get(rows, k + 1)), 256), 1, 32)))

    return let(F.split(text, "\n", -1), digests)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every passage of two or more lines that an earlier document, or the same one further up, has as well.

    A passage is found by its pairs of neighbouring lines, so it goes from its
    first line to its last whatever stands around it.  The copy in the document
    of the smallest id stays.  All columns return, with ``text`` as it is left,
    and two more that replace any of their names: ``n_lines`` and ``n_removed``.
    A null text stays null and has no lines.  Rows equal in id and text count as
    one document and are treated alike.
    """
    key = F.unhex(F.md5(F.concat_ws(":", F.col(id_column).cast("string"), F.col(text)).cast("binary")))
    own = docs.select(F.struct(F.lit(0).alias("_"), *(x for x in docs.columns if x != text)).alias("row"), key.alias("doc"), F.col(id_column).alias("id"), F.col(text).alias("text"))

    folder = run_folder(spark, "line-pairs")
    own.where(F.contains("text", F.lit("\n"))).select("doc", "id", pairs(F.col("text")).alias("pairs")).write.parquet(folder)
    every = spark.read.parquet(folder).select("doc", "id", F.posexplode("pairs").alias("place", "pair"))
    repeated = every.groupBy("pair").agg(F.count("*").alias("n"), F.min(F.struct("id", "doc", "place")).alias("first")).where("n > 1").select("pair", "first")
    # In a run of equal lines, a pair that shares a line with the first one is no copy of it.
    copies = every.join(repeated, "pair").where("doc <> first.doc or place > first.place + 1")
    gone = copies.groupBy("doc").agg(F.array_sort(F.collect_set("place")).alias("gone"))

    def result(rows: Column) -> Column:
        """The lines between one removed pair and the next."""
        edges = F.concat(F.array(F.lit(-2)), "gone", F.array(F.size(rows)))
        between = let(edges, lambda e: F.transform(e, lambda x, k: F.slice(rows, x + 3, F.greatest(F.lit(0), F.coalesce(F.get(e, k + 1), F.lit(0)) - x - 2))))
        return let(F.flatten(between), lambda left: F.struct(F.array_join(left, "\n").alias("text"), F.size(rows).alias("n_lines"), (F.size(rows) - F.size(left)).alias("n_removed")))

    lines = F.split("text", "\n", -1)
    whole = F.struct(F.col("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.lit(0).alias("n_removed"))
    done = own.join(gone, "doc", "left").select("row", F.when(F.col("gone").isNull(), whole).otherwise(let(lines, result)).alias("result"))
    others = [F.col("row")[x].alias(x) if x != text else F.col("result.text").alias(x) for x in docs.columns if x not in ("n_lines", "n_removed")]
    return done.select(*others, F.when(F.col("result.text").isNull(), 0).otherwise(F.col("result.n_lines")).cast("long").alias("n_lines"), F.col("result.n_removed").cast("long").alias("n_removed"))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that others have, and how many lines went."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(spark, docs).select("doc_id", "n_lines", "n_removed", "text")
