"""Connected components of an undirected graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.session import run_folder


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that every linked node can reach, as ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``.  Turns every node's links towards its
    smallest neighbour, from its larger neighbours and from all in turn, until
    only stars are left; the number of turns grows with the logarithm of a
    component's size.  Each turn is a written table, so a lost executor costs
    no more than one of them.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    before = None
    while True:
        folder = run_folder(spark, "links")
        links.write.parquet(folder)
        links = spark.read.parquet(folder)
        now = links.select(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links
        before = now
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").where("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        links = (
            small.select("node", F.col("least").alias("root"))
            .union(small.select(F.col("root").alias("node"), F.col("least").alias("root")))
            .where("node <> root")
            .distinct()
        )
