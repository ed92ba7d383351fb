"""Documents to training tokens: each stage reads what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.languages import UNKNOWN, identify, learn
from wavelens.llm.leaks import find_leaks
from wavelens.llm.lines import remove_repeated_lines
from wavelens.llm.neardup import near_duplicates
from wavelens.llm.tokens import VOCABULARY, encode
from wavelens.session import run_folder

#: The least share of its words that a document's main language must have.
MAIN_LANGUAGE = 0.5


def packed(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns in one, so that their names can't clash with what a stage adds."""
    others = [x for x in docs.columns if x not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again; ``changed`` ones that it has are replaced."""
    values = {x: F.col(x) if x in ("doc_id", "text") else F.col("others")[x] for x in docs.columns}
    values |= {x: c for x, c in changed.items() if x in values}
    return rows.select(*(c.alias(x) for x, c in values.items()))


def one_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written mainly in one language; those without letters go.

    Languages are learned from the column ``lang``.  Where no document has one, nothing
    tells languages apart, and all documents with letters stay.  Repeated rows are judged alike.
    """
    tagger = learn(docs.select("text", "lang"))
    if not tagger.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = identify(spark, packed(docs), tagger)
    return unpacked(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE)), docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go."""
    found = remove_repeated_lines(spark, packed(docs)).where("n_removed = 0 or text <> ''")
    return unpacked(found, docs, n_chars=F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates: texts that share four of five word pairs.

    Texts that share an id are told apart by a digest; of rows equal in id and text, one stays.
    """
    named = packed(docs).withColumn("name", F.struct("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")))
    kept = near_duplicates(spark, named.select("name", "text"), id_column="name", shingle=2).where("kept").select("name")
    return unpacked(named.join(kept, "name", "left_semi").dropDuplicates(["name"]), docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.  Repeated rows are judged alike."""
    found = find_leaks(spark, packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return unpacked(found.where("n_hit = 0"), docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode(spark, docs, path, decode=True).select("doc_id", "n_tokens", "tokens", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", one_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_leaks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = run_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
