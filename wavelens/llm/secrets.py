"""Secrets in texts: known forms, and random strings that a tokenizer packs badly."""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.blocks import text_blocks
from wavelens.llm.tokens import SPLIT, VOCABULARY, read_ranks

#: Kinds of spans in the order in which they are listed at one place.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX = r"AKIA[A-Z0-9]{16,}", r"[0-9a-f]{24,}"
ASSIGNED_LENGTH = 6

#: A string that may be random: this long at least, with letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}"
#: Letters a token, at most, of a random string.  Words have about four, random letters and digits under two.
LETTERS_PER_TOKEN = 2.0
#: Harmless strings that look random: digests in hexadecimal (MD5, SHA-1, SHA-2), UUIDs, numbers, also joined by signs, and rows of signs.
HARMLESS = (
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[+/_-]*[0-9]+(?:[+/_-]+[0-9]+)*[+/_=-]*|[+/_=-]+)"
)
#: Characters between slashes, on average, under which a string is a path.  Random base-64 text has a slash in 64.
PATH_PART = 10


def scan(
    spark: SparkSession,
    docs: DataFrame,
    vocabulary: str,
    letters_per_token: float = LETTERS_PER_TOKEN,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The secrets of every text, as ``spans``: kind, start and end in characters, end exclusive.

    ``assign`` is a value given to a name such as password or token, ``access``
    a cloud access key and ``hex`` a long hexadecimal string.  ``random`` is any
    other string of letters and digits with so few letters a token that it is no
    language; digests, UUIDs, numbers and paths of files are left out, as is what
    lies in a span of another kind.  One row per input row; a null or empty
    text has no spans.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        assign = re.compile(ASSIGN, re.IGNORECASE | re.ASCII).finditer
        access, hexadecimal, candidate = (re.compile(x).finditer for x in (ACCESS, HEX, CANDIDATE))
        harmless = re.compile(HARMLESS).fullmatch

        def spans(text: str) -> list[tuple[str, int, int]]:
            found = [("assign", *m.span()) for m in assign(text) if len(m[2]) >= ASSIGNED_LENGTH]
            found += [("access", *m.span()) for m in access(text)]
            found += [("hex", *m.span()) for m in hexadecimal(text)]
            taken, ends = sorted((a, b) for _, a, b in found), [0]
            for _, b in taken:
                ends.append(max(ends[-1], b))
            for m in candidate(text):
                start, end = m.span()
                if harmless(m[0]) or ends[bisect_left(taken, (end,))] > start or end - start < PATH_PART * m[0].count("/"):
                    continue
                if end - start < letters_per_token * len(tokens(m[0])):
                    found.append(("random", start, end))
            return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                whole = data.tobytes()
                found = [
                    [dict(zip(("kind", "start", "end"), x, strict=True)) for x in spans(whole[a:b].decode())]
                    for a, b in zip(offsets[:-1], offsets[1:], strict=True)
                ]
                yield pa.RecordBatch.from_pydict({"id": rows.column("id"), "spans": pa.array(found, kind)})

    picked = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long>>"
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def secret_report(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every document has secrets: counts by kind, all spans, and a digest of those of known form.

    ``vocabulary`` defaults to the 50k byte-level file in the folder that
    TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = scan(spark, spark.read.parquet(f"{folder}/documents.parquet"), path)

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("random").alias("n_random"),
    )
