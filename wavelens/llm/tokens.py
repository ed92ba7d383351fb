"""Byte-level BPE: whole texts to packed token ids and back."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.blocks import text_blocks

#: How a text is split before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Split pieces whose tokens a task remembers, and the longest one worth remembering.
REMEMBERED, REMEMBERED_LENGTH = 600_000, 40


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a vocabulary file with lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one split piece: the adjacent pair of lowest rank merges first, ties leftmost.

    Pairs wait in a bucket per rank, as positions in a linked list of tokens.
    One bitmap marks the buckets in use, 256 to a group, and another the groups
    in use, so two find-first-set steps lead to the lowest rank however many
    pairs wait.  A pair changed by a merge beside it stays in its old bucket and
    is skipped there.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size, rank_of = len(piece), ranks.get
    after, before = [*range(1, size + 1), size], [*range(-1, size)]
    now = [rank_of(piece[at : at + 2], -1) for at in range(size - 1)] + [-1, -1]  # each position's pair
    groups, used, buckets = 0, {}, {}
    fresh = range(size - 1)
    while True:
        for at in fresh:
            rank = now[at]
            if rank < 0:
                continue
            if rank in buckets:
                heappush(buckets[rank], at)
                continue
            buckets[rank] = [at]
            group = rank >> 8
            if groups >> group & 1:
                used[group] |= 1 << (rank & 255)
            else:
                used[group] = 1 << (rank & 255)
                groups |= 1 << group
        while groups:
            group = (groups & -groups).bit_length() - 1
            marked = used[group]
            rank = group << 8 | (marked & -marked).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                used[group] = marked = marked & (marked - 1)
                if not marked:
                    groups &= groups - 1
            if now[at] == rank:
                break
        else:
            break
        gone = after[at]
        end = after[at] = after[gone]
        before[end], now[gone] = at, -1
        now[at] = rank_of(piece[at : after[end]], -1) if end < size else -1
        left = before[at]
        if left < 0:
            fresh = (at,)
        else:
            now[left] = rank_of(piece[left:end], -1)
            fresh = (left, at)
    ids, at = [], 0
    while at < size:
        ids.append(rank_of(piece[at : after[at]]))
        at = after[at]
    return ids


class Pieces(dict):
    """The packed tokens of split pieces met before; forgets all when full."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(merge(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed


def encode(
    spark: SparkSession, docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text", decode: bool = False
) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers.

    Returns a row per input row: the id, ``n_tokens``, ``tokens`` and, with
    ``decode``, ``decoded``: the bytes that the tokens stand for.  A null or
    empty text has no tokens.  Special tokens' names are ordinary text.

    The vocabulary file has a fixed size; it is read once and sent to the tasks.
    A Python worker keeps what it was sent, and so the pieces it has met, from
    task to task.
    """
    known = spark.sparkContext.broadcast({"ranks": read_ranks(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT).findall
        if "pieces" not in known.value:
            known.value["pieces"] = Pieces(known.value["ranks"])
        pieces = known.value["pieces"]
        token = pieces.tokens
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                whole, packed, decoded = data.tobytes(), [], []
                for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                    packed.append(b"".join(map(pieces.__getitem__, split(whole[start:end].decode()))))
                    if decode:
                        decoded.append(b"".join(map(token.__getitem__, np.frombuffer(packed[-1], "<u4").tolist())))
                columns = {
                    "id": rows.column("id"),
                    "n_tokens": pa.array([len(x) // 4 for x in packed], pa.int64()),
                    "tokens": pa.array(packed, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns | ({"decoded": pa.array(decoded, pa.binary())} if decode else {}))

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, tokens binary" + ", decoded binary" * decode
    picked = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode_tokens(spark: SparkSession, encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``: what each row's packed ``tokens`` stand for; null tokens give null."""
    pieces = spark.sparkContext.broadcast({rank: piece for piece, rank in read_ranks(vocabulary).items()})

    @F.pandas_udf("string")
    def text(tokens):
        return tokens.map(
            lambda packed: b"".join(map(pieces.value.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode(errors="replace"),
            na_action="ignore",
        )

    return encoded.withColumn("text", text("tokens"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both tell whether two runs or libraries agree.

    ``vocabulary`` defaults to the 50k byte-level file in the folder that
    TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode(spark, docs, path, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
