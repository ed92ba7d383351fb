"""Suffix-array dedup: removal of every byte of a long string that also stands elsewhere."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.blocks import eight_bytes, mix, runs_of, text_blocks
from wavelens.llm.suffix import common_prefixes, ranges, suffix_array
from wavelens.session import run_folder

#: Bytes of a repeated string.
LENGTH = 400
#: Bytes of an anchor, in hundredths of the string's: the first one, and those that replace it where it is too common.
#: A shorter first one would send texts that merely share a phrase to the suffix arrays.
GRAMS = (40, 68, 96, 100)
#: Bytes of text in a suffix array.
SHARD_BYTES = 4 << 20


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of starts whose strings of ``length`` bytes have the same anchor: text, start, number of starts, anchor, periodic.

    The anchor of a string is the least hash of the grams in it, so equal
    strings have equal anchors wherever they stand.  Two strings of one run can
    only be equal if it is periodic: if it goes on after a gram with this hash
    has left the string.
    """
    values = mix(data.astype(np.uint64) + np.uint64(1))
    known = 1
    while known < gram:
        step = min(known, gram - known)
        values = values[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * known) + (values[step:] ^ (values[step:] >> np.uint64(29)))
        known += step
    grams = values = mix(values)
    known, width = 1, length - gram + 1
    while known < width:
        step = min(known, width - known)
        values = np.minimum(values[:-step], values[step:])
        known += step
    starts = np.maximum(np.diff(offsets) - length + 1, 0)
    first = offsets[:-1][starts > 0]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first] = True
    inside = np.zeros(len(data) + 1, np.int8)
    inside[first] += 1
    inside[first + starts[starts > 0]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8)[: len(values)].astype(bool)
    begin = np.flatnonzero(new & inside)
    text = np.searchsorted(offsets, begin, "right") - 1
    end = np.minimum(np.append(begin[1:], len(data)), offsets[text] + starts[text])
    left = np.concatenate([[0], np.cumsum(grams[: len(values)] == values)])
    return text, begin - offsets[text], end - begin, values[begin].view(np.int64), left[end - 1] > left[begin]


class Shard:
    """Segments of text with their suffix array, and which of their first ``counts`` starts begin a repeated string."""

    def __init__(self, segments: list[bytes], counts: np.ndarray, length: int) -> None:
        # UTF-8 has no byte 255, so that all bytes can move up by one and leave zero to part segments.
        self.data = np.frombuffer(b"\xff".join([*segments, b""]), np.uint8) + np.uint8(1)
        self.length = length
        order, group = suffix_array(eight_bytes(self.data)[:-1].byteswap(), length, 8)
        shared = common_prefixes(self.data, order, group, length) >= length
        self.repeated = shared.copy()
        self.repeated[order[:-1]] |= shared[order[1:]]
        self.order, self.group = order.astype(np.int32), group.astype(np.int32)
        sizes = np.array([len(x) + 1 for x in segments])
        self.starts = ranges(np.cumsum(sizes) - sizes, counts)

    def merge(self, other: Shard) -> None:
        """Mark what stands in both shards: binary search of this one's strings in the other's suffix array."""
        mine, theirs = (eight_bytes(np.concatenate([x.data, np.zeros(self.length, np.uint8)])) for x in (self, other))
        starts = self.starts
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(other.order) - 1)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            below = compare(theirs, other.order[middle], mine, starts[open_], self.length) < 0
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        equal = compare(theirs, other.order[low], mine, starts, self.length) == 0
        self.repeated[starts[equal]] = True
        groups = np.zeros(len(other.order) + 1, bool)
        groups[other.group[other.order[low[equal]]]] = True
        other.repeated |= groups[other.group]


def compare(left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Sign of the order of strings at ``a`` and ``b``, eight bytes at a time."""
    sign, tied, done = np.zeros(len(a), np.int8), np.arange(len(a)), 0
    while len(tied) and done < length:
        at = min(done, length - 8)  # the last step may look at bytes known to be equal
        x, y = left[a[tied] + at].byteswap(), right[b[tied] + at].byteswap()
        sign[tied] = (x > y).astype(np.int8) - (x < y)
        tied, done = tied[x == y], done + 8
    return sign


def repeated_starts(segments: list[bytes], counts: np.ndarray, length: int, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """Of the first ``counts`` starts of each segment, end to end, which begin a string that begins elsewhere too."""
    of = np.cumsum([len(x) for x in segments]) // shard_bytes
    shards: list[Shard] = []
    for k in np.unique(of):
        at = np.flatnonzero(of == k)
        shard = Shard([segments[x] for x in at], counts[at], length)
        for other in shards:
            shard.merge(other)
        shards.append(shard)
    return np.concatenate([x.repeated[x.starts] for x in shards])


def _anchored(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """The runs of starts with one anchor in each piece of text, with a digest of the bytes they cover.

    If the anchor is the whole string, a run has that string at every start, and the digest is the string's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                text, start, count, anchor, periodic = anchors(data, offsets, length, gram)
                begin = offsets[text] + start
                whole, ends = memoryview(data), begin + length + (count - 1 if gram < length else 0)
                digests = [hashlib.blake2b(whole[a:b], digest_size=16).digest() for a, b in zip(begin.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc": rows.column("doc").take(pa.array(text)),
                    "start": pa.array(rows.column("start").to_numpy()[text] + start, pa.int64()),
                    "count": pa.array(count, pa.int64()),
                    "anchor": pa.array(anchor, pa.int64()),
                    "periodic": pa.array(periodic),
                    "segment": pa.array(digests, pa.binary()),
                })

    return pieces.mapInArrow(run, "doc binary, start long, count long, anchor long, periodic boolean, segment binary")


def _cut(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes that runs of starts cover, as ``text``."""
    others = [x for x in runs.columns if x != "doc"]
    wanted = runs.distinct().groupBy("doc").agg(F.collect_list(F.struct(*others)).alias("runs"))
    runs = docs.join(wanted, "doc").select("doc", "text", F.explode("runs").alias("run"))
    size = F.col("run.count") + F.lit(length - 1)
    return runs.select("doc", "run.*", F.substring("text", (F.col("run.start") + 1).cast("int"), size.cast("int")).alias("text"))


def remove_repeats(
    spark: SparkSession,
    docs: DataFrame,
    length: int = LENGTH,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Overlaps and the same document count; strings end with their document, and
    are judged on the whole input.  Returns a row per input row: the id,
    ``n_bytes``, ``removed`` (start and end of the runs removed) and ``kept``, the
    bytes left.  They may end inside a character.  A null text counts as empty.

    Strings are first dealt out by an anchor that lies in them, so that equal
    ones meet.  Segments of equal bytes count as one that is repeated.  Those left,
    each from one document that has it, go to suffix arrays of ``shard_bytes``,
    whose neighbours show what is repeated, and a binary search merges the
    arrays of one task.  An anchor with more different segments than fit in a
    few shards, such as a common phrase, is replaced by longer ones, up to the
    whole string, which needs no suffix array.  ``length`` is 64 at least.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    body = F.coalesce(F.col(text), F.lit(""))
    row = F.unhex(F.md5(F.concat_ws(":", F.col(id_column).cast("string"), body).cast("binary")))
    docs = docs.select(F.col(id_column).alias("id"), row.alias("doc"), body.cast("binary").alias("text"))

    def saved(rows: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, name)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    def check(rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows["count"].to_numpy()
        repeated = repeated_starts(rows["text"].tolist(), counts, length, shard_bytes)
        repeated |= np.repeat(rows["copies"].to_numpy() > 1, counts)
        edges = np.concatenate([[0], np.cumsum(counts)])
        begin, end = runs_of(repeated, edges)
        of = np.searchsorted(edges, begin, "right") - 1
        return pd.DataFrame({"segment": rows["segment"].to_numpy()[of], "from": begin - edges[of], "to": end - edges[of]})

    spans, pieces = [], docs.select("doc", F.lit(0).cast("long").alias("start"), "text")
    for share in GRAMS:
        gram = length * share // 100
        runs = saved(_anchored(pieces, length, gram), "anchors")
        if gram == length:
            again = runs.groupBy("segment").agg(F.sum("count").alias("n")).where("n > 1").select("segment")
            span = F.struct("start", (F.col("start") + F.col("count") + length - 1).alias("end"))
            spans.append(runs.join(again, "segment").select("doc", span.alias("span")))
            break
        shared = runs.groupBy("anchor").agg((F.count("*") + F.count_if("periodic")).alias("n")).where("n > 1").select("anchor")
        shared_runs = runs.join(shared, "anchor")
        first = F.min(F.struct("doc", "start", "count"))
        segments = saved(shared_runs.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), first.alias("at")), "segments")
        sizes = segments.groupBy("anchor").agg(F.sum(F.col("at.count") + length).alias("bytes"), F.count("*").alias("n"))
        wide = (F.col("bytes") > 4 * shard_bytes) & (F.col("n") > 1)
        sizes = saved(sizes.select("anchor", "bytes", wide.alias("wide")), "anchor-sizes")
        total, n_wide = sizes.select(F.sum(F.when(~F.col("wide"), F.col("bytes"))), F.count_if("wide")).first()
        if total:
            narrow = segments.join(sizes.where("not wide"), "anchor").select("at.*", "anchor", "segment", "copies")
            # Tasks of half a shard, so that few need a second one.
            task = F.pmod(F.xxhash64("anchor"), F.lit(max(1, 2 * total // shard_bytes))).alias("task")
            found = _cut(docs, narrow, length).drop("doc", "start").groupBy(task).applyInPandas(check, "segment binary, from long, to long")
            found = saved(found.distinct(), "repeated")
            span = F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to") + length - 1).alias("end"))
            spans.append(runs.join(found, "segment").select("doc", span.alias("span")))
        if not n_wide:
            break
        pieces = _cut(docs, runs.join(sizes.where("wide"), "anchor").select("doc", "start", "count"), length).drop("count")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                lists = rows.column("spans")
                span, of = lists.flatten(), np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, of + span.field("start").to_numpy(), 1)
                np.add.at(depth, of + span.field("end").to_numpy(), -1)
                gone = np.cumsum(depth[:-1]) > 0
                begin, end = runs_of(gone, offsets)
                first = np.searchsorted(begin, offsets).astype(np.int32)
                removed = offsets[np.searchsorted(offsets, begin, "right") - 1]
                removed = pa.StructArray.from_arrays([pa.array(begin - removed), pa.array(end - removed)], ["start", "end"])
                kept = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "id": rows.column("id"),
                    "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                    "removed": pa.ListArray.from_arrays(pa.array(first), removed),
                    "kept": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])]),
                })

    columns = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    none = spark.createDataFrame([], "doc binary, span struct<start: long, end: long>")
    every = reduce(DataFrame.union, spans, none).distinct().groupBy("doc").agg(F.collect_list("span").alias("spans"))
    return docs.join(every, "doc", "left").select("id", "text", "spans").mapInArrow(remove, f"id {kind}, {columns}").withColumnRenamed("id", id_column)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of what is left of it."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeats(spark, spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
