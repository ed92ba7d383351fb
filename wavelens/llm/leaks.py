"""Benchmark decontamination: passages of test items that stand verbatim in documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.blocks import runs_of, text_blocks, word_hashes
from wavelens.llm.suffix import find_ranges, ranges, suffix_array
from wavelens.session import run_folder

#: Words of an item that must stand in a document one after another.
WINDOW = 10
#: Bytes of item text that are searched for at once, and so sent to every task.
ITEM_BYTES = 32 << 20
#: Bytes of documents in a suffix array.
SHARD_BYTES = 8 << 20

MATCHES = "array<struct<word: long, n_words: long, item: string, item_word: long>>"


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z lower-cased, and each text's first word.  Signs and white space part words."""
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    inside = (lower >= 128) | ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57))
    starts, ends = runs_of(inside, offsets)
    return word_hashes(lower, starts, ends), np.searchsorted(starts, offsets)


class Items:
    """Test items as windows of words: the distinct windows, and where in which items each stands."""

    def __init__(self, ids: list[str], texts: list[str], window: int) -> None:
        lines = [(x or "").encode() for x in texts]
        data = np.frombuffer(b"".join(lines), np.uint8)
        hashes, first = words_of(data, np.concatenate([[0], np.cumsum([len(x) for x in lines])]).astype(np.int64))
        self.ids = ids
        self.words, codes = np.unique(hashes, return_inverse=True)
        counts = np.diff(first)
        n_windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        item = np.repeat(np.arange(len(ids)), n_windows)
        word = ranges(np.zeros(len(ids), np.int64), n_windows)
        length = np.minimum(counts[item], window)
        padded = np.concatenate([codes + 1, np.zeros(window, np.int64)])
        rows = padded[(first[item] + word)[:, None] + np.arange(window)] * (np.arange(window) < length[:, None])
        self.windows, which = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, np.zeros(0, np.int64))
        self.lengths = (self.windows > 0).sum(1)
        order = np.argsort(which.ravel(), kind="stable")
        self.item, self.word = item[order], word[order]
        self.first = np.searchsorted(which.ravel()[order], np.arange(len(self.windows) + 1))

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest common passages of texts and items: text, word, number of words, item, item's word."""
        none = (np.zeros(0, np.int64),) * 5
        if not len(self.windows) or not len(hashes):
            return none
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        codes = np.where(self.words[at] == hashes, at + 1, 0)
        # Only runs of words that the items have, as long as a window, can hold one; the suffix array has them, parted by zeros.
        starts, ends = runs_of(codes > 0, first)
        long = ends - starts >= self.lengths.min()
        starts, sizes = starts[long], (ends - starts)[long]
        places = ranges(starts, sizes + 1)
        if not len(places):
            return none
        last = np.cumsum(sizes + 1) - 1
        shard = codes[np.minimum(places, len(codes) - 1)]
        shard[last] = 0
        order, _ = suffix_array(shard, int(self.lengths.max()))
        low, high = find_ranges(shard, order, self.windows, self.lengths)
        if (low == high).all():
            return none
        window = np.repeat(np.arange(len(low)), high - low)
        word = places[order[ranges(low, high - low)]]
        # Each window may stand in several items.
        copies = np.diff(self.first)[window]
        word, of = np.repeat(word, copies), ranges(self.first[window], copies)
        length = np.repeat(self.lengths[window], copies)
        item, item_word = self.item[of], self.word[of]
        text = np.searchsorted(first, word, "right") - 1
        # Windows that follow each other in both text and item are one passage.
        order = np.lexsort((word, word - item_word, item, text))
        text, word, item, item_word, length = (x[order] for x in (text, word, item, item_word, length))
        new = np.ones(len(text), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(word - item_word) != 0) | (np.diff(word) != 1)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(text)) - 1
        return text[begin], word[begin] - first[text[begin]], word[end] + length[end] - word[begin], item[begin], item_word[begin]


def covered_words(matches: Column) -> Column:
    """How many words of a document its matches cover, overlaps counted once."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, match: Column) -> Column:
        end = F.greatest(seen["end"], match["word"] + match["n_words"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], F.least(match["word"], end))).alias("n"))

    return F.aggregate(F.array_sort(matches), start, add, lambda x: x["n"])


def find_leaks(
    spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text", item_bytes: int = ITEM_BYTES
) -> DataFrame:
    """Add to documents where they hold ``window`` words of a test item, one after another.

    Tasks build a suffix array of the words of each shard of documents and find
    every window of every item (``item_id``, ``text``) in it by binary search.
    Neighbouring windows join to the longest verbatim passages.  An item of fewer
    words, but not none, is one window.

    Adds ``n_words``, ``n_hit`` (words inside a passage) and ``matches``: first
    word, number of words, item and the item's word.  Columns of these names are
    replaced.  A null text has no words.  Items go to all tasks, ``item_bytes``
    of text at a time; more take further passes over the documents.
    """
    items = items.select(F.col("item_id").cast("string").alias("id"), F.col("text"))
    total = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-total // item_bytes))
    found = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("matches", F.array().cast(MATCHES))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        found = _search(spark, found, [x["id"] for x in part], [x["text"] for x in part], window, text)
        if passes > 1:
            folder = run_folder(spark, "leaks")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
    return found.withColumn("n_hit", covered_words(F.col("matches")))


def _search(spark: SparkSession, docs: DataFrame, ids: list[str], texts: list[str], window: int, text: str) -> DataFrame:
    sent = spark.sparkContext.broadcast((ids, texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*sent.value, window)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text, SHARD_BYTES):
                hashes, first = words_of(data, offsets)
                of, word, n_words, item, item_word = items.matches(hashes, first)
                found = rows.column("matches").to_pylist()
                for row, *match, which, at in zip(*(x.tolist() for x in (of, word, n_words, item, item_word)), strict=True):
                    found[row].append({"word": match[0], "n_words": match[1], "item": items.ids[which], "item_word": at})
                columns = dict(zip(rows.schema.names, rows.columns, strict=True))
                columns["n_words"] = pa.array(np.diff(first), pa.int64())
                columns["matches"] = pa.array(found, rows.schema.field("matches").type)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark: words hit, and a digest of the items that leak."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaked = F.array_sort(F.array_distinct("matches.item"))
    longest = F.array_max(F.transform("matches", lambda x: F.struct(x["n_words"], x["word"], x["item"])))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(leaked).cast("long").alias("n_items"),
        F.sha2(F.array_join(leaked, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        longest.alias("longest_match"),
    )
