"""Stretches of a text that repeat a few words over and over: rare words split it, and the parts left are compared with themselves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.blocks import mix, runs_of, text_blocks, word_hashes

#: A run has this many words, and its period this many times, at least.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Periods up to here are tried one by one; longer ones are looked up by hashes of whole windows.
SHORT_PERIOD = 16


def split_at_rare(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that may hold runs; ``text`` numbers the text of each word.

    Each word of a run stands in it ``LEAST_TIMES`` times at least.  A word with
    fewer places in its stretch is in no run, so the stretch is split there.  The
    parts have fewer places of other words, and are split again until nothing changes.
    """
    place, part = np.arange(len(words)), text
    final: list[tuple[np.ndarray, np.ndarray]] = []
    while len(place):
        order = np.lexsort((words[place], part))
        a, b = part[order], words[place[order]]
        new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
        times = np.diff(np.r_[np.flatnonzero(new), len(order)])
        kept = np.empty(len(place), bool)
        kept[order] = np.repeat(times >= LEAST_TIMES, times)
        # A part that loses no word is final; the others go round again.
        edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        whole = np.logical_and.reduceat(kept, edges)
        ends = np.r_[edges[1:], len(place)]
        final.append((place[edges[whole]], place[ends[whole] - 1] + 1))
        kept &= ~np.repeat(whole, ends - edges)
        place, part = place[kept], part[kept]
        if len(place):
            opens = np.r_[True, (np.diff(place) > 1) | (part[1:] != part[:-1])]
            sizes = np.diff(np.r_[np.flatnonzero(opens), len(place)])
            long = np.repeat(sizes >= LEAST_WORDS, sizes)
            place, part = place[long], np.cumsum(opens)[long]
    if not final:
        return np.zeros(0, int), np.zeros(0, int)
    starts, ends = (np.concatenate(x) for x in zip(*final, strict=True))
    long = ends - starts >= LEAST_WORDS
    return starts[long], ends[long]


def runs_in(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run in a stretch of words.

    Periods up to ``SHORT_PERIOD`` are found by comparing the stretch with itself that
    many words on.  For longer ones, a run of a period from n to 2n holds a
    window of 2n words that starts at a multiple of n and stands again one period
    on.  Hashes tell the first such place, and the words themselves how
    far the run goes, so the work grows with the stretch times its logarithm.
    """
    found: dict[tuple[int, int], int] = {}

    def add(start: int, end: int, period: int) -> None:
        if end - start >= max(LEAST_WORDS, LEAST_TIMES * period):
            found.setdefault((start, end - start), period)

    for period in range(1, min(SHORT_PERIOD, len(words) // LEAST_TIMES + 1)):
        same = np.r_[False, words[period:] == words[:-period], False]
        edges = np.flatnonzero(same[1:] != same[:-1])
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            add(a, b + period, period)
    hashes, width, step = words.astype(np.uint64), 1, SHORT_PERIOD
    while LEAST_TIMES * step <= len(words):
        while width < 2 * step:
            hashes = mix(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])
            width *= 2
        starts = np.arange(0, len(hashes) - step, step)
        shifted = np.minimum(starts[:, None] + np.arange(step, 2 * step), len(hashes) - 1)
        same = hashes[shifted] == hashes[starts, None]
        reached: dict[int, int] = {}
        for k in np.flatnonzero(same.any(1)).tolist():
            start, period = k * step, step + int(same[k].argmax())
            if start < reached.get(period, 0):
                continue
            a, b = _extent(words, start, period)
            reached[period] = b - period
            add(a, b, period)
        step *= 2
    return sorted((a, n, q) for (a, n), q in found.items())


def _extent(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """How far the words around ``start`` equal those one period on, looked at in ever larger pieces."""
    end, size = start, 64
    while end < len(words) - period:
        here = words[end : min(end + size, len(words) - period)] != words[end + period : end + period + size]
        if here.any():
            end += int(here.argmax())
            break
        end, size = end + len(here), size * 2
    first, size = start, 64
    while first > 0:
        low = max(first - size, 0)
        here = (words[low:first] != words[low + period : first + period])[::-1]
        if here.any():
            first -= int(here.argmax())
            break
        first, size = low, size * 2
    return first, end + period


def find_runs(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of every text, its number of words, and the text with each run cut to its first period.

    Words are what stands between blanks, tabs and line ends, numbered from 0.  A
    run is a stretch of ``LEAST_WORDS`` words at least in which words one period apart
    are equal, over ``LEAST_TIMES`` periods at least, and which no neighbouring word
    continues; ``runs`` lists start, length and smallest period.  ``collapsed`` has one
    blank between words and drops those that any run holds after its first period.

    One row per input row, repeated ones included, with the id and these three
    columns only.  A null or empty text has no words.  Equal words are told by
    64-bit hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                blank = (data == 32) | ((data >= 9) & (data <= 13))
                starts, ends = runs_of(~blank, offsets)
                first = np.searchsorted(starts, offsets)
                words = word_hashes(data, starts, ends)
                owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
                found: list[list[dict]] = [[] for _ in range(rows.num_rows)]
                kept = np.ones(len(words), bool)
                for a, b in zip(*(x.tolist() for x in split_at_rare(words, owner)), strict=True):
                    for start, length, period in runs_in(words[a:b]):
                        kept[a + start + period : a + start + length] = False
                        found[owner[a]].append({"start": a + start - int(first[owner[a]]), "length": length, "period": period})
                yield pa.RecordBatch.from_pydict({
                    "id": rows.column("id"),
                    "n_words": pa.array(np.diff(first)),
                    "runs": pa.array([sorted(x, key=lambda y: (y["start"], y["period"])) for x in found], kind),
                    "collapsed": _joined(data, offsets, starts, ends, kept),
                })

    picked = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = (
        f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def _joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one blank between them."""
    starts, ends = starts[kept], ends[kept].copy()
    text = np.searchsorted(offsets, starts, "right")
    ends[:-1] += text[1:] == text[:-1]  # a word that another follows takes the blank after it along
    step = np.zeros(len(data) + 1, np.int8)
    step[starts] += 1
    step[ends] -= 1
    taken = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    letters = np.where((data >= 9) & (data <= 13), np.uint8(32), data)[taken]
    places = np.concatenate([[0], np.cumsum(taken)])[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(letters)])


def run_report(found: DataFrame) -> DataFrame:
    """What ``find_runs`` found in each text: number of runs, the one of most periods, and digests of all runs and of the collapsed text."""
    # Of equally many periods, the first run counts, then the one of the smaller period.
    best = F.array_max(F.transform("runs", lambda x: F.struct(
        (x["length"] / x["period"]).alias("times"), (-x["start"]).alias("before"), (-x["period"]).alias("short"), x["length"].alias("length")
    )))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.short")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.short")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
