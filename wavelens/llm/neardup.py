"""Near-duplicate documents: groups linked by the similarity of their word shingles."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.blocks import mix, runs_of, text_blocks, word_hashes
from wavelens.llm.components import components
from wavelens.session import run_folder

#: Registers of a sketch, and how many of them make a band.  Two sets of similarity 0.8 share a band but for one pair in 20 million.
REGISTERS, BAND = 128, 4
#: Registers hold minima on a scale of powers of BASE, from RATE downwards, in 16 bits.
BASE, RATE = 1.001, 20.0
#: How many standard errors an estimate may lie below the threshold before a pair is dropped unverified.
ERRORS = 4.5
#: Sets of one band value that a task compares with each other; larger groups are split into blocks.
BLOCK = 2000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of ``size`` words in a row; a shorter text is one shingle."""
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    starts, ends = runs_of(~((data == 32) | ((data >= 9) & (data <= 13))), offsets)
    words = word_hashes(lower, starts, ends)
    first = np.searchsorted(starts, offsets)
    shingles = words.copy()
    for k in range(1, size):
        shingles[:-k] = mix(shingles[:-k] * np.uint64(0x9E3779B97F4A7C15) + words[k:])
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(shingles[start : end - size + 1]))
        else:
            sets.append(np.frombuffer(hashlib.blake2b(words[start:end].tobytes(), digest_size=8).digest(), np.uint64)[: end - start])
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, a row each: exponentially spaced, truncated minima.

    The registers of a union are the greater of its parts'.
    """
    rng = np.random.default_rng(20210101)
    factors = rng.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.empty((len(sets), REGISTERS), np.uint64)
    first = 0
    while first < len(sets):
        last, total = first, 0
        while last < len(sets) and (last == first or total + len(sets[last]) <= 1 << 15):
            total += len(sets[last])
            last += 1
        items = np.concatenate(sets[first:last])
        begins = np.concatenate([[0], np.cumsum([len(x) for x in sets[first : last - 1]])]).astype(np.int64)
        for k, factor in enumerate(factors):
            x = items * factor
            x ^= x >> np.uint64(32)
            x *= np.uint64(0x94D049BB133111EB)
            least[first:last, k] = np.minimum.reduceat(x, begins)
        first = last
    minima = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(minima) / math.log(BASE)) + 20_000, 0, 65_535).astype("<u2")


def similarity(above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity, given in how many registers one sketch is above and below the other and both sets' sizes.

    Chances of either order follow from the sizes and the similarity; the
    best of 200 possible similarities is taken.
    """
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    most = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    j = most[:, None] * np.linspace(0, 1, 201)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE), 1e-9, 1)

    p, q = chance(u[:, None] - v[:, None] * j), chance(v[:, None] - u[:, None] * j)
    equal = REGISTERS - above - below
    likely = above[:, None] * np.log(p) + below[:, None] * np.log(q) + equal[:, None] * np.log(np.clip(1 - p - q, 1e-9, 1))
    return j[np.arange(len(j)), likely.argmax(1)]


def may_link(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sketches leave it possible that the sets are as similar as ``percent``."""
    possible = 100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b)
    at = np.flatnonzero(possible)
    least = percent / 100 - ERRORS * math.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    # Most pairs share too few registers for any similarity above the least.
    at = at[(a[at] == b[at]).sum(1) >= (least - 0.05) * REGISTERS] if len(at) else at
    possible[:] = False
    if len(at):
        estimate = similarity((a[at] > b[at]).sum(1), (a[at] < b[at]).sum(1), n_a[at], n_b[at])
        possible[at] = estimate >= least
    return possible


def _rows(sketch: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketch), "<u2").reshape(-1, REGISTERS)


def _candidates(rows: pd.DataFrame, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group, not yet in one component, that may link; each pair only in the first band that it shares."""
    sketch, size = _rows(rows["sketch"]), rows["n"].to_numpy(np.float64)
    root = pd.factorize(rows["root"])[0]
    parts = sketch.reshape(len(rows), -1, BAND)
    for places in rows.groupby("part", sort=False).indices.values():
        band = int(rows["band"].iat[places[0]])
        for k, at in enumerate(places[:-1]):
            others = places[k + 1 :]
            others = others[root[others] != root[at]]
            if len(others):
                others = others[~(parts[others, :band] == parts[at, :band]).all(2).any(1)]
            if len(others):
                one = np.full(len(others), at)
                others = others[may_link(sketch[one], sketch[others], size[one], size[others], percent)]
            if len(others):
                yield at, others


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``shingle`` words in a row are similar, directly or through others.

    Two documents link if their sets share ``percent`` of their union.  Words end
    at white space; A-Z are lower-cased.  Returns a row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept``,
    true for the document that has this id.  A text with fewer words is one
    shingle; one without words, or null, links with nothing, and is kept.

    Documents of equal sets count as one from the start.  SetSketch registers,
    four to a band, find sets that may be similar.  The first set of each band
    value is compared with the others, which joins most groups; then those that
    are still apart are compared with each other.  Sketches only rule pairs out:
    every link is confirmed on the full sets.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                sets = shingle_sets(data, offsets, shingle)
                full = [x for x in sets if len(x)]
                packed = iter(sketches(full)) if full else iter(())
                yield pa.RecordBatch.from_pydict({
                    "id": rows.column("id"),
                    "n": pa.array([len(x) for x in sets], pa.int64()),
                    "node": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    "sketch": pa.array([next(packed).tobytes() if len(x) else None for x in sets], pa.binary()),
                })

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                sets = shingle_sets(data, offsets, shingle)
                same = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() == node for x, node in zip(sets, rows.column("node").to_pylist(), strict=True)]
                kept = [x.view(np.int64) for x, is_same in zip(sets, same, strict=True) if is_same]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in kept])]).astype(np.int32)
                items = pa.array(np.concatenate([*kept, np.zeros(0, np.int64)]), pa.int64())
                yield pa.RecordBatch.from_pydict({"node": rows.column("node").filter(pa.array(same, pa.bool_())), "items": pa.ListArray.from_arrays(pa.array(ends), items)})

    def saved(rows: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, name)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    picked = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    every = saved(picked.mapInArrow(sketch, f"id {kind}, n long, node binary, sketch binary"), "sketches")
    nodes = saved(every.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "sets")

    # A value of each band; only those that sets share matter.
    width = 2 * BAND
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda k: F.xxhash64(k, F.substring("sketch", k * width + 1, F.lit(width)))))
    values = nodes.select("node", band.alias("band", "value"))
    shared = values.groupBy("band", "value").agg(F.count("*").alias("size"), F.min("node").alias("hub")).where("size > 1")
    members = saved(values.join(shared, ["band", "value"]), "bands")

    wanted = members.select("node").distinct().join(nodes, "node").select("node", "id")
    sets = saved(picked.join(wanted, "id").select("node", "text").mapInArrow(full_sets, "node binary, items array<long>").dropDuplicates(["node"]), "shingles")

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        return pd.Series(may_link(_rows(a), _rows(b), n_a.to_numpy(np.float64), n_b.to_numpy(np.float64), percent))

    def side(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.select(F.col("node").alias(name), *(F.col(x).alias(f"{name}_{x}") for x in columns))

    pairs = members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.join(side(nodes, "a", "n", "sketch"), "a").join(side(nodes, "b", "n", "sketch"), "b")
    pairs = saved(pairs.where(possible("a_sketch", "b_sketch", "a_n", "b_n")).select("a", "b", "a_n", "b_n"), "pairs")
    common = F.size(F.array_intersect("a_items", "b_items"))
    links = pairs.join(side(sets, "a", "items"), "a").join(side(sets, "b", "items"), "b")
    links = saved(links.where(100 * common >= percent * (F.col("a_n") + F.col("b_n") - common)).select("a", "b"), "links")
    roots = components(spark, links)

    # Values whose sets are still in more than one component, in blocks if there are many.
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.groupBy("band", "value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = placed.join(apart, ["band", "value"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    part = F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other"))
    dealt = saved(dealt.select("node", "root", "band", part.alias("part")), "apart")
    tasks = max(1, dealt.count() // (2 * BLOCK))

    def partners(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(rows), bool)
        for at, others in _candidates(rows, percent):
            found[at] = found[others] = True
        return rows.loc[found, ["node", "root", "band", "part", "n", "sketch"]]

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        items, root = rows["items"].to_numpy(), {x: x for x in rows["root"]}

        def top(x: bytes) -> bytes:
            while root[x] != x:
                x = root[x]
            return x

        roots, node, links = rows["root"].to_numpy(), rows["node"].to_numpy(), []
        for at, others in _candidates(rows, percent):
            for other in others:
                a, b = top(roots[at]), top(roots[other])
                if a != b:
                    common = len(np.intersect1d(items[at], items[other], assume_unique=True))
                    if 100 * common >= percent * (len(items[at]) + len(items[other]) - common):
                        root[a] = b
                        links.append((node[at], node[other]))
        return pd.DataFrame(links, columns=["a", "b"])

    task = F.pmod("part", F.lit(tasks)).alias("task")
    schema = "node binary, root binary, band int, part long, n long, sketch binary"
    close = saved(dealt.join(nodes.drop("id"), "node").groupBy(task).applyInPandas(partners, schema), "close")
    more = saved(close.join(sets, "node").groupBy(task).applyInPandas(verify, "a binary, b binary"), "links")
    if not more.isEmpty():
        roots = components(spark, links.union(more))

    placed = nodes.join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    groups = placed.join(placed.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("node", "component_id")
    component = F.coalesce("component_id", "id")
    return every.join(groups, "node", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by similarity of their pairs of words."""
    return near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), shingle=2)
