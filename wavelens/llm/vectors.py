"""Nearest neighbours by inner product: a navigable small-world graph per shard."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.session import run_folder

#: Vectors of a shard, about; queries that a task looks up in one shard; queries that walk the graph side by side.
SHARD_VECTORS, QUERY_BLOCK, WALKERS = 8192, 4096, 256
#: Neighbours of a node, how many of them it picks itself, from how many near vectors.
NEIGHBOURS, PICKED, CANDIDATES = 32, 16, 64
#: Length of the list that a search keeps in each shard, however many there are.
BREADTH = 104


class Graph(NamedTuple):
    """Distinct vectors of a shard, the ids that have each, and their neighbours.

    ``links`` has for each layer, lowest first, and node the neighbours' numbers,
    filled up with -1; a node above its own top layer has none.
    """

    vectors: np.ndarray
    links: np.ndarray
    ids: np.ndarray
    first: np.ndarray


def build(ids: np.ndarray, vectors: np.ndarray, seed: int = 11) -> Graph:
    """Link each vector to near ones that lie in different directions, in layers of ever fewer vectors.

    A shard is small, so each layer's candidates are its truly nearest vectors.
    For inner products, a further component first makes all vectors of one length.
    """
    order = np.argsort(ids, kind="stable")
    vectors, node = np.unique(vectors[order], axis=0, return_inverse=True)
    node = node.ravel()
    members = np.argsort(node, kind="stable")
    first = np.searchsorted(node[members], np.arange(len(vectors) + 1))
    lengths = (vectors.astype(np.float64) ** 2).sum(1)
    level_vectors = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32)
    top = (-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(NEIGHBOURS)).astype(int)
    links = np.full((top.max() + 1, len(vectors), NEIGHBOURS), -1, np.int32)
    for layer in range(len(links)):
        nodes = np.flatnonzero(top >= layer)
        own = level_vectors[nodes]
        near = min(CANDIDATES, len(nodes) - 1)
        picked = np.full((len(nodes), PICKED), -1, np.int64)
        for start in range(0, len(nodes) if near else 0, 1024):
            block = own[start : start + 1024]
            scores = block @ own.T
            scores[np.arange(len(block)), np.arange(start, start + len(block))] = -np.inf
            found = np.argpartition(-scores, near - 1, axis=1)[:, :near]
            closeness = np.take_along_axis(scores, found, 1)
            rank = np.argsort(-closeness, axis=1)
            found, closeness = np.take_along_axis(found, rank, 1), np.take_along_axis(closeness, rank, 1)
            picked[start : start + 1024] = _spread(own, found, closeness)
        links[layer, nodes] = _both_ways(picked, nodes)
    return Graph(vectors, links, ids[order][members], first)


def _spread(vectors: np.ndarray, found: np.ndarray, closeness: np.ndarray) -> np.ndarray:
    """Of each row's candidates, nearest first, those nearer to the node than to any chosen before; then the nearest others."""
    kept = np.zeros(found.shape, bool)
    between = np.matmul(vectors[found], vectors[found].transpose(0, 2, 1))
    for k in range(found.shape[1]):
        kept[:, k] = ~(kept[:, :k] & (between[:, k, :k] > closeness[:, k, None])).any(1)
    rank = np.argsort(~kept, axis=1, kind="stable")[:, :PICKED]
    return np.pad(np.take_along_axis(found, rank, 1), ((0, 0), (0, PICKED - rank.shape[1])), constant_values=-1)


def _both_ways(picked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Each node's picks and the nodes that pick it, those picked first before others, so that every node can be reached."""
    row, rank = np.nonzero(picked >= 0)
    other = picked[row, rank]
    a, b, order = np.concatenate([row, other]), np.concatenate([other, row]), np.concatenate([2 * rank + 1, 2 * rank])
    at = np.lexsort((order, b, a))
    a, b, order = a[at], b[at], order[at]
    first = np.ones(len(a), bool)
    first[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b, order = a[first], b[first], order[first]
    at = np.lexsort((order, a))
    a, b = a[at], b[at]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((len(nodes), NEIGHBOURS), -1, np.int32)
    links[a[place < NEIGHBOURS], place[place < NEIGHBOURS]] = nodes[b[place < NEIGHBOURS]]
    return links


def search(graph: Graph, queries: np.ndarray, breadth: int = BREADTH) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the best nodes found and their inner products, best first; -1 where there are fewer."""
    entry = np.flatnonzero((graph.links[-1] >= 0).any(1))[:1]
    found = np.full((len(queries), 1), entry[0] if len(entry) else 0)
    for layer in range(len(graph.links) - 1, -1, -1):
        found, scores = _walk(graph, layer, queries, found, breadth if not layer else 4)
    return found, scores


def _walk(graph: Graph, layer: int, queries: np.ndarray, found: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(queries))[:, None]
    met = np.zeros((len(queries), len(graph.vectors) + 1), bool)
    met[rows, found] = True
    met[:, -1] = True  # where -1 points to
    scores = np.where(found >= 0, dot(queries[:, None], graph.vectors[found]), -np.inf)
    done = found < 0
    while True:
        best = np.where(done, -np.inf, scores).argmax(1)
        walking = np.flatnonzero(~done[np.arange(len(queries)), best])
        if not len(walking):
            return found, scores
        done[walking, best[walking]] = True
        new = graph.links[layer, found[walking, best[walking]]]
        fresh = ~met[walking[:, None], new]
        met[walking[:, None], new] = True
        values = np.where(fresh, dot(queries[walking, None], graph.vectors[new]), -np.inf)
        if found.shape[1] < breadth:
            room = min(breadth - found.shape[1], new.shape[1])
            found = np.pad(found, ((0, 0), (0, room)), constant_values=-1)
            scores = np.pad(scores, ((0, 0), (0, room)), constant_values=-np.inf)
            done = np.pad(done, ((0, 0), (0, room)), constant_values=True)
        every = np.concatenate([scores[walking], values], 1)
        rank = np.argsort(-every, axis=1, kind="stable")[:, : found.shape[1]]
        scores[walking] = np.take_along_axis(every, rank, 1)
        found[walking] = np.take_along_axis(np.concatenate([found[walking], np.where(fresh, new, -1)], 1), rank, 1)
        done[walking] = np.take_along_axis(np.concatenate([done[walking], ~fresh], 1), rank, 1)


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products in double precision, summed in one order, so that equal vectors score alike everywhere."""
    return (a.astype(np.float64) * b).sum(-1)


def nearest(
    spark: SparkSession,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector: str = "embedding",
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, but for the one with its own id.

    Each shard of vectors becomes a graph, stored as flat arrays in a table.
    Blocks of queries walk each graph, and the shards' results are merged.
    Returns ``query_id``, ``rank`` from 1, the id and ``score``; ties go to smaller
    ids.  Vectors that are null, zero, of unusual length or have a null or
    non-finite component take no part, nor do null ids.  Of rows with the same id
    one vector counts, the least.
    """
    value = F.col(vector).cast("array<float>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0)

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(id_column).isNotNull() & finite).select(F.col(id_column).cast("long").alias("id"), value.alias("vector"))

    every, asked = usable(vectors), usable(queries)
    sizes = every.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    width, total = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    every, asked = every.where(F.size("vector") == width), asked.where(F.size("vector") == width).groupBy("id").agg(F.min("vector").alias("vector"))
    shards, blocks = max(1, -(-total // shard_vectors)), max(1, -(-asked.count() // QUERY_BLOCK))
    breadth = max(BREADTH, 2 * k)

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(vector=rows["vector"].map(tuple)).sort_values(["id", "vector"]).drop_duplicates("id")
        made = build(rows["id"].to_numpy(np.int64), np.array(rows["vector"].tolist(), np.float32))
        return pd.DataFrame([{"shard": rows["shard"].iat[0], "n": len(made.vectors), **{x: getattr(made, x).tobytes() for x in Graph._fields}}])

    def look_up(graphs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graphs) and len(rows):
            one = graphs.iloc[0]
            made = Graph(
                np.frombuffer(one["vectors"], np.float32).reshape(-1, width),
                np.frombuffer(one["links"], np.int32).reshape(-1, one["n"], NEIGHBOURS),
                np.frombuffer(one["ids"], np.int64),
                np.frombuffer(one["first"], np.int64),
            )
            wanted, points = rows["id"].to_numpy(np.int64), np.array(rows["vector"].tolist(), np.float32)
            for start in range(0, len(wanted), WALKERS):
                found, scores = search(made, points[start : start + WALKERS], breadth)
                for query, nodes, values in zip(wanted[start : start + WALKERS], found, scores, strict=True):
                    # Many ids may have one vector; k of the smallest are enough, and one more for the query's own.
                    nodes, values = nodes[nodes >= 0], values[nodes >= 0]
                    sizes = np.minimum(made.first[nodes + 1] - made.first[nodes], k + 1)
                    ids = made.ids[np.arange(sizes.sum()) + np.repeat(made.first[nodes] - np.cumsum(sizes) + sizes, sizes)]
                    values = np.repeat(values, sizes)
                    other = ids != query
                    best = np.lexsort((ids[other], -values[other]))[:k]
                    out.append(pd.DataFrame({"query_id": query, "id": ids[other][best], "score": values[other][best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    folder = run_folder(spark, "graphs")
    schema = "shard int, n long, vectors binary, links binary, ids binary, first binary"
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    every.select("id", "vector", own).groupBy("shard").applyInPandas(graph, schema).write.parquet(folder)
    graphs = spark.read.parquet(folder).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    asked = asked.select("id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(look_up, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(spark, vectors, vectors.where("vec_id % 20 = 0"))
