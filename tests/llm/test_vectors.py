"""Graph search against all inner products."""

import numpy as np

from wavelens.llm.vectors import BREADTH, build, nearest, search

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[100:160] = points[100]
    rows = [(k, x.tolist(), "") for k, x in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    vectors = spark.createDataFrame(rows + [(5000 + k, x, "") for k, x in enumerate(odd)] + [(None, [9.0] * 16, ""), rows[7]], SCHEMA)
    found = nearest(spark, vectors, vectors.where("vec_id % 20 = 0 or vec_id > 4000"), 20, shard_vectors=700).collect()
    lists = {}
    for x in sorted(found, key=lambda x: x["rank"]):
        lists.setdefault(x.query_id, []).append((x.vec_id, x.score))
    assert set(lists) == set(range(0, 3000, 20)) and all(len(x) == 20 for x in lists.values())
    right = 0
    for query, got in lists.items():
        scores = (points.astype(np.float64) * points[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:20]
        right += len({x for x, _ in got} & set(best.tolist()))
        assert all(score == scores[x] for x, score in got)
    assert right >= 0.98 * 20 * len(lists)
    assert [x for x, _ in lists[100]][:5] == [101, 102, 103, 104, 105]


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.5, 0.0], "")], SCHEMA)
    assert [tuple(x) for x in nearest(spark, two, two).orderBy("query_id").collect()] == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert nearest(spark, two.limit(0), two).count() == 0


def test_one_shard_is_searched_as_each_of_many(spark):
    points = np.random.default_rng(3).normal(size=(4000, 48)).astype(np.float32)
    vectors = spark.createDataFrame([(k, x.tolist(), "") for k, x in enumerate(points)], SCHEMA)
    asked = np.arange(0, 4000, 40)
    for shards in (1, 4):
        dealt = vectors.selectExpr("vec_id", f"pmod(xxhash64(vec_id), {shards}) AS shard").orderBy("vec_id").toPandas()["shard"].to_numpy()
        found = {query: [] for query in asked}
        for shard in range(shards):
            ids = np.flatnonzero(dealt == shard)
            graph = build(ids, points[ids])
            for query, nodes, scores in zip(asked, *search(graph, points[asked], BREADTH), strict=True):
                found[query] += [(-score, graph.ids[node]) for node, score in zip(nodes, scores, strict=True) if node >= 0 and graph.ids[node] != query]
        got = nearest(spark, vectors, vectors.where("vec_id % 40 = 0"), shard_vectors=4000 // shards).orderBy("query_id", "rank").collect()
        assert [(x.query_id, x.vec_id) for x in got] == [(query, node) for query in asked for _, node in sorted(found[query])[:20]]
