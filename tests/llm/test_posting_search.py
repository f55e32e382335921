"""Posting-list search against all inner products."""

import heapq

import numpy as np
import pytest
from pyspark.sql import functions as F

from packlens.llm import posting_search


@pytest.mark.parametrize("tile,sample,scale", [(4096, 20_000, 1.0), (50, 20_000, 1e-7), (4096, 130, 1e6)])
def test_recall_and_order(spark, monkeypatch, tile, sample, scale):
    monkeypatch.setattr(posting_search, "TILE", tile)
    # The last case fits lists on two or three vectors each.
    monkeypatch.setattr(posting_search, "SAMPLE", sample)
    monkeypatch.setattr(posting_search, "LIST_SIZE", 60)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2500, 24)) * rng.uniform(0.5, 1.5, size=(2500, 1)) * scale
    x[100:400] = x[100]  # one vector many times
    rows = [(i, v.tolist(), 3) for i, v in enumerate(x)]
    rows += [(3000, None, 3), (3020, [0.0] * 24, 3), (3040, [float("inf")] * 24, 3), (3060, [1.0], 3), (3080, [None] * 24, 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(3)
    got = posting_search.nearest_by_product(df.union(df.limit(5)), F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    for q in range(0, 2500, 20):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(2500), -score))[:20].tolist()
        mine = found[q]
        assert [r.rank for r in mine] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        assert np.allclose([r.score for r in mine], [score[r.vec_id] for r in mine], rtol=1e-12, atol=0)
        hits += len(set(best) & {r.vec_id for r in mine})
    assert len(found) == 125 and hits >= 0.9 * 125 * 20


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.5, 0.5]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = posting_search.nearest_by_product(df, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 20), (0, 2, 3), (20, 1, 0), (20, 2, 3)]
    short = spark.createDataFrame([(40, [2.0]), (41, [1.0]), (60, [-1.0]), (80, [1.0, 1.0, 1.0])], df.schema)
    got = posting_search.nearest_by_product(df.union(short), F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [
        (0, 1, 20), (0, 2, 3), (20, 1, 0), (20, 2, 3), (40, 1, 41), (40, 2, 60), (60, 1, 41), (60, 2, 40)]
    assert posting_search.nearest_by_product(df.limit(0), F.lit(True)).collect() == []


def _walk(graph, point, ratio):
    """Best-first search for one point."""
    distance = np.sqrt(((graph.centroids - point) ** 2).sum(axis=1)).tolist()
    ahead, visited, best = [(distance[i], i) for i in graph.entries.tolist()], [], np.inf
    seen = {i for _, i in ahead}
    heapq.heapify(ahead)
    while ahead:
        d, i = heapq.heappop(ahead)
        best = min(best, d)
        if d > ratio * best and len(visited) >= posting_search.LEAST_VISITS:
            break
        visited.append((d, i))
        for j in set(graph.links[i].tolist()) - seen:
            seen.add(j)
            heapq.heappush(ahead, (distance[j], j))
    return [i for d, i in sorted(visited) if d <= ratio * best + 1e-12]


@pytest.mark.parametrize("lists, ratio", [(1, 1.1), (16, 1.5), (256, 1.0), (256, 1.1), (256, 1.7)])
def test_points_that_walk_together_find_what_each_finds_alone(lists, ratio):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 6))
    x[100:400] = x[100]  # equal vectors fill several lists, whose centroids tie
    graph = posting_search.CentroidGraph(x, lists, np.sqrt((x * x).sum(axis=1)).max(), 5)
    points = graph.lifted(x[50:150])
    assert [near.tolist() for near in graph.search(points, ratio)] == [_walk(graph, p, ratio) for p in points]
    assert graph.search(points[:0], ratio) == []
