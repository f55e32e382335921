"""Nearest neighbours by inner product: balanced posting lists behind a graph of their centroids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.groups import gathered, runs
from packlens.llm.lattice import usable
from packlens.session import stage

SAMPLE = 20_000
LIST_SIZE = 200
MAX_LISTS = 8192
COPIES = 4
COPY_RATIO = 1.1
NEIGHBOURS = 24
LEAST_VISITS = 24
WALKERS = 32
TILE = 4096
TRIALS = 300
COVERED = 0.97


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class CentroidGraph:
    """Centroids of equally filled lists, each linked with its nearest ones, and the ratio that selects lists.

    Inner products become distances by one more dimension, which brings all
    vectors to the length of the longest; queries are scaled to that length.
    """

    def __init__(self, sample: np.ndarray, lists: int, longest: float, k: int, seed: int = 9):
        self.longest = longest
        rng = np.random.default_rng(seed)
        points = self.lifted(sample)
        groups = [np.arange(len(points))]
        while len(groups) < lists and min(map(len, groups)) > 1:
            groups = [half for g in groups for half in self._halves(points, g, rng)]
        self.centroids = np.array([points[g].mean(axis=0) for g in groups])
        links = []
        for lo in range(0, len(groups), 256):
            distance = self._distances(self.centroids[lo : lo + 256])
            near = np.argpartition(distance, min(NEIGHBOURS, len(groups) - 1), axis=1)[:, :NEIGHBOURS]
            links += [set(row) for row in near.tolist()]
        for i in range(len(links)):
            for j in list(links[i]):
                links[j].add(i)
            links[i].add(int(rng.integers(len(groups))))  # some long ways
        self.links = [np.array(sorted(row - {i}), dtype=np.int64) for i, row in enumerate(links)]
        self.entries = np.unique(rng.integers(len(groups), size=8))
        self.ratio = 1.0
        self.ratio = self._fit_ratio(sample, points, k, rng)

    def _distances(self, points: np.ndarray) -> np.ndarray:
        square = (self.centroids**2).sum(axis=1)
        return (points**2).sum(axis=1)[:, None] + square - 2 * points @ self.centroids.T

    @staticmethod
    def _halves(points: np.ndarray, group: np.ndarray, rng) -> list[np.ndarray]:
        """Two equal halves along the line between two means."""
        x = points[group]
        a, b = x[rng.choice(len(x), 2, replace=False)]
        for _ in range(6):
            side = x @ (b - a)
            upper = side > np.median(side)
            if upper.all() or not upper.any():
                break
            a, b = x[~upper].mean(axis=0), x[upper].mean(axis=0)
        order = np.argsort(x @ (b - a), kind="stable")
        return [group[order[: len(x) // 2]], group[order[len(x) // 2 :]]]

    def lifted(self, x: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (x * x).sum(axis=1), 0)
        return np.column_stack([x, np.sqrt(rest)])

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x * (self.longest / np.sqrt((x * x).sum(axis=1)))[:, None], np.zeros(len(x))])

    def search(self, points: np.ndarray, ratio: float) -> list[np.ndarray]:
        """For each point the centroids within ``ratio`` times the distance of its nearest, nearest first.

        All points walk over the graph side by side: in each step every one of them visits the nearest
        centroid it has seen and looks at those linked with it.
        """
        ahead = np.full((len(points), len(self.centroids)), np.inf)  # distances of centroids seen but not visited
        visited = ahead.copy()
        seen = np.zeros(ahead.shape, dtype=bool)
        best = np.full(len(points), np.inf)

        def look(walker: np.ndarray, at: np.ndarray) -> None:
            new = ~seen[walker, at]
            walker, at = walker[new], at[new]
            seen[walker, at] = True
            ahead[walker, at] = np.sqrt(((self.centroids[at] - points[walker]) ** 2).sum(axis=1))

        walking = np.arange(len(points))
        look(np.repeat(walking, len(self.entries)), np.tile(self.entries, len(points)))
        for step in range(len(self.centroids)):
            nearest = ahead[walking].argmin(axis=1)
            distance = ahead[walking, nearest]
            best[walking] = np.minimum(best[walking], distance)
            on = np.isfinite(distance) & ((distance <= ratio * best[walking]) | (step < LEAST_VISITS))
            walking, nearest = walking[on], nearest[on]
            if not len(walking):
                break
            visited[walking, nearest], ahead[walking, nearest] = distance[on], np.inf
            links = [self.links[i] for i in nearest.tolist()]
            look(np.repeat(walking, [len(a) for a in links]), np.concatenate(links))
        within = [np.flatnonzero(d <= limit) for d, limit in zip(visited, ratio * best + 1e-12)]
        return [i[np.argsort(d[i], kind="stable")] for d, i in zip(visited, within)]

    def lists_of(self, points: np.ndarray) -> list[np.ndarray]:
        """Where vectors are kept: each in its nearest list, and in up to three more if it lies at their border."""
        return [near[:COPIES] for near in self.search(points, COPY_RATIO)]

    def _fit_ratio(self, sample: np.ndarray, points: np.ndarray, k: int, rng) -> float:
        """The ratio at which ``COVERED`` of the sample's own neighbours lie in a selected list."""
        needed = []
        for q in rng.choice(len(sample), min(TRIALS, len(sample)), replace=False).tolist():
            score = sample @ sample[q]
            score[q] = -np.inf
            distance = np.sqrt(np.maximum(self._distances(self.scaled(sample[q : q + 1]))[0], 0))
            near = np.argsort(-score)[: min(k, len(sample) - 1)]
            needed += [distance[kept].min() / max(distance.min(), 1e-12) for kept in self.lists_of(points[near])]
        return float(np.quantile(needed, COVERED)) if needed else 1.0


def _exact_best(query: np.ndarray, x: np.ndarray, rows: np.ndarray, score: np.ndarray, scale: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of ``rows``, which are in the order of their ids, and their scores.

    A matrix product rounds differently from place to place, so equal vectors may not
    tie there.  All rows within its rounding of the k-th are therefore scored again, one like the other.
    """
    least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
    near = np.flatnonzero((score >= least - 4e-16 * len(query) * scale) & np.isfinite(score))
    exact = (x[rows[near]] * query).sum(axis=1)
    best = np.argsort(-exact, kind="stable")[:k]
    return rows[near[best]], exact[best]


def _scan(k: int):
    """The best of one tile of vectors for each query sent there, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["list", "part", "query_part"]):
            asks = table.column("asks").to_numpy().astype(bool)
            ids, x = table.column("vec_id").to_numpy(), _matrix(table.column("embedding"))
            order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
            if not asks.any() or not len(order):
                continue
            length = np.sqrt((x * x).sum(axis=1))
            for at in np.array_split(np.flatnonzero(asks), -(-int(asks.sum()) // 512)):
                score = x[at] @ x[order].T
                score[ids[at][:, None] == ids[order]] = -np.inf
                best = [_exact_best(x[q], x, order, row, length[q] * length[order].max(), k) for q, row in zip(at.tolist(), score)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array([ids[b].tobytes() for b, _ in best], pa.binary()), pa.array([s.tobytes() for _, s in best], pa.binary())],
                    names=["query_id", "ids", "scores"])

    return run


def _merge(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["query_id"]):
            ids = np.concatenate([np.frombuffer(b, dtype=np.int64) for b in table.column("ids").to_pylist()])
            score = np.concatenate([np.frombuffer(b, dtype=np.float64) for b in table.column("scores").to_pylist()])
            ids, first = np.unique(ids, return_index=True)
            best = np.lexsort((ids, -score[first]))[:k]
            n = len(best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, table.column("query_id")[0].as_py())), pa.array(np.arange(1, n + 1, dtype=np.int32)),
                 pa.array(ids[best]), pa.array(score[first][best])], names=["query_id", "rank", "vec_id", "score"])

    return run


def nearest_by_product(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """For each vector that ``is_query`` selects, the ``k`` others with the largest inner products.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored
    and rows repeated under one id count once.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, nearest first and ties to the smaller id.
    Vectors that are null, zero, or hold null or non-finite components take no part.
    Vectors of different lengths never meet.

    The lists are fitted on at most ``SAMPLE`` vectors; every vector is then
    filed, border ones in several lists.  The share of true neighbours found is
    set by ``COVERED`` on that sample.  Lists with many vectors or queries are
    cut into tiles.  Vectors of a less common length are in one list for each
    length and are all compared.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(usable()).dropDuplicates(["vec_id"])
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    rows = stage(rows.select("vec_id", "embedding", F.size("embedding").alias("size"), norm.alias("norm"), is_query.alias("asks")), "posting-search")
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.max("norm").alias("longest")).orderBy(F.desc("n"), "size").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    others = rows.where(F.col("size") != sizes["size"])
    everything, rows = rows, rows.where(F.col("size") == sizes["size"])
    every = -(-sizes["n"] // SAMPLE)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("embedding").limit(2 * SAMPLE).toArrow()
    if not len(sample):
        sample = rows.select("embedding").limit(1).toArrow()
    lists = min(MAX_LISTS, max(1, sizes["n"] // LIST_SIZE))
    graph = spark.sparkContext.broadcast(CentroidGraph(_matrix(sample.column(0)), lists, sizes["longest"], k))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = graph.value
        for batch in batches:
            x = _matrix(batch.column("embedding"))
            asked = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
            kept = [lists for lo in range(0, len(x), WALKERS) for lists in g.lists_of(g.lifted(x[lo : lo + WALKERS]))]
            sent = [lists for lo in range(0, len(asked), WALKERS) for lists in g.search(g.scaled(x[asked[lo : lo + WALKERS]]), g.ratio)]
            row = np.concatenate([np.repeat(np.arange(len(x)), [len(a) for a in kept]), np.repeat(asked, [len(a) for a in sent])])
            place = np.concatenate([*kept, *sent])
            asks = np.arange(len(row)) >= sum(map(len, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(place), pa.array(asks)], names=["vec_id", "list", "asks"])

    filed = rows.select("vec_id", "embedding", "asks").mapInArrow(file, "vec_id bigint, list bigint, asks boolean")
    # Lists of the other lengths have numbers below zero.
    roles = F.explode(F.when(F.col("asks"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    filed = stage(filed.unionByName(others.select("vec_id", (-F.col("size")).cast("bigint").alias("list"), roles.alias("asks"))), "posting-search")
    parts = lambda flag: F.greatest(F.lit(1), F.ceil(F.count_if(F.col("asks") == flag) / TILE)).cast("bigint")
    cut = filed.groupBy("list").agg(parts(False).alias("parts"), parts(True).alias("query_parts"))
    own = lambda n: F.array(F.pmod(F.xxhash64("vec_id"), F.col(n)))
    all_ = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    tiles = (
        filed.join(cut, "list")
        .withColumn("part", F.explode(F.when(F.col("asks"), all_("parts")).otherwise(own("parts"))))
        .withColumn("query_part", F.explode(F.when(F.col("asks"), own("query_parts")).otherwise(all_("query_parts"))))
        .drop("parts", "query_parts").join(everything.select("vec_id", "embedding"), "vec_id")
    )
    found = gathered(tiles, ["list", "part", "query_part"]).mapInArrow(_scan(k), "query_id bigint, ids binary, scores binary")
    return gathered(found, ["query_id"]).mapInArrow(_merge(k), schema)
