"""Hard negatives against all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from packlens.llm import hard_negatives as H


def expected(rows, every):
    out = set()
    whole = {i: (label, [int(np.floor(256 * v)) for v in x]) for i, label, x in rows}
    for a, (label, x) in whole.items():
        if a % every:
            continue
        score = {i: sum(p * q for p, q in zip(x, y)) for i, (_, y) in whole.items() if i != a and len(y) == len(x)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == label][:5]:
            near = [i for i in order if whole[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("tile", [4096, 70])
def test_matches_all_scores(spark, monkeypatch, tile):
    monkeypatch.setattr(H, "TILE", tile)
    monkeypatch.setattr(H, "WINDOW", 16)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 10)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 20))
    group = rng.integers(12, size=700)
    x = (centres[group] + rng.normal(scale=0.4, size=(700, 20))) * rng.uniform(0.2, 2, size=(700, 1))
    x[300:340] = x[300]  # ties
    rows = [(i, int(g) // 3 if i % 5 else 1, v.tolist()) for i, (g, v) in enumerate(zip(group, x))]
    rows += [(700, 1, [0.5, 0.5]), (701, 1, [0.25, 0.5]), (702, 2, [0.25, 0.25]), (703, 7, [0.1] * 20), (750, 1, [0.0] * 20)]
    odd = [(800, None, [0.1] * 20), (801, 1, None), (802, 1, [None] * 20), (803, 2, [float("nan")] * 20), (804, 2, [float("inf")] * 20), (805, 2, [1e30] * 20)]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("other"))
    got = H.mine_negatives(df.union(df.limit(9)).repartition(3), F.col("vec_id") % 10 == 0).collect()
    want = expected(rows, 10)
    assert len(want) > 100 and {tuple(r) for r in got} == want and len(got) == len(want)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert H.mine_negatives(df, F.lit(True)).collect() == []


def test_bounds_hold():
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(30, 5)) * 100, rng.normal(size=(640, 5)) * 100
    ways = H.spread_directions(y.tolist(), 8)
    size = lambda m: np.sqrt((m * m).sum(axis=1))
    a, b, edges = H.angles_to(x, size(x), ways), H.angles_to(y, size(y), ways), np.arange(0, 640, 8)
    low, high = H.score_bounds(a, size(x), *[f.reduceat(m, edges, axis=0) for m in (b, size(y)) for f in (np.minimum, np.maximum)])
    score = (x @ y.T).reshape(30, 80, 8)
    assert (low <= score.min(axis=2)).all() and (score.max(axis=2) <= high).all()
