"""Budgets: shortages go to siblings first; the selection meets its budgets."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from packlens.llm.mixing import leaf_budgets, mix_sources
from packlens.session import stage


def share_out(amount: float, weights: dict, limits: dict) -> dict:
    """Splits an amount by weight; what a child cannot take goes to its siblings by their weights."""
    given = dict.fromkeys(limits, 0.0)
    open_ = [k for k in limits if limits[k] > 0 and weights[k] > 0]
    while open_:
        left, total = amount - sum(given.values()), sum(weights[k] for k in open_)
        full = [k for k in open_ if left * weights[k] / total >= limits[k] - given[k]]
        if not full:
            for k in open_:
                given[k] += left * weights[k] / total
            break
        for k in full:
            given[k] = limits[k]
        open_ = [k for k in open_ if k not in full]
    return given


def planned(tokens: dict, weights: dict, budget: float, epochs: int) -> dict:
    """Tokens to take from each leaf.

    A node's limit is what its leaves can give in ``epochs`` passes.  Going
    down, siblings take over each other's shortages first; a shortage of all of
    them has already gone to the siblings of their parent.
    """
    limits: dict = {}
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            limits[leaf[:depth]] = limits.get(leaf[:depth], 0.0) + n * epochs
    given: dict = {(): min(budget, limits.get((), 0.0))}
    for depth in range(max(map(len, tokens), default=0)):
        for node in [k for k in limits if len(k) == depth]:
            children = {k: v for k, v in limits.items() if len(k) == depth + 1 and k[:-1] == node}
            given |= share_out(given[node], {k: weights.get(k, 1.0) for k in children}, children)
    return {leaf: given[leaf] for leaf in tokens}


def budgets(spark, tokens, weights, budget, epochs):
    depth = len(next(iter(tokens)))
    names = [f"level_{i}" for i in range(depth)]
    rows = spark.createDataFrame([(*path, n) for path, n in tokens.items()], ", ".join(f"{c} string" for c in names) + ", n bigint")
    got = leaf_budgets(stage(rows, "test"), names, weights, budget / sum(tokens.values()), epochs).collect()
    return {tuple(json.loads(r._leaf)): r.budget for r in got}


def test_shortages_go_to_siblings_first(spark):
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    got = budgets(spark, tokens, {("a",): 1, ("b",): 1}, 400, 1)
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200})
    short = budgets(spark, {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 1000}, {}, 400, 2)
    assert short == pytest.approx({("a", "x"): 20, ("a", "y"): 40, ("b", "z"): 340})


def test_budgets_equal_a_plan_by_rounds(spark):
    rng = random.Random(4)
    for epochs, budget in ((1, 900), (3, 5000), (2, 10**6)):
        tokens = {(rng.choice("ab"), rng.choice(["x", None, 'q"é/']), f"s{i}"): rng.choice([1, 9, 400]) for i in range(60)}
        weights = {path[:d]: rng.choice([0.5, 1, 7]) for path in tokens for d in (1, 2, 3) if rng.random() < 0.4} | {("a", None): 0}
        want = planned(tokens, weights, budget, epochs)
        got = budgets(spark, tokens, weights, budget, epochs)
        assert {p: got.get(p, 0) for p in tokens} == pytest.approx(want, abs=1e-6)


def test_repeated_and_long_rows_and_an_own_epoch_column(spark):
    rows = [(1, "w " * 200_000, "a", 8)] + [(2, "same words here", "b", 8)] * 50
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_epoch int")
    got = mix_sources(df, {"source": F.col("source")}, {}, share=1.0, epochs=2).groupBy("source", "mix_epoch").count().collect()
    # The short source gives all it has twice, and the long text fills the rest.
    assert {tuple(r) for r in got} == {("a", 0, 1), ("b", 0, 50), ("b", 1, 50)}


def test_selection_meets_budgets(spark):
    rows = [(i, "w " * (1 + i % 9), "hot" if i % 3 else "rare" if i % 30 == 0 else None, 1) for i in range(3000)] + [(1, None, "hot", 1), (2, " ", "hot", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_epoch int")
    got = mix_sources(df.drop("mix_epoch"), {"source": F.col("source")}, {("hot",): 2.0, ("rare",): 1.0, (None,): 1.0}, share=0.5, epochs=3).collect()
    size = {r[0]: 1 + r[0] % 9 for r in rows[:3000]}
    have = Counter()
    for r in got:
        have[r.source] += size[r.doc_id]
    total, rare = sum(size.values()), sum(size[i] for i in range(0, 3000, 30))
    left = total / 2 - 3 * rare
    assert have["rare"] == 3 * rare
    assert abs(have["hot"] - left * 2 / 3) <= 10 and abs(have[None] - left / 3) <= 10
    assert all(r.text.strip() for r in got)
    assert mix_sources(df.limit(0), {"source": F.col("source")}, {}).count() == 0
