"""The n-gram join against comparing every pair."""

import random

import pytest

from packlens.llm import ngram_join


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)}


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    low = {}
    for i, (d, _) in enumerate(rows):
        low[root(i)] = min(d, low.get(root(i), d))
    return sorted((d, len(sets[i]), low[root(i)]) for i, (d, _) in enumerate(rows))


def corpus(seed, n=150):
    """Invented texts: templates, edited copies, a passage many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(60))
    passage = [word() for _ in range(30)]
    bases = [[word() for _ in range(rng.choice([6, 40, 120, 300]))] for _ in range(12)]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one  TWO"), (905, "one two three"), (906, "É é x"), (907, "a " * 3000)]
    for i in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 5, 9])):
            words[rng.randrange(len(words))] = word()
        if rng.random() < 0.3:
            words += passage
        rows.append((i * 3, " ".join(words)))
    return rows


@pytest.mark.parametrize("seed,tile", [(1, 512), (2, 8)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(ngram_join, "TILE_DOCS", tile)
    rows = corpus(seed)
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, set_id string").repartition(4)
    got = sorted(tuple(r) for r in ngram_join.similar_documents(df).collect())
    assert got == expected(rows)


def test_empty_table_and_no_links(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_documents(none).collect() == []
    one = spark.createDataFrame([(1, "a b c d e f"), (None, "x y"), (2, None)], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in ngram_join.similar_documents(one).collect()}
    assert got == {(1, 1), (None, None), (2, 2)}
