"""Spelling variants against every pair of words."""

import random

import pytest

from packlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def expected(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("list_letters", [1 << 14, 40])
def test_groups_match_every_pair(spark, monkeypatch, list_letters):
    monkeypatch.setattr(spelling, "LIST_LETTERS", list_letters)
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([1, 2, 3, 7, 8, 9]))) for _ in range(400)}
    words |= {"colour" * 3, "colour" * 3 + "s", "colou" + "colour" * 2, "a" * 90, "a" * 89 + "b", "a" * 91}
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in words}
    got = spelling.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()
    assert {tuple(r) for r in got} == expected(counts) and len(got) == len(counts)


def test_runs_and_counts(spark):
    rows = [(1, "Ünderstanding understanding-UNDERSTANDING x", 9), (2, None, 9), (3, "", 9), (4, "short wörds understandinG", 9),
            (4, "short wörds understandinG", 9), (5, "a" * 200_000 + " " + "a" * 200_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run int")
    runs = spelling.letter_runs(docs)
    got = {r.word: r.n for r in spelling.word_counts(runs.withColumnRenamed("run", "word")).collect()}
    # Only A-Z change case; repeated rows count again.
    assert got == {"understanding": 4, "a" * 200_000: 2}
    assert spelling.spelling_groups(spelling.word_counts(runs.withColumnRenamed("run", "word").limit(0))).collect() == []
