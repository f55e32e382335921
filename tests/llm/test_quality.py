"""Quality rules against a loop over words, and their verdicts on labelled documents they have not seen."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from packlens.llm.quality import BUCKETS, MEASURES, QualityModel, apply_quality_rules, least_errors


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    again = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again), len(covered)


def test_measures(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\n ", "a", "é€😀 x y z", "one\none \none\n\n", "A a " * 9, "a " * 7, "#tag <b> $5|6 & * %\n" * 3]
    texts += ["".join(rng.choice(["ab ", "AB ", "c\n", "é|", " ", "dd\t"]) for _ in range(rng.randrange(90))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(2)
    got = apply_quality_rules(df.union(df), QualityModel(np.zeros(BUCKETS))).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        want = measured(texts[r.doc_id])
        assert tuple(r[m] for m in MEASURES) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and r.kept == (not r.base_failed) and r.score == 0


def test_long_text():
    words = [f"w{i}" for i in range(300_000)]
    counts, _ = QualityModel(np.zeros(BUCKETS)).measure([" ".join(words).encode(), " ".join(words + words[7:20]).encode()])
    assert counts[:, 4].tolist() == [0, 26] and counts[:, 0].tolist() == [300_000, 300_013]


def test_verdicts_on_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("trusted"))
    unseen = F.col("doc_id") % 4 == 0
    scored = apply_quality_rules(docs.where(unseen), QualityModel.fit(docs, labels.where(~unseen))).join(labels, "doc_id").where("n_words >= 10")
    kept = {r.trusted: r.kept for r in scored.groupBy("trusted").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[True] > 0.98 and kept[False] < 0.03


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine ten"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (3, True)], "doc_id long, trusted boolean")
    assert [r.kept for r in apply_quality_rules(docs, QualityModel.fit(docs, labels)).orderBy("doc_id").collect()] == [True, False]
    assert apply_quality_rules(docs.limit(0), QualityModel.fit(docs.limit(0), labels)).collect() == []


def test_threshold():
    assert least_errors(np.array([1.0, 2.0]), np.array([True, True])) == -np.inf
    bound = least_errors(np.array([-2.0, -1.0, 1.0, 2.0]), np.array([False, False, True, True]))
    assert -1 < bound <= 1


def test_every_label_counts(spark):
    # Made-up documents that share no word, so only its own label tells about a document.
    docs = [(i, " ".join(f"word{i}x{k}" for k in range(12)), i % 2 == 0) for i in range(80)]
    df = spark.createDataFrame(docs, "doc_id long, text string, trusted boolean")
    _, score = QualityModel.fit(df, df).measure([text.encode() for _, text, _ in docs])
    assert min(score[::2]) > 0 > max(score[1::2])


def test_threshold_from_counts():
    rng = np.random.default_rng(3)
    score, trusted, n = rng.integers(0, 9, 40) / 4, rng.random(40) < 0.5, rng.integers(1, 6, 40)
    assert least_errors(score, trusted, n) == least_errors(score.repeat(n), trusted.repeat(n))
