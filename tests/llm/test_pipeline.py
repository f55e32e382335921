"""The corpus pipeline on small rows with odd ones among them."""

from pyspark.sql import functions as F

import corpus_pipeline
from packlens.llm.language import held_out


def test_stages_take_effect(spark, tmp_path):
    # Invented texts with made-up personal data.
    base = " ".join(f"the fox{k} runs" for k in range(30))
    rows = [(i, f"{base} at a.b{i}@mail.example.com", "en", "s0", 0) for i in range(5)]
    rows += [(10 + i, " ".join(f"le{i}x{k} des{k} une{k * i}" for k in range(40)), "fr", "s1", 0) for i in range(5)]
    rows += [(30, None, None, None, None), (31, "", "en", "s0", 0), (32, "123 456", "en", None, 7), (33, "the fox", None, "s0", 7)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows + rows[:1], columns)
    kept = {}
    for name, apply in corpus_pipeline.STAGES:
        docs = apply(spark, docs, "")
        kept[name] = docs.collect()
        if name != "sequence packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = lambda name: sorted({r.doc_id for r in kept[name]})
    assert ids("language identification") == [0, 1, 2, 3, 4, 10, 11, 12, 13, 14, 33]
    assert [r.doc_id for r in sorted(kept["near copies"], key=lambda r: r.doc_id)] == [0, 10, 11, 12, 13, 14, 33]
    assert not any("a.b" in r.text for r in kept["personal data"])
    assert set(ids("sequence packing")) == set(ids("source mixing")) and ids("source mixing")
    path = str(tmp_path)
    spark.createDataFrame([], columns).write.parquet(f"{path}/documents.parquet")
    assert corpus_pipeline.run(spark, path).collect() == []


def test_one_document_of_each_group_stays(spark):
    words = [f"w{k}" for k in range(60)]
    copy = lambda k: " ".join([*words[:k], "other", *words[k + 1 :]])
    rows = [(5, " ".join(words)), (3, copy(0)), (None, copy(59)), (9, "one id"), (9, "two texts"), (9, "two texts"), (None, "no id"), (7, ""), (8, None)]
    docs = spark.createDataFrame([(d, t, "en", "s", 1) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(
        [(3, copy(0)), (9, "one id"), (9, "two texts"), (None, "no id"), (7, ""), (8, None)], key=str)


def test_only_texts_of_learned_languages_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null and length(text) > 300")
    # Spanish is never labelled, nor is a fifth of the other documents; of those, short openings are added.
    unseen = (F.col("lang") == "es") | held_out(F.col("doc_id"))
    marked = docs.withColumn("source", F.when(unseen, F.col("lang"))).withColumn("lang", F.when(~unseen, F.col("lang")))
    short = marked.where("source != 'es'").withColumn("text", F.substring("text", 1, 60)).withColumn("source", F.lit("short"))
    rows = marked.union(short).persist()
    count = lambda df: {r.source: r["count"] for r in df.groupBy("source").count().collect()}
    had, kept = count(rows), count(corpus_pipeline.keep_known_languages(spark, rows, ""))
    assert kept.get("es", 0) <= 0.02 * had["es"] and kept[None] == had[None]
    assert all(kept[k] >= 0.99 * had[k] for k in ("en", "fr", "de", "short"))
