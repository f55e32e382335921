"""Language identification: held-out accuracy, odd texts, and scoring against a per-text loop."""

import numpy as np
from pyspark.sql import functions as F

from packlens.llm.language import LanguageModel, hashed_ngrams, held_out, identify_languages


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null and text is not null")
    model = LanguageModel.fit(docs.where(~held_out(F.col("doc_id"))))
    scored = identify_languages(docs.where(held_out(F.col("doc_id"))), model)
    assert scored.columns == [*docs.columns, "lang_pred", "score"]
    assert scored.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_odd_texts(spark):
    rows = [("un deux trois été", "fr"), ("one two three the", "en"), (None, "xx"), ("12 !", "yy"), ("stray", None)]
    model = LanguageModel.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["en", "fr"]
    texts = [None, "", "123 ...", "été", "the three", "the " * 300_000]
    names, score = model.predict(texts)
    assert names == ["und", "und", "und", "fr", "en", "en"]
    assert list(score[:3]) == [0, 0, 0] and ((score >= 0) & (score <= 1)).all()
    alone = [model.predict([t])[1][0] for t in texts]
    assert np.allclose(alone, score)
    empty = LanguageModel.fit(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(spark.createDataFrame([("a",)], "text string"), empty).first()["lang_pred"] == "und"


def test_ngrams_stay_within_their_text():
    together = [np.sort(np.concatenate([b[o == i] for b, o in hashed_ngrams(["ab c", "é1d"])])) for i in (0, 1)]
    assert [len(t) for t in together] == [3 + 4 + 3, 2 + 3 + 2]
