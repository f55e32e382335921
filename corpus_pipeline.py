"""From raw documents to packed training sequences, one written table per stage.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the table
``documents`` (doc_id, text, lang, source, n_chars).  Every stage takes what the
one before it kept and, but for the last, returns the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.llm.jobs import MIXTURE, SURROGATE_KEY
from packlens.llm.language import UNKNOWN, LanguageModel, identify_languages
from packlens.llm.mixing import document_tree, mix_sources
from packlens.llm.ngram_join import similar_documents
from packlens.llm.packing import pack_documents
from packlens.llm.privacy import replace_personal_data
from packlens.session import share_package, stage

# A text whose likeliest language is less probable than this has no language to speak of.
LEAST_PROBABLE = 0.5
# A text farther than this from its likeliest language is in none that the model learned.  Texts of a learned
# language stay below it; where a text's label agrees with the model, odd spelling or vocabulary may double it.
FARTHEST = 1.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a recognisable language; fills in a missing ``lang``.

    Null texts, texts without letters and texts in a language that no document
    is labelled with go.  The model learns from the labelled documents; if none
    is labelled, no language is known and all stay.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs
    farthest = F.when(F.col("lang") == F.col("lang_pred"), 2 * FARTHEST).otherwise(FARTHEST)
    known = identify_languages(docs, model, "_distance").where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_PROBABLE) & (F.col("_distance") <= farthest))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Documents that link with nothing, empty texts included, stay.  Rows of one
    id but different texts are documents of their own, equal ones count once, and
    a row without an id gives way to its near copies with one.
    """
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similar_documents(named.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    ids = named.select("_row", "doc_id").distinct()
    first = groups.join(ids, "_row").groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return named.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data and secrets by surrogates; all documents stay."""
    done = replace_personal_data(docs, SURROGATE_KEY)
    changed = F.when(F.col("n_replaced") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return done.withColumn("n_chars", changed).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Selects documents so that their tokens follow the target mixture; some are taken more than once."""
    return mix_sources(docs, document_tree(), MIXTURE).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives every document, each repeat on its own, its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("personal data", replace_private_data),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; each result is written and read again."""
    share_package(spark)
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
