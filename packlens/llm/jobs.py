"""Jobs of (spark, tables_dir) that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.llm.language import LanguageModel, held_out, identify_languages
from packlens.llm.lattice import near_vectors
from packlens.llm.licenses import scan_licenses
from packlens.llm.mixing import document_tree, mix_sources, word_count
from packlens.llm.ngram_join import similar_documents
from packlens.llm.packing import pack_documents
from packlens.llm.posting_search import nearest_by_product
from packlens.llm.privacy import replace_personal_data
from packlens.llm.quality import QualityModel, apply_quality_rules
from packlens.llm.sharding import interleaved_shards
from packlens.session import share_package


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count and the group of near copies it belongs to."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards that all match the mixture of sources.

    ``law`` names what the shards keep equal, their row counts; growing to one
    more shard deals all rows anew, so ``grown_shard`` is null.
    """
    dealt = interleaved_shards(_table(spark, tables_dir, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = LanguageModel.fit(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


# Weights of the training mixture, by path of domain, language and source; siblings not named weigh 1.
MIXTURE = {("book",): 2.0, ("article",): 3.0, ("note",): 1.0} | {
    (domain, "en"): 3.0 for domain in ("book", "article", "note")}
# Surrogates are stable under one key; a deployment passes its own.
SURROGATE_KEY = "packlens"


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, with their epochs, whose tokens follow the mixture's weights."""
    picked = mix_sources(_table(spark, tables_dir, "documents"), document_tree(), MIXTURE)
    return picked.select("doc_id", "mix_epoch", *[c.alias(n) for n, c in document_tree().items()], word_count().alias("n_tokens"))


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, SURROGATE_KEY)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    return nearest_by_product(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_copy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with the number of its near copies and the group that they form."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, by a model of the documents labelled good."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("trusted"))
    return apply_quality_rules(docs, QualityModel.fit(docs, labels)).drop("text")
