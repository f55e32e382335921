"""Shards whose mixture of sources matches the whole: proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.ranks import BINS, hash_bin, running_rank
from packlens.session import stage

def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Deals documents to ``shards`` shards so that every shard matches the mixture of sources.

    Rows are shuffled within their source by a seeded hash.  The row at place r
    of n has the fractional rank ``(r + 1/2) / n``; all rows are sorted by it and
    cut into equal runs.  Shard sizes differ by at most one row, and each
    source's share of a shard by about one row of its share of the whole.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``source``, ``size``
    (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``, the place in
    the shard.  A null source is a source of its own; a null text counts as
    empty; equal rows are dealt as separate rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stage(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.coalesce(F.col("source").cast("string"), F.lit("\u0000none")).alias("_source"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(F.lit(seed), F.col("doc_id"), text).alias("_shuffle"),
        ),
        "sharding")
    # The upper bits of the hash are uniform, so they cut each source evenly.
    ranked = running_rank(rows, ["_source"], hash_bin("_shuffle"), ["_shuffle", "doc_id", "size"], "_rank")
    ranked = ranked.withColumn("_part", (F.col("_rank") + 0.5) / F.col("group_size")).drop("group_size").withColumn("_all", F.lit(0))
    placed = running_rank(ranked, ["_all"], F.floor(F.col("_part") * BINS), ["_part", "_source", "_shuffle", "doc_id", "size"], "_place")
    return placed.withColumn("shard", F.expr(f"int(_place * {int(shards)} div group_size)")).select(
        "doc_id",
        F.when(F.col("_source") != "\u0000none", F.col("_source")).alias("source"),
        "size", "text_crc32", "shard",
        F.expr(f"_place - (shard * group_size + {int(shards) - 1}) div {int(shards)}").cast("bigint").alias("slot"),
    )
