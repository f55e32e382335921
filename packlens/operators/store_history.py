"""Views of the store's own layout: row keys, version history, records per entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlens.functions.payload import bytes_as_text, is_one_object
from packlens.functions.rowkey import key_hex, key_parts
from packlens.sources.store import is_entry


def decoded_keys(store: DataFrame) -> DataFrame:
    """Each distinct row key split into imei, type, time_in and seq (null for legacy keys)."""
    parts = key_parts(F.col("row_key"))
    return store.select("row_key").distinct().select(
        key_hex(F.col("row_key")).alias("key_hex"),
        parts["imei"].alias("imei"),
        parts["type"].alias("type"),
        parts["time_in"].alias("time_in"),
        parts["seq"].alias("seq"),
        parts["is_legacy"].alias("is_legacy"),
    )


def version_history(store: DataFrame, family: str = "c", qualifier: str = "value") -> DataFrame:
    """Per row key of the packet column: versions, first and last version, distinct values, last_is_repeat.

    Two aggregations keyed by row_key (one for the counts, one over the two
    newest versions, limited before the shuffle) joined on that key.  Digests
    stand for the values, so payloads are not shuffled.
    """
    entries = store.where(is_entry(family, qualifier)).select("row_key", "version_ts", F.sha2("value", 256).alias("value")).distinct()
    counts = entries.groupBy("row_key").agg(
        F.countDistinct("version_ts").cast("int").alias("versions"),
        F.min("version_ts").alias("first_version_ts"),
        F.max("version_ts").alias("last_version_ts"),
        F.countDistinct("value").cast("int").alias("distinct_values"),
    )
    newest = Window.partitionBy("row_key").orderBy(F.col("version_ts").desc())
    last_two = (
        entries.withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") <= 2)
        .groupBy("row_key")
        .agg(
            F.max(F.when(F.col("_r") == 1, F.col("value"))).alias("_v1"),
            F.max(F.when(F.col("_r") == 2, F.col("value"))).alias("_v2"),
            F.max(F.col("_r")).alias("_k"),
        )
        .select("row_key", F.when(F.col("_k") == 2, F.col("_v1") == F.col("_v2")).alias("last_is_repeat"))
    )
    return counts.join(last_two, "row_key").select(
        key_hex(F.col("row_key")).alias("key_hex"),
        "versions", "first_version_ts", "last_version_ts", "distinct_values", "last_is_repeat",
    )


def nonempty_records(store: DataFrame, family: str = "c", qualifier: str = "value") -> DataFrame:
    """Every distinct packet entry whose value is a JSON object with at least one field: n_fields per entry."""
    entries = store.where(is_entry(family, qualifier)).select("row_key", "version_ts", "value").distinct()
    text = bytes_as_text(F.col("value"))
    keys = F.json_object_keys(text)
    shaped = is_one_object(text)
    counted = entries.select(
        "row_key", "version_ts", F.when(shaped, F.size(F.array_distinct(keys))).alias("n_fields")
    )
    return counted.where(F.col("n_fields") > 0).select("row_key", "version_ts", F.col("n_fields").cast("int"))
