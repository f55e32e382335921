"""The gateway feed: one row per delivered message, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("row_key", T.BinaryType()),
        T.StructField("payload", T.StringType()),
    ]
)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Feed messages with the declared schema (no inference)."""
    return spark.read.format(fmt).schema(FEED_SCHEMA).load(path)


def read_feed_stream(spark: SparkSession, path: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Feed messages as a stream of files landing under ``path``, with the declared schema."""
    reader = spark.readStream.format(fmt).schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
