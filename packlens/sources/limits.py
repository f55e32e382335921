"""The table of allowed pack current by temperature band (a small fixed dimension table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LIMITS_SCHEMA = T.StructType(
    [
        T.StructField("band_id", T.IntegerType()),
        T.StructField("temp_from_c", T.IntegerType()),
        T.StructField("temp_to_c", T.IntegerType()),
        T.StructField("max_current_a", T.DoubleType()),
    ]
)


def read_limits(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Bands of [temp_from_c, temp_to_c) in degC with their allowed current in A; a null bound is open."""
    return spark.read.format(fmt).schema(LIMITS_SCHEMA).load(path)
