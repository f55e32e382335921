"""The wide-column telemetry store, read as a table of entries.

One row per stored entry, as a full scan of the store returns it:
``row_key binary, family string, qualifier string, version_ts bigint, value binary``.
The packet JSON lives in family ``c``, qualifier ``value``; a row key may hold
several versions of it, and the newest one is the packet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packlens.functions.rowkey import build_key

STORE_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version_ts", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]


def read_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every entry of the store dump at ``path``, with the declared schema (no inference)."""
    return spark.read.format(fmt).schema(STORE_SCHEMA).load(path)


def is_entry(family: str, qualifier: str | None) -> Column:
    cond = F.col("family") == F.lit(family)
    if qualifier is not None:
        cond = cond & (F.col("qualifier") == F.lit(qualifier))
    return cond


def scan_columns(store: DataFrame, columns: Iterable[tuple[str, str | None]] = (("ks", None), ("c", "m"))) -> DataFrame:
    """Entries of the listed (family, qualifier) pairs; a qualifier of None takes the whole family.

    The predicate is a plain filter on two columns, so Parquet pushes it down.
    """
    cond = F.lit(False)
    for family, qualifier in columns:
        cond = cond | is_entry(family, qualifier)
    return store.where(cond)


def key_range(store: DataFrame, start: Column | bytes, stop: Column | bytes) -> DataFrame:
    """Entries with start <= row_key < stop in unsigned byte order (any key length)."""
    start_c = start if isinstance(start, Column) else F.lit(bytearray(start))
    stop_c = stop if isinstance(stop, Column) else F.lit(bytearray(stop))
    return store.where((F.col("row_key") >= start_c) & (F.col("row_key") < stop_c))


def device_range(store: DataFrame, imei: int, ptype: int, t0: int, t1: int) -> DataFrame:
    """A device's entries of one type from t0 (seq 0, inclusive) to t1 (seq 65535, exclusive)."""
    start = build_key(F.lit(imei), F.lit(ptype), F.lit(t0), F.lit(0))
    stop = build_key(F.lit(imei), F.lit(ptype), F.lit(t1), F.lit(65535))
    return key_range(store, start, stop)


def latest_entries(store: DataFrame, family: str = "c", qualifier: str = "value") -> DataFrame:
    """Newest entry of one column per row key: ``row_key, version_ts, value``.

    One aggregation keyed by row_key; repeated identical rows collapse in it.
    Rows equal in key, column and version are copies, so the maximum of
    (version_ts, value) is the newest entry.
    """
    newest = F.max(F.struct("version_ts", "value"))
    return (
        store.where(is_entry(family, qualifier))
        .groupBy("row_key")
        .agg(newest.alias("_n"))
        .select("row_key", F.col("_n.version_ts").alias("version_ts"), F.col("_n.value").alias("value"))
    )


def packet_entries(store: DataFrame, family: str = "c", qualifier: str = "value") -> DataFrame:
    """One row per distinct row key of the whole store, with its newest packet entry if any.

    Columns: ``row_key``, ``version_ts`` and ``value`` of the newest packet
    entry (null when the key has none) and ``last_write_ts``, the newest
    write of any entry of the key.  A single aggregation keyed by row_key;
    other entries carry no bytes into the shuffle.
    """
    wanted = is_entry(family, qualifier)
    return (
        store.select("row_key", "version_ts", F.when(wanted, F.col("value")).alias("value"), wanted.alias("_w"))
        .groupBy("row_key")
        .agg(
            F.max(F.when(F.col("_w"), F.struct("version_ts", "value"))).alias("_n"),
            F.max("version_ts").alias("last_write_ts"),
        )
        .select(
            "row_key",
            F.col("_n.version_ts").alias("version_ts"),
            F.col("_n.value").alias("value"),
            "last_write_ts",
        )
    )
