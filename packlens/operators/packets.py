"""Per-packet measures of accepted packets (all types): extremes, padding, row keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.functions import cells as C
from packlens.functions.numbers import INTEGER_PATTERN
from packlens.functions.rowkey import build_key, key_hex


def temperature_extremes(packets: DataFrame, numeric: bool = False) -> DataFrame:
    """maxTemp, minTemp (whole degrees, truncated toward zero) and meantemp, the truncated midrange.

    By default elements are compared as decimal text, as the classic report
    does (so 95 beats 250); ``numeric=True`` compares them as numbers.
    """
    temps = F.col("temps")
    hi, lo = (F.array_max(temps), F.array_min(temps)) if numeric else (C.text_max(temps), C.text_min(temps))
    out = packets.where(F.size(temps) > 0).select(
        "row_key", C.tenths_to_whole(hi).alias("maxTemp"), C.tenths_to_whole(lo).alias("minTemp")
    )
    return out.withColumn("meantemp", ((F.col("maxTemp") + F.col("minTemp")) / 2).cast("int"))


def voltage_extremes(packets: DataFrame, numeric: bool = False) -> DataFrame:
    """maxVolt from maxCell, minVolt from minCell and voltDiff = maxVolt - minVolt (mV)."""
    mx, mn = F.col("maxCell"), F.col("minCell")
    hi, lo = (F.array_max(mx), F.array_min(mn)) if numeric else (C.text_max(mx), C.text_min(mn))
    out = packets.where((F.size(mx) > 0) & (F.size(mn) > 0)).select(
        "row_key", hi.alias("maxVolt"), lo.alias("minVolt")
    )
    return out.withColumn("voltDiff", F.col("maxVolt") - F.col("minVolt"))


def padded_cells(packets: DataFrame, width: int = 500, fill: int = 0) -> DataFrame:
    """row_key and volt padded on the right with ``fill`` to ``width`` slots."""
    return packets.select("row_key", C.pad(F.col("volt"), width, fill).alias("volt"))


def keyed_packets(packets: DataFrame) -> DataFrame:
    """Stored key next to the key built from each packet's header, and whether they match.

    Only packets whose imei, type, timeIn and seq are integers get a key.
    """
    usable = (
        F.col("imei").rlike(INTEGER_PATTERN)
        & F.col("imei").try_cast("bigint").isNotNull()
        & F.col("type").rlike(INTEGER_PATTERN)
        & F.col("type").try_cast("bigint").isNotNull()
        & F.col("timeIn").isNotNull()
        & F.col("seq").isNotNull()
    )
    built = build_key(F.col("imei").try_cast("bigint"), F.col("type").try_cast("bigint"), F.col("timeIn"), F.col("seq"))
    return packets.where(usable).select(
        key_hex(F.col("row_key")).alias("stored_key_hex"),
        key_hex(built).alias("built_key_hex"),
    ).withColumn("matches", F.col("stored_key_hex") == F.col("built_key_hex"))


def hottest_packets(packets: DataFrame, k: int = 100) -> DataFrame:
    """The k packets with the highest temperature reading (0.1 degC), ties by row key.

    ``orderBy().limit()`` plans as a top-k: each task keeps its own k best
    rows and only those reach the final merge.
    """
    from pyspark.sql import Window

    top = (
        packets.where(F.size("temps") > 0)
        .select("row_key", "imei", "timeIn", F.array_max("temps").alias("max_temp_dc"))
        .orderBy(F.col("max_temp_dc").desc_nulls_last(), F.col("row_key").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("max_temp_dc").desc_nulls_last(), F.col("row_key").asc()))
    return top.select(rank.alias("rank"), "row_key", "imei", "timeIn", "max_temp_dc")
