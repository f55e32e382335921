"""Places of rows in the order of their group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096


def running_rank(df: DataFrame, group: list[str], bin_of: Column, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, each row's place (from 0) in its group by ``order``, and ``group_size``, the group's rows.

    ``bin_of`` cuts the order into at most ``BINS`` consecutive bins.  Rows are
    sorted within a bin only, and the bins' counts give where each one starts,
    so a group with a third of all rows is spread over as many tasks.
    """
    binned = df.withColumn("_bin", bin_of)
    counts = binned.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    starts = counts.select(
        *group, "_bin",
        (F.sum("_n").over(whole.orderBy("_bin")) - F.col("_n")).alias("_start"), F.sum("_n").over(whole).alias("group_size"))
    within = Window.partitionBy(*group, "_bin").orderBy(*order)
    return (
        binned.withColumn(name, F.row_number().over(within) - 1)
        .join(starts, [*group, "_bin"])
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_bin", "_start")
    )


def hash_bin(column: str) -> Column:
    """The bin of a 64-bit hash: its upper bits, in the order of the signed values."""
    return F.shiftrightunsigned(column, 52).bitwiseXOR(BINS // 2)
