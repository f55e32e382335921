"""Ordered per-device steps that stay balanced when one device is very busy.

A plain ``Window.partitionBy("imei")`` sorts each device's whole history in
one task, so a device sending a third of all packets would hold a third of
the data in one task.  Here a device keeps one window partition only while it
has at most ``rows_per_bucket`` rows.  A busier device is cut into time buckets
of about that many rows.  Each bucket then gets, as extra "carried" rows, the
last ``offset`` rows before it.  Those are found among the last ``offset`` rows
of every bucket, a table of at most ``offset`` rows per bucket.  The window
then runs per (device, bucket), and every row sees exactly the rows it would
see in one partition per device.

Running counts use the same buckets: a count within the bucket plus the
total of the device's earlier buckets, taken from a table with one row per
bucket.

Both steps read their input several times, so callers pass a staged
(materialised) table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
_SPAN = "_span"
_HOUR = "_hour"
# Hour of rows whose time is null: they sort first, so it comes before every other.
_NO_HOUR = -(2**62)


def _order(cols: Sequence[str], reverse: bool) -> list[Column]:
    if reverse:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def assign_buckets(df: DataFrame, keys: Sequence[str], time_col: str, rows_per_bucket: int,
                   reverse: bool = False) -> DataFrame:
    """Adds ``_bucket``: 0 for groups of at most ``rows_per_bucket`` rows, time buckets for busier ones.

    Rows are counted per group and hour with a partial (map-side) count.  A busy
    group's running total over its hours gives the buckets, so they hold about
    ``rows_per_bucket`` rows each however its packets spread over time; only a
    single hour is never split.  Adaptive execution broadcasts the table of
    busy hours when its measured size is below the broadcast threshold and
    otherwise splits skewed partitions of the join.  With ``reverse`` bucket
    numbers descend with time, for steps that look at later rows.
    """
    hour = F.coalesce(F.floor(F.col(time_col) / 3600).cast("bigint"), F.lit(_NO_HOUR))
    per_hour = df.groupBy(*keys, hour.alias(_HOUR)).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    busy = (
        per_hour.withColumn("_total", F.sum("_n").over(group))
        .withColumn("_before", F.sum("_n").over(group.orderBy(_HOUR)) - F.col("_n"))
        .where(F.col("_total") > rows_per_bucket)
        .select(*keys, _HOUR, F.floor(F.col("_before") / rows_per_bucket).cast("bigint").alias(_SPAN))
    )
    bucket = F.coalesce(-F.col(_SPAN) if reverse else F.col(_SPAN), F.lit(0).cast("bigint"))
    return df.withColumn(_HOUR, hour).join(busy, on=[*keys, _HOUR], how="left").drop(_HOUR).withColumn(_BUCKET, bucket)


def with_earlier(df: DataFrame, *, keys: Sequence[str], order: Sequence[str], offset: int,
                 carry: Sequence[str], time_col: str, rows_per_bucket: int, name: str = "earlier",
                 reverse: bool = False) -> DataFrame:
    """Adds ``name``: a struct of the ``carry`` columns of the row ``offset`` places earlier.

    Rows are ordered within ``keys`` by ``order`` (ascending, nulls first);
    ``time_col`` must be the first order column.  The struct is null when
    there is no such row.  With ``reverse`` the struct comes from the row
    ``offset`` places later.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    bucketed = assign_buckets(df, keys, time_col, rows_per_bucket, reverse)
    part = [*keys, _BUCKET]
    fields = list(dict.fromkeys([*order, *carry]))

    # Last `offset` rows of each bucket of the busy groups (a top-k per bucket,
    # limited before the shuffle).
    last_first = Window.partitionBy(*part).orderBy(*_order(order, not reverse))
    tails = (
        bucketed.where(F.col(_SPAN).isNotNull())
        .select(*part, *fields)
        .withColumn("_r", F.row_number().over(last_first))
        .where(F.col("_r") <= offset)
        .drop("_r")
    )
    tails = tails.withColumn("_i", F.row_number().over(Window.partitionBy(*keys).orderBy(*_order(order, reverse))))
    earlier_buckets = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (
        tails.groupBy(*part)
        .agg(F.count(F.lit(1)).alias("_tn"))
        .withColumn("_before", F.coalesce(F.sum("_tn").over(earlier_buckets), F.lit(0)).cast("bigint"))
    )
    wanted = per_bucket.where(F.col("_before") > 0).select(
        *part,
        F.explode(F.sequence(F.greatest(F.lit(1).cast("bigint"), F.col("_before") - offset + 1), F.col("_before"))).alias("_i"),
    )
    carried = (
        wanted.join(tails.drop(_BUCKET).withColumn("_i", F.col("_i").cast("bigint")), on=[*keys, "_i"])
        .drop("_i")
        .withColumn("_lag_own", F.lit(False))
    )
    own = bucketed.drop(_SPAN).withColumn("_lag_own", F.lit(True))
    both = own.unionByName(carried, allowMissingColumns=True)
    window = Window.partitionBy(*part).orderBy(*_order(order, reverse))
    return (
        both.withColumn(name, F.lag(F.struct(*carry), offset).over(window))
        .where(F.col("_lag_own"))
        .drop("_lag_own", _BUCKET)
    )


def with_running_count(df: DataFrame, *, keys: Sequence[str], order: Sequence[str], flag: str,
                       time_col: str, rows_per_bucket: int, name: str) -> DataFrame:
    """Adds ``name``: how many rows up to and including this one have ``flag`` true."""
    keys, order = list(keys), list(order)
    bucketed = assign_buckets(df, keys, time_col, rows_per_bucket)
    part = [*keys, _BUCKET]
    hits = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    running = Window.partitionBy(*part).orderBy(*_order(order, False)).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.drop(_SPAN).withColumn("_local", F.sum(hits).over(running))
    earlier_buckets = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # Only busy groups have more than one bucket, so only they need offsets.
    offsets = (
        bucketed.where(F.col(_SPAN).isNotNull())
        .groupBy(*part)
        .agg(F.sum(hits).alias("_bt"))
        .select(*part, F.coalesce(F.sum("_bt").over(earlier_buckets), F.lit(0)).cast("bigint").alias("_off"))
    )
    return (
        local.join(offsets, on=part, how="left")
        .withColumn(name, F.col("_local") + F.coalesce(F.col("_off"), F.lit(0)))
        .drop("_local", "_off", _BUCKET)
    )


def with_latest(df: DataFrame, other: DataFrame, *, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                rows_per_bucket: int, name: str) -> DataFrame:
    """Adds ``name``: a struct of the ``carry`` columns of the last row of ``other`` at or before each row's time.

    ``order`` sorts ``other`` within ``keys`` and starts with the time, which
    both tables have.  The struct is null without such a row and for rows whose
    key or time is null.  A bucket takes over the last row of the buckets
    before it from a table with one row per bucket.
    """
    keys, order = list(keys), list(order)
    time_col = order[0]
    known = F.col(time_col).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    right = other.where(known).select(*keys, *order, F.struct(*carry).alias("_seen"), F.lit(False).alias("_asks"))
    both = df.withColumn("_asks", F.lit(True)).unionByName(right, allowMissingColumns=True)
    bucketed = assign_buckets(both, keys, time_col, rows_per_bucket)
    part = [*keys, _BUCKET]
    so_far = Window.partitionBy(*part).orderBy(*_order([time_col, "_asks", *order[1:]], False)).rowsBetween(Window.unboundedPreceding, 0)
    earlier_buckets = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        bucketed.where(F.col(_SPAN).isNotNull())
        .groupBy(*part)
        .agg(F.max(F.when(~F.col("_asks"), F.struct(*order, "_seen"))).alias("_end"))
        .select(*part, F.last("_end", ignorenulls=True).over(earlier_buckets)["_seen"].alias("_carried"))
    )
    return (
        bucketed.withColumn("_here", F.last("_seen", ignorenulls=True).over(so_far))
        .where("_asks")
        .join(ends, on=part, how="left")
        .select(*df.columns, F.coalesce("_here", "_carried").alias(name))
    )
