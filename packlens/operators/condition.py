"""How packs fare over time: energy per day and the state behind an alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.operators.fleet import utc_day
from packlens.operators.ordered import with_earlier, with_latest

DEVICE_ORDER = ["timeIn", "seq", "row_key"]
STATE_COLUMNS = ["soc", "current", "sumPower", "voltStd", "IRAvg", "isWarmup"]


def energy_by_day(report: DataFrame, rows_per_bucket: int, max_gap_s: int = 1800) -> DataFrame:
    """Energy into and out of each device per UTC day: imei, day, packets, kwh_positive, kwh_negative, covered_s.

    Two consecutive report rows at most ``max_gap_s`` apart give their mean
    power times their seconds, on the earlier row's day.  Rows without a time
    are left out.  ``report`` is read several times: pass a staged table.
    """
    timed = report.where(F.col("timeIn").isNotNull()).select("imei", *DEVICE_ORDER, "sumPower")
    paired = with_earlier(
        timed, keys=["imei"], order=DEVICE_ORDER, offset=1, carry=["timeIn", "sumPower"],
        time_col="timeIn", rows_per_bucket=rows_per_bucket, name="next", reverse=True,
    )
    seconds = F.col("next.timeIn") - F.col("timeIn")
    metered = paired.select(
        "imei", utc_day(F.col("timeIn")).alias("day"), F.when(seconds <= max_gap_s, seconds).alias("_s"),
        ((F.col("sumPower") + F.col("next.sumPower")) / 2).alias("_kw"),
    ).withColumn("_kwh", F.col("_kw") * F.col("_s") / 3600)
    return metered.groupBy("imei", "day").agg(
        F.count(F.lit(1)).alias("packets"),
        F.coalesce(F.sum(F.when(F.col("_kwh") > 0, F.col("_kwh"))), F.lit(0.0)).alias("kwh_positive"),
        F.coalesce(F.sum(F.when(F.col("_kwh") < 0, F.col("_kwh"))), F.lit(0.0)).alias("kwh_negative"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("covered_s"),
    )


def alarm_states(alarms: DataFrame, report: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Every alarm with its device's last report row at or before it, however old; nulls if there is none."""
    seen = with_latest(
        alarms.select("row_key", "imei", "timeIn"), report, keys=["imei"], order=DEVICE_ORDER,
        carry=["row_key", "timeIn", *STATE_COLUMNS], rows_per_bucket=rows_per_bucket, name="state",
    )
    return seen.select(
        "row_key", "imei", "timeIn", F.col("state.row_key").alias("report_row_key"),
        (F.col("timeIn") - F.col("state.timeIn")).alias("age_s"), *[F.col(f"state.{c}").alias(c) for c in STATE_COLUMNS],
    )
