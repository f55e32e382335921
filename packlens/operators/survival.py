"""How long packs run before something happens to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def without_reset_clocks(decoded: DataFrame, most_days: int = 30) -> DataFrame:
    """Packets with a time, less those written more than ``most_days`` after it: their device's clock had been reset."""
    return decoded.where(F.col("timeIn") >= F.col("version_ts") / 1000 - most_days * DAY)


def first_event_curve(packets: DataFrame, is_event: Column) -> DataFrame:
    """Kaplan-Meier curve of the whole days from a device's first packet to its first event.

    A device without an event counts as at risk up to its last packet.  One row per
    number of days after which some device had its first event: ``days``, ``at_risk``,
    ``alarms``, ``survival`` and ``std_error`` (Greenwood; null once nothing survives).
    """
    devices = packets.where("imei is not null and timeIn is not null").groupBy("imei").agg(
        F.min("timeIn").alias("first"), F.max("timeIn").alias("last"), F.min(F.when(is_event, F.col("timeIn"))).alias("event"))
    days = F.floor((F.coalesce("event", "last") - F.col("first")) / DAY).cast("int")
    per_day = devices.groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("event").alias("alarms"))
    # From here on there is one row per number of days, however many devices there are.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    events = per_day.withColumn("at_risk", F.sum("n").over(longer)).where("alarms > 0")
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("at_risk") - F.col("alarms")
    survival = F.product(left / F.col("at_risk")).over(so_far)
    spread = F.sum(F.try_divide(F.col("alarms"), F.col("at_risk") * left)).over(so_far)
    curve = events.select("days", "at_risk", "alarms", survival.alias("survival"), spread.alias("spread"))
    return curve.select("days", "at_risk", "alarms", "survival", F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("spread")).alias("std_error"))
