"""Small daily summaries that answer questions about any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.operators.fleet import utc_day

# Sketch sizes: about 0.8 percent standard error in devices, and 0.4 percent in ranks.
DEVICE_SKETCH, RANK_SKETCH = 14, 800


def daily_summaries(packets: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per UTC day of ``timeIn``: a sketch of its devices, its number of resistance samples and a sketch of them.

    ``packets`` needs ``imei`` and ``timeIn``, and ``samples`` needs ``timeIn`` and ``ir``.
    A summary takes bounded space, however many packets its day has.
    """
    day = utc_day(F.col("timeIn")).alias("day")
    devices = packets.where("imei is not null and timeIn is not null").groupBy(day).agg(
        F.hll_sketch_agg("imei", F.lit(DEVICE_SKETCH)).alias("devices"))
    resistance = samples.where("timeIn is not null").groupBy(day).agg(
        F.count("ir").alias("samples"), F.kll_sketch_agg_double("ir", F.lit(RANK_SKETCH)).alias("resistance"))
    return devices.where("day is not null").join(resistance, "day", "left")


def rolling_answers(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per summarised day, over it and the ``days`` - 1 calendar days before: devices_est, samples, ir_p50 and ir_p95."""
    ends = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    spread = summaries.select("*", ends).withColumn("day", F.date_add("day", F.col("later")))
    merged = spread.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices_est"),
        F.coalesce(F.sum("samples"), F.lit(0)).cast("bigint").alias("samples"), F.kll_merge_agg_double("resistance").alias("r"))
    at = lambda rank: F.when(F.col("samples") > 0, F.kll_sketch_get_quantile_double("r", F.lit(rank)))
    return merged.select("day", "devices_est", "samples", at(0.5).alias("ir_p50"), at(0.95).alias("ir_p95"))
