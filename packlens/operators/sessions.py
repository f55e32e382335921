"""Charge and discharge sessions of each device.

A session is a maximal run of a device's consecutive cell-data packets whose
current keeps one non-zero sign, each at most ``max_gap_s`` after the one
before.  A packet with zero or unknown current belongs to no session and
ends the run.  Sessions are found with a look at the previous packet and a
running count of session starts, both per device and skew-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlens.operators.fleet import utc_day
from packlens.operators.ordered import with_earlier, with_running_count
from packlens.session import stage

DEVICE_ORDER = ["timeIn", "seq", "row_key"]


def _session_packets(kept: DataFrame, rows_per_bucket: int, max_gap_s: int, carry: Sequence[str] = ()) -> DataFrame:
    """The packets that belong to a session, with its number ``session`` on their device.

    ``starts`` marks a session's first packet; ``step_ah`` is the charge moved
    since the packet before (the mean of both currents over the time between), null there.
    Columns named in ``carry`` also come from the packet before, as ``before_`` and their name.
    """
    base = kept.withColumn("sign", F.signum(F.col("current")).cast("int"))
    prev = with_earlier(
        base, keys=["imei"], order=DEVICE_ORDER, offset=1, carry=list(dict.fromkeys(["timeIn", "sign", "current", *carry])),
        time_col="timeIn", rows_per_bucket=rows_per_bucket, name="prev",
    )
    charging = F.coalesce(F.col("sign") != 0, F.lit(False))
    seconds = F.col("timeIn") - F.col("prev.timeIn")
    continues = F.coalesce((F.col("prev.sign") == F.col("sign")) & (seconds <= max_gap_s), F.lit(False))
    moved = F.when(charging & continues, (F.col("prev.current") + F.col("current")) / 20 * seconds / 3600)
    flagged = prev.withColumns({"in_session": charging, "starts": charging & ~continues, "step_ah": moved, **{f"before_{c}": F.col(f"prev.{c}") for c in carry}}).drop("prev")
    return with_running_count(
        stage(flagged, "session-starts"), keys=["imei"], order=DEVICE_ORDER, flag="starts", time_col="timeIn",
        rows_per_bucket=rows_per_bucket, name="session",
    ).where("in_session")


def charge_sessions(kept: DataFrame, rows_per_bucket: int, max_gap_s: int = 1800) -> DataFrame:
    """One row per session: imei, start_time_in, start_seq, end_time_in, sign, packets, avg_current."""
    return (
        _session_packets(kept, rows_per_bucket, max_gap_s)
        .groupBy("imei", "session")
        .agg(
            F.max(F.when(F.col("starts"), F.col("timeIn"))).alias("start_time_in"),
            F.max(F.when(F.col("starts"), F.col("seq"))).alias("start_seq"),
            F.max("timeIn").alias("end_time_in"),
            F.max("sign").alias("sign"),
            F.count(F.lit(1)).alias("packets"),
            F.avg("current").alias("avg_current"),
        )
        .drop("session")
    )


def capacity_estimates(kept: DataFrame, rows_per_bucket: int, max_gap_s: int = 1800) -> DataFrame:
    """Usable capacity of each pack: charge moved in its sessions per change of its state of charge.

    ``kept`` also needs ``soc``.  Sessions of one packet move nothing and are
    left out, as are devices whose state of charge never changed.  Charging
    and discharging count alike.
    """
    order = F.struct(*DEVICE_ORDER)
    sessions = (
        _session_packets(kept, rows_per_bucket, max_gap_s)
        .groupBy("imei", "session")
        .agg(F.count(F.lit(1)).alias("packets"), F.abs(F.sum("step_ah")).alias("ah"),
             F.abs(F.max_by("soc", order) - F.min_by("soc", order)).alias("change"))
        .where("packets > 1")
    )
    totals = sessions.groupBy("imei").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("ah").alias("charge_ah"), F.sum("change").alias("soc_change"))
    return totals.where("soc_change > 0").withColumn("capacity_ah", 100 * F.col("charge_ah") / F.col("soc_change"))


def charge_curves(kept: DataFrame, rows_per_bucket: int, max_gap_s: int = 1800, bin_mv: int = 10, peak_mv: int = 30) -> DataFrame:
    """Charge that each pack took or gave per month and cell voltage, and where it peaks.

    ``kept`` also needs ``voltAvg``.  What two consecutive packets of a session moved is
    spread evenly over the voltages between theirs.  One row per imei, sign, month of
    the earlier packet and bin with charge: ``bin_mv`` is the bin's lower bound and
    ``is_peak`` tells that no bin within ``peak_mv`` has more, differences below a
    millionth part aside.
    """
    steps = _session_packets(kept, rows_per_bucket, max_gap_s, ["timeIn", "voltAvg"]).where("not starts and voltAvg is not null and before_voltAvg is not null")
    low, high = F.least("voltAvg", "before_voltAvg"), F.greatest("voltAvg", "before_voltAvg")
    ranges = steps.select(
        "imei", "sign", F.trunc(utc_day(F.col("before_timeIn")), "month").alias("month"), F.abs("step_ah").alias("ah"), low.alias("low"), high.alias("high"))
    bins = ranges.withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") / bin_mv), F.floor(F.col("high") / bin_mv))))
    overlap = F.least(F.col("high"), (F.col("bin") + 1) * bin_mv) - F.greatest(F.col("low"), F.col("bin") * bin_mv)
    share = F.when(F.col("high") > F.col("low"), overlap / (F.col("high") - F.col("low"))).otherwise(F.lit(1.0))
    curves = bins.groupBy("imei", "sign", "month", (F.col("bin") * bin_mv).cast("int").alias("bin_mv")).agg(F.sum(F.col("ah") * share).alias("charge_ah"))
    around = Window.partitionBy("imei", "sign", "month").orderBy("bin_mv").rangeBetween(-peak_mv, peak_mv)
    return curves.where("charge_ah > 0").withColumn("is_peak", F.max("charge_ah").over(around) <= F.col("charge_ah") * (1 + 1e-6))


def overcurrent_episodes(limited: DataFrame, rows_per_bucket: int, max_gap_s: int = 1800) -> DataFrame:
    """Runs of a device's consecutive packets that all carry more than ``maxCurrent``, each soon after the one before.

    ``limited`` is a staged table of kept packets with ``maxCurrent``.  A
    packet without a time is a run of its own; one without a current is in
    none.  One row per run: start_row_key, imei, start_time_in, end_time_in,
    packets and max_excess_a.
    """
    excess = F.abs(F.col("current")) / 10 - F.col("maxCurrent")
    base = limited.select("imei", *DEVICE_ORDER, excess.alias("excess")).withColumn("over", F.coalesce(F.col("excess") > 0, F.lit(False)))
    prev = with_earlier(
        base, keys=["imei"], order=DEVICE_ORDER, offset=1, carry=["timeIn", "over"],
        time_col="timeIn", rows_per_bucket=rows_per_bucket, name="prev",
    )
    continues = F.coalesce(F.col("prev.over") & (F.col("timeIn") - F.col("prev.timeIn") <= max_gap_s), F.lit(False))
    flagged = stage(prev.withColumn("starts", F.col("over") & ~continues).drop("prev"), "episode-starts")
    numbered = with_running_count(
        flagged, keys=["imei"], order=DEVICE_ORDER, flag="starts", time_col="timeIn",
        rows_per_bucket=rows_per_bucket, name="episode",
    )
    return (
        numbered.where("over")
        .groupBy("imei", "episode")
        .agg(
            F.max(F.when(F.col("starts"), F.col("row_key"))).alias("start_row_key"),
            F.max(F.when(F.col("starts"), F.col("timeIn"))).alias("start_time_in"),
            F.max("timeIn").alias("end_time_in"),
            F.count(F.lit(1)).alias("packets"),
            F.max("excess").alias("max_excess_a"),
        )
        .select("start_row_key", "imei", "start_time_in", "end_time_in", "packets", "max_excess_a")
    )
