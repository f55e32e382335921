"""Corrected variants of the resistance and power estimates.

The classic report divides by the present current plus a tiny guard, uses
the guard as the earlier voltage of a device's first packets and a fixed
current limit.  These variants divide by the change of current, leave
warm-up and zero-current readings out, or look the current limit up by
temperature.  Input rows are report features (see ``operators.features``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.config import ReportParams
from packlens.functions import cells as C
from packlens.operators.features import _barrier


def _stats_over(df: DataFrame, arr: str, prefix: str) -> DataFrame:
    """Mean and population std of a non-null double array into ``{prefix}Avg`` and ``{prefix}Std``."""
    values = F.col(arr)
    avg = C.mean(values, lambda x: x)
    staged = df.withColumn(f"{prefix}Avg", avg)
    return staged.withColumn(f"{prefix}Std", C.population_std(values, lambda x: x, F.col(f"{prefix}Avg")))


def _valid_values(volt: str, values, valid_above_mv: int):
    """Elements of ``values`` at valid slots (V > threshold) that are not null, in slot order."""
    picked = F.transform(F.col(volt), lambda v, i: F.when(v > F.lit(valid_above_mv), values(i)))
    return F.filter(picked, lambda x: x.isNotNull())


def resistance_by_current_change(features: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """IRAvg and IRStd of IRd[i] = (V'[i] - V[i]) * 10 / (I - I') over valid slots.

    IRd is null without an earlier packet, when the current did not change
    or when a current is null; those slots are left out.
    """
    ird = C.resistance_by_delta(
        F.col("volt"), F.col("earlier.volt"), F.col("earlier").isNotNull(), F.col("current"), F.col("earlier.current")
    )
    staged = _barrier(features, ["row_key", "volt"], ird.alias("_ird"))
    staged = _barrier(staged, ["row_key"], _valid_values("volt", lambda i: F.get(F.col("_ird"), i), params.valid_above_mv).alias("_vals"))
    return _stats_over(staged, "_vals", "IR").select("row_key", "IRAvg", "IRStd")


def resistance_without_warmup(features: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """IR and SOP statistics leaving out warm-up packets and zero or null current."""
    usable = F.col("earlier").isNotNull() & F.coalesce(F.col("current") != 0, F.lit(False))
    staged = features.withColumn(
        "_irs", F.when(usable, _valid_values("volt", lambda i: F.get(F.col("ir"), i), params.valid_above_mv)).otherwise(F.array().cast("array<double>"))
    ).withColumn(
        "_sops", F.when(usable, _valid_values("volt", lambda i: F.get(F.col("sop"), i), params.valid_above_mv)).otherwise(F.array().cast("array<double>"))
    )
    staged = _stats_over(staged, "_irs", "IR")
    return _stats_over(staged, "_sops", "Sop").select("row_key", "IRAvg", "IRStd", "SopAvg", "SopStd")


def temperature_bands(limits: DataFrame):
    """All bands as one array in band_id order, by a scalar subquery."""
    return limits.agg(
        F.array_sort(F.collect_list(F.struct("band_id", "temp_from_c", "temp_to_c", "max_current_a")))
    ).scalar()


def limit_at(bands, temp, default: float = 150.0):
    """The allowed current of the first band that holds a temperature (degC), or the default."""
    fits = lambda b: F.coalesce(temp >= b["temp_from_c"], F.lit(True)) & F.coalesce(temp < b["temp_to_c"], F.lit(True))
    return F.coalesce(F.get(F.filter(bands, fits), F.lit(0))["max_current_a"].cast("double"), F.lit(default))


def with_temperature_limit(packets: DataFrame, limits: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Adds ``maxTemp`` (whole degC, null without temperatures) and ``maxCurrent`` (A) of its band.

    Packets with no temperature, or in no band, keep the default limit.
    """
    cols = [c for c in packets.columns if c not in ("maxTemp", "maxCurrent")]
    temp = C.tenths_to_whole(F.array_max("temps"))
    staged = _barrier(packets, cols, temp.alias("maxTemp"), temperature_bands(limits).alias("_bands"))
    limit = F.when(F.col("maxTemp").isNull(), F.lit(params.max_current_a)).otherwise(
        limit_at(F.col("_bands"), F.col("maxTemp"), params.max_current_a))
    return staged.withColumn("maxCurrent", limit).drop("_bands")


def power_with_temperature_limit(features: DataFrame, limits: DataFrame,
                                 params: ReportParams = ReportParams()) -> DataFrame:
    """SOP statistics with the current limit of the packet's temperature band instead of 150 A.

    T is the numerically greatest temps element in whole degC (truncated).
    """
    staged = with_temperature_limit(features, limits, params)
    staged = _barrier(
        staged, ["row_key", "volt", "maxTemp", "maxCurrent"],
        C.state_of_power(F.col("volt"), F.col("ir"), F.col("current"), F.col("maxCurrent")).alias("_sopt"),
    )
    staged = _barrier(
        staged, ["row_key", "maxTemp", "maxCurrent"],
        _valid_values("volt", lambda i: F.get(F.col("_sopt"), i), params.valid_above_mv).alias("_vals"),
    )
    return _stats_over(staged, "_vals", "Sop").select("row_key", "maxTemp", "maxCurrent", "SopAvg", "SopStd")
