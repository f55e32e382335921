"""Per-packet features of kept packets: resistance, current limit, state of power, statistics.

Input rows are kept packets that carry ``earlier``, the struct of the
current and volt array of the device's packet ``step`` places before (null
when there is none).  Everything here is a projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.config import ReportParams
from packlens.functions import cells as C

STAT_COLUMNS = ["sumPower", "voltAvg", "voltStd", "IRAvg", "IRStd", "SopAvg", "SopStd"]
REPORT_COLUMNS = [
    "row_key", "imei", "type", "timeIn", "timeData", "seq", "current", "soc", "sumVolt",
    *STAT_COLUMNS, "isWarmup",
]
REPORT_SCHEMA = (
    "row_key binary, imei string, type string, timeIn bigint, timeData bigint, seq int, current int, soc double, sumVolt double, "
    + ", ".join(f"{c} double" for c in STAT_COLUMNS) + ", isWarmup boolean"
)


def _barrier(df: DataFrame, keep: list[str], *named) -> DataFrame:
    """Adds the named columns through a generator over a one-element array.

    The optimizer never copies a generator's input expressions into the
    expressions that use its output, so later filters and lambdas refer to
    the computed values instead of re-running the array folds per element.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*named))))


def with_cell_arrays(df: DataFrame, params: ReportParams = ReportParams(), volt_col: str = "volt") -> DataFrame:
    """Adds ``isWarmup``, ``ir`` (per slot, milliohm), ``maxCurrent`` (A) and ``sop`` (per slot, W).

    Each array is produced through a generator barrier, so the slot lambdas
    that read it later index a computed array instead of rebuilding it for
    every element (which would make a 500-slot pack cost 500 times more).
    """
    cols = list(df.columns)
    has_earlier = F.col("earlier").isNotNull()
    volt = F.col(volt_col)
    earlier_volt = F.col("earlier.volt")
    staged = _barrier(
        df,
        cols,
        (~has_earlier).alias("isWarmup"),
        C.resistance(volt, earlier_volt, has_earlier, F.col("current"), params.epsilon).alias("ir"),
        C.current_limit(volt, params.limit_slot, params.max_current_a).alias("maxCurrent"),
    )
    return _barrier(
        staged,
        [*cols, "isWarmup", "ir", "maxCurrent"],
        C.state_of_power(volt, F.col("ir"), F.col("current"), F.col("maxCurrent")).alias("sop"),
    )


def with_valid_cells(df: DataFrame, params: ReportParams = ReportParams(), name: str = "cells") -> DataFrame:
    """Adds ``cells``: the valid slots (V > threshold) as structs of slot, volt, ir and sop."""
    return df.withColumn(
        name, C.cells(F.col("volt"), params.valid_above_mv, ir=F.col("ir"), sop=F.col("sop"))
    )


def _volt(c):
    return c["volt"].cast("double")


def with_statistics(df: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Adds the seven report statistics over the valid cells.

    sumPower = (sum of V*I/10000)/1000 in kW, 0 without valid cells; the
    other six are means and population standard deviations of V, IR and SOP,
    null without valid cells.
    """
    cols = list(df.columns)
    staged = _barrier(
        df, cols, C.cells(F.col("volt"), params.valid_above_mv, ir=F.col("ir"), sop=F.col("sop")).alias("_cells")
    )
    cells = F.col("_cells")
    current = F.col("current")
    means = _barrier(
        staged,
        [*cols, "_cells"],
        (C.fold_sum(cells, lambda c: _volt(c) * current / 10000) / 1000).alias("sumPower"),
        C.mean(cells, _volt).alias("voltAvg"),
        C.mean(cells, lambda c: c["ir"]).alias("IRAvg"),
        C.mean(cells, lambda c: c["sop"]).alias("SopAvg"),
    )
    return _barrier(
        means,
        [*cols, "sumPower", "voltAvg", "IRAvg", "SopAvg"],
        C.population_std(cells, _volt, F.col("voltAvg")).alias("voltStd"),
        C.population_std(cells, lambda c: c["ir"], F.col("IRAvg")).alias("IRStd"),
        C.population_std(cells, lambda c: c["sop"], F.col("SopAvg")).alias("SopStd"),
    )
