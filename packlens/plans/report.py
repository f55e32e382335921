"""The per-packet report.

For every cell-data packet of the store: its header, the pack power and how
uneven its valid cells are in voltage, internal resistance and state of
power.  The plan is

    store scan -> newest packet entry per row key (one shuffle on row_key)
    -> JSON decode, rejects set aside -> type filter (before any ordering)
    -> staged table -> earlier packet per device (skew-safe window)
    -> per-slot IR and SOP -> statistics over valid cells (projections)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.config import ReportParams
from packlens.functions.payload import PACKET_COLUMNS
from packlens.operators.decode import DECODED_STORE_CTES, accepted, decode_store, of_type
from packlens.operators.features import REPORT_COLUMNS, with_cell_arrays, with_statistics
from packlens.operators.ordered import with_earlier
from packlens.session import stage

# Order of a device's packets: time, then sequence number, then row key (unsigned bytes).
DEVICE_ORDER = ["timeIn", "seq", "row_key"]


def kept_packets(store: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Accepted packets of the report's type, filtered before any per-device ordering."""
    return of_type(accepted(decode_store(store, params)), params.packet_type)


def with_earlier_packet(kept: DataFrame, params: ReportParams = ReportParams(),
                        order: list[str] | None = None) -> DataFrame:
    """Adds ``earlier``: current and volt of the device's packet ``step`` places before."""
    return with_earlier(
        kept,
        keys=["imei"],
        order=order or DEVICE_ORDER,
        offset=params.step,
        carry=["current", "volt"],
        time_col="timeIn",
        rows_per_bucket=params.rows_per_bucket,
    )


def kept_and_rejected(store: DataFrame, params: ReportParams = ReportParams()) -> tuple[DataFrame, DataFrame]:
    """The kept packets, and the rejected row keys with their reason and payload, from one decode of the store."""
    decoded = decode_store(store, params)
    is_rejected = F.col("reason").isNotNull()
    wanted = decoded.where(is_rejected | (F.col("type") == params.packet_type)).select(
        "row_key", *PACKET_COLUMNS, "reason", F.when(is_rejected, F.col("payload")).alias("payload"))
    both = stage(wanted, "decoded-packets")
    return both.where("reason is null").select("row_key", *PACKET_COLUMNS), both.where("reason is not null").select("row_key", "reason", "payload")


def features_of(kept: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """A staged table of kept packets with ``earlier``, ``isWarmup``, ``ir``, ``maxCurrent`` and ``sop``."""
    return with_cell_arrays(with_earlier_packet(kept, params), params)


def report_features(store: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """The store's kept packets with their features (see ``features_of``)."""
    return features_of(stage(kept_packets(store, params), "kept-packets"), params)


def report_from_features(features: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    return with_statistics(features, params).select(*REPORT_COLUMNS)


def pack_report(store: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """One row per kept packet: header, sumPower, the six cell statistics and isWarmup."""
    return report_from_features(report_features(store, params), params)


# DuckDB statement of the report, appended to the decode CTEs: `kept` packets,
# `report_cells` (with has_earlier, ir, sop, maxCurrent and the valid `cells`)
# and `report`.  A plain window per device: fine for checking small tables.
REPORT_CTES = r""",
kept AS (SELECT * FROM accepted_packets WHERE type = '225'),
ordered AS (
  SELECT *,
    row_number() OVER w > 5 AS has_earlier,
    lag(current, 5) OVER w AS e_current,
    lag(volt, 5) OVER w AS e_volt
  FROM kept
  WINDOW w AS (PARTITION BY imei ORDER BY timeIn ASC NULLS FIRST, seq ASC NULLS FIRST, row_key ASC)
),
with_ir AS (
  SELECT *,
    list_transform(generate_series(1, len(volt)), lambda i:
      ((CASE WHEN NOT has_earlier THEN exp(-9) WHEN i > len(e_volt) THEN 0.0 ELSE e_volt[i]::DOUBLE END)
        - volt[i]) * 10 / (current::DOUBLE + exp(-9))) AS ir,
    coalesce(volt[500], 0)::DOUBLE + 150.0 AS maxCurrent
  FROM ordered
),
report_cells AS (
  SELECT *,
    list_transform(generate_series(1, len(volt)), lambda i:
      maxCurrent * (volt[i] / 1000 + (maxCurrent - current / 10) * ir[i] / 1000)) AS sop
  FROM with_ir
),
report_valid AS (
  SELECT *,
    list_filter(list_transform(generate_series(1, len(volt)), lambda i:
      {'slot': (i - 1)::INTEGER, 'volt': volt[i], 'ir': ir[i], 'sop': sop[i]}), lambda c: c.volt > 200) AS cells
  FROM report_cells
),
report_means AS (
  SELECT *,
    len(cells) AS n,
    list_reduce(list_prepend(0::DOUBLE, list_transform(cells, lambda c: c.volt::DOUBLE * current / 10000)), lambda a, x: a + x) / 1000 AS sumPower,
    CASE WHEN len(cells) > 0 THEN list_reduce(list_prepend(0::DOUBLE, list_transform(cells, lambda c: c.volt::DOUBLE)), lambda a, x: a + x) / len(cells) END AS voltAvg,
    CASE WHEN len(cells) > 0 THEN list_reduce(list_prepend(0::DOUBLE, list_transform(cells, lambda c: c.ir)), lambda a, x: a + x) / len(cells) END AS IRAvg,
    CASE WHEN len(cells) > 0 THEN list_reduce(list_prepend(0::DOUBLE, list_transform(cells, lambda c: c.sop)), lambda a, x: a + x) / len(cells) END AS SopAvg
  FROM report_valid
),
report AS (
  SELECT row_key, imei, type, timeIn, timeData, seq, current, soc, sumVolt, sumPower,
    voltAvg,
    CASE WHEN n > 0 THEN sqrt(list_reduce(list_prepend(0::DOUBLE, list_transform(cells, lambda c: (c.volt::DOUBLE - voltAvg) * (c.volt::DOUBLE - voltAvg))), lambda a, x: a + x) / n) END AS voltStd,
    IRAvg,
    CASE WHEN n > 0 THEN sqrt(list_reduce(list_prepend(0::DOUBLE, list_transform(cells, lambda c: (c.ir - IRAvg) * (c.ir - IRAvg))), lambda a, x: a + x) / n) END AS IRStd,
    SopAvg,
    CASE WHEN n > 0 THEN sqrt(list_reduce(list_prepend(0::DOUBLE, list_transform(cells, lambda c: (c.sop - SopAvg) * (c.sop - SopAvg))), lambda a, x: a + x) / n) END AS SopStd,
    NOT has_earlier AS isWarmup,
    volt, ir, sop, cells, current AS cur, e_current, has_earlier, maxCurrent, temps, maxCell, minCell
  FROM report_means
)
"""

REPORT_BASE_SQL = DECODED_STORE_CTES + REPORT_CTES
