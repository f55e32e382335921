"""Entry points: one function per job, each taking a session and the folder of input tables.

The folder holds ``telemetry_kv.parquet`` (the store dump),
``packet_feed.parquet`` (gateway messages) and ``current_limits.parquet``
(allowed current by temperature band).  Jobs that write output put it in a
fresh folder under the cluster's shared ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import ReportParams
from packlens.functions import cells as C
from packlens.functions.payload import PACKET_COLUMNS
from packlens.functions.rowkey import key_hex
from packlens.operators import cell_analytics as CA
from packlens.operators import condition, fleet, packets, sessions, store_history, variants, wide
from packlens.operators.decode import DECODED_STORE_CTES, accepted, decode_store, header, of_type, rejected
from packlens.operators.features import REPORT_COLUMNS, with_cell_arrays, with_statistics
from packlens.plans import outputs
from packlens.plans.editions import Editions
from packlens.plans.report import (
    REPORT_BASE_SQL, features_of, kept_and_rejected, kept_packets, report_features, report_from_features, with_earlier_packet,
)
from packlens.session import job_folder, new_run_folder, stage
from packlens.sources import store as S
from packlens.sources.limits import read_limits

PARAMS = ReportParams()


def _store(spark: SparkSession, tables: str) -> DataFrame:
    return S.read_store(spark, f"{tables}/telemetry_kv.parquet")


def _accepted(spark: SparkSession, tables: str) -> DataFrame:
    return accepted(decode_store(_store(spark, tables), PARAMS))


def _features(spark: SparkSession, tables: str) -> DataFrame:
    return report_features(_store(spark, tables), PARAMS)


def _report_stats(spark: SparkSession, tables: str) -> DataFrame:
    return with_statistics(_features(spark, tables), PARAMS)


def _report(spark: SparkSession, tables: str) -> DataFrame:
    return report_from_features(_features(spark, tables), PARAMS)


# --- the store -------------------------------------------------------------

def kv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored entry as it is, read with the declared schema."""
    return _store(spark, tables)


def kv_latest_payload(spark: SparkSession, tables: str) -> DataFrame:
    """Newest packet entry per row key with its bytes as UTF-8 text (null when not UTF-8)."""
    from packlens.functions.payload import bytes_as_text

    latest = S.latest_entries(_store(spark, tables), PARAMS.family, PARAMS.qualifier)
    return latest.select("row_key", "version_ts", bytes_as_text(F.col("value")).alias("payload"))


def kv_column_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Entries of family ks and of column c:m."""
    return S.scan_columns(_store(spark, tables), [("ks", None), ("c", "m")])


def key_range_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Entries of the test-bench device's cell-data packets in the week from 2025-03-08 (row-key range)."""
    return S.device_range(_store(spark, tables), 869990000000077, 225, 1741392000, 1741996800)


def row_key_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct row keys split into device, type, time and sequence number."""
    return store_history.decoded_keys(_store(spark, tables))


def kv_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Version history of every row key's packet entry."""
    return store_history.version_history(_store(spark, tables), PARAMS.family, PARAMS.qualifier)


def drop_empty_records(spark: SparkSession, tables: str) -> DataFrame:
    """Packet entries (every version) that hold at least one field, with their field count."""
    return store_history.nonempty_records(_store(spark, tables), PARAMS.family, PARAMS.qualifier)


# --- decoding ----------------------------------------------------------------

def decode_packets(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted packets: typed header and four integer arrays per row key."""
    return _accepted(spark, tables)


def packet_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Row keys whose newest packet cannot be decoded, with one reason each."""
    return rejected(decode_store(_store(spark, tables), PARAMS))


def packet_header(spark: SparkSession, tables: str) -> DataFrame:
    """The eight typed header fields of every accepted packet."""
    return header(_accepted(spark, tables))


def filter_packet_type(spark: SparkSession, tables: str) -> DataFrame:
    """Header of the accepted cell-data packets (type '225')."""
    return header(of_type(_accepted(spark, tables), PARAMS.packet_type))


def pad_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Voltage arrays of accepted packets padded with 0 to 500 slots."""
    return packets.padded_cells(_accepted(spark, tables), PARAMS.width, PARAMS.fill_mv)


def temperature_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Highest and lowest temperature per packet, compared as text, in whole degrees."""
    return packets.temperature_extremes(_accepted(spark, tables)).select("row_key", "maxTemp", "minTemp")


def temperature_midrange(spark: SparkSession, tables: str) -> DataFrame:
    """Text-compared temperature extremes and their truncated midrange."""
    return packets.temperature_extremes(_accepted(spark, tables))


def temperature_extremes_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature extremes compared as numbers, with the truncated midrange."""
    return packets.temperature_extremes(_accepted(spark, tables), numeric=True)


def voltage_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Reported extreme cell voltages compared as text."""
    return packets.voltage_extremes(_accepted(spark, tables)).select("row_key", "maxVolt", "minVolt")


def voltage_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Text-compared extreme cell voltages and their difference."""
    return packets.voltage_extremes(_accepted(spark, tables))


def voltage_extremes_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Reported extreme cell voltages compared as numbers, and their difference."""
    return packets.voltage_extremes(_accepted(spark, tables), numeric=True)


def key_packets(spark: SparkSession, tables: str) -> DataFrame:
    """Row key built from each packet's header next to the stored key."""
    return packets.keyed_packets(_accepted(spark, tables))


def hot_packets_topk(spark: SparkSession, tables: str) -> DataFrame:
    """The hundred hottest packets by highest temperature reading."""
    return packets.hottest_packets(_accepted(spark, tables), 100)


# --- the ordered per-device features -------------------------------------------

def device_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Current of the device's packet five kept packets earlier (epsilon when none)."""
    f = _features(spark, tables)
    lagged = F.when(F.col("earlier").isNull(), F.lit(PARAMS.epsilon)).otherwise(F.col("earlier.current").cast("double"))
    return f.select("row_key", "imei", "timeIn", "seq", lagged.alias("current_lag"))


def current_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Earlier current minus present current over five kept packets (0.1 A)."""
    f = _features(spark, tables)
    earlier = F.when(F.col("earlier").isNull(), F.lit(PARAMS.epsilon)).otherwise(F.col("earlier.current").cast("double"))
    return f.select("row_key", (earlier - F.col("current")).alias("current_delt"))


def internal_resistance(spark: SparkSession, tables: str) -> DataFrame:
    """Per-slot internal resistance (milliohm) of every kept packet."""
    return _features(spark, tables).select("row_key", "ir", "isWarmup")


def current_limit(spark: SparkSession, tables: str) -> DataFrame:
    """The classic current limit: slot 499's voltage plus 150 A."""
    limit = C.current_limit(F.col("volt"), PARAMS.limit_slot, PARAMS.max_current_a)
    return kept_packets(_store(spark, tables), PARAMS).select("row_key", limit.alias("maxCurrent"))


def state_of_power(spark: SparkSession, tables: str) -> DataFrame:
    """Per-slot state of power (W) of every kept packet."""
    return _features(spark, tables).select("row_key", "sop")


def valid_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Valid cells (above 200 mV) with voltage, resistance and power, aligned by slot."""
    return CA.cell_rows(_features(spark, tables), PARAMS)


def cell_power(spark: SparkSession, tables: str) -> DataFrame:
    """Power (W) of each valid cell, signed like the pack current."""
    slots = kept_packets(_store(spark, tables), PARAMS).select("row_key", "current", F.posexplode("volt").alias("slot", "volt"))
    return slots.where(F.col("volt") > PARAMS.valid_above_mv).select("row_key", "slot", (F.col("volt").cast("double") * F.col("current") / 10000).alias("power"))


def _report_columns(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    return _report_stats(spark, tables).select("row_key", *cols)


def _voltage_columns(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    """Statistics that need no earlier packet, and so no ordering of packets."""
    none = F.lit(None).cast("array<double>")
    kept = kept_packets(_store(spark, tables), PARAMS).select("row_key", "imei", "timeIn", "volt", "current", none.alias("ir"), none.alias("sop"))
    return with_statistics(kept, PARAMS).select("row_key", *cols)


def pack_power(spark: SparkSession, tables: str) -> DataFrame:
    """Pack power in kW of each kept packet."""
    return _voltage_columns(spark, tables, "sumPower")


def voltage_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean valid-cell voltage of each kept packet."""
    return _voltage_columns(spark, tables, "voltAvg")


def voltage_std(spark: SparkSession, tables: str) -> DataFrame:
    """Population standard deviation of valid-cell voltage."""
    return _voltage_columns(spark, tables, "voltStd")


def resistance_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean internal resistance over valid cells."""
    return _report_columns(spark, tables, "IRAvg")


def resistance_std(spark: SparkSession, tables: str) -> DataFrame:
    """Population standard deviation of internal resistance over valid cells."""
    return _report_columns(spark, tables, "IRStd")


def sop_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean state of power over valid cells."""
    return _report_columns(spark, tables, "SopAvg")


def sop_std(spark: SparkSession, tables: str) -> DataFrame:
    """Population standard deviation of state of power over valid cells."""
    return _report_columns(spark, tables, "SopStd")


def valid_cell_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Number of valid cells and the sum of their voltages."""
    valid = F.filter(F.col("volt"), lambda v: v > F.lit(PARAMS.valid_above_mv))
    total = F.aggregate(valid, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    return kept_packets(_store(spark, tables), PARAMS).select(
        "row_key", F.size(valid).cast("int").alias("validCells"), total.alias("validVoltSum")
    )


def pack_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per cell-data packet: pack power and the spread of its cells in voltage, resistance and power.

    Rejected packets are written with their reason to the job's folder, as the table ``quarantine``.
    """
    kept, rejects = kept_and_rejected(_store(spark, tables), PARAMS)
    Editions(spark, f"{job_folder(spark, 'pack-report')}/quarantine").publish(rejects.write.parquet)
    return report_from_features(features_of(kept, PARAMS), PARAMS)


def internal_resistance_delta_divisor(spark: SparkSession, tables: str) -> DataFrame:
    """Resistance statistics dividing by the change of current instead of the present current."""
    return variants.resistance_by_current_change(_features(spark, tables), PARAMS)


def internal_resistance_warmup_null(spark: SparkSession, tables: str) -> DataFrame:
    """Resistance and power statistics without warm-up packets and zero-current readings."""
    return variants.resistance_without_warmup(_features(spark, tables), PARAMS)


def temperature_current_limit_sop(spark: SparkSession, tables: str) -> DataFrame:
    """State of power with the current limit of each packet's temperature band."""
    limits = read_limits(spark, f"{tables}/current_limits.parquet")
    return variants.power_with_temperature_limit(_features(spark, tables), limits, PARAMS)


# --- analytics -------------------------------------------------------------------

def weak_cell_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's three cell slots of highest mean internal resistance."""
    return CA.weakest_cells(_features(spark, tables), PARAMS, 3)


def approx_ir_quantiles_by_device(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 95th percentile of each device's cell resistance."""
    return CA.resistance_quantiles(_features(spark, tables), PARAMS)


def ir_regression_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares resistance and open-circuit voltage per device and slot."""
    return CA.resistance_regression(kept_packets(_store(spark, tables), PARAMS), PARAMS)


def cell_imbalance_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Packets whose valid cell voltages spread by 100 mV or more."""
    return CA.imbalance_alerts(_voltage_columns(spark, tables, "imei", "timeIn", "volt", "voltStd"), PARAMS, 100)


def cell_voltage_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Valid cells more than three standard deviations from their packet's mean voltage."""
    return CA.voltage_outliers(_voltage_columns(spark, tables, "volt", "voltAvg", "voltStd"), PARAMS, 3.0)


def device_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per device and day: packets, mean power, greatest voltage spread and mean resistance."""
    return CA.device_daily(_report(spark, tables))


def charge_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of steady charging or discharging per device."""
    kept = stage(kept_packets(_store(spark, tables), PARAMS).select("imei", "timeIn", "seq", "row_key", "current"), "kept-currents")
    return sessions.charge_sessions(kept, PARAMS.rows_per_bucket)


def pack_capacity_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Usable capacity of each pack in ampere-hours, to follow battery health."""
    columns = ["imei", "timeIn", "seq", "row_key", "current", "soc"]
    kept = stage(kept_packets(_store(spark, tables), PARAMS).select(*columns), "kept-charge")
    return sessions.capacity_estimates(kept, PARAMS.rows_per_bucket)


def device_sequence_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Packets lost in transit per device, from gaps in the 16-bit sequence numbers."""
    acc = stage(_accepted(spark, tables).select("row_key", "imei", "timeIn", "seq"), "sequenced-packets")
    return fleet.sequence_gaps(acc, PARAMS.rows_per_bucket)


def device_energy_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Energy that flows into and out of each device's pack per day."""
    report = stage(_report(spark, tables).select("imei", "timeIn", "seq", "row_key", "sumPower"), "report-power")
    return condition.energy_by_day(report, PARAMS.rows_per_bucket)


def alarm_pack_state(spark: SparkSession, tables: str) -> DataFrame:
    """Every alarm packet with the state of its pack at that time."""
    packets = stage(_accepted(spark, tables), "accepted-packets")
    features = with_cell_arrays(with_earlier_packet(of_type(packets, PARAMS.packet_type), PARAMS), PARAMS)
    report = stage(report_from_features(features, PARAMS), "report")
    return condition.alarm_states(of_type(packets, "2"), report, PARAMS.rows_per_bucket)


def overcurrent_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Episodes in which a pack carried more current than its temperature allows."""
    limits = read_limits(spark, f"{tables}/current_limits.parquet")
    kept = kept_packets(_store(spark, tables), PARAMS).select("imei", "timeIn", "seq", "row_key", "current", "temps")
    limited = stage(variants.with_temperature_limit(kept, limits, PARAMS), "limited-packets")
    return sessions.overcurrent_episodes(limited, PARAMS.rows_per_bucket)


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: packets, packets written over an hour late, and the worst delay."""
    decoded = decode_store(_store(spark, tables), PARAMS)
    return fleet.lateness_by_day(decoded.where(F.col("reason").isNull()))


def fleet_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted packets and reporting devices per day and packet type."""
    return fleet.daily_counts(_accepted(spark, tables))


def reject_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected packets per day and reason."""
    return fleet.rejects_by_day(decode_store(_store(spark, tables), PARAMS))


def approx_distinct_devices_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct reporting devices per day."""
    return fleet.approx_devices_by_day(_accepted(spark, tables), 0.01)


def approx_top_devices_by_packets(spark: SparkSession, tables: str) -> DataFrame:
    """Devices that send at least one percent of all accepted packets."""
    return fleet.heavy_hitters(_accepted(spark, tables), 0.01)


# --- outputs -------------------------------------------------------------------------

def format_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report printed with two decimals, as text."""
    return outputs.formatted_report(_report(spark, tables))


def sampled_pack_report(spark: SparkSession, tables: str) -> DataFrame:
    """A reproducible one-percent sample of the report, computed over all packets."""
    return outputs.sample_rows(_report(spark, tables), 0.01, 42)


def write_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report written as JSON lines to a folder, read back."""
    return outputs.write_json_lines(_report(spark, tables), job_folder(spark, "report-lines"))


def save_results(spark: SparkSession, tables: str) -> DataFrame:
    """The report stored partitioned by type and day, read back."""
    report = stage(_report(spark, tables), "report")
    path = new_run_folder(spark, "report-table")
    outputs.save_report_table(report, path)
    return outputs.read_report_table(spark, path, report.schema)


def widen_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Voltages of accepted packets as one column per slot."""
    return wide.widen_cells(_accepted(spark, tables), PARAMS)


def feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Header, voltage, resistance and power of every slot of each cell-data packet, one column each."""
    return wide.feature_table(_features(spark, tables), PARAMS)


def records_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """The fields of stored packet records as text, one column for every field that occurs."""
    decoded = decode_store(_store(spark, tables), PARAMS).where(F.col("reason").isNull())
    records = decoded.select("row_key", F.from_json("payload", "map<string,string>").alias("record"))
    return wide.records_to_table(stage(records, "packet-records"))


def pack_report_text_export(spark: SparkSession, tables: str) -> DataFrame:
    """One text record of 1,515 two-decimal values per cell-data packet, written and read back."""
    records = outputs.feature_record(_features(spark, tables), PARAMS)
    return outputs.write_text_records(records, job_folder(spark, "report-records"))


# --- DuckDB statements of the jobs, over views named after the input tables ----------
# They restate each result in plain SQL with a single window per device, as a
# check of the Spark plans on small tables.


_HEADER = "row_key, imei, type, timeIn, timeData, seq, current, soc, sumVolt"
_FOLD = "list_reduce(list_prepend(0::DOUBLE, {l}), lambda a, x: a + x)"


def _range_key(imei: int, ptype: int, t: int, seq: int) -> str:
    import struct

    return struct.pack(">qBIH", imei, ptype & 0xFF, t & 0xFFFFFFFF, seq & 0xFFFF).hex().upper()


def _lexical(col: str, fn: str) -> str:
    return f"{fn}(list_transform({col}, lambda x: x::VARCHAR))::INTEGER"


def _two_decimals(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || "
            f"(abs({x})::VARCHAR::DECIMAL(38,2))::VARCHAR END")


def _mean_std(values: str, prefix: str) -> str:
    fold = _FOLD.format(l=values)
    sq = _FOLD.format(l=f"list_transform({values}, lambda x: (x - {prefix}Avg) * (x - {prefix}Avg))")
    return (f"CASE WHEN len({values}) > 0 THEN {fold} / len({values}) END AS {prefix}Avg", 
            f"CASE WHEN len({values}) > 0 THEN sqrt({sq} / len({values})) END AS {prefix}Std")


KV_SCAN_SQL = "SELECT row_key, family, qualifier, version_ts, value FROM telemetry_kv"
KV_LATEST_PAYLOAD_SQL = DECODED_STORE_CTES + "SELECT row_key, version_ts, try(decode(value)) AS payload FROM newest_value"
KV_COLUMN_SCAN_SQL = KV_SCAN_SQL + " WHERE family = 'ks' OR (family = 'c' AND qualifier = 'm')"
KEY_RANGE_SCAN_SQL = KV_SCAN_SQL + (
    f" WHERE row_key >= from_hex('{_range_key(869990000000077, 225, 1741392000, 0)}')"
    f" AND row_key < from_hex('{_range_key(869990000000077, 225, 1741996800, 65535)}')"
)
ROW_KEY_DECODE_SQL = """
SELECT hex(row_key) AS key_hex,
  CASE WHEN octet_length(row_key) = 15 THEN
    (('0x' || substr(hex(row_key), 1, 16))::UBIGINT::HUGEINT
      - CASE WHEN substr(hex(row_key), 1, 1) >= '8' THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT END AS imei,
  CASE WHEN octet_length(row_key) = 15 THEN ('0x' || substr(hex(row_key), 17, 2))::INTEGER END AS type,
  CASE WHEN octet_length(row_key) = 15 THEN ('0x' || substr(hex(row_key), 19, 8))::BIGINT END AS time_in,
  CASE WHEN octet_length(row_key) = 15 THEN ('0x' || substr(hex(row_key), 27, 4))::INTEGER END AS seq,
  octet_length(row_key) <> 15 AS is_legacy
FROM (SELECT DISTINCT row_key FROM telemetry_kv)
"""
KV_VERSION_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT row_key, version_ts, value FROM telemetry_kv WHERE family = 'c' AND qualifier = 'value'),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY version_ts DESC) AS rn FROM e)
SELECT hex(row_key) AS key_hex, count(DISTINCT version_ts)::INTEGER AS versions,
  min(version_ts) AS first_version_ts, max(version_ts) AS last_version_ts,
  count(DISTINCT value)::INTEGER AS distinct_values,
  CASE WHEN max(rn) >= 2 THEN max(CASE WHEN rn = 1 THEN value END) = max(CASE WHEN rn = 2 THEN value END) END AS last_is_repeat
FROM r GROUP BY row_key
"""
DROP_EMPTY_RECORDS_SQL = """
WITH e AS (SELECT DISTINCT row_key, version_ts, value FROM telemetry_kv WHERE family = 'c' AND qualifier = 'value'),
t AS (SELECT row_key, version_ts, try(decode(value)) AS txt FROM e),
o AS (SELECT row_key, version_ts,
        CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t)
SELECT row_key, version_ts, len(list_distinct(json_keys(obj)))::INTEGER AS n_fields
FROM o WHERE obj IS NOT NULL AND len(json_keys(obj)) > 0
"""
DECODE_PACKETS_SQL = DECODED_STORE_CTES + "SELECT * FROM accepted_packets"
PACKET_REJECTS_SQL = DECODED_STORE_CTES + "SELECT row_key, reason, payload FROM decoded WHERE reason IS NOT NULL"
PACKET_HEADER_SQL = DECODED_STORE_CTES + f"SELECT {_HEADER} FROM accepted_packets"
FILTER_PACKET_TYPE_SQL = PACKET_HEADER_SQL + " WHERE type = '225'"
PAD_CELLS_SQL = DECODED_STORE_CTES + (
    "SELECT row_key, volt || list_transform(range(greatest(500 - len(volt), 0)), lambda x: 0::INTEGER) AS volt"
    " FROM accepted_packets"
)
_TEMPS = (
    f"SELECT row_key, trunc({_lexical('temps', 'list_max')} / 10)::INTEGER AS maxTemp,"
    f" trunc({_lexical('temps', 'list_min')} / 10)::INTEGER AS minTemp FROM accepted_packets WHERE len(temps) > 0"
)
TEMPERATURE_EXTREMES_SQL = DECODED_STORE_CTES + _TEMPS
TEMPERATURE_MIDRANGE_SQL = DECODED_STORE_CTES + (
    f"SELECT row_key, maxTemp, minTemp, trunc((maxTemp + minTemp) / 2)::INTEGER AS meantemp FROM ({_TEMPS})"
)
TEMPERATURE_EXTREMES_NUMERIC_SQL = DECODED_STORE_CTES + (
    "SELECT row_key, maxTemp, minTemp, trunc((maxTemp + minTemp) / 2)::INTEGER AS meantemp FROM ("
    "SELECT row_key, trunc(list_max(temps) / 10)::INTEGER AS maxTemp, trunc(list_min(temps) / 10)::INTEGER AS minTemp"
    " FROM accepted_packets WHERE len(temps) > 0)"
)
_VOLTS = (
    f"SELECT row_key, {_lexical('maxCell', 'list_max')} AS maxVolt, {_lexical('minCell', 'list_min')} AS minVolt"
    " FROM accepted_packets WHERE len(maxCell) > 0 AND len(minCell) > 0"
)
VOLTAGE_EXTREMES_SQL = DECODED_STORE_CTES + _VOLTS
VOLTAGE_SPREAD_SQL = DECODED_STORE_CTES + f"SELECT row_key, maxVolt, minVolt, maxVolt - minVolt AS voltDiff FROM ({_VOLTS})"
VOLTAGE_EXTREMES_NUMERIC_SQL = DECODED_STORE_CTES + (
    "SELECT row_key, list_max(maxCell) AS maxVolt, list_min(minCell) AS minVolt,"
    " list_max(maxCell) - list_min(minCell) AS voltDiff"
    " FROM accepted_packets WHERE len(maxCell) > 0 AND len(minCell) > 0"
)
KEY_PACKETS_SQL = DECODED_STORE_CTES + """
SELECT hex(row_key) AS stored_key_hex, built AS built_key_hex, hex(row_key) = built AS matches FROM (
  SELECT row_key, printf('%016X', TRY_CAST(imei AS BIGINT)) || printf('%02X', TRY_CAST(type AS BIGINT) & 255)
    || printf('%08X', timeIn & 4294967295) || printf('%04X', seq & 65535) AS built
  FROM accepted_packets
  WHERE regexp_full_match(imei, '[0-9]+') AND TRY_CAST(imei AS BIGINT) IS NOT NULL
    AND regexp_full_match(type, '-?[0-9]+') AND TRY_CAST(type AS BIGINT) IS NOT NULL
    AND timeIn IS NOT NULL AND seq IS NOT NULL)
"""
HOT_PACKETS_TOPK_SQL = DECODED_STORE_CTES + """
SELECT row_number() OVER (ORDER BY max_temp_dc DESC NULLS LAST, row_key)::INTEGER AS rank, row_key, imei, timeIn, max_temp_dc
FROM (SELECT row_key, imei, timeIn, list_max(temps) AS max_temp_dc FROM accepted_packets WHERE len(temps) > 0
      ORDER BY max_temp_dc DESC NULLS LAST, row_key LIMIT 100)
"""

_EARLIER_CURRENT = "(CASE WHEN has_earlier THEN e_current::DOUBLE ELSE exp(-9) END)"
DEVICE_LAG_SQL = REPORT_BASE_SQL + f"SELECT row_key, imei, timeIn, seq, {_EARLIER_CURRENT} AS current_lag FROM report"
CURRENT_DELTA_SQL = REPORT_BASE_SQL + f"SELECT row_key, {_EARLIER_CURRENT} - current AS current_delt FROM report"
INTERNAL_RESISTANCE_SQL = REPORT_BASE_SQL + "SELECT row_key, ir, isWarmup FROM report"
CURRENT_LIMIT_SQL = REPORT_BASE_SQL + "SELECT row_key, maxCurrent FROM report"
STATE_OF_POWER_SQL = REPORT_BASE_SQL + "SELECT row_key, sop FROM report"
VALID_CELLS_SQL = REPORT_BASE_SQL + (
    "SELECT row_key, c.slot AS slot, c.volt AS volt, c.ir AS ir, c.sop AS sop"
    " FROM (SELECT row_key, unnest(cells) AS c FROM report)"
)
CELL_POWER_SQL = REPORT_BASE_SQL + (
    "SELECT row_key, c.slot AS slot, c.volt::DOUBLE * cur / 10000 AS power FROM (SELECT row_key, cur, unnest(cells) AS c FROM report)"
)
PACK_POWER_SQL = REPORT_BASE_SQL + "SELECT row_key, sumPower FROM report"
VALID_CELL_TOTALS_SQL = REPORT_BASE_SQL + (
    "SELECT row_key, len(cells)::INTEGER AS validCells,"
    " coalesce(list_sum(list_transform(cells, lambda c: c.volt::BIGINT)), 0)::BIGINT AS validVoltSum FROM report"
)
VOLTAGE_MEAN_SQL = REPORT_BASE_SQL + "SELECT row_key, voltAvg FROM report"
VOLTAGE_STD_SQL = REPORT_BASE_SQL + "SELECT row_key, voltStd FROM report"
RESISTANCE_MEAN_SQL = REPORT_BASE_SQL + "SELECT row_key, IRAvg FROM report"
RESISTANCE_STD_SQL = REPORT_BASE_SQL + "SELECT row_key, IRStd FROM report"
SOP_MEAN_SQL = REPORT_BASE_SQL + "SELECT row_key, SopAvg FROM report"
SOP_STD_SQL = REPORT_BASE_SQL + "SELECT row_key, SopStd FROM report"
PACK_REPORT_SQL = REPORT_BASE_SQL + (
    f"SELECT {_HEADER}, sumPower, voltAvg, voltStd, IRAvg, IRStd, SopAvg, SopStd, isWarmup FROM report"
)

_IRD = ("list_filter(list_transform(generate_series(1, len(volt)), lambda i: CASE WHEN volt[i] > 200 AND has_earlier"
        " AND cur::DOUBLE - e_current::DOUBLE <> 0 THEN"
        " ((CASE WHEN i > len(e_volt) THEN 0.0 ELSE e_volt[i]::DOUBLE END) - volt[i]) * 10 / (cur::DOUBLE - e_current::DOUBLE)"
        " END), lambda x: x IS NOT NULL)")
_IRD_STATS = _mean_std("vals", "IR")
INTERNAL_RESISTANCE_DELTA_DIVISOR_SQL = REPORT_BASE_SQL.replace(
    "    volt, ir, sop, cells,", "    volt, ir, sop, cells, e_volt,") + (
    f"SELECT row_key, {_IRD_STATS[0]}, {_IRD_STATS[1]} FROM (SELECT row_key, {_IRD} AS vals FROM report)"
)
_LIVE = "has_earlier AND coalesce(cur <> 0, false)"
_WN_IR, _WN_SOP = _mean_std("irs", "IR"), _mean_std("sops", "Sop")
INTERNAL_RESISTANCE_WARMUP_NULL_SQL = REPORT_BASE_SQL + (
    f"SELECT row_key, {_WN_IR[0]}, {_WN_IR[1]}, {_WN_SOP[0]}, {_WN_SOP[1]} FROM ("
    f"SELECT row_key, CASE WHEN {_LIVE} THEN list_filter(list_transform(cells, lambda c: c.ir), lambda x: x IS NOT NULL) ELSE []::DOUBLE[] END AS irs,"
    f" CASE WHEN {_LIVE} THEN list_filter(list_transform(cells, lambda c: c.sop), lambda x: x IS NOT NULL) ELSE []::DOUBLE[] END AS sops"
    " FROM report)"
)
_T_STATS = _mean_std("vals", "Sop")
TEMPERATURE_CURRENT_LIMIT_SOP_SQL = REPORT_BASE_SQL + f"""
, t AS (SELECT r.*, trunc(list_max(temps) / 10)::INTEGER AS T FROM report r),
b AS (SELECT t.row_key, min(l.band_id) AS band FROM t JOIN current_limits l
        ON (l.temp_from_c IS NULL OR t.T >= l.temp_from_c) AND (l.temp_to_c IS NULL OR t.T < l.temp_to_c)
      GROUP BY t.row_key),
m AS (SELECT t.*, coalesce(l.max_current_a, 150.0) AS mc FROM t LEFT JOIN b USING (row_key) LEFT JOIN current_limits l ON l.band_id = b.band),
v AS (SELECT row_key, T, mc, list_filter(list_transform(generate_series(1, len(volt)), lambda i:
        CASE WHEN volt[i] > 200 THEN mc * (volt[i] / 1000 + (mc - cur / 10) * ir[i] / 1000) END), lambda x: x IS NOT NULL) AS vals FROM m)
SELECT row_key, T AS maxTemp, mc AS maxCurrent, {_T_STATS[0]}, {_T_STATS[1]} FROM v
"""

_SAMPLES = ("SELECT imei, c.slot AS slot, c.ir AS ir FROM (SELECT imei, unnest(cells) AS c FROM report"
            " WHERE NOT isWarmup AND coalesce(cur <> 0, false))")
WEAK_CELL_RANKING_SQL = REPORT_BASE_SQL + f"""
SELECT imei, rank::INTEGER AS rank, slot, mean_ir, samples FROM (
  SELECT imei, slot, avg(ir) AS mean_ir, count(*) AS samples,
    row_number() OVER (PARTITION BY imei ORDER BY avg(ir) DESC, slot) AS rank
  FROM ({_SAMPLES}) GROUP BY imei, slot) WHERE rank <= 3
"""
IR_REGRESSION_PER_CELL_SQL = DECODED_STORE_CTES + """
, s AS (SELECT imei, (i - 1)::INTEGER AS slot, current / 10 AS x, volt[i]::DOUBLE AS y
        FROM (SELECT imei, current, volt, unnest(generate_series(1, len(volt))) AS i FROM accepted_packets
              WHERE type = '225' AND current IS NOT NULL) WHERE volt[i] > 200)
SELECT imei, slot, count(*) AS samples, -regr_slope(y, x) AS ir_fit, regr_intercept(y, x) AS ocv_mv
FROM s GROUP BY imei, slot HAVING count(*) >= 3 AND var_pop(x) > 0
"""
CELL_IMBALANCE_ALERTS_SQL = REPORT_BASE_SQL + """
SELECT row_key, imei, timeIn, spread AS spread_mv, voltStd FROM (
  SELECT row_key, imei, timeIn, voltStd, len(cells) AS n,
    list_max(list_transform(cells, lambda c: c.volt)) - list_min(list_transform(cells, lambda c: c.volt)) AS spread
  FROM report) WHERE n >= 2 AND spread >= 100
"""
CELL_VOLTAGE_OUTLIERS_SQL = REPORT_BASE_SQL + """
SELECT row_key, c.slot AS slot, c.volt AS volt, (c.volt - voltAvg) / voltStd AS z
FROM (SELECT row_key, voltAvg, voltStd, unnest(cells) AS c FROM report WHERE voltStd > 0)
WHERE abs(c.volt - voltAvg) > 3 * voltStd
"""
DEVICE_DAILY_SUMMARY_SQL = REPORT_BASE_SQL + """
SELECT imei, make_date(1970, 1, 1) + (floor(timeIn / 86400))::INTEGER AS day, count(*) AS packets,
  avg(sumPower) AS avg_power_kw, max(voltStd) AS max_volt_std,
  avg(CASE WHEN NOT isWarmup AND IRAvg IS NOT NULL AND coalesce(cur <> 0, false) THEN IRAvg END) AS avg_ir
FROM report GROUP BY ALL
"""
CHARGE_SESSIONS_SQL = DECODED_STORE_CTES + """
, k AS (SELECT imei, timeIn, seq, row_key, current, sign(current)::INTEGER AS sg,
          lag(timeIn) OVER w AS p_t, lag(sign(current)::INTEGER) OVER w AS p_sg,
          row_number() OVER w AS rn
        FROM accepted_packets WHERE type = '225'
        WINDOW w AS (PARTITION BY imei ORDER BY timeIn NULLS FIRST, seq NULLS FIRST, row_key)),
f AS (SELECT *, coalesce(sg <> 0, false) AS in_s,
        coalesce(sg <> 0, false) AND NOT (rn > 1 AND coalesce(p_sg = sg, false) AND coalesce(timeIn - p_t <= 1800, false)) AS st
      FROM k),
g AS (SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY imei ORDER BY timeIn NULLS FIRST, seq NULLS FIRST, row_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT imei, max(CASE WHEN st THEN timeIn END) AS start_time_in, max(CASE WHEN st THEN seq END) AS start_seq,
  max(timeIn) AS end_time_in, max(sg) AS sign, count(*) AS packets, avg(current) AS avg_current
FROM g WHERE in_s GROUP BY imei, sid
"""
DEVICE_SEQUENCE_GAPS_SQL = DECODED_STORE_CTES + """
, k AS (SELECT imei, timeIn, seq, lag(seq) OVER (PARTITION BY imei ORDER BY timeIn, seq, row_key) AS p
        FROM accepted_packets WHERE imei IS NOT NULL AND timeIn IS NOT NULL AND seq IS NOT NULL)
SELECT imei, count(*) AS packets,
  sum(CASE WHEN p IS NULL OR p = seq THEN 0 ELSE ((seq - p - 1) % 65536 + 65536) % 65536 END)::BIGINT AS missing,
  max(CASE WHEN p IS NULL OR p = seq THEN 0 ELSE ((seq - p - 1) % 65536 + 65536) % 65536 END)::INTEGER AS largest_gap,
  min(timeIn) AS first_time_in, max(timeIn) AS last_time_in
FROM k GROUP BY imei
"""
LATE_ARRIVALS_SQL = DECODED_STORE_CTES + """
SELECT make_date(1970, 1, 1) + (floor(timeIn / 86400))::INTEGER AS day, count(*) AS packets,
  count(*) FILTER (WHERE version_ts / 1000 - timeIn > 3600) AS late_packets,
  max(version_ts / 1000 - timeIn) AS max_lateness_s
FROM decoded WHERE reason IS NULL AND timeIn IS NOT NULL GROUP BY ALL
"""
FLEET_DAILY_COUNTS_SQL = DECODED_STORE_CTES + """
SELECT make_date(1970, 1, 1) + (floor(timeIn / 86400))::INTEGER AS day, type, count(*) AS packets,
  count(DISTINCT imei) AS devices
FROM accepted_packets GROUP BY ALL
"""
REJECT_DAILY_SUMMARY_SQL = DECODED_STORE_CTES + """
SELECT make_date(1970, 1, 1) + (floor(floor(coalesce(version_ts, last_write_ts) / 1000) / 86400))::INTEGER AS day,
  reason, count(*) AS rejects
FROM decoded WHERE reason IS NOT NULL GROUP BY ALL
"""
APPROX_TOP_DEVICES_BY_PACKETS_SQL = DECODED_STORE_CTES + """
SELECT imei, count(*) AS packets_est FROM accepted_packets WHERE imei IS NOT NULL GROUP BY imei
HAVING count(*) >= 0.01 * (SELECT count(*) FROM accepted_packets WHERE imei IS NOT NULL)
"""
FORMAT_REPORT_SQL = REPORT_BASE_SQL + "SELECT hex(row_key) AS key_hex, " + ", ".join(
    [f"{_two_decimals(f'TRY_CAST({c} AS DOUBLE)')} AS {c}" for c in ["imei", "type", "timeIn", "timeData", "seq", "current", "soc", "sumVolt"]]
    + [f"{_two_decimals('sumPower')} AS sumPower"]
    + [f"coalesce({_two_decimals(c)}, 'NaN') AS {c}" for c in ["voltAvg", "voltStd", "IRAvg", "IRStd", "SopAvg", "SopStd"]]
) + " FROM report"
SAVE_RESULTS_SQL = PACK_REPORT_SQL.replace(
    "isWarmup FROM report", "isWarmup, make_date(1970, 1, 1) + (floor(timeIn / 86400))::INTEGER AS day FROM report"
)

ORACLE_SQL = {
    "kv_scan": KV_SCAN_SQL,
    "kv_latest_payload": KV_LATEST_PAYLOAD_SQL,
    "kv_column_scan": KV_COLUMN_SCAN_SQL,
    "key_range_scan": KEY_RANGE_SCAN_SQL,
    "row_key_decode": ROW_KEY_DECODE_SQL,
    "kv_version_history": KV_VERSION_HISTORY_SQL,
    "drop_empty_records": DROP_EMPTY_RECORDS_SQL,
    "decode_packets": DECODE_PACKETS_SQL,
    "packet_rejects": PACKET_REJECTS_SQL,
    "packet_header": PACKET_HEADER_SQL,
    "filter_packet_type": FILTER_PACKET_TYPE_SQL,
    "pad_cells": PAD_CELLS_SQL,
    "temperature_extremes": TEMPERATURE_EXTREMES_SQL,
    "temperature_midrange": TEMPERATURE_MIDRANGE_SQL,
    "temperature_extremes_numeric": TEMPERATURE_EXTREMES_NUMERIC_SQL,
    "voltage_extremes": VOLTAGE_EXTREMES_SQL,
    "voltage_spread": VOLTAGE_SPREAD_SQL,
    "voltage_extremes_numeric": VOLTAGE_EXTREMES_NUMERIC_SQL,
    "key_packets": KEY_PACKETS_SQL,
    "hot_packets_topk": HOT_PACKETS_TOPK_SQL,
    "device_lag": DEVICE_LAG_SQL,
    "current_delta": CURRENT_DELTA_SQL,
    "internal_resistance": INTERNAL_RESISTANCE_SQL,
    "current_limit": CURRENT_LIMIT_SQL,
    "state_of_power": STATE_OF_POWER_SQL,
    "valid_cells": VALID_CELLS_SQL,
    "cell_power": CELL_POWER_SQL,
    "pack_power": PACK_POWER_SQL,
    "valid_cell_totals": VALID_CELL_TOTALS_SQL,
    "voltage_mean": VOLTAGE_MEAN_SQL,
    "voltage_std": VOLTAGE_STD_SQL,
    "resistance_mean": RESISTANCE_MEAN_SQL,
    "resistance_std": RESISTANCE_STD_SQL,
    "sop_mean": SOP_MEAN_SQL,
    "sop_std": SOP_STD_SQL,
    "pack_report": PACK_REPORT_SQL,
    "internal_resistance_delta_divisor": INTERNAL_RESISTANCE_DELTA_DIVISOR_SQL,
    "internal_resistance_warmup_null": INTERNAL_RESISTANCE_WARMUP_NULL_SQL,
    "temperature_current_limit_sop": TEMPERATURE_CURRENT_LIMIT_SOP_SQL,
    "weak_cell_ranking": WEAK_CELL_RANKING_SQL,
    "ir_regression_per_cell": IR_REGRESSION_PER_CELL_SQL,
    "cell_imbalance_alerts": CELL_IMBALANCE_ALERTS_SQL,
    "cell_voltage_outliers": CELL_VOLTAGE_OUTLIERS_SQL,
    "device_daily_summary": DEVICE_DAILY_SUMMARY_SQL,
    "charge_sessions": CHARGE_SESSIONS_SQL,
    "device_sequence_gaps": DEVICE_SEQUENCE_GAPS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "fleet_daily_counts": FLEET_DAILY_COUNTS_SQL,
    "reject_daily_summary": REJECT_DAILY_SUMMARY_SQL,
    "approx_top_devices_by_packets": APPROX_TOP_DEVICES_BY_PACKETS_SQL,
    "format_report": FORMAT_REPORT_SQL,
    "save_results": SAVE_RESULTS_SQL,
}


# --- the feed, ranges and upserts ------------------------------------------------------

def _feed(spark: SparkSession, tables: str) -> DataFrame:
    from packlens.sources.feed import read_feed

    return read_feed(spark, f"{tables}/packet_feed.parquet")


def feed_ingest_with_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Fed packets decoded and deduplicated, written by day, read back.

    Rejected messages are written to a quarantine table next to it.
    """
    from packlens.plans import feed as FP

    decoded = stage(FP.decode_feed(_feed(spark, tables), PARAMS), "decoded-feed")
    root = new_run_folder(spark, "feed-ingest")
    FP.quarantine(decoded).write.parquet(f"{root}/quarantine")
    FP.write_ingested(FP.first_copies(decoded), f"{root}/packets")
    return spark.read.schema(FP.INGEST_SCHEMA).parquet(f"{root}/packets").select(*FP.INGEST_COLUMNS)


def feed_store_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Packets only in the store, only in the feed, or in both with equal or different payloads."""
    from packlens.plans import feed as FP

    return FP.reconcile(_store(spark, tables), _feed(spark, tables), 1743206400, 1743465599, PARAMS)


def merge_feed_into_store(spark: SparkSession, tables: str) -> DataFrame:
    """The store with fed packets added as new versions, written and read back."""
    from packlens.plans import feed as FP
    from packlens.sources.store import STORE_SCHEMA

    merged, no_key = FP.merge_into_store(_store(spark, tables), _feed(spark, tables), PARAMS)
    root = new_run_folder(spark, "merged-store")
    no_key.write.parquet(f"{root}/quarantine")
    merged.write.parquet(f"{root}/store")
    return spark.read.schema(STORE_SCHEMA).parquet(f"{root}/store")


def report_upsert_with_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The saved report brought up to date with fed packets by upsert, read back.

    The report is saved in the job's folder; only the first run there computes it from the store.
    """
    from packlens.plans import feed as FP

    saved = Editions(spark, job_folder(spark, "report-upsert"))
    stored = stage(FP.stored_cell_packets(_store(spark, tables), PARAMS), "stored-packets")
    path = saved.newest() or saved.publish(FP.report_over(stored, PARAMS).write.parquet)
    fed = stage(FP.fed_cell_packets(_feed(spark, tables), stored, PARAMS), "fed-packets")
    fresh = stage(FP.refreshed_rows(stored, fed, PARAMS), "refreshed-rows")
    merged, _ = FP.upsert(spark.read.parquet(path), fresh)
    return spark.read.parquet(saved.publish(merged.write.parquet)).select(*[c for c in REPORT_COLUMNS if c != "row_key"])


def pack_report_time_range_resume(spark: SparkSession, tables: str) -> DataFrame:
    """The report of one week, computed as a resumable range with the packets before it taken into account."""
    from packlens.plans import ranges

    week = (1741824000, 1742428800)
    runner = ranges.RangeRunner(spark, job_folder(spark, "report-ranges"), PARAMS)
    if week not in runner.finished():
        runner.run_range(ranges.staged_kept(kept_packets(_store(spark, tables), PARAMS)), *week)
    return runner.report()


# --- the feed as a stream ----------------------------------------------------------------

def _streams(spark: SparkSession, tables: str, job: str):
    from packlens.streaming.feed_streams import FeedStreams

    # The file source watches a folder or a glob; the glob names the one feed file.
    return FeedStreams(spark, f"{tables}/packet_feed.parque[t]", job_folder(spark, job), PARAMS)


def stream_packet_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Fed packets written once each as the stream runs, with copies counted and bad messages quarantined."""
    return _streams(spark, tables, "stream-packet-ingest").packet_ingest()


def stream_rejects_by_reason(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected feed messages per reason, kept current as the stream runs."""
    return _streams(spark, tables, "stream-rejects").rejects_by_reason()


def stream_late_packet_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Messages and late messages per gateway and hour of arrival."""
    return _streams(spark, tables, "stream-late-counts").late_packet_counts(1800)


def stream_latest_packet_per_device(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's most recent cell-data packet, upserted as the stream runs."""
    return _streams(spark, tables, "stream-latest").latest_packet_per_device()


def stream_device_power_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Pack power per device in ten-minute windows of packet time, late packets included."""
    return _streams(spark, tables, "stream-power-windows").device_power_windows(600)


def stream_device_silence_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Gaps of more than two hours of packet time between a device's packets."""
    return _streams(spark, tables, "stream-silence").device_silence_alerts(7200)


def live_silence_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Devices silent for more than two hours as of the newest arrival, known without waiting for their next packet."""
    return _streams(spark, tables, "live-silence").live_silence_alerts(7200)


def stream_pack_report(spark: SparkSession, tables: str) -> DataFrame:
    """The per-packet report over the fed packets, revised as late packets arrive."""
    return _streams(spark, tables, "stream-report").pack_report()


def stream_report_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Packets whose cells differ by 100 mV or whose mean resistance reaches 50 milliohm, raised as the feed streams."""
    return _streams(spark, tables, "stream-alerts").report_alerts(100, 50.0)


# --- learned views -------------------------------------------------------------------------

def device_clustering_ir_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Devices in four k-means clusters of resistance, voltage spread and power profile."""
    from packlens.operators import models

    return models.cluster_devices(_report(spark, tables), k=4)


def cell_anomaly_model(spark: SparkSession, tables: str) -> DataFrame:
    """Cells of the latest 30 percent of packets, scored against per-slot baselines learned on those before."""
    from packlens.operators import models

    features = stage(_features(spark, tables).select("row_key", "imei", "timeIn", "current", "isWarmup", "volt", "ir", "sop"), "anomaly-features")
    split = features.select(F.percentile_approx("timeIn", 0.7)).first()[0]
    split = 0 if split is None else split
    baselines = models.cell_baselines(features, PARAMS, train_before=split)
    return models.score_cells(features.where(F.col("timeIn") >= split), baselines, PARAMS)
