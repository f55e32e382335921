"""Decoding the store into accepted packets and rejects.

Each distinct row key of the store is decoded from its newest ``c:value``
entry.  A key whose payload cannot be decoded is set aside with one reason;
accepted and rejected keys together are exactly the store's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.config import ReportParams
from packlens.functions.payload import HEADER_COLUMNS, PACKET_COLUMNS, bytes_as_text, decode_payloads
from packlens.sources.store import packet_entries


def decode_store(store: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Every distinct row key with its newest packet decoded.

    Columns: ``row_key, version_ts, last_write_ts, payload``, the twelve
    packet columns and ``reason`` (null for accepted packets).
    """
    entries = packet_entries(store, params.family, params.qualifier)
    staged = entries.select(
        "row_key",
        "version_ts",
        "last_write_ts",
        bytes_as_text(F.col("value")).alias("payload"),
        F.col("value").isNotNull().alias("_has_bytes"),
    ).withColumn("_not_utf8", F.col("_has_bytes") & F.col("payload").isNull())
    decoded = decode_payloads(
        staged,
        "payload",
        not_utf8_col="_not_utf8",
        cell_type=params.packet_type,
        max_cells=params.width,
        valid_above_mv=params.valid_above_mv,
    )
    return decoded.drop("_has_bytes", "_not_utf8")


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted packets: ``row_key`` and the twelve packet columns."""
    return decoded.where(F.col("reason").isNull()).select("row_key", *PACKET_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected row keys with their reason and newest payload text (null if absent or not UTF-8)."""
    return decoded.where(F.col("reason").isNotNull()).select("row_key", "reason", "payload")


def header(packets: DataFrame) -> DataFrame:
    """Row key and the eight typed header fields."""
    return packets.select("row_key", *HEADER_COLUMNS)


def of_type(packets: DataFrame, packet_type: str = "225") -> DataFrame:
    """Packets whose type text equals ``packet_type`` exactly."""
    return packets.where(F.col("type") == F.lit(packet_type))


# DuckDB statement of the decode over a view `telemetry_kv`, used to check the
# Spark plan.  It defines the CTEs `store_keys` (row_key, version_ts,
# last_write_ts, payload, not_utf8), `decoded` (those plus the typed packet
# columns and reason) and `accepted_packets`.
DECODED_STORE_CTES = r"""
WITH store_entries AS (
  SELECT DISTINCT row_key, family, qualifier, version_ts, value FROM telemetry_kv
),
newest_value AS (
  SELECT row_key, version_ts, value FROM (
    SELECT row_key, version_ts, value,
           row_number() OVER (PARTITION BY row_key ORDER BY version_ts DESC, value DESC) AS rn
    FROM store_entries WHERE family = 'c' AND qualifier = 'value') WHERE rn = 1
),
store_keys AS (
  SELECT k.row_key, n.version_ts, k.last_write_ts,
         try(decode(n.value)) AS payload,
         n.value IS NOT NULL AND try(decode(n.value)) IS NULL AS not_utf8
  FROM (SELECT row_key, max(version_ts) AS last_write_ts FROM store_entries GROUP BY row_key) k
  LEFT JOIN newest_value n USING (row_key)
),
json_rows AS (
  SELECT *,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
         THEN payload END AS obj
  FROM store_keys
),
fields AS (
  SELECT *,
    json_extract_string(obj, '$.imei') AS t_imei,
    json_extract_string(obj, '$.type') AS t_type,
    json_extract_string(obj, '$.timeIn') AS t_timeIn,
    json_extract_string(obj, '$.timeData') AS t_timeData,
    json_extract_string(obj, '$.seq') AS t_seq,
    json_extract_string(obj, '$.current') AS t_current,
    json_extract_string(obj, '$.soc') AS t_soc,
    json_extract_string(obj, '$.sumVolt') AS t_sumVolt,
    CASE WHEN json_type(obj, '$.volt') = 'ARRAY' THEN json_extract_string(obj, '$.volt[*]') END AS a_volt,
    CASE WHEN json_type(obj, '$.temps') = 'ARRAY' THEN json_extract_string(obj, '$.temps[*]') END AS a_temps,
    CASE WHEN json_type(obj, '$.maxCell') = 'ARRAY' THEN json_extract_string(obj, '$.maxCell[*]') END AS a_maxCell,
    CASE WHEN json_type(obj, '$.minCell') = 'ARRAY' THEN json_extract_string(obj, '$.minCell[*]') END AS a_minCell
  FROM json_rows
),
checked AS (
  SELECT *,
    coalesce(t_type = '225', false) AS is_cell,
    list_bool_or(list_transform(a_volt || a_temps || a_maxCell || a_minCell,
        lambda x: x IS NULL OR NOT regexp_full_match(x, '-?[0-9]+'))) AS bad_element,
    list_bool_or(list_transform(a_volt, lambda x: TRY_CAST(x AS DOUBLE) > 200)) AS live_cell
  FROM fields
),
decoded AS (
  SELECT row_key, version_ts, last_write_ts, payload,
    t_imei AS imei, t_type AS type,
    CASE WHEN regexp_full_match(t_timeIn, '-?[0-9]+') THEN TRY_CAST(t_timeIn AS BIGINT) END AS timeIn,
    CASE WHEN regexp_full_match(t_timeData, '-?[0-9]+') THEN TRY_CAST(t_timeData AS BIGINT) END AS timeData,
    CASE WHEN regexp_full_match(t_seq, '-?[0-9]+') THEN TRY_CAST(t_seq AS INTEGER) END AS seq,
    CASE WHEN regexp_full_match(t_current, '-?[0-9]+') THEN TRY_CAST(t_current AS INTEGER) END AS current,
    CASE WHEN regexp_full_match(t_soc, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(t_soc AS DOUBLE) END AS soc,
    CASE WHEN regexp_full_match(t_sumVolt, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(t_sumVolt AS DOUBLE) END AS sumVolt,
    list_transform(a_volt, lambda x: CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS volt,
    list_transform(a_temps, lambda x: CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS temps,
    list_transform(a_maxCell, lambda x: CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS maxCell,
    list_transform(a_minCell, lambda x: CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS minCell,
    CASE
      WHEN NOT not_utf8 AND (payload IS NULL OR regexp_full_match(payload, '\s*')) THEN 'missing_payload'
      WHEN obj IS NULL THEN 'malformed_json'
      WHEN a_volt IS NULL OR a_temps IS NULL OR a_maxCell IS NULL OR a_minCell IS NULL THEN 'missing_array'
      WHEN len(a_temps) = 0 OR len(a_maxCell) = 0 OR len(a_minCell) = 0 THEN 'empty_array'
      WHEN len(a_volt) > 500 THEN 'too_many_cells'
      WHEN is_cell AND (coalesce(bad_element, false)
           OR (coalesce(live_cell, false) AND NOT coalesce(regexp_full_match(t_current, '-?[0-9]+'), false)))
        THEN 'not_an_integer'
      WHEN is_cell AND (NOT coalesce(regexp_full_match(t_imei, '[0-9]+'), false)
           OR NOT coalesce(regexp_full_match(t_timeIn, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?'), false)
           OR NOT coalesce(regexp_full_match(t_timeData, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?'), false)
           OR NOT coalesce(regexp_full_match(t_seq, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?'), false)
           OR NOT coalesce(regexp_full_match(t_soc, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?'), false)
           OR NOT coalesce(regexp_full_match(t_sumVolt, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?'), false))
        THEN 'bad_header'
    END AS reason
  FROM checked
),
accepted_packets AS (
  SELECT row_key, imei, type, timeIn, timeData, seq, current, soc, sumVolt, volt, temps, maxCell, minCell
  FROM decoded WHERE reason IS NULL
)
"""
