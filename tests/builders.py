"""Small store tables built inside tests (all values are made up for the tests)."""

from __future__ import annotations

import json
import struct

from packlens.sources.store import STORE_SCHEMA


def key(imei: int, ptype: int, time_in: int, seq: int) -> bytes:
    return struct.pack(">qBIH", imei, ptype & 0xFF, time_in & 0xFFFFFFFF, seq & 0xFFFF)


def packet(imei="860000000000001", ptype="225", time_in=1704067200, seq=0, current=100, volt=(3300,),
           temps=(250,), max_cell=(3300,), min_cell=(3300,), **extra) -> dict:
    p = {
        "imei": imei, "type": ptype, "timeIn": str(time_in), "timeData": str(time_in), "seq": str(seq),
        "current": str(current), "soc": "50", "sumVolt": "10.5",
        "volt": [str(v) for v in volt], "temps": [str(t) for t in temps],
        "maxCell": [str(v) for v in max_cell], "minCell": [str(v) for v in min_cell],
    }
    p.update(extra)
    return p


def store_rows(entries):
    """entries: (row_key bytes, payload dict or str or bytes, version_ts) -> store rows of c:value."""
    rows = []
    for rk, payload, ts in entries:
        if isinstance(payload, dict):
            value = json.dumps(payload).encode()
        elif isinstance(payload, str):
            value = payload.encode()
        else:
            value = payload
        rows.append((bytearray(rk), "c", "value", ts, bytearray(value)))
    return rows


def store_frame(spark, entries, extra_rows=()):
    return spark.createDataFrame(store_rows(entries) + list(extra_rows), STORE_SCHEMA)
