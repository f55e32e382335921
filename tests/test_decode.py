"""Decoding payloads: accepted packets, rejects and their reasons."""

import json

import pytest
from builders import key, packet, store_frame

from packlens.operators.decode import decode_store
from packlens.sources.store import STORE_SCHEMA

T = 1704067200


def _reason(spark, payload, extra_rows=()):
    rk = key(860000000000001, 225, T, 1)
    rows = [] if payload is None else [(rk, payload, 1000)]
    df = decode_store(store_frame(spark, rows, extra_rows))
    return {bytes(r["row_key"]): r["reason"] for r in df.collect()}[rk]


# Payloads below are deliberately broken, made up for the test.
CASES = [
    ("", "missing_payload"),
    ("   ", "missing_payload"),
    ('{"imei":"860000000000001","volt":[1,2]', "malformed_json"),
    (b"\xff\xfe\x00garbage", "malformed_json"),
    ("[1, 2]", "malformed_json"),
    *[(json.dumps(packet()) + rest, "malformed_json") for rest in ("],{}", "],[{}", "},{}", ',"q":{}', "]},[{}", " {}")],
    (packet(note="}],{"), None),
    (packet(notes=[{"a": [{}]}]), None),
    ({**packet(), "volt": "3300"}, "missing_array"),
    ({k: v for k, v in packet().items() if k != "temps"}, "missing_array"),
    (packet(temps=[]), "empty_array"),
    (packet(volt=[3300] * 501), "too_many_cells"),
    (packet(volt=["3.3"]), "not_an_integer"),
    (packet(current="1.5"), "not_an_integer"),
    (packet(timeIn="n/a"), "bad_header"),
    (packet(seq=""), "bad_header"),
    (packet(imei="86-1"), "bad_header"),
    (packet(), None),
    (packet(volt=[]), None),
    (packet(ptype="7", volt=["3.3"]), None),
]


@pytest.mark.parametrize("payload,reason", CASES)
def test_reasons(spark, payload, reason):
    assert _reason(spark, payload) == reason


def test_key_without_packet_entry_is_missing_payload(spark):
    rk = key(860000000000001, 225, T, 1)
    meta = [(bytearray(rk), "c", "m", 5, bytearray(b'{"gw":"gw-0001"}'))]
    assert _reason(spark, None, meta) == "missing_payload"


def test_newest_version_wins_and_copies_collapse(spark):
    rk = key(860000000000001, 225, T, 1)
    rows = store_frame(spark, [(rk, "{}", 1), (rk, packet(current=7), 2), (rk, packet(current=7), 2)])
    out = decode_store(rows).collect()
    assert len(out) == 1 and out[0]["reason"] is None and out[0]["current"] == 7


def test_bare_and_quoted_numbers_type_alike(spark):
    rk = key(860000000000001, 225, T, 1)
    bare = '{"imei":860000000000001,"type":225,"timeIn":%d,"timeData":%d,"seq":1,"current":-5,"soc":50,"sumVolt":10.5,"volt":[3300,12],"temps":[250],"maxCell":[3300],"minCell":[3300]}' % (T, T)
    quoted = packet(time_in=T, seq=1, current=-5, volt=[3300, 12])
    a = decode_store(store_frame(spark, [(rk, bare, 1)])).drop("payload", "version_ts", "last_write_ts").collect()[0]
    b = decode_store(store_frame(spark, [(rk, quoted, 1)])).drop("payload", "version_ts", "last_write_ts").collect()[0]
    assert a == b and a["type"] == "225" and a["volt"] == [3300, 12]


def test_accepted_and_rejected_partition_the_keys(spark, data_dir):
    from packlens.sources.store import read_store

    store = read_store(spark, f"{data_dir}/sf0.001/telemetry_kv.parquet")
    decoded = decode_store(store)
    keys = store.select("row_key").distinct().count()
    assert decoded.count() == keys
    assert decoded.where("reason is null").count() + decoded.where("reason is not null").count() == keys
