"""The per-packet report on a hand-worked device history."""

import math

import pytest
from builders import key, packet, store_frame

from packlens.config import ReportParams
from packlens.plans.report import pack_report

IMEI = 860000000000001
T0 = 1704067200

# (seq, current, volt) of one device; expected statistics worked out by hand.
HISTORY = [
    (0, 100, [3300, 3320, 0]),
    (1, 100, [3298, 3318, 0]),
    (2, 100, [3296, 3316]),
    (3, 100, [3294, 3314, 0]),
    (4, 100, [3292, 3312, 0]),
    (5, 200, [3280, 3290, 200]),
    (6, 0, [3299, 3318, 0]),
    (7, -100, [3306, 3336, 3300]),
    (8, 100, [0, 200, 0]),
]
EXPECTED = {
    0: (0.0662, 3310, 10, -330.9996, 1.0, -6454.4912, 19.5),
    1: (0.0662, 3308, 10, -330.7996, 1.0, -6450.5912, 19.5),
    2: (0.0661, 3306, 10, -330.5996, 1.0, -6446.6912, 19.5),
    3: (0.0661, 3304, 10, -330.3996, 1.0, -6442.7912, 19.5),
    4: (0.0660, 3302, 10, -330.1996, 1.0, -6438.8912, 19.5),
    5: (0.1314, 3285, 5, 1.25, 0.25, 517.125, 5.625),
    6: (0.0, 3308.5, 9.5, -40515.4196, 40515.4196, -911100.6669, 911598.3669),
    7: (-0.0994, 3314, 15.7480, 111.0001, 154.8571, 3161.1033, 3715.0911),
    8: (0.0, None, None, None, None, None, None),
}
STATS = ["sumPower", "voltAvg", "voltStd", "IRAvg", "IRStd", "SopAvg", "SopStd"]


def _store(spark, shuffled=False):
    entries = [
        (key(IMEI, 225, T0 + 10 * s, s), packet(time_in=T0 + 10 * s, seq=s, current=c, volt=v), (T0 + 10 * s) * 1000)
        for s, c, v in HISTORY
    ]
    if shuffled:
        entries = entries[::-1]
    return store_frame(spark, entries)


@pytest.mark.parametrize("rows_per_bucket", [200_000, 2])
def test_worked_history(spark, rows_per_bucket):
    rows = pack_report(_store(spark), ReportParams(rows_per_bucket=rows_per_bucket)).collect()
    assert len(rows) == len(HISTORY)
    for r in rows:
        want = EXPECTED[r["seq"]]
        assert r["isWarmup"] == (r["seq"] < 5)
        for name, w in zip(STATS, want):
            got = r[name]
            if w is None:
                assert got is None, (r["seq"], name, got)
            else:
                assert math.isclose(got, w, rel_tol=0, abs_tol=1e-4 * max(1.0, abs(w)) if abs(w) > 1000 else 1e-4), (r["seq"], name, got, w)


def test_input_order_does_not_matter(spark):
    a = sorted(tuple(r) for r in pack_report(_store(spark)).collect())
    b = sorted(tuple(r) for r in pack_report(_store(spark, shuffled=True)).collect())
    assert a == b


def test_other_types_and_devices_do_not_change_a_device(spark):
    base = sorted(tuple(r) for r in pack_report(_store(spark)).collect())
    noise = [
        (key(IMEI, 2, T0 + 15, 99), packet(ptype="2", time_in=T0 + 15, seq=99, volt=[1, 2, 3]), 1),
        (key(IMEI + 1, 225, T0 + 15, 1), packet(imei=str(IMEI + 1), time_in=T0 + 15, seq=1), 1),
    ]
    entries = [
        (key(IMEI, 225, T0 + 10 * s, s), packet(time_in=T0 + 10 * s, seq=s, current=c, volt=v), (T0 + 10 * s) * 1000)
        for s, c, v in HISTORY
    ] + noise
    got = sorted(tuple(r) for r in pack_report(store_frame(spark, entries)).collect() if r["imei"] == str(IMEI))
    assert got == base
