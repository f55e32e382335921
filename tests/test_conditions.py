"""Energy, alarms, overcurrent and wide tables on small histories (all values made up for the tests)."""

from datetime import date

import pytest
from builders import key
from packlens.operators import condition, sessions

T0 = 1704067200
BUCKETS = [200_000, 2]


@pytest.mark.parametrize("rows_per_bucket", BUCKETS)
def test_energy_belongs_to_the_earlier_rows_day(spark, rows_per_bucket):
    rows = [("a", T0 - 1800, 0, b"1", 2.0), ("a", T0, 1, b"2", 4.0), ("a", T0 + 900, 2, b"3", -8.0),
            ("a", T0 + 9000, 3, b"4", 5.0), ("a", None, 4, b"5", 5.0), ("b", T0, 0, b"6", None)]
    report = spark.createDataFrame(rows, "imei string, timeIn bigint, seq int, row_key binary, sumPower double")
    got = {(r["imei"], r["day"]): tuple(r)[2:] for r in condition.energy_by_day(report, rows_per_bucket).collect()}
    assert got == {
        ("a", date(2023, 12, 31)): (1, 1.5, 0.0, 1800),
        ("a", date(2024, 1, 1)): (3, 0.0, -0.5, 900),
        ("b", date(2024, 1, 1)): (1, 0.0, 0.0, 0),
    }


@pytest.mark.parametrize("rows_per_bucket", BUCKETS)
def test_alarms_see_the_last_report_row(spark, rows_per_bucket):
    state = "soc double, current int, sumPower double, voltStd double, IRAvg double, isWarmup boolean"
    times = [("a", T0, 1), ("a", T0, 2), ("a", T0 + 4000, 3), ("a", T0 + 90000, 4), (None, T0, 5), ("a", None, 6)]
    report = spark.createDataFrame(
        [(i, t, s, bytes([s]), 1.0 * s, s, None, None, None, False) for i, t, s in times],
        f"imei string, timeIn bigint, seq int, row_key binary, {state}")
    asked = [(b"p", "a", T0 - 1), (b"q", "a", T0), (b"r", "a", T0 + 80000), (b"s", "a", T0 + 900000), (b"t", None, T0),
             (b"u", "a", None), (b"v", "z", T0)]
    alarms = spark.createDataFrame(asked, "row_key binary, imei string, timeIn bigint")
    got = {bytes(r["row_key"]): (r["current"], r["age_s"]) for r in condition.alarm_states(alarms, report, rows_per_bucket).collect()}
    none = (None, None)
    assert got == {b"p": none, b"q": (2, 0), b"r": (3, 76000), b"s": (4, 810000), b"t": none, b"u": none, b"v": none}


@pytest.mark.parametrize("rows_per_bucket", BUCKETS)
def test_overcurrent_runs(spark, rows_per_bucket):
    currents = [(0, 1600), (60, -1700), (120, 1500), (180, 1501), (4000, 1510), (4060, None), (None, 2000)]
    rows = [("a", None if t is None else T0 + t, i, bytes([i]), c, 150.0) for i, (t, c) in enumerate(currents)]
    limited = spark.createDataFrame(rows, "imei string, timeIn bigint, seq int, row_key binary, current int, maxCurrent double")
    got = {r["start_row_key"][0]: (r["packets"], round(r["max_excess_a"], 6)) for r in sessions.overcurrent_episodes(limited, rows_per_bucket).collect()}
    assert got == {0: (2, 20.0), 3: (1, 0.1), 4: (1, 1.0), 6: (1, 50.0)}


@pytest.mark.parametrize("rows_per_bucket", BUCKETS)
def test_capacity_from_sessions(spark, rows_per_bucket):
    # Made-up packets: 10 A for 30 minutes, a pause, then -20 A for 15 minutes, then one packet alone.
    steps = [(0, 100, 50.0), (900, 100, 52.0), (1800, 100, 55.0), (2000, 0, 55.0), (2100, -200, 55.0), (3000, -200, 50.0), (9000, 50, 80.0)]
    rows = [("a", T0 + t, i, bytes([i]), c, soc) for i, (t, c, soc) in enumerate(steps)]
    rows += [("b", T0, 0, b"x", 10, 5.0), ("b", T0 + 60, 1, b"y", 10, 5.0), ("c", None, 0, b"z", 10, None)]
    kept = spark.createDataFrame(rows, "imei string, timeIn bigint, seq int, row_key binary, current int, soc double")
    (got,) = sessions.capacity_estimates(kept, rows_per_bucket).collect()
    assert tuple(got) == ("a", 2, pytest.approx(10.0), pytest.approx(10.0), pytest.approx(100.0))
