"""Jobs on the health of packs against plain loops (small tables are made up for the tests)."""

import datetime
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from packlens import jobs
from packlens.operators import aging, sessions, survival
from packlens.operators.decode import accepted, decode_store
from packlens.plans import layout, rollups
from packlens.session import stage
from packlens.sources.store import read_store

DAY = datetime.date(1970, 1, 1)


def _day(seconds):
    return DAY + datetime.timedelta(days=seconds // 86400)


@pytest.mark.parametrize("rows_per_part, rows_in_order", [(100_000, 1000), (100_000, 70), (7, 0)])
def test_tracking_equals_a_filter_step_by_step(spark, rows_per_part, rows_in_order):
    rng = np.random.default_rng(1)
    rows = [("busy" if i % 3 else "calm", int(t), int(rng.integers(-300, 300)), [int(v) for v in rng.integers(150, 3500, size=rng.integers(0, 5))])
            for i, t in enumerate(rng.integers(1_741_000_000, 1_741_300_000, size=150))]
    rows += [("busy", None, 5, [3300]), ("busy", 1_741_000_000, None, [3300]), ("idle", 1_741_000_000, 4, [12])]
    rows += [(None, 1_741_000_000 + 50_000 * i, 30 * i, [3300 + i, None]) for i in range(4)] + rows[:1]
    kept = stage(spark.createDataFrame(rows, "imei string, timeIn long, current int, volt array<int>"), "test")
    want = {}
    series = defaultdict(list)
    for imei, t, current, volt in rows:
        for slot, v in enumerate(volt):
            if t is not None and current is not None and v is not None and v > 200:
                series[imei, slot].append((t, current / 10, v))
    for (imei, slot), points in series.items():
        state, cov, last, n = np.array([3300.0, 1.0]), np.diag([1e6, 100.0]), None, defaultdict(int)
        for t, amperes, v in sorted(points):
            h = np.array([1.0, -amperes])
            cov = cov + (0 if last is None else t - last) * np.diag([0.05, 1e-6])
            gain = cov @ h / (h @ cov @ h + 25)
            state, cov, last = state + gain * (v - h @ state), cov - np.outer(gain, h @ cov), t
            n[_day(t)] += 1
            want[imei, slot, _day(t)] = (n[_day(t)], state[1], math.sqrt(cov[1, 1]))
    tracked = aging.track_resistance(kept, rows_per_part=rows_per_part, rows_in_order=rows_in_order).collect()
    got = {(r.imei, r.slot, r.day): (r.measurements, r.r_mohm, r.r_sd) for r in tracked}
    assert len(got) == len(tracked)
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], rtol=1e-6, atol=1e-7) for k in want)
    assert aging.track_resistance(kept.limit(0)).collect() == []


def test_only_busy_devices_are_tracked_in_stretches(spark, monkeypatch):
    """The numbers of a stretch take more to shuffle than its packets if there are few of them."""
    def no_stretches(*_):
        def run(key, table):
            raise AssertionError(f"{key} has few packets")
        return run

    monkeypatch.setattr(aging, "_stretches", no_stretches)
    rows = [(f"d{i % 9}", 5000 * i, i, [3300 + i]) for i in range(90)]
    kept = stage(spark.createDataFrame(rows, "imei string, timeIn long, current int, volt array<int>"), "test")
    assert {r.imei for r in aging.track_resistance(kept).collect()} == {f"d{i}" for i in range(9)}


def _all_cuts(values):
    n = len(values)
    penalty = 3 * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) * math.log(n)
    options = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            cost = sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs) + penalty * k
            options.append((round(cost, 7), k, cuts))
    return list(min(options)[2])


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(3)
    for n in list(range(2, 10)) * 6:
        values = np.round(np.repeat(rng.normal(scale=9, size=3), 3)[:n] + rng.normal(scale=rng.choice([0, 0.3]), size=n), 2)
        assert aging.best_cuts(values) == _all_cuts(values.tolist())
    assert aging.best_cuts(np.array([0.1] * 50)) == [] == aging.best_cuts(np.array([4.0]))
    assert aging.best_cuts(np.append(np.zeros(400), np.ones(400))) == [400]


def test_medians_and_change_points(spark):
    rng = np.random.default_rng(5)
    groups = {g: np.round(rng.normal(size=n), 1) for g, n in enumerate([1, 2, 3, 10, 2001, 6000])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g int, v double")
    got = {r.g: r.median for r in aging.medians(stage(df, "test"), ["g"], "v").collect()}
    assert got == pytest.approx({g: np.median(v) for g, v in groups.items()})
    rows = [("a", 2, 86400 * d + i, float(5 + 20 * (d > 6) + 0.1 * (d % 2) + i)) for d in range(12) if d != 7 for i in (0, 1, 2)]
    (cut,) = aging.change_points(spark.createDataFrame(rows, "imei string, slot int, timeIn long, ir double")).collect()
    assert (cut.imei, cut.slot, cut.day, cut.days_before, cut.days_after) == ("a", 2, _day(86400 * 8), 7, 4)


def test_charge_curves_equal_a_loop(spark, data_dir):
    rows = [(r.imei, r.timeIn, r.seq, bytes(r.row_key), r.current, r.voltAvg) for r in jobs.pack_report(spark, f"{data_dir}/sf0.01").collect()]
    kept = stage(spark.createDataFrame(rows, "imei string, timeIn long, seq int, row_key binary, current int, voltAvg double"), "test")
    want = defaultdict(float)
    sign = lambda c: (c > 0) - (c < 0)
    rows.sort(key=lambda r: tuple((x is not None, x) for x in r[:4]))
    for a, b in zip(rows, rows[1:]):
        if a[0] != b[0] or None in (*a[:2], *b[:2], *a[4:], *b[4:]) or sign(a[4]) != sign(b[4]) or not b[4] or b[1] - a[1] > 1800:
            continue
        low, high = sorted((a[5], b[5]))
        ah = (abs(a[4]) + abs(b[4])) / 20 * (b[1] - a[1]) / 3600
        for k in range(int(low // 10), int(high // 10) + 1):
            share = 1 if low == high else (min(high, 10 * k + 10) - max(low, 10 * k)) / (high - low)
            want[a[0], sign(b[4]), _day(a[1]).replace(day=1), 10 * k] += ah * share
    want = {k: v for k, v in want.items() if v > 0}
    got = {(r.imei, r.sign, r.month, r.bin_mv): r for r in sessions.charge_curves(kept, 200_000).collect()}
    assert len(want) > 50 and {k: r.charge_ah for k, r in got.items()} == pytest.approx(want)
    for (imei, s, month, mv), r in got.items():
        assert r.is_peak == all(want.get((imei, s, month, mv + d), 0) <= r.charge_ah * (1 + 1e-6) for d in range(-30, 31, 10))


def test_first_alarms(spark):
    day = 86400
    rows = [("a", 0, "7"), ("a", 3 * day + 5, "2"), ("a", 9 * day, "2"), ("b", 0, "7"), ("b", 5 * day, "7"), ("c", 0, "2"), ("d", 7, "7"), ("d", 6 * day + 7, "2"),
            (None, 0, "2"), ("e", None, "2")]
    curve = survival.first_event_curve(spark.createDataFrame(rows, "imei string, timeIn long, type string"), F.col("type") == "2").orderBy("days").collect()
    assert [tuple(r)[:3] for r in curve] == [(0, 4, 1), (3, 3, 1), (6, 1, 1)]
    assert [r.survival for r in curve] == pytest.approx([3 / 4, 1 / 2, 0]) and curve[2].std_error is None
    assert curve[1].std_error == pytest.approx(0.5 * math.sqrt(1 / 12 + 1 / 6))


def test_rollup_answers_from_summaries(spark):
    rng = np.random.default_rng(7)
    rows = [(f"d{rng.integers(3000)}", int(t), float(v)) for t, v in zip(rng.integers(0, 12 * 86400, size=30_000), rng.normal(size=30_000)) if not 3 <= t // 86400 < 5]
    df = spark.createDataFrame(rows, "imei string, timeIn long, ir double")
    summaries = stage(rollups.daily_summaries(df, df.where("timeIn >= 86400")), "test")
    got = {r.day: r for r in rollups.rolling_answers(summaries).collect()}
    assert set(got) == {_day(86400 * d) for d in range(12) if d not in (3, 4)}
    assert got[DAY].samples == 0 and got[DAY].ir_p50 is None
    for day, r in got.items():
        inside = [x for x in rows if 0 <= (day - _day(x[1])).days < 7]
        values = np.sort([v for _, t, v in inside if t >= 86400])
        assert r.samples == len(values) and abs(r.devices_est - len({i for i, _, _ in inside})) <= 0.05 * r.devices_est
        for share, v in ((0.5, r.ir_p50), (0.95, r.ir_p95)):
            assert not len(values) or abs(np.searchsorted(values, v) - share * len(values)) <= 0.02 * len(values) + 1


def test_layout_keeps_devices_and_days_in_few_files(spark, data_dir):
    packets = accepted(decode_store(read_store(spark, f"{data_dir}/sf0.01/telemetry_kv.parquet")))
    rows = layout.clustered(stage(packets, "test")).select("row_key", "imei", "timeIn", "tile").collect()
    assert len(rows) == packets.count()
    files = defaultdict(list)
    for r in rows:
        files[r.tile].append(r)
    n, mean = len(files), len(rows) / len(files)
    assert n >= 64 and max(map(len, files.values())) <= 3 * mean
    for of in (lambda r: r.imei, lambda r: None if r.timeIn is None else r.timeIn // 86400):
        values = [of(r) for r in rows if of(r) is not None]
        known = [[of(r) for r in f if of(r) is not None] for f in files.values()]
        spans = [(min(k), max(k)) for k in known if k]
        for value in set(values):
            covering = sum(low <= value <= high for low, high in spans)
            assert covering <= values.count(value) / len(rows) * n + 3 * math.sqrt(n)
    few = stage(spark.createDataFrame([(b"a", None, 5), (b"b", "x", None), (b"c", "x", 7)], "row_key binary, imei string, timeIn long"), "test")
    assert layout.clustered(few).select("tile").distinct().count() == 3
    assert layout.clustered(few.limit(0)).collect() == []
