"""How the resistance of single cells changes: tracked day by day with error bounds, and cut where it changed for good.

Both work on series of a device's slot.  Tracking follows most devices packet by packet; the
few that send a large share of all packets are split by day, and their busy days further, so no
task has to work through the whole history of a busy device.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.operators.fleet import utc_day
from packlens.operators.ordered import assign_buckets
from packlens.session import stage


@dataclass(frozen=True)
class CellDrift:
    """A cell's voltage is ``e`` - ``r`` * current, plus noise; ``e`` (mV) and ``r`` (milliohm) drift as random walks."""

    noise: float = 25.0
    e_drift: float = 0.05
    r_drift: float = 1e-6
    first_e: tuple[float, float] = (3300.0, 1e6)
    first_r: tuple[float, float] = (1.0, 100.0)


class Stretch:
    """What a stretch of measurements makes of any earlier state, for all slots of a device at once.

    A state is a mean and a covariance of (e, r).  ``a``, ``b`` and ``c`` give the state at
    the stretch's end from a known one at its start, and ``info`` and ``weight`` what the
    measurements tell about that start.  So stretches are computed side by side, and
    then applied one after the other.
    """

    def __init__(self, slots: int):
        self.a, self.b, self.c = np.tile(np.eye(2), (slots, 1, 1)), np.zeros((slots, 2)), np.zeros((slots, 2, 2))
        self.info, self.weight = np.zeros((slots, 2)), np.zeros((slots, 2, 2))

    def measure(self, slots: np.ndarray, seconds: np.ndarray, amperes: float, volts: np.ndarray, drift: CellDrift) -> None:
        """One more measurement of ``slots``, ``seconds`` after their last."""
        a, b, c = self.a[slots], self.b[slots], self.c[slots]
        c = c + seconds[:, None, None] * np.diag([drift.e_drift, drift.r_drift])
        h = np.array([1.0, -amperes])
        seen, gain = h @ a, c @ h
        spread = gain @ h + drift.noise
        off = volts - b @ h
        self.info[slots] += seen * (off / spread)[:, None]
        self.weight[slots] += seen[:, :, None] * (seen / spread[:, None])[:, None]
        gain /= spread[:, None]
        self.a[slots] = a - gain[:, :, None] * seen[:, None]
        self.b[slots] = b + gain * off[:, None]
        self.c[slots] = c - gain[:, :, None] * (h @ c)[:, None]

    def numbers(self) -> np.ndarray:
        parts = (self.a, self.b, self.c, self.info, self.weight)
        return np.concatenate([p.reshape(len(p), -1) for p in parts], axis=1)


def after_stretch(mean: np.ndarray, cov: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states after the stretches whose ``numbers`` are given, from those just before."""
    a, b, c, info, weight = np.split(numbers, [4, 6, 10, 12], axis=1)
    a, c, weight = (m.reshape(-1, 2, 2) for m in (a, c, weight))
    through = a @ np.linalg.inv(np.eye(2) + cov @ weight)
    return (through @ (mean + np.einsum("sij,sj->si", cov, info))[:, :, None])[:, :, 0] + b, through @ cov @ a.transpose(0, 2, 1) + c


class Track:
    """The states of a device's slots, followed from measurement to measurement."""

    def __init__(self, drift: CellDrift):
        self.drift = drift
        self.mean, self.cov = np.zeros((0, 2)), np.zeros((0, 2, 2))
        self.last, self.today = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.known = np.zeros(0, dtype=bool)

    def widen(self, slots: int) -> None:
        """Makes room for ``slots`` slots in all."""
        new = max(slots - len(self.known), 0)
        self.mean = np.concatenate([self.mean, np.tile([self.drift.first_e[0], self.drift.first_r[0]], (new, 1))])
        self.cov = np.concatenate([self.cov, np.tile(np.diag([self.drift.first_e[1], self.drift.first_r[1]]), (new, 1, 1))])
        self.last, self.today, self.known = (np.append(x, np.zeros(new, dtype=x.dtype)) for x in (self.last, self.today, self.known))

    def measure(self, slots: np.ndarray, time: int, amperes: float, volts: np.ndarray) -> None:
        """One more measurement of ``slots``."""
        seconds = np.where(self.known[slots], time - self.last[slots], 0)
        cov = self.cov[slots] + seconds[:, None, None] * np.diag([self.drift.e_drift, self.drift.r_drift])
        h = np.array([1.0, -amperes])
        seen = cov @ h
        gain = seen / (seen @ h + self.drift.noise)[:, None]
        mean = self.mean[slots]
        self.mean[slots] = mean + gain * (volts - mean @ h)[:, None]
        self.cov[slots] = cov - gain[:, :, None] * seen[:, None]
        self.last[slots], self.known[slots] = time, True
        self.today[slots] += 1

    def end_day(self, day: int) -> list[np.ndarray]:
        """Slot, day, measurements, resistance and its variance of the slots measured that day."""
        slots = np.flatnonzero(self.today)
        count = self.today[slots]
        self.today[:] = 0
        return [slots, np.full(len(slots), day), count, self.mean[slots, 1], self.cov[slots, 1, 1]]


_STRETCH = "imei string, day date, part bigint, slot int, first bigint, last bigint, measurements bigint, numbers array<double>"
_TRACK = "imei string, slot int, day date, measurements bigint, r_mohm double, r_sd double"


def _tracked(imei: str | None, slots, days, counts, r, variance) -> dict[str, pa.Array]:
    """The columns of ``_TRACK``."""
    return {
        "imei": pa.array([imei] * len(slots), pa.string()), "slot": pa.array(slots, pa.int32()), "day": pa.array(days, pa.int32()).cast(pa.date32()),
        "measurements": pa.array(counts, pa.int64()), "r_mohm": pa.array(r), "r_sd": pa.array(np.sqrt(variance))}


def _track(valid_above_mv: int, drift: CellDrift):
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Follows a device whose packets come in the order of their times, a batch of them in memory at once."""
        imei, track, today = key[0].as_py(), Track(drift), 0
        for batch in batches:
            day = batch.column("day").cast(pa.int32()).to_numpy()
            time, current = batch.column("timeIn").to_numpy(), batch.column("current").to_numpy()
            edges, values = batch.column("volt").offsets.to_numpy(), batch.column("volt").values.to_numpy()
            track.widen(int(np.diff(edges).max()))
            ended = []
            for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
                if day[i] != today:
                    ended.append(track.end_day(today))
                    today = day[i]
                slots = np.flatnonzero(values[lo:hi] > valid_above_mv)
                track.measure(slots, time[i], current[i] / 10, values[lo:hi][slots].astype(float))
            if ended:
                yield pa.RecordBatch.from_pydict(_tracked(imei, *map(np.concatenate, zip(*ended))))
        yield pa.RecordBatch.from_pydict(_tracked(imei, *track.end_day(today)))

    return run


def _stretches(valid_above_mv: int, drift: CellDrift):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        time, current = table.column("timeIn").to_numpy(), table.column("current").to_numpy()
        lists = table.column("volt").combine_chunks()
        edges = lists.offsets.to_numpy()
        volts = np.split(lists.values.to_numpy(), edges[1:-1])
        width = int(np.diff(edges).max())
        stretch, count = Stretch(width), np.zeros(width, dtype=np.int64)
        first, last = np.zeros(width, dtype=np.int64), np.zeros(width, dtype=np.int64)
        for i in np.argsort(time, kind="stable").tolist():
            slots = np.flatnonzero(volts[i] > valid_above_mv)
            first[slots] = np.where(count[slots] == 0, time[i], first[slots])
            # Drift before the stretch's first measurement belongs to the gap between stretches.
            seconds = np.where(count[slots] == 0, 0, time[i] - last[slots])
            stretch.measure(slots, seconds.astype(float), current[i] / 10, volts[i][slots].astype(float), drift)
            count[slots] += 1
            last[slots] = time[i]
        used = np.flatnonzero(count)
        same = lambda value, kind: pa.array([value.as_py()] * len(used), kind)
        return pa.table({
            "imei": same(key[0], pa.string()), "day": same(key[1], pa.date32()), "part": same(key[2], pa.int64()), "slot": pa.array(used.astype(np.int32)),
            "first": first[used], "last": last[used], "measurements": count[used], "numbers": pa.array(list(stretch.numbers()[used]), pa.list_(pa.float64()))})

    return run


def _follow(drift: CellDrift):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("day", "ascending"), ("part", "ascending"), ("slot", "ascending")])
        slot, first, last, count = (table.column(c).to_numpy() for c in ("slot", "first", "last", "measurements"))
        numbers = np.array(table.column("numbers").to_pylist())
        day = table.column("day").cast(pa.int32()).to_numpy()
        part, width = table.column("part").to_numpy(), slot.max() + 1
        mean = np.tile([drift.first_e[0], drift.first_r[0]], (width, 1))
        cov = np.tile(np.diag([drift.first_e[1], drift.first_r[1]]), (width, 1, 1))
        seen, total = np.full(width, -1, dtype=np.int64), np.zeros(width, dtype=np.int64)
        known = np.zeros(width, dtype=bool)
        tracked = {}
        edges = np.flatnonzero(np.append(True, (day[1:] != day[:-1]) | (part[1:] != part[:-1])))
        for lo, hi in zip(edges, np.append(edges[1:], len(slot))):
            s = slot[lo:hi]
            gap = np.where(known[s], first[lo:hi] - seen[s], 0)[:, None, None] * np.diag([drift.e_drift, drift.r_drift])
            mean[s], cov[s] = after_stretch(mean[s], cov[s] + gap, numbers[lo:hi])
            if lo == 0 or day[lo] != day[lo - 1]:
                total[:] = 0
            total[s] += count[lo:hi]
            seen[s], known[s] = last[lo:hi], True
            tracked |= {(i, int(day[lo])): (n, r, v) for i, n, r, v in zip(s.tolist(), total[s].tolist(), mean[s, 1].tolist(), cov[s, 1, 1].tolist())}
        return pa.table(_tracked(key[0].as_py(), *zip(*tracked), *zip(*tracked.values())))

    return run


def track_resistance(kept: DataFrame, valid_above_mv: int = 200, rows_per_part: int = 100_000, drift: CellDrift = CellDrift(),
                     rows_in_order: int = 1000) -> DataFrame:
    """Each slot's resistance at the end of every day with measurements, by a Kalman filter over all before.

    ``kept`` is a staged table with ``imei, timeIn, current, volt``; packets without a time or
    a current are left out.  Returns ``imei, slot, day, measurements, r_mohm, r_sd``.

    A device's packets are sent to one task and filtered there in order, unless it has more than ``rows_in_order``
    and more than a thousandth of all packets.  So there are never more than a thousand such busy devices.
    The filter is linear, so each day of a busy device is first reduced by itself, in parts if it has many packets, to
    what it does to any state before it; then the days, one row per slot each, are applied in order.
    """
    usable = kept.where("timeIn is not null and current is not null").select(
        "imei", utc_day(F.col("timeIn")).alias("day"), "timeIn", "current",
        F.transform("volt", lambda v: F.coalesce(v, F.lit(0))).alias("volt"))
    usable = usable.where("day is not null").where(F.exists("volt", lambda v: v > valid_above_mv))
    most = max(rows_in_order, kept.count() // 1000)
    busy = F.broadcast(kept.groupBy("imei").count().where(F.col("count") > most).select("imei"))

    in_order = usable.join(busy, "imei", "left_anti").repartition("imei").sortWithinPartitions("imei", "timeIn")
    tracked = in_order.groupBy("imei").applyInArrow(_track(valid_above_mv, drift), _TRACK)

    parts = assign_buckets(usable.join(busy, "imei", "left_semi"), ["imei", "day"], "timeIn", rows_per_part)
    parts = parts.select(*usable.columns, F.col("_bucket").alias("part"))
    days = parts.groupBy("imei", "day", "part").applyInArrow(_stretches(valid_above_mv, drift), _STRETCH)
    return tracked.unionByName(days.groupBy("imei").applyInArrow(_follow(drift), _TRACK))


def medians(samples: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of each group of a staged table, as ``median``, for groups of any size.

    An approximate quantile on either side brackets the middle; only the few
    values in between are gathered.
    """
    bracket = F.percentile_approx(value, [0.499, 0.501], 10_000)
    near = samples.groupBy(*keys).agg(F.count(value).alias("_n"), bracket.alias("_b")).where("_n > 0")
    v, low, high = F.col(value), F.col("_b")[0], F.col("_b")[1]
    inside = samples.join(near, keys).groupBy(*keys).agg(
        F.max("_n").alias("_n"), F.count_if(v < low).alias("_below"), F.sort_array(F.collect_list(F.when((v >= low) & (v <= high), v))).alias("_in"))
    middle = lambda rank: F.get("_in", (F.floor(rank) - F.col("_below")).cast("int"))
    return inside.select(*keys, ((middle((F.col("_n") - 1) / 2) + middle(F.col("_n") / 2)) / 2).alias("median"))


def best_cuts(values: np.ndarray) -> list[int]:
    """Where to cut a series so that squared deviations from each run's mean plus a penalty per cut are least.

    The penalty is 3 s² ln n, with s² from the differences of neighbouring values.  Of
    equal sums the fewest cuts win, then the earliest.  Returns the first index after each cut.
    """
    n = len(values)
    if n < 2:
        return []
    penalty = 3 * (np.diff(values) ** 2).sum() / (2 * (n - 1)) * np.log(n)
    x = values - values.mean()
    total, square = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    slack = 1e-9 * square[-1]
    cost, cuts = np.zeros(n + 1), [[]] * (n + 1)
    cost[0] = -penalty
    # Starts of a last run that can still be best; one that is worse without a further cut never is again.
    starts = np.array([0])
    for end in range(1, n + 1):
        run = square[end] - square[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        sums = cost[starts] + np.maximum(run, 0) + penalty
        least = sums.min()
        best = [cuts[s] + [s] * (s > 0) for s in starts[sums <= least + slack].tolist()]
        cost[end], cuts[end] = least, min(best, key=lambda c: (len(c), c))
        starts = np.append(starts[sums - penalty <= least + slack], end)
    return cuts[n]


_CUTS = "imei string, slot int, day date, ir_before double, ir_after double, days_before int, days_after int"


def _cut_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for imei, slot, series in zip(*(batch.column(c).to_pylist() for c in ("imei", "slot", "series"))):
            values = np.array([p["median"] for p in series])
            edges = [0, *best_cuts(values), len(values)]
            for before, at, after in zip(edges, edges[1:], edges[2:]):
                rows.append((imei, slot, series[at]["day"], values[before:at].mean(), values[at:after].mean(), at - before, after - at))
        kinds = [pa.string(), pa.int32(), pa.date32(), pa.float64(), pa.float64(), pa.int32(), pa.int32()]
        names = [c.split()[0] for c in _CUTS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def change_points(samples: DataFrame) -> DataFrame:
    """Days on which a cell's resistance changed for good: one row per cut of its series of daily medians.

    ``samples`` needs ``imei, slot, timeIn, ir``.  A series has one value per day with samples, so it stays
    short.  Returns ``imei, slot, day`` (the first after the cut) and the means and lengths of the runs before and after.
    """
    daily = stage(samples.select("imei", "slot", utc_day(F.col("timeIn")).alias("day"), "ir").where("day is not null"), "resistance-samples")
    series = medians(daily, ["imei", "slot", "day"], "ir").groupBy("imei", "slot").agg(F.sort_array(F.collect_list(F.struct("day", "median"))).alias("series"))
    return series.where(F.size("series") > 1).mapInArrow(_cut_series, _CUTS)
