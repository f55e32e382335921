"""Per-slot cell arithmetic over array columns: one row per packet, no shuffle.

Notation: V[i] is the voltage of slot i (mV), I the pack current (0.1 A),
V'[i] the same slot of the device's earlier packet.  Every division is in
double.  Sums are left folds from 0.0 in slot order, so results do not depend
on how a task happens to add them up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad(volt: Column, width: int, fill: int) -> Column:
    """Right-pad an array with ``fill`` up to ``width`` elements."""
    missing = F.greatest(F.lit(width) - F.size(volt), F.lit(0))
    return F.concat(volt, F.array_repeat(F.lit(fill).cast("int"), missing))


def earlier_voltage(earlier_volt: Column, has_earlier: Column, i: Column, epsilon: float) -> Column:
    """V'[i]: epsilon without an earlier packet, 0 past its end, else its slot i."""
    return (
        F.when(~has_earlier, F.lit(epsilon))
        .when(i >= F.size(earlier_volt), F.lit(0.0))
        .otherwise(F.get(earlier_volt, i).cast("double"))
    )


def slot_resistance(earlier: Column, v: Column, divisor: Column) -> Column:
    """(V'[i] - V[i]) * 10 / divisor, in milliohm."""
    return (earlier - v) * 10 / divisor


def resistance(volt: Column, earlier_volt: Column, has_earlier: Column, current: Column,
               epsilon: float) -> Column:
    """IR[i] = (V'[i] - V[i]) * 10 / (I + epsilon), in milliohm, for every slot."""
    divisor = current.cast("double") + F.lit(epsilon)
    return F.transform(volt, lambda v, i: slot_resistance(earlier_voltage(earlier_volt, has_earlier, i, epsilon), v, divisor))


def resistance_by_delta(volt: Column, earlier_volt: Column, has_earlier: Column,
                        current: Column, earlier_current: Column) -> Column:
    """IRd[i] = (V'[i] - V[i]) * 10 / (I - I'); null without an earlier packet or change of current."""
    delta = current.cast("double") - earlier_current.cast("double")
    usable = has_earlier & (delta != 0)
    return F.transform(
        volt,
        lambda v, i: F.when(
            usable,
            (earlier_voltage(earlier_volt, F.lit(True), i, 0.0) - v) * 10 / delta,
        ),
    )


def current_limit(volt: Column, slot: int, max_current_a: float) -> Column:
    """Imax = V[slot] + max_current_a, with V[slot] = 0 when the pack is shorter."""
    return F.coalesce(F.get(volt, F.lit(slot)), F.lit(0)).cast("double") + F.lit(max_current_a)


def slot_power(v: Column, r: Column, limit: Column, headroom: Column) -> Column:
    """Imax * (V[i]/1000 + headroom * IR[i]/1000), in watts."""
    return limit * (v / 1000 + headroom * r / 1000)


def state_of_power(volt: Column, ir: Column, current: Column, limit: Column) -> Column:
    """SOP[i] = Imax * (V[i]/1000 + (Imax - I/10) * IR[i]/1000), in watts."""
    headroom = limit - current / 10
    return F.zip_with(volt, ir, lambda v, r: slot_power(v, r, limit, headroom))


def cells(volt: Column, valid_above_mv: int, **aligned: Column) -> Column:
    """Valid slots (V[i] > threshold) as structs of slot, volt and the aligned arrays' elements."""
    def one(v, i):
        fields = [i.alias("slot"), v.alias("volt")]
        fields += [F.get(arr, i).alias(name) for name, arr in aligned.items()]
        return F.struct(*fields)

    return F.filter(F.transform(volt, one), lambda c: c["volt"] > F.lit(valid_above_mv))


def fold_sum(arr: Column, value) -> Column:
    """Left fold from 0.0 of ``value(element)`` over an array."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, c: acc + value(c))


def mean(arr: Column, value) -> Column:
    """Mean of ``value`` over the elements, null for an empty array."""
    n = F.size(arr)
    return F.when(n > 0, fold_sum(arr, value) / n)


def population_std(arr: Column, value, avg: Column) -> Column:
    """Population standard deviation (two passes, divide by n), null for an empty array."""
    n = F.size(arr)
    return F.when(n > 0, F.sqrt(fold_sum(arr, lambda c: (value(c) - avg) * (value(c) - avg)) / n))


def text_max(values: Column) -> Column:
    """Greatest element when elements are compared as their decimal text."""
    return F.array_max(F.transform(values, lambda x: x.cast("string"))).cast("int")


def text_min(values: Column) -> Column:
    return F.array_min(F.transform(values, lambda x: x.cast("string"))).cast("int")


def tenths_to_whole(value: Column) -> Column:
    """0.1-unit integer to whole units, truncated toward zero."""
    return (value / 10).cast("int")
