"""Parameters of the per-packet report.

The defaults reproduce the classic report: a lag of five packets, a guard of
e**-9 both as the earlier voltage of a device's first packets and in the
divisor, a valid-cell threshold of 200 mV (exclusive), cell-data packets of
type '225', 500 cell slots and a fixed current limit of 150 A added to the
voltage of slot 499.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# e**-9 (about 1.2341e-4), the guard value of the classic report: it stands
# for the earlier voltage when a device has no earlier packet and is added to
# the divisor of the resistance formula.
EPSILON = math.exp(-9)


@dataclass(frozen=True)
class ReportParams:
    """Knobs of the report; every job takes one of these."""

    step: int = 5
    epsilon: float = EPSILON
    valid_above_mv: int = 200
    packet_type: str = "225"
    width: int = 500
    fill_mv: int = 0
    max_current_a: float = 150.0
    family: str = "c"
    qualifier: str = "value"
    # Ordered per-device steps keep a device in one window partition until it
    # has more packets than this; busier devices are cut into time buckets of
    # about this many packets, so no task sorts a hot device's whole history.
    rows_per_bucket: int = 200_000
    # Slot whose voltage the classic current limit adds, whatever the width.
    limit_slot: int = 499
