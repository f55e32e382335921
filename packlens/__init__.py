"""packlens: battery-pack telemetry analytics on Spark.

The library turns a dump of a wide-column telemetry store (row key, family,
qualifier, version, bytes) and a feed of gateway messages into typed packets,
follows every device's cell-data packets in order to estimate each cell's
internal resistance and state of power, and reports per packet how much power
the pack delivers and how evenly its cells behave.  Every step is a DataFrame
transformation made of built-in Spark expressions, so Catalyst can prune,
push down and plan it for any cluster size.
"""

from packlens.config import ReportParams

__all__ = ["ReportParams"]
