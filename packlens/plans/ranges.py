"""The report computed one time range at a time, resumable after a stop.

A range [t0, t1) reads its own kept packets plus each device's last
``step`` kept packets before t0 (a top-k per device, limited before the
shuffle), so its rows equal those of the full report.  Rows go to a report
table partitioned by range: rerunning a range replaces its partition.  Each
finished range is recorded in a small log, and a restart skips the ranges
found there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import ReportParams
from packlens.operators.features import REPORT_COLUMNS, REPORT_SCHEMA, with_cell_arrays, with_statistics
from packlens.plans.report import DEVICE_ORDER, with_earlier_packet
from packlens.session import stage


_LOG = "t0 bigint, t1 bigint, run string"


def range_report(kept: DataFrame, t0: int, t1: int, params: ReportParams = ReportParams()) -> DataFrame:
    """Report rows of the kept packets with t0 <= timeIn < t1, their earlier packets taken from before t0."""
    time = F.col("timeIn")
    own = kept.where((time >= t0) & (time < t1)).withColumn("_in_range", F.lit(True))
    last_first = Window.partitionBy("imei").orderBy(*[F.col(c).desc_nulls_last() for c in DEVICE_ORDER])
    before = (
        kept.where((time < t0) | time.isNull())
        .withColumn("_r", F.row_number().over(last_first))
        .where(F.col("_r") <= params.step)
        .drop("_r")
        .withColumn("_in_range", F.lit(False))
    )
    features = with_cell_arrays(with_earlier_packet(own.unionByName(before), params), params)
    return with_statistics(features, params).where(F.col("_in_range")).select(*REPORT_COLUMNS)


class RangeRunner:
    """Runs the report range by range into ``root``/report, logging finished ranges in ``root``/finished."""

    def __init__(self, spark: SparkSession, root: str, params: ReportParams = ReportParams()):
        self.spark, self.root, self.params = spark, root.rstrip("/"), params

    @property
    def report_path(self) -> str:
        return f"{self.root}/report"

    @property
    def log_path(self) -> str:
        return f"{self.root}/finished"

    def finished(self) -> set[tuple[int, int]]:
        """Ranges recorded as finished (a handful of rows: one per range)."""
        self.spark.createDataFrame([], _LOG).write.mode("ignore").parquet(self.log_path)
        rows = self.spark.read.schema(_LOG).parquet(self.log_path).select("t0", "t1").distinct().collect()
        return {(r["t0"], r["t1"]) for r in rows}

    def run(self, kept: DataFrame, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Computes every range not yet finished, in order; returns the ranges it ran."""
        done = self.finished()
        ran = []
        for t0, t1 in ranges:
            if (t0, t1) in done:
                continue
            self.run_range(kept, t0, t1)
            ran.append((t0, t1))
        return ran

    def run_range(self, kept: DataFrame, t0: int, t1: int) -> None:
        rows = range_report(kept, t0, t1, self.params).withColumn("range_start", F.lit(t0).cast("bigint"))
        (
            rows.write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy("range_start")
            .parquet(self.report_path)
        )
        log = self.spark.createDataFrame([(t0, t1, uuid.uuid4().hex)], _LOG)
        log.coalesce(1).write.mode("append").parquet(self.log_path)

    def report(self) -> DataFrame:
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self.report_path).select(*REPORT_COLUMNS)


def staged_kept(kept: DataFrame) -> DataFrame:
    """Kept packets written once so every range reads files, not the whole decode."""
    return stage(kept, "range-kept-packets")
