"""Streaming jobs over the gateway feed.

Each job reads the feed as a stream of files with a declared schema and
processes every micro-batch with ``foreachBatch``.  There are three kinds:

* Counters merge from parts: a batch appends what its own messages add up to,
  and the result merges all batches' parts.  A batch reads nothing but itself.
* States of one row per device are taken over from the batch before, brought up
  to date and written anew; the newest batch holds the state.
* Windows, gaps and reports depend on other packets.  A batch appends its
  packets to a log, partitioned so that it reads back only the days or device
  groups it touches, recomputes what its packets can change, and appends that
  as a new version of those keys.  The result is the newest version of each.

Appends are written once per attempt into their own folder, and readers keep
one attempt per batch, so a batch replayed after a failure adds nothing.  The
stream's checkpoint records finished batches, so a restart neither loses
nor repeats input.

A batch that is read more than once is staged as a table, not cached: a task reads a
cached part whole, and that part grows with the files of the feed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packlens.config import ReportParams
from packlens.functions.payload import PACKET_COLUMNS
from packlens.operators.features import REPORT_COLUMNS, with_cell_arrays, with_statistics
from packlens.operators.ordered import with_earlier
from packlens.plans import feed as FP
from packlens.session import stage
from packlens.sources.feed import read_feed_stream

IDENTITY = ["imei", "timeIn", "seq"]
# Devices are logged in this many groups, so that a batch reads back only the groups it touches.
DEVICE_GROUPS = 32
# Stands for a missing time, which sorts before all others.
_NO_TIME = -(2**62)


class BatchLog:
    """An append-only table of micro-batch outputs under ``root``/``name``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/{name}"

    def append(self, df: DataFrame, batch_id: int, partition_by: str | None = None) -> None:
        attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        # Rebalancing gives each partition few files, and splits large ones over several tasks.
        writer = df.hint("rebalance", F.col(partition_by)).write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{self.path}/batch={batch_id}/attempt={attempt}")

    def read(self, where: Column | None = None, columns: T.StructType | None = None) -> DataFrame:
        """All rows of committed batches, one attempt per batch; ``where`` selects partitions to read.

        With ``columns``, the log may still be missing or hold no rows.
        """
        reader = self.spark.read
        if columns is not None:
            schema = T.StructType([*columns.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch", "attempt").parquet(self.path)
            reader = reader.schema(schema)
        rows = reader.parquet(self.path)
        if where is not None:
            rows = rows.where(where)
        newest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        return rows.join(newest, on=["batch", "attempt"], how="left_semi").drop("attempt")

    def state(self, columns: T.StructType, before: int | None = None) -> DataFrame:
        """The rows of the newest batch, or of the newest one before batch ``before``."""
        rows = self.read(None if before is None else F.col("batch") < before, columns)
        newest = rows.agg(F.max("batch")).first()[0]
        return rows.where(F.col("batch") == F.lit(newest)).drop("batch")


def newest_per_key(log: DataFrame, key: str = "_key") -> DataFrame:
    """Rows of the newest batch of each key (one aggregation and a semi-join on key and batch)."""
    newest = log.groupBy(key).agg(F.max("batch").alias("batch"))
    return log.join(newest, on=[key, "batch"], how="left_semi")


def _key(*cols: str):
    """A non-null text key of the given columns (nulls included), for grouping versions."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def run_stream(spark: SparkSession, feed_path: str, checkpoint: str, handler: Callable[[DataFrame, int], None],
               params: ReportParams = ReportParams(), files_per_batch: int | None = None) -> None:
    """Runs the feed stream until the available input is processed, calling ``handler`` per batch."""
    stream = FP.decode_feed(read_feed_stream(spark, feed_path, files_per_batch=files_per_batch), params)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _dedup_first(messages: DataFrame, keys: list[str]) -> DataFrame:
    """The earliest message (received_at, then feed_id) of each key."""
    first = Window.partitionBy(*keys).orderBy("received_at", "feed_id")
    return messages.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")


class FeedStreams:
    """The streaming jobs, sharing one output folder ``root``."""

    def __init__(self, spark: SparkSession, feed_path: str, root: str, params: ReportParams = ReportParams(),
                 files_per_batch: int | None = None):
        self.spark, self.feed_path, self.root, self.params = spark, feed_path, root.rstrip("/"), params
        self.files_per_batch = files_per_batch

    def _log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, self.root, name)

    def _run(self, name: str, handler) -> None:
        run_stream(self.spark, self.feed_path, f"{self.root}/_checkpoints/{name}", handler, self.params, self.files_per_batch)

    def _quarantine(self, name: str, batch: DataFrame, batch_id: int) -> None:
        self._log(f"{name}_quarantine").append(FP.quarantine(batch), batch_id)

    def _read_back(self, log: BatchLog, batch: DataFrame, partition: str, where: Column | None = None) -> DataFrame:
        """The log's rows in the partitions that ``batch`` touches: a few days, or groups of a fixed number."""
        touched = [r[0] for r in batch.select(partition).distinct().collect()]
        wanted = F.col(partition).isin([t for t in touched if t is not None])
        return log.read(wanted if where is None else wanted & where, batch.schema).drop("batch")

    # -- merged from parts ---------------------------------------------------------------

    def packet_ingest(self) -> DataFrame:
        """Each packet's earliest message and its number of copies.

        The table ``packet_ingest`` gets each packet once.  Messages that deliver it
        again in a later batch go to a table of their own, which adds to the copies and
        may hold an earlier message.
        """
        name = "packet_ingest"
        packets, again = self._log(name), self._log(f"{name}_redelivered")

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = stage(batch.select("feed_id", "received_at", "gateway", *PACKET_COLUMNS, "reason"), name)
            self._quarantine(name, batch, batch_id)
            firsts = stage(FP.first_copies(batch).withColumn("day", F.floor(F.col("timeIn") / 86400)), name)
            # What an unfinished attempt at this batch wrote does not count.
            known = self._read_back(packets, firsts, "day", F.col("batch") < batch_id).select(*FP.IDENTITY)
            again.append(firsts.join(known, FP.IDENTITY, "left_semi").select(*FP.INGEST_COLUMNS), batch_id)
            packets.append(firsts.join(known, FP.IDENTITY, "left_anti").select(*FP.INGEST_COLUMNS, "day"), batch_id, partition_by="day")

        self._run(name, handle)
        both = [log.read(columns=FP.INGEST_SCHEMA).select(*FP.INGEST_COLUMNS) for log in (packets, again)]
        return FP.merge_copies(both[0].unionByName(both[1]))

    def rejects_by_reason(self) -> DataFrame:
        name = "rejects_by_reason"

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = stage(FP.quarantine(batch), name)
            self._quarantine(name, batch, batch_id)
            self._log(name).append(
                batch.groupBy("reason").agg(
                    F.count(F.lit(1)).alias("rejects"), F.min("received_at").alias("first"), F.max("received_at").alias("last")),
                batch_id)

        self._run(name, handle)
        return self._log(name).read().groupBy("reason").agg(
            F.sum("rejects").alias("rejects"), F.min("first").alias("first_received_at"), F.max("last").alias("last_received_at"))

    def late_packet_counts(self, late_after_s: int = 1800) -> DataFrame:
        name = "late_packet_counts"

        def handle(batch: DataFrame, batch_id: int) -> None:
            late = F.col("reason").isNull() & (F.unix_micros("received_at") / 1_000_000 - F.col("timeIn") > late_after_s)
            self._log(name).append(
                batch.groupBy("gateway", F.date_trunc("hour", "received_at").alias("hour"))
                .agg(F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late")),
                batch_id)

        self._run(name, handle)
        return self._log(name).read().groupBy("gateway", "hour").agg(F.sum("messages").alias("messages"), F.sum("late").alias("late"))

    def latest_packet_per_device(self) -> DataFrame:
        name = "latest_packet_per_device"
        cols = ["imei", "timeIn", "seq", "current", "soc", "sumVolt", "feed_id", "received_at"]
        # The greatest time and sequence number; of copies the one received first.
        order = F.struct("timeIn", "seq", -F.unix_micros("received_at"), -F.col("feed_id"))
        latest = lambda rows: rows.groupBy("imei").agg(F.max_by(F.struct(*cols), order).alias("m")).select("m.*")

        columns = T.StructType([f for c in cols for f in FP.INGEST_SCHEMA.fields if f.name == c])

        def handle(batch: DataFrame, batch_id: int) -> None:
            before = self._log(name).state(columns, before=batch_id).select(*cols)
            self._log(name).append(latest(before.unionByName(self._cell_messages(batch).select(*cols))), batch_id)

        self._run(name, handle)
        return self._log(name).state(columns).select(*cols)

    def live_silence_alerts(self, silent_after_s: int = 7200) -> DataFrame:
        """Devices that are silent now: imei, last_time_in, silent_s.

        The newest arrival of any message tells what time it is, so an alert needs no
        packet of the silent device itself.  The table ``live_silence_alerts_events``
        tells when alerts began and ended.
        """
        name = "live_silence_alerts"
        columns = T.StructType([T.StructField("imei", T.StringType()), T.StructField("last_time_in", T.LongType()),
                                T.StructField("now", T.LongType()), T.StructField("is_silent", T.BooleanType())])

        def handle(batch: DataFrame, batch_id: int) -> None:
            before = self._log(name).state(columns, before=batch_id)
            counts = F.col("reason").isNull() & F.col("imei").isNotNull() & F.col("timeIn").isNotNull()
            # Messages that name no device still tell the time; they share the row without an imei.
            heard = batch.select(F.when(counts, F.col("imei")).alias("imei"), F.when(counts, F.col("timeIn")).alias("last_time_in"),
                                 F.floor(F.unix_micros("received_at") / 1_000_000).alias("now"))
            times = stage(before.select("imei", "last_time_in", "now", "is_silent").unionByName(heard, allowMissingColumns=True).groupBy("imei").agg(
                F.max("last_time_in").alias("last_time_in"), F.max("now").alias("now"), F.max("is_silent").alias("was_silent")), name)
            silent = F.col("now") - F.col("last_time_in") > silent_after_s
            state = times.withColumn("now", F.lit(times.agg(F.max("now")).first()[0]).cast("bigint")).withColumn("is_silent", F.coalesce(silent, F.lit(False)))
            changed = state.where(F.col("is_silent") != F.coalesce("was_silent", F.lit(False)))
            self._log(f"{name}_events").append(changed.select("imei", "is_silent", "now", "last_time_in"), batch_id)
            self._log(name).append(state.select("imei", "last_time_in", "now", "is_silent"), batch_id)

        self._run(name, handle)
        return self._log(name).state(columns).where("is_silent").select("imei", "last_time_in", (F.col("now") - F.col("last_time_in")).alias("silent_s"))

    # -- recomputed from the log -----------------------------------------------------------

    def _cell_messages(self, messages: DataFrame) -> DataFrame:
        return messages.where(F.col("reason").isNull() & (F.col("type") == F.lit(self.params.packet_type)))

    def device_power_windows(self, window_s: int = 600) -> DataFrame:
        """Windows must divide a day, the unit in which packets are logged."""
        name = "device_power_windows"
        start = (F.floor(F.col("timeIn") / window_s) * window_s).cast("bigint")

        def handle(batch: DataFrame, batch_id: int) -> None:
            valid = F.filter(F.col("volt"), lambda v: v > F.lit(self.params.valid_above_mv))
            power = F.aggregate(valid, F.lit(0.0), lambda acc, v: acc + v.cast("double") * F.col("current") / 10000) / 1000
            rows = stage(self._cell_messages(batch).where("timeIn is not null").select(
                *IDENTITY, "received_at", "feed_id", start.alias("w"), power.alias("p"), F.floor(F.col("timeIn") / 86400).alias("day")), name)
            log = self._log(f"{name}_packets")
            log.append(rows, batch_id, partition_by="day")
            touched = rows.select("imei", "w").distinct()
            packets = _dedup_first(self._read_back(log, rows, "day").join(touched, ["imei", "w"], "left_semi"), IDENTITY)
            self._log(name).append(
                packets.groupBy("imei", "w")
                .agg(F.count(F.lit(1)).alias("packets"), F.avg("p").alias("avg_power_kw"), F.max("p").alias("max_power_kw"))
                .select("imei", F.timestamp_seconds("w").alias("window_start"), "packets", "avg_power_kw", "max_power_kw",
                        _key("imei", "w").alias("_key")),
                batch_id)

        self._run(name, handle)
        return newest_per_key(self._log(name).read()).select("imei", "window_start", "packets", "avg_power_kw", "max_power_kw")

    def _changed_history(self, name: str, packets: DataFrame, batch_id: int, before: int) -> DataFrame:
        """Logs a batch's ``packets``, a staged table; returns each touched device's history from its earliest new packet on.

        The ``before`` packets ahead of that one come along with ``is_context``
        true.  Copies are dropped.  The result is a staged table.
        """
        # Packets without an imei count as one device.
        packets = packets.withColumn("_device", F.coalesce("imei", F.lit("")))
        packets = packets.withColumn("device_group", F.pmod(F.xxhash64("_device"), F.lit(DEVICE_GROUPS)))
        log = self._log(f"{name}_packets")
        log.append(packets, batch_id, partition_by="device_group")
        time_in = F.coalesce("timeIn", F.lit(_NO_TIME))
        first = packets.groupBy("_device").agg(F.min(time_in).alias("_first"))
        history = self._read_back(log, packets, "device_group").join(first, "_device").withColumn("is_context", time_in < F.col("_first"))
        last_first = Window.partitionBy("_device").orderBy(F.col("timeIn").desc(), F.col("seq").desc())
        context = history.where("is_context").withColumn("_r", F.dense_rank().over(last_first)).where(F.col("_r") <= before).drop("_r")
        return stage(_dedup_first(history.where("not is_context").unionByName(context), IDENTITY).drop("_first", "_device", "device_group"), name)

    def device_silence_alerts(self, silent_after_s: int = 7200) -> DataFrame:
        name = "device_silence_alerts"

        def handle(batch: DataFrame, batch_id: int) -> None:
            times = stage(batch.where("reason is null and imei is not null and timeIn is not null").select(*IDENTITY, "received_at", "feed_id"), name)
            changed = self._changed_history(name, times, batch_id, before=1)
            prev = with_earlier(changed, keys=["imei"], order=["timeIn", "seq"], offset=1, carry=["timeIn"],
                                time_col="timeIn", rows_per_bucket=self.params.rows_per_bucket, name="prev")
            # One version per packet, so that a late packet withdraws the gap that it fills.
            self._log(name).append(
                prev.where("not is_context").select("imei", F.col("prev.timeIn").alias("silent_from"), F.col("timeIn").alias("silent_to"),
                                                    _key(*IDENTITY).alias("_key")),
                batch_id)

        self._run(name, handle)
        gap = F.col("silent_to") - F.col("silent_from")
        return newest_per_key(self._log(name).read()).select("imei", "silent_from", "silent_to", gap.alias("gap_s")).where(
            F.col("gap_s") > silent_after_s)

    def _follow_report(self, name: str, columns: list[Column | str]) -> DataFrame:
        """Keeps ``columns`` of every packet's report row current, ``volt`` included in what they may use."""
        logged = [c for c in REPORT_COLUMNS if c in PACKET_COLUMNS] + ["volt", "feed_id", "received_at"]

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = stage(batch.select(*logged, "gateway", "reason"), name)
            self._quarantine(name, batch, batch_id)
            changed = self._changed_history(name, self._cell_messages(batch).select(*logged), batch_id, before=self.params.step)
            ordered = with_earlier(changed, keys=["imei"], order=["timeIn", "seq", "feed_id"], offset=self.params.step,
                                   carry=["current", "volt"], time_col="timeIn", rows_per_bucket=self.params.rows_per_bucket)
            report = with_statistics(with_cell_arrays(ordered.where("not is_context"), self.params), self.params)
            self._log(name).append(report.select(*columns, _key(*IDENTITY).alias("_key")), batch_id)

        self._run(name, handle)
        return newest_per_key(self._log(name).read()).drop("_key", "batch")

    def pack_report(self) -> DataFrame:
        return self._follow_report("pack_report", [c for c in REPORT_COLUMNS if c != "row_key"] + ["feed_id"])

    def report_alerts(self, spread_mv: int = 100, resistance_mohm: float = 50.0) -> DataFrame:
        """Packets whose valid cells spread, or whose mean resistance rises, to a threshold or beyond.

        Resistance means nothing, and raises no alert, in a device's first packets and without current.
        """
        valid = F.filter("volt", lambda v: v > self.params.valid_above_mv)
        spread = F.when(F.size(valid) > 1, F.array_max(valid) - F.array_min(valid))
        resistance = F.when(~F.col("isWarmup") & (F.col("current") != 0), F.col("IRAvg"))
        rows = self._follow_report("report_alerts", [*IDENTITY, "feed_id", spread.alias("spread_mv"), resistance.alias("ir_avg")])
        wide = F.coalesce(F.col("spread_mv") >= spread_mv, F.lit(False))
        high = F.coalesce(F.col("ir_avg") >= resistance_mohm, F.lit(False))
        return rows.where(wide | high).withColumn("reason", F.when(wide & high, "both").when(wide, "spread").otherwise("resistance"))
