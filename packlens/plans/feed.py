"""Batch work on the gateway feed: ingest with quarantine, reconciliation with the store,
merging fed packets into the store and keeping the saved report current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packlens.config import ReportParams
from packlens.functions.numbers import INTEGER_PATTERN
from packlens.functions.payload import PACKET_COLUMNS, PACKET_SCHEMA, decode_payloads
from packlens.functions.rowkey import build_key
from packlens.operators.decode import decode_store
from packlens.operators.features import REPORT_COLUMNS, with_cell_arrays, with_statistics
from packlens.operators.fleet import utc_day
from packlens.operators.ordered import with_earlier, with_running_count
from packlens.session import stage

IDENTITY = ["imei", "type", "timeIn", "seq"]
INGEST_COLUMNS = [*PACKET_COLUMNS, "feed_id", "received_at", "gateway", "copies"]
INGEST_SCHEMA = T.StructType([
    *PACKET_SCHEMA.fields, T.StructField("feed_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("gateway", T.StringType()), T.StructField("copies", T.IntegerType())])


def decode_feed(feed: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Every message with its payload decoded like a store packet; empty or null payloads are missing."""
    return decode_payloads(
        feed, "payload", cell_type=params.packet_type, max_cells=params.width, valid_above_mv=params.valid_above_mv
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected messages: feed_id, reason, received_at and gateway."""
    return decoded.where(F.col("reason").isNotNull()).select("feed_id", "reason", "received_at", "gateway")


def first_copies(decoded: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per packet: the earliest message (received_at, then feed_id) of each identity and its copies.

    Messages whose imei, type, timeIn or seq is null stay single.  The group
    key is the identity, so copies of one packet meet in one partial
    aggregate per task and a packet delivered many times costs little.
    """
    acc = decoded.where(F.col("reason").isNull())
    complete = F.col("imei").isNotNull() & F.col("type").isNotNull() & F.col("timeIn").isNotNull() & F.col("seq").isNotNull()
    carried = ["received_at", "feed_id", *PACKET_COLUMNS, "gateway"] + (["payload"] if with_payload else [])
    grouped = (
        acc.withColumn("_single", F.when(~complete, F.col("feed_id")))
        .groupBy(*IDENTITY, "_single")
        .agg(F.min(F.struct(*carried)).alias("_m"), F.count(F.lit(1)).cast("int").alias("copies"))
    )
    # The identity comes from the group key, so that filters on it apply before messages are shuffled.
    cols = [F.col(c if c in IDENTITY else f"_m.{c}").alias(c) for c in carried]
    return grouped.select(*cols, "copies").select(*INGEST_COLUMNS, *(["payload"] if with_payload else []))


def merge_copies(parts: DataFrame) -> DataFrame:
    """Merges results of ``first_copies`` over separate messages into the one over all of them."""
    incomplete = F.when(F.greatest(*[F.col(c).isNull() for c in IDENTITY]), F.col("feed_id"))
    carried = ["received_at", "feed_id", *PACKET_COLUMNS, "gateway"]
    merged = parts.groupBy(*IDENTITY, incomplete.alias("_single")).agg(
        F.min(F.struct(*carried)).alias("_m"), F.sum("copies").cast("int").alias("copies"))
    return merged.select("_m.*", "copies").select(*INGEST_COLUMNS)


def write_ingested(packets: DataFrame, path: str) -> None:
    """Writes packets partitioned by UTC day of timeIn; partitions written again are replaced."""
    (
        packets.withColumn("day", utc_day(F.col("timeIn")))
        .repartitionByRange(packets.sparkSession.sparkContext.defaultParallelism, "day", "imei", "timeIn")
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("day")
        .parquet(path)
    )


def text_digest() -> Column:
    """Stands for the payload text where texts are only compared, so that they are not shuffled."""
    return F.unhex(F.sha2("payload", 256)).alias("digest")


def store_packets_by_identity(store: DataFrame, params: ReportParams = ReportParams(), carried: Sequence[str | Column] | None = None) -> DataFrame:
    """Accepted store packets with a complete identity; an identity under several keys keeps the greatest key.

    Besides the identity and ``row_key`` it returns the columns ``carried``, by default all others.
    """
    decoded = decode_store(store, params).where(F.col("reason").isNull())
    complete = decoded.where(F.col("imei").isNotNull() & F.col("type").isNotNull() & F.col("timeIn").isNotNull() & F.col("seq").isNotNull())
    if carried is None:
        carried = ["payload", *[c for c in PACKET_COLUMNS if c not in IDENTITY]]
    best = complete.groupBy(*IDENTITY).agg(F.max(F.struct("row_key", *carried)).alias("_m"))
    return best.select(*IDENTITY, "_m.*")


def reconcile(store: DataFrame, feed: DataFrame, t_from: int, t_to: int, params: ReportParams = ReportParams()) -> DataFrame:
    """Per identity with timeIn in [t_from, t_to]: store_only, feed_only, same or different payload text."""
    in_range = (F.col("timeIn") >= t_from) & (F.col("timeIn") <= t_to)
    s = store_packets_by_identity(store, params, [text_digest()]).where(in_range).select(*IDENTITY, F.col("digest").alias("_sp"))
    f = (
        first_copies(decode_feed(feed, params), with_payload=True)
        .where(in_range & F.col("imei").isNotNull() & F.col("type").isNotNull() & F.col("seq").isNotNull())
        .select(*IDENTITY, text_digest().alias("_fp"))
    )
    both = s.join(f, on=IDENTITY, how="full_outer")
    status = (
        F.when(F.col("_fp").isNull(), F.lit("store_only"))
        .when(F.col("_sp").isNull(), F.lit("feed_only"))
        .when(F.col("_sp") == F.col("_fp"), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return both.select(*IDENTITY, status.alias("status"))


def store_candidates(feed: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Each non-empty feed message as a store entry, keyed by its row key or one built from its header."""
    decoded = decode_feed(feed.where(F.col("payload").isNotNull() & (F.length("payload") > 0)), params)
    usable = (
        F.coalesce(F.col("imei").rlike(INTEGER_PATTERN), F.lit(False))
        & F.col("imei").try_cast("bigint").isNotNull()
        & F.coalesce(F.col("type").rlike(INTEGER_PATTERN), F.lit(False))
        & F.col("timeIn").isNotNull()
        & F.col("seq").isNotNull()
    )
    built = F.when(usable, build_key(F.col("imei").try_cast("bigint"), F.col("type").try_cast("bigint"), F.col("timeIn"), F.col("seq")))
    return decoded.select(
        "feed_id",
        "received_at",
        F.coalesce(F.col("row_key"), built).alias("row_key"),
        F.lit(params.family).alias("family"),
        F.lit(params.qualifier).alias("qualifier"),
        F.floor(F.unix_micros("received_at") / 1000).cast("bigint").alias("version_ts"),
        F.encode(F.col("payload"), "UTF-8").alias("value"),
    )


def merge_into_store(store: DataFrame, feed: DataFrame, params: ReportParams = ReportParams()) -> tuple[DataFrame, DataFrame]:
    """The store after adding fed packets as new versions, and the messages without a usable row key.

    A candidate is added unless the store, or an earlier message, already
    holds the same bytes under the same key: the first message per (key,
    bytes) survives an aggregation, then an anti-join drops what the store
    has.  Existing entries are never changed, so merging twice adds nothing.
    """
    cands = store_candidates(feed, params)
    no_key = cands.where(F.col("row_key").isNull()).select("feed_id", F.lit("no_row_key").alias("reason"))
    firsts = (
        cands.where(F.col("row_key").isNotNull())
        .groupBy("row_key", "value")
        .agg(F.min(F.struct("received_at", "feed_id", "version_ts")).alias("_m"))
        .select("row_key", "value", F.col("_m.version_ts").alias("version_ts"))
    )
    # Digests stand for the bytes, so that the stored packets themselves are not shuffled.
    digest = F.sha2("value", 256).alias("_digest")
    existing = store.where((F.col("family") == params.family) & (F.col("qualifier") == params.qualifier)).select("row_key", digest)
    new = firsts.select("*", digest).join(existing, on=["row_key", "_digest"], how="left_anti").select(
        "row_key", F.lit(params.family).alias("family"), F.lit(params.qualifier).alias("qualifier"), "version_ts", "value"
    )
    return store.distinct().unionByName(new), no_key


def stored_cell_packets(store: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """The store's cell-data packets, one per identity."""
    packets = store_packets_by_identity(store, params).where(F.col("type") == params.packet_type)
    return packets.select(*PACKET_COLUMNS, F.lit(0).alias("_src"))


def fed_cell_packets(feed: DataFrame, stored: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Cell-data packets that only the feed has: the earliest message of each identity."""
    packets = first_copies(decode_feed(feed, params)).where(F.col("type") == params.packet_type).dropna(subset=IDENTITY)
    return packets.select(*PACKET_COLUMNS, F.lit(1).alias("_src")).join(stored.select(*IDENTITY), on=IDENTITY, how="left_anti")


# A device's packets by time, then sequence number, then store before feed.
_ORDER = ["timeIn", "seq", "_src"]


def _report_rows(ordered: DataFrame, params: ReportParams) -> DataFrame:
    report = with_statistics(with_cell_arrays(ordered, params), params)
    return report.select(*[c for c in REPORT_COLUMNS if c != "row_key"])


def report_over(packets: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """The report over a staged table of cell-data packets, keyed by (imei, timeIn, seq)."""
    return _report_rows(with_earlier(
        packets, keys=["imei"], order=_ORDER, offset=params.step, carry=["current", "volt"],
        time_col="timeIn", rows_per_bucket=params.rows_per_bucket,
    ), params)


def refreshed_rows(stored: DataFrame, fed: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Report rows that fed packets add or change: their own and those of the ``step`` packets after each.

    Reads each touched device from its first fed packet on, and the ``step``
    packets before that; other devices are not computed.  Both inputs are
    staged tables.
    """
    joined = stored.join(fed.groupBy("imei").agg(F.min("timeIn").alias("_first")), "imei")
    last_first = Window.partitionBy("imei").orderBy(*[F.col(c).desc() for c in _ORDER])
    before = joined.where("timeIn < _first").withColumn("_r", F.row_number().over(last_first)).where(F.col("_r") <= params.step)
    history = joined.where("timeIn >= _first").drop("_first").unionByName(before.drop("_first", "_r")).unionByName(fed)
    history = stage(history.withColumn("_is_fed", F.col("_src") == 1), "touched-history")
    counted = stage(with_running_count(
        history, keys=["imei"], order=_ORDER, flag="_is_fed", time_col="timeIn",
        rows_per_bucket=params.rows_per_bucket, name="_fed",
    ), "touched-packets")
    ordered = with_earlier(
        counted, keys=["imei"], order=_ORDER, offset=params.step, carry=["current", "volt", "_fed", "_src"],
        time_col="timeIn", rows_per_bucket=params.rows_per_bucket,
    )
    # Fed packets from the earlier one to this one, both included, move what this one is compared with.
    fed_before = F.coalesce(F.col("earlier._fed") - F.col("earlier._src"), F.lit(0))
    return _report_rows(ordered.where(F.col("_fed") > fed_before), params)


REPORT_KEY = ["imei", "timeIn", "seq"]


def upsert(saved: DataFrame, fresh: DataFrame, keys: list[str] = REPORT_KEY) -> tuple[DataFrame, DataFrame]:
    """The saved table with fresh rows upserted by key, and the rows that changed or are new.

    Fresh rows are matched to saved rows by key (one equi-join); a row that
    equals its saved row in every column (nulls equal) is no change.  The
    others replace the saved row of their key or are inserted, so applying
    the same fresh rows again changes nothing.  ``fresh`` is read twice: pass a
    staged table.
    """
    cols = [c for c in fresh.columns if c not in keys]
    old = saved.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in cols], F.lit(True).alias("_had"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    matched = fresh.join(old, on=keys, how="left")
    changed = matched.where(F.col("_had").isNull() | ~same).select(*fresh.columns)
    kept = saved.join(changed.select(*keys), on=keys, how="left_anti").select(*saved.columns)
    return kept.unionByName(changed), changed
