"""Tables that jobs keep: what they hold after reruns, without rows, and with fields nobody declared (all values made up)."""

import json

from builders import key, packet, store_frame
from pyspark.sql import functions as F

from packlens import jobs
from packlens.operators.store_history import nonempty_records
from packlens.plans.report import kept_packets
from packlens.sources.feed import FEED_SCHEMA
from packlens.streaming.feed_streams import FeedStreams

T0 = 1743206400
IMEI = 860000000000001


def _tables(spark, folder, store=(), feed=()):
    store_frame(spark, store).write.parquet(f"{folder}/telemetry_kv.parquet")
    _feed(spark, feed).coalesce(1).write.parquet(f"{folder}/packet_feed.parquet")
    return str(folder)


def _feed(spark, messages):
    rows = [(i, "g", None, None, json.dumps(p) if isinstance(p, dict) else p, at) for i, at, p in messages]
    df = spark.createDataFrame(rows, "feed_id bigint, gateway string, received_at timestamp, row_key binary, payload string, at bigint")
    return df.withColumn("received_at", F.timestamp_seconds("at")).select(*FEED_SCHEMA.names)


def _store_packets(n, **fields):
    return [(key(IMEI, 225, T0 + i, i), packet(time_in=T0 + i, seq=i, **fields), i) for i in range(n)]


def test_text_after_an_object_is_no_record(spark):
    rows = store_frame(spark, [(b"a", '{"x":1}', 1), (b"b", '{"x":1}],{}', 1), (b"c", '{"x":1}],[{}', 1), (b"d", "{}", 1)])
    assert [bytes(r.row_key) for r in nonempty_records(rows).collect()] == [b"a"]


def test_jobs_without_usable_rows(spark, tmp_path):
    tables = _tables(spark, tmp_path / "in", [(b"bad", "{", 5)], [(1, T0, "{"), (2, T0 + 1, "")])
    assert kept_packets(store_frame(spark, [])).count() == 0
    for job in (jobs.pack_report, jobs.feed_ingest_with_quarantine, jobs.pack_report_time_range_resume, jobs.device_clustering_ir_profile,
                jobs.stream_packet_ingest, jobs.stream_device_power_windows, jobs.stream_device_silence_alerts, jobs.stream_pack_report,
                jobs.stream_report_alerts, jobs.stream_latest_packet_per_device, jobs.live_silence_alerts):
        assert job(spark, tables).collect() == [], job.__name__


def test_streams_go_on_after_a_batch_of_rejects_and_keep_one_row_per_key(spark, tmp_path):
    other = "860000000000002"
    at = lambda i, **k: packet(time_in=T0 + i, seq=i, **k)
    batches = [
        [(1, T0, "{")],
        [(2, T0 + 2, at(1)), (3, T0 + 3, at(2)), (4, T0 + 4, at(2, imei=other))],
        # A redelivery, a packet received before its first copy, and a silent second device.
        [(5, T0 + 9000, at(1)), (6, T0 + 1, at(2)), (7, T0 + 9001, at(8900))],
        [(8, T0 + 9002, at(8990, imei=other))],
    ]
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    run = lambda: FeedStreams(spark, f"{land}/*", out, files_per_batch=1)
    silent = []
    for i, batch in enumerate(batches):
        _feed(spark, batch).coalesce(1).write.parquet(f"{land}/{i}")
        silent.append(sorted(tuple(r) for r in run().live_silence_alerts().collect()))
        for job in ("device_power_windows", "pack_report"):
            getattr(run(), job)().collect()
        ingested, latest = run().packet_ingest().collect(), run().latest_packet_per_device().collect()
    assert silent == [[], [], [(other, T0 + 2, 8999)], []]
    events = spark.read.parquet(f"{out}/live_silence_alerts_events").orderBy("batch").collect()
    assert [(r.imei, r.is_silent, r.now) for r in events] == [(other, True, T0 + 9001), (other, False, T0 + 9002)]
    assert {(r.imei, r.timeIn): (r.feed_id, r.copies) for r in ingested} == {
        (str(IMEI), T0 + 1): (2, 2), (str(IMEI), T0 + 2): (6, 2), (other, T0 + 2): (4, 1), (str(IMEI), T0 + 8900): (7, 1), (other, T0 + 8990): (8, 1)}
    table = spark.read.parquet(f"{out}/packet_ingest")
    assert table.count() == table.select("imei", "type", "timeIn", "seq").distinct().count() == 5
    assert {(r.imei, r.feed_id) for r in latest} == {(str(IMEI), 7), (other, 8)}
    newest = spark.read.parquet(f"{out}/latest_packet_per_device").where("batch = 3")
    assert newest.count() == 2
