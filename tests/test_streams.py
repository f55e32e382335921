"""Streaming jobs: a feed landing in several files, with a stop and a restart, ends where batch does."""

from compare import differences
from pyspark.sql import Window
from pyspark.sql import functions as F

from packlens.plans import feed as FP
from packlens.session import stage
from packlens.sources.feed import read_feed
from packlens.streaming.feed_streams import FeedStreams


def _land(spark, data_dir, landing, parts):
    feed = read_feed(spark, f"{data_dir}/sf0.001/packet_feed.parquet")
    ordered = feed.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at", "feed_id")))
    for p in parts:
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{landing}/part{p}")
    return feed


def test_ingest_survives_restart_and_matches_batch(spark, data_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    feed = _land(spark, data_dir, landing, [1, 2])
    streams = FeedStreams(spark, f"{landing}/*", out, files_per_batch=1)
    streams.packet_ingest()
    _land(spark, data_dir, landing, [3])
    # A new run on the same folder resumes from the checkpoint.
    got = FeedStreams(spark, f"{landing}/*", out, files_per_batch=1).packet_ingest()
    want = FP.first_copies(FP.decode_feed(feed))
    assert differences(got.toPandas(), want.toPandas()) == []


def test_rejects_and_latest_match_batch(spark, data_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    feed = _land(spark, data_dir, landing, [1, 2, 3])
    streams = FeedStreams(spark, f"{landing}/*", out, files_per_batch=1)
    decoded = FP.decode_feed(feed)
    want = (
        decoded.where("reason is not null").groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rejects"), F.min("received_at").alias("first_received_at"),
             F.max("received_at").alias("last_received_at"))
    )
    assert differences(streams.rejects_by_reason().toPandas(), want.toPandas()) == []
    latest = streams.latest_packet_per_device()
    assert latest.count() == latest.select("imei").distinct().count()
    batch_latest = (
        decoded.where("reason is null and type = '225'")
        .groupBy("imei").agg(F.max(F.struct("timeIn", "seq")).alias("m"))
        .select("imei", F.col("m.timeIn").alias("timeIn"), F.col("m.seq").alias("seq"))
    )
    assert differences(latest.select("imei", "timeIn", "seq").toPandas(), batch_latest.toPandas()) == []


def test_late_counts_power_windows_and_silences_match_plain_python(spark, data_dir, tmp_path):
    landing = str(tmp_path / "landing")
    feed = _land(spark, data_dir, landing, [1, 2, 3])
    messages = FP.decode_feed(feed).withColumn("at", F.unix_micros("received_at")).select(
        "feed_id", "gateway", "at", "reason", "imei", "type", "timeIn", "seq", "current", "volt").collect()

    late, times, packets = {}, {}, {}
    for m in sorted(messages, key=lambda m: (m["at"], m["feed_id"])):
        good = m["reason"] is None and m["timeIn"] is not None
        count = late.setdefault((m["gateway"], m["at"] // 3_600_000_000 * 3600), [0, 0])
        count[0] += 1
        count[1] += good and m["at"] > (m["timeIn"] + 1800) * 1_000_000
        if good and m["imei"] is not None:
            times.setdefault(m["imei"], set()).add(m["timeIn"])
            if m["type"] == "225":
                packets.setdefault((m["imei"], m["timeIn"], m["seq"]), m)

    streams = FeedStreams(spark, f"{landing}/*", str(tmp_path / "late"), files_per_batch=1)
    got = streams.late_packet_counts(1800).withColumn("hour", F.unix_seconds("hour")).collect()
    assert {(r["gateway"], r["hour"]): [r["messages"], r["late"]] for r in got} == late and len(got) == len(late)

    streams = FeedStreams(spark, f"{landing}/*", str(tmp_path / "silence"), files_per_batch=1)
    gaps = [(i, a, b, b - a) for i, t in times.items() for a, b in zip(sorted(t), sorted(t)[1:]) if b - a > 7200]
    silent = streams.device_silence_alerts(7200).select("imei", "silent_from", "silent_to", "gap_s").collect()
    assert sorted(map(tuple, silent)) == sorted(gaps)

    windows = {}
    for (imei, time_in, _), m in packets.items():
        current = m["current"]
        power = None if current is None else sum(v * current / 10000 for v in m["volt"] if v > 200) / 1000
        windows.setdefault((imei, time_in // 600 * 600), []).append(power)
    streams = FeedStreams(spark, f"{landing}/*", str(tmp_path / "power"), files_per_batch=1)
    got = streams.device_power_windows(600).withColumn("at", F.unix_seconds("window_start")).collect()
    assert {(r["imei"], r["at"]): r["packets"] for r in got} == {k: len(v) for k, v in windows.items()}
    for r in got:
        known = [p for p in windows[r["imei"], r["at"]] if p is not None]
        assert (r["max_power_kw"] is None) == (not known)
        if known:
            assert abs(r["avg_power_kw"] - sum(known) / len(known)) < 1e-9 and abs(r["max_power_kw"] - max(known)) < 1e-9


def test_report_and_alerts_match_batch_after_a_restart(spark, data_dir, tmp_path):
    landing = str(tmp_path / "landing")
    # The middle part lands last, so its packets are late for most devices.
    feed = _land(spark, data_dir, landing, [1, 3])
    decoded = FP.decode_feed(feed).where("reason is null and type = '225'")
    first = decoded.groupBy("imei", "timeIn", "seq").agg(F.min(F.struct("received_at", "feed_id")).alias("m"))
    packets = stage(decoded.join(first.select("m.feed_id"), "feed_id").withColumn("_src", F.col("feed_id")), "test")
    want = FP.report_over(packets).toPandas()
    run = lambda: FeedStreams(spark, f"{landing}/*", str(tmp_path / "out"), files_per_batch=1)
    run().pack_report()
    run().report_alerts()
    _land(spark, data_dir, landing, [2])
    assert differences(run().pack_report().drop("feed_id").toPandas(), want) == []

    volts = {(r["imei"], r["timeIn"], r["seq"]): [v for v in r["volt"] if v > 200] for r in packets.collect()}
    expected = {}
    for r in want.itertuples():
        valid = volts[r.imei, r.timeIn, r.seq]
        wide = len(valid) > 1 and max(valid) - min(valid) >= 100
        high = not r.isWarmup and bool(r.current) and r.IRAvg >= 50
        if wide or high:
            expected[r.imei, r.timeIn, r.seq] = "both" if wide and high else "spread" if wide else "resistance"
    got = run().report_alerts().collect()
    assert {(r["imei"], r["timeIn"], r["seq"]): r["reason"] for r in got} == expected and len(got) == len(expected) > 0


def test_batches_are_not_cached(spark, data_dir, tmp_path, monkeypatch):
    def persist(*_):
        raise AssertionError("a task reads a cached part whole, however large it is")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    streams = FeedStreams(spark, f"{data_dir}/sf0.001/packet_feed.parque[t]", str(tmp_path))
    for job in (streams.packet_ingest, streams.rejects_by_reason, streams.device_power_windows, streams.pack_report):
        assert job().count() > 0
