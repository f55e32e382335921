"""Range-by-range reports, upserts and the store merge against whole-table results."""

from compare import differences
from pyspark.sql import functions as F

from packlens import jobs
from packlens.plans import feed as FP
from packlens.plans import ranges
from packlens.plans.report import kept_packets, pack_report
from packlens.session import stage
from packlens.sources.feed import read_feed
from packlens.sources.store import read_store


def test_ranges_add_up_to_the_full_report(spark, data_dir, tmp_path):
    store = read_store(spark, f"{data_dir}/sf0.001/telemetry_kv.parquet")
    full = pack_report(store)
    kept = ranges.staged_kept(kept_packets(store))
    bounds = [(0, 1741392000), (1741392000, 1742000000), (1742000000, 1743000000), (1743000000, 2**40)]
    runner = ranges.RangeRunner(spark, str(tmp_path / "r"))
    assert runner.run(kept, bounds[:2]) == bounds[:2]
    # A restart skips finished ranges and a rerun of a range replaces it.
    assert runner.run(kept, bounds) == bounds[2:]
    runner.run_range(kept, *bounds[1])
    got = runner.report().toPandas()
    want = full.where(F.col("timeIn").isNotNull()).toPandas()
    assert differences(got, want) == []


def test_upsert_of_refreshed_rows_equals_a_full_report(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    store, feed = read_store(spark, f"{tables}/telemetry_kv.parquet"), read_feed(spark, f"{tables}/packet_feed.parquet")
    stored = stage(FP.stored_cell_packets(store), "test")
    fed = stage(FP.fed_cell_packets(feed, stored), "test")
    saved = stage(FP.report_over(stored), "test")
    fresh = stage(FP.refreshed_rows(stored, fed), "test")
    merged, changed = FP.upsert(saved, fresh)
    merged = stage(merged, "test")
    full = FP.report_over(stage(stored.unionByName(fed), "test"))
    assert differences(merged.toPandas(), full.toPandas()) == []
    assert 0 < changed.count() <= fresh.count() < merged.count()
    assert fresh.join(fed, "imei", "left_anti").count() == 0
    assert FP.upsert(merged, fresh)[1].count() == 0


def test_store_merge_is_idempotent(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    store, feed = read_store(spark, f"{tables}/telemetry_kv.parquet"), read_feed(spark, f"{tables}/packet_feed.parquet")
    once, _ = FP.merge_into_store(store, feed)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, _ = FP.merge_into_store(once, feed)
    assert twice.count() == once.count()
    assert once.count() >= store.distinct().count()


def test_feed_ingest_groups_copies(spark, data_dir):
    out = jobs.feed_ingest_with_quarantine(spark, f"{data_dir}/sf0.001")
    feed = read_feed(spark, f"{data_dir}/sf0.001/packet_feed.parquet")
    decoded = FP.decode_feed(feed)
    accepted = decoded.where("reason is null").count()
    assert out.agg(F.sum("copies")).first()[0] == accepted
    assert out.select("feed_id").distinct().count() == out.count()


def test_jobs_resume_in_a_named_folder(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    spark.conf.set("packlens.output.dir", str(tmp_path))
    try:
        for job in (jobs.pack_report_time_range_resume, jobs.stream_packet_ingest):
            first = job(spark, tables).toPandas()
            files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("part-*")}
            assert files and differences(job(spark, tables).toPandas(), first) == []
            # The second run found the work done and wrote nothing.
            assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("part-*")} == files
    finally:
        spark.conf.unset("packlens.output.dir")
