"""Samples, estimates and text output on small tables built here (all values made up for the tests)."""

import json

from builders import key, packet, store_frame
from pyspark.sql import functions as F
from packlens.plans import feed as FP
from packlens.plans.report import pack_report
from packlens.sources.feed import FEED_SCHEMA

T0 = 1704067200


def test_reconciliation_names_each_case(spark):
    imei = 860000000000001
    store = store_frame(spark, [(key(imei, 225, T0 + i, i), packet(time_in=T0 + i, seq=i), i) for i in (0, 1, 2)])
    fed = [packet(time_in=T0 + 1, seq=1), packet(time_in=T0 + 2, seq=2, current=7), packet(time_in=T0 + 3, seq=3), packet(time_in=T0 + 99, seq=9)]
    feed = spark.createDataFrame([(i, "g", None, None, json.dumps(p)) for i, p in enumerate(fed)], FEED_SCHEMA)
    feed = feed.withColumn("received_at", F.timestamp_seconds(F.lit(T0)))
    got = {r["seq"]: r["status"] for r in FP.reconcile(store, feed, T0, T0 + 50).collect()}
    assert got == {0: "store_only", 1: "same", 2: "different", 3: "feed_only"}


def test_reconciliation_of_repeated_and_odd_messages(spark):
    imei = 860000000000001
    store = store_frame(spark, [(key(imei, 225, T0 + i, i), packet(time_in=T0 + i, seq=i, current=9 * i), i) for i in (0, 1)])
    # Of two messages with one id and time, that with the smaller current counts.
    fed = [(i, json.dumps(packet(time_in=T0 + i, seq=i, current=c))) for i in (0, 1) for c in (9, 0)]
    fed += [(2, None), (3, ""), (4, json.dumps(packet(time_in=T0) | {"type": "7", "seq": None}))]
    feed = spark.createDataFrame([(i, "g", None, None, text) for i, text in fed], FEED_SCHEMA).withColumn("received_at", F.timestamp_seconds(F.lit(T0)))
    got = {r["seq"]: r["status"] for r in FP.reconcile(store, feed, T0, T0 + 50).collect()}
    assert got == {0: "same", 1: "different"}


def test_reconciliation_shuffles_only_packets_of_its_days(spark, capsys):
    store = store_frame(spark, [(key(860000000000001, 225, T0, 0), packet(time_in=T0, seq=0), 0)])
    FP.reconcile(store, spark.createDataFrame([], FEED_SCHEMA), T0, T0 + 50).explain("formatted")
    accepted = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Condition") and "isnull(reason" in line]
    assert len(accepted) == 2 and all(f"<= {T0 + 50}" in line for line in accepted)
