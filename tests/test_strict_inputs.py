"""Busy devices split evenly, and decoding that is strict and safe (all values made up for the tests)."""

import json

from builders import key, packet, store_frame

from packlens.operators.decode import decode_store
from packlens.operators.ordered import assign_buckets, with_earlier
from packlens.operators.packets import keyed_packets


def test_reset_clock_does_not_unbalance_buckets(spark):
    rows = [("busy", 946684800 + i, -i) for i in range(3)] + [("busy", 1741000000 + 400 * i, i) for i in range(3000)]
    rows += [("busy", None, 9000), ("calm", 1741000000, 1)]
    df = spark.createDataFrame(rows, "imei string, t long, n long")
    sizes = {r["_bucket"]: r["count"] for r in assign_buckets(df, ["imei"], "t", 200).groupBy("_bucket").count().collect()}
    assert len(sizes) >= 10 and max(sizes.values()) <= 400
    lagged = lambda size: sorted(
        (r.imei, r.n, r.earlier.n if r.earlier else None)
        for r in with_earlier(df, keys=["imei"], order=["t", "n"], offset=5, carry=["n"], time_col="t", rows_per_bucket=size).collect())
    assert lagged(200) == lagged(10**6)


def test_text_around_the_object_is_malformed(spark):
    one = json.dumps(packet())
    texts = [one, one + one, one + " trailing}", f" {one}\n", json.dumps(packet(current="100\n")), json.dumps(packet(imei="860000000000001\n"))]
    store = store_frame(spark, [(key(1, 225, i, 0), t, 1) for i, t in enumerate(texts)])
    got = [r.reason for r in decode_store(store).orderBy("row_key").collect()]
    assert got == [None, "malformed_json", "malformed_json", None, "not_an_integer", "bad_header"]
