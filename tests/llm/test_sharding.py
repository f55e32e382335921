"""Laws of the shards: equal row counts, gapless slots, matching mixture."""

import zlib
from collections import Counter

from packlens.llm.sharding import interleaved_shards


def test_shards_match_the_mixture(spark):
    rows = [(i, f"t{i}é" if i % 7 else None, "hot" if i % 3 else f"s{i % 4}", 0) for i in range(1000)] + [(5, "same", None, 0)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    got = interleaved_shards(df, shards=16).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    per_shard = Counter(r.shard for r in got)
    assert set(per_shard) == set(range(16)) and max(per_shard.values()) - min(per_shard.values()) <= 1
    for s in range(16):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(per_shard[s]))
    for source, n in Counter(r[2] for r in rows).items():
        for s in range(16):
            assert abs(sum(r.shard == s and r.source == source for r in got) - n / 16) <= 2
    text = {r[0]: r[1] or "" for r in rows[:1000]}
    for r in got[:200]:
        if r.source:
            assert r.size == len(text[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
    assert sorted(map(tuple, interleaved_shards(df.repartition(7), shards=16).collect()), key=str) == sorted(map(tuple, got), key=str)


def test_fewer_rows_than_shards_and_none(spark):
    few = spark.createDataFrame([(1, "a", "x"), (2, None, None)], "doc_id long, text string, source string")
    assert all(r.slot == 0 for r in interleaved_shards(few).collect())
    assert interleaved_shards(few.limit(0)).collect() == []
