"""Reads rows sorted by a key as one Arrow table per key, without holding more than one group, or adds them up as they pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def gathered(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows of equal keys side by side within one partition."""
    dealt = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return dealt.sortWithinPartitions(*keys)


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Splits a stream sorted by integer ``keys`` into one table per combination of keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
        cuts = (np.flatnonzero((cols[:, 1:] != cols[:, :-1]).any(axis=0)) + 1).tolist()
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(cols[:, lo].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def added_up(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums ``counts``, arrays of 64-bit integers held as bytes, per key.

    Rows pass one by one, so a key may have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**dict(zip(keys, last)), "counts": total.tobytes()}], schema=held)

        for batch in batches:
            held = batch.schema
            for *key, value in zip(*(batch.column(c).to_pylist() for c in [*keys, "counts"])):
                value = np.frombuffer(value, dtype=np.int64)
                if key == last:
                    total += value
                    continue
                if last is not None:
                    yield result()
                last, total = key, value.copy()
        if last is not None:
            yield result()

    rows = counts.select(*keys, "counts")
    return gathered(rows, keys).mapInArrow(run, rows.schema)
