"""Packs documents into fixed-length token sequences by repeated patterns of lengths."""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.ranks import hash_bin, running_rank
from packlens.llm.tokens import word_tokenizer
from packlens.session import stage

CAPACITY = 4096
END_ID = 1
PATTERN_DOCS = 8
PATTERNS_PER_LENGTH = 6
SWEEPS = 10

Pattern = tuple[int, ...]


def _cut(tokenizer_path: str, capacity: int):
    """Token ids of each text, cut into pieces of at most ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokenizer.encode([text])[0] + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def length_patterns(have: np.ndarray, seed: int = 5) -> list[Pattern]:
    """Combinations of a few lengths that fill a sequence, each length drawn as often as it occurs.

    ``have[n]`` is the number of pieces of length n.  For every length that
    occurs some combinations start with it; the last place is closed by the
    longest length that fits.
    """
    capacity = len(have) - 1
    present = np.flatnonzero(have)
    if not len(present):
        return []
    rng = np.random.default_rng(seed)
    reach = np.cumsum(have[present])
    found = set()
    for first in present.tolist():
        for _ in range(PATTERNS_PER_LENGTH):
            parts, left = [first], capacity - first
            while left >= present[0] and len(parts) < PATTERN_DOCS:
                fits = int(np.searchsorted(present, left, side="right"))
                exact = int(present[fits - 1])
                if len(parts) > 1 and exact == left:
                    pick = exact
                else:
                    pick = int(present[min(np.searchsorted(reach, rng.random() * reach[fits - 1], side="right"), fits - 1)])
                    if left - pick < present[0] or len(parts) == PATTERN_DOCS - 1:
                        pick = exact
                parts.append(pick)
                left -= pick
            found.add(tuple(sorted(parts, reverse=True)))
    return sorted(found, reverse=True)


def fit_repeats(patterns: list[Pattern], have: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to ``have`` in least squares (coordinate descent)."""
    left = have.astype(np.float64)
    columns = [tuple(np.array(x) for x in np.unique(p, return_counts=True)) for p in patterns]
    times = np.zeros(len(patterns))
    for _ in range(SWEEPS):
        moved = 0.0
        for j, (at, k) in enumerate(columns):
            new = max(0.0, times[j] + float(left[at] @ k) / float(k @ k))
            if new != times[j]:
                left[at] -= (new - times[j]) * k
                moved = max(moved, abs(new - times[j]))
                times[j] = new
        if moved < 0.25:
            break
    return times


def plan_sequences(have: np.ndarray) -> list[tuple[Pattern, int]]:
    """Patterns of lengths and how often to use each, so that every piece has exactly one place.

    Fitted repeat counts are rounded down to what is left of each length.  The
    rest is packed by best fit, longest first, treating equal sequences as one
    with a count, so the work follows the number of lengths and not of pieces.
    """
    left = have.astype(np.int64).copy()
    capacity = len(left) - 1
    plan: list[tuple[Pattern, int]] = []
    patterns = length_patterns(left)
    for pattern, times in sorted(zip(patterns, fit_repeats(patterns, left)), key=lambda x: (sum(x[0]), x[1]), reverse=True):
        at, k = np.unique(pattern, return_counts=True)
        n = min(int(times), int((left[at] // k).min()))
        if n > 0 and sum(pattern) == capacity:
            left[at] -= n * k
            plan.append((pattern, n))

    open_: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, pattern: Pattern, n: int) -> None:
        if room == 0:
            plan.append((pattern, n))
            return
        if not open_[room]:
            bisect.insort(rooms, room)
        open_[room].append((pattern, n))

    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        while todo:
            i = bisect.bisect_left(rooms, length)
            if i == len(rooms):
                each = capacity // length
                full, rest = divmod(todo, each)
                if full:
                    put(capacity - each * length, (length,) * each, full)
                if rest:
                    put(capacity - rest * length, (length,) * rest, 1)
                break
            room = rooms[i]
            pattern, n = open_[room].pop()
            if not open_[room]:
                rooms.pop(i)
            used = min(n, todo)
            if used < n:
                put(room, pattern, n - used)
            put(room - length, (*pattern, length), used)
            todo -= used
    return plan + [entry for room in rooms for entry in open_[room]]


def _places(plan: list[tuple[Pattern, int]], capacity: int) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, runs of its pieces: first rank, first sequence and offset."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            runs[length].append((used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return {length: tuple(np.array(r, dtype=np.int64).T) for length, r in runs.items()}


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Packs all documents into as few sequences of ``capacity`` tokens as it can.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document is its text's token ids and an end id; a null text has the end id
    only.  Longer documents are cut into pieces of ``capacity``.  Returns one
    row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Repeated
    rows are packed each on its own.

    The histogram of lengths has ``capacity`` counters whatever the input's
    size.  The driver plans on it; tasks give each piece a rank within its
    length, and the rank decides its place.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    pieces = stage(
        texts.mapInArrow(_cut(tokenizer_path, capacity), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
        .withColumn("_mix", F.xxhash64("doc_id", "piece", "ids_crc32")),
        "packing")
    have = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        have[row["length"]] = row["count"]
    places = spark.sparkContext.broadcast(_places(plan_sequences(have), capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for n in np.unique(length).tolist():
                mine = np.flatnonzero(length == n)
                ranks, sequences, offsets = places.value[n]
                run = np.searchsorted(ranks, rank[mine], side="right") - 1
                sequence[mine] = sequences[run] + rank[mine] - ranks[run]
                offset[mine] = offsets[run]
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    ranked = running_rank(pieces, ["length"], hash_bin("_mix"), ["_mix", "doc_id", "piece"], "_rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("_rank").cast("bigint").alias("_rank")).mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
