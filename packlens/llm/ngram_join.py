"""Documents whose word shingles overlap: an exact Jaccard join under several token orders.

Two sets with Jaccard similarity of at least t must share a token among the
first ``n - ceil(t * n) + 1`` tokens of each, under *any* global order of the
tokens.  So a pair is a candidate only if it passes that test under every one
of several orders, and only candidates are verified.

The work runs in linear steps:

1. One pass hashes every text to its shingle set, names the set by a hash
   (equal sets are one class from here on) and counts tokens in a fixed
   number of counters.  All orders put frequent counters last, so passages
   that many documents share rarely reach a prefix; ties are broken by a
   different hash in each order.
2. A second pass emits each class's prefix under the first order, packed by
   hash range.  All classes of compatible sizes that share a prefix token meet
   at one place: the smallest class among them.  This gives at most one row
   per prefix token, never one per pair.
3. A similar pair shares more than one prefix token unless its sizes differ
   much.  Classes that share too few tokens for any other at the place leave.
4. Each place reads the texts of its classes, intersects the prefix tests of
   all orders, and counts the exact overlap of the pairs that remain.  Places
   with many classes are cut into tiles, which cover all pairs between them.
   A tile returns a spanning forest of its links, which joins the same
   documents as all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm.components import connected_components
from packlens.llm.groups import added_up, gathered, runs
from packlens.llm.shingles import mix, shingle_sets
from packlens.session import stage

COUNTER_BITS = 20
SLICES = 256
ORDERS = 3
TILE_DOCS = 512
TILE_SHINGLES = 2_000_000
FLUSH_ROWS = 2_000_000
REMEMBERED_SETS = 1_000_000


def _bytes(column) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def set_name(s: np.ndarray) -> int:
    """A 64-bit name of a set of hashes, 0 for the empty set; equal sets have equal names."""
    if not len(s):
        return 0
    total = mix(s).sum(dtype=np.uint64) + np.uint64(len(s))
    return int(mix(np.array([total]))[0].view(np.int64))


def _slot(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its set's name and size; at the end this task's token counters, in slices."""
    fields = ["doc_id", "set_id", "n_shingles", "slice", "counts"]
    counters = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
    for batch in batches:
        names, sizes = [], []
        for s in shingle_sets(_bytes(batch.column("text"))):
            names.append(set_name(s))
            sizes.append(len(s))
            np.add.at(counters, _slot(s), 1)
        n = len(names)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=fields)
    if counters.any():
        none = pa.nulls(SLICES, pa.int64())
        slices = pa.array([c.astype(np.int64).tobytes() for c in np.split(counters, SLICES)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(range(SLICES), pa.int32()), slices], names=fields)


def _levels(slices: DataFrame) -> np.ndarray:
    """How far each counter exceeds the mean, in powers of two (0: not notably).

    The counters are ``2 ** COUNTER_BITS`` numbers whatever the input's size.
    """
    summed = added_up(slices, ["slice"]).collect()
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    width = len(counts) // SLICES
    for row in summed:
        counts[row["slice"] * width : (row["slice"] + 1) * width] = np.frombuffer(row["counts"], dtype=np.int64)
    usual = counts.mean() + 3 * np.sqrt(counts.mean()) + 2
    return np.clip(np.floor(np.log2(np.maximum(counts, 1) / usual)) + 1, 0, 63).astype(np.uint8)


def prefix(s: np.ndarray, levels: np.ndarray, order: int, threshold: Fraction) -> np.ndarray:
    """The first ``n - ceil(threshold * n) + 1`` tokens of a set under one of the global orders."""
    n = len(s)
    keep = n + (-threshold.numerator * n // threshold.denominator) + 1
    if keep >= n:
        return s
    rank = (mix(s ^ np.uint64(order + 1)) >> np.uint64(6)) | (levels[_slot(s)].astype(np.uint64) << np.uint64(58))
    return s[np.argpartition(rank, keep - 1)[:keep]]


def _postings(levels, threshold: Fraction, buckets: int):
    """Prefix tokens under the first order with their set's name, packed by hash range."""

    def packed(tokens: list[np.ndarray], names: list[tuple[int, int]]) -> pa.RecordBatch:
        token = np.concatenate(tokens)
        name = np.repeat(np.array(names, dtype=np.int64), [len(t) for t in tokens], axis=0)
        bucket = (token % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        token, name, bucket = token[order], name[order], bucket[order]
        cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
        firsts = bucket[np.concatenate([[0], cuts])]
        return pa.RecordBatch.from_arrays(
            [pa.array(firsts, pa.int64()), pa.array([t.tobytes() for t in np.split(token, cuts)], pa.binary()),
             pa.array([t.tobytes() for t in np.split(name, cuts)], pa.binary())],
            names=["bucket", "tokens", "sets"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        tokens, names, held = [], [], 0
        for batch in batches:
            for s in shingle_sets(_bytes(batch.column("text"))):
                name = set_name(s)
                if not len(s) or name in seen:
                    continue
                if len(seen) >= REMEMBERED_SETS:
                    seen.clear()
                seen.add(name)
                tokens.append(prefix(s, levels.value, 0, threshold))
                names.append((name, len(s)))
                held += len(tokens[-1])
                if held >= FLUSH_ROWS:
                    yield packed(tokens, names)
                    tokens, names, held = [], [], 0
        if tokens:
            yield packed(tokens, names)

    return run


def _meet(threshold: Fraction):
    def run(table: pa.Table) -> pa.Table:
        """For one hash range: sets that share tokens with a set of compatible size, where they meet, and how many tokens."""
        token = np.concatenate([np.frombuffer(t, dtype=np.uint64) for t in table.column("tokens").to_pylist()])
        name, size = np.concatenate([np.frombuffer(t, dtype=np.int64).reshape(-1, 2) for t in table.column("sets").to_pylist()]).T
        order = np.lexsort((name, size, token))
        token, name, size = token[order], name[order], size[order]
        fresh = np.ones(len(token), dtype=bool)
        fresh[1:] = (token[1:] != token[:-1]) | (name[1:] != name[:-1])
        token, name, size = token[fresh], name[fresh], size[fresh]
        apart = np.ones(len(token), dtype=bool)
        apart[1:] = (token[1:] != token[:-1]) | (size[:-1] * threshold.denominator < size[1:] * threshold.numerator)
        first = np.flatnonzero(apart)
        count = np.diff(np.append(first, len(token)))
        shared = np.repeat(count > 1, count)
        place = np.repeat(np.minimum.reduceat(name, first), count)
        met, shares = np.unique(np.stack([place, name, size])[:, shared], axis=1, return_counts=True)
        return pa.table({"place": met[0], "set_id": met[1], "n_shingles": met[2], "shares": shares})

    return run


def _could_link(threshold: Fraction):
    """Keeps the sets of each tile whose size and shared tokens allow a link with another set there.

    Let x and y have at least ``threshold`` similarity, and let r be the
    smaller of their last prefix ranks.  Common tokens up to r lie in both
    prefixes, and the set whose prefix ends at r has only ``ceil(threshold *
    n) - 1`` tokens after it.  The rest of the overlap must be in the prefixes.
    """
    top, bottom = threshold.numerator, threshold.denominator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["place", "low", "high"]):
            n, have = table.column("n_shingles").to_numpy(), table.column("total").to_numpy()
            small, large = np.minimum(n[:, None], n), np.maximum(n[:, None], n)
            overlap = -(-top * (small + large) // (top + bottom))
            needed = overlap + (-top * large // bottom) + 1
            fits = (bottom * small >= top * large) & (needed <= np.minimum(have[:, None], have))
            np.fill_diagonal(fits, False)
            kept = table.select(["place", "low", "high", "set_id"]).filter(pa.array(fits.any(axis=1)))
            yield from kept.combine_chunks().to_batches()

    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The matrix of how many tokens each two sets share."""
    m = len(sets)
    token = np.concatenate(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    column = np.concatenate([[0], np.cumsum(token[1:] != token[:-1])])
    size = np.bincount(column)
    kept = size[column] > 1
    owner, column = owner[kept], (np.cumsum(size > 1) - 1)[column[kept]]
    out = np.zeros((m, m), dtype=np.float64)
    width = 4096
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [lo, lo + width])
        has = np.zeros((m, min(width, int(column[b - 1]) - lo + 1)), dtype=np.float32)
        has[owner[a:b], column[a:b] - lo] = 1
        out += has @ has.T
    return out


def linked_groups(sets: list[np.ndarray], levels: np.ndarray, threshold: Fraction) -> np.ndarray:
    """For each set the smallest index that links reach among ``sets`` (its own if none).

    Pairs must share a prefix token under every order before their overlap is counted.
    """
    m = len(sets)
    group = np.arange(m)
    candidate = ~np.eye(m, dtype=bool)
    for order in range(ORDERS):
        candidate &= common_counts([prefix(s, levels, order, threshold) for s in sets]) > 0
        if not candidate.any():
            return group
    at = np.flatnonzero(candidate.any(axis=1))
    both = common_counts([sets[i] for i in at])
    size = np.array([len(sets[i]) for i in at], dtype=np.float64)
    union = size[:, None] + size[None, :] - both
    link = candidate[np.ix_(at, at)] & (threshold.denominator * both >= threshold.numerator * union)
    label = np.arange(len(at))
    while True:
        lower = np.minimum(label, np.where(link, label[None, :], len(at)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            group[at] = at[label]
            return group
        label = lower


def _verify(levels, threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for table in runs(batches, ["place", "low", "high"]):
            sets: dict[int, np.ndarray] = {}
            for name, s in zip(table.column("set_id").to_pylist(), shingle_sets(_bytes(table.column("text").combine_chunks()))):
                # A repeated id may bring a text of another set.
                if name not in sets and set_name(s) == name:
                    sets[name] = s
            # A place is named after its lowest set, which therefore comes first and names what it is linked with.
            sets = dict(sorted(sets.items()))
            names = np.array(list(sets), dtype=np.int64)
            if len(names) < 2:
                continue
            group = linked_groups(list(sets.values()), levels.value, threshold)
            moved = group != np.arange(len(names))
            a.append(names[moved])
            b.append(names[group[moved]])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return run


def _parts(chosen: Column | None = None) -> Column:
    """How many tiles the sets of a place fill, or those of them that ``chosen`` marks."""
    docs = F.count(F.lit(1)) if chosen is None else F.count_if(chosen)
    shingles = F.sum("n_shingles") if chosen is None else F.sum(F.when(chosen, F.col("n_shingles")))
    return F.coalesce(F.ceil(F.greatest(docs / TILE_DOCS, shingles / TILE_SHINGLES)), F.lit(0)).cast("bigint")


_TILED = ["place", "low", "high", "set_id", "n_shingles", "total"]


def _first_tiles(places: DataFrame) -> DataFrame:
    """Cuts places with many sets into parts; the set that a place is named after is in each of them."""
    large = places.groupBy("place").agg(_parts().alias("parts")).where("parts > 1")
    every = F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1)
    own = F.array(F.pmod(F.xxhash64("set_id"), F.coalesce("parts", F.lit(1))))
    cut = places.join(large, "place", "left").withColumn("low", F.explode(F.when(F.col("set_id") == F.col("place"), every).otherwise(own)))
    return cut.withColumn("high", F.col("low")).select(*_TILED)


def _other_tiles(places: DataFrame, links: DataFrame) -> DataFrame:
    """Tiles for what the parts of a large place leave open.

    Sets linked with the one that names the place are in one group already and need
    not meet each other.  The others meet each other and all of those.  So the
    work for a large group of copies grows with its size, not with its square.
    """
    large = places.groupBy("place").agg(_parts().alias("parts")).where("parts > 1").drop("parts")
    named = links.select(F.col("a").alias("set_id"), F.col("b").alias("place"), F.lit(True).alias("linked")).distinct()
    rest = places.join(large, "place").join(named, ["place", "set_id"], "left").withColumn(
        "linked", F.coalesce("linked", F.col("set_id") == F.col("place")))
    parts = rest.groupBy("place").agg(_parts(~F.col("linked")).alias("open"), _parts(F.col("linked")).alias("closed")).where("open > 0")
    part = F.when(F.col("linked"), F.col("open") + F.pmod(F.xxhash64("set_id"), "closed")).otherwise(F.pmod(F.xxhash64("set_id"), "open"))
    others = F.sequence(F.lit(0).cast("bigint"), F.when(F.col("linked"), F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1)
    met = rest.join(parts, "place").withColumn("part", part).withColumn("other", F.explode(others))
    return met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).select(*_TILED)


def similar_documents(docs: DataFrame, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Groups documents whose five-word shingle sets have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``n_shingles`` (the
    size of its set) and ``component_id``, the smallest doc_id that links
    reach from it.  A null, empty or blank text has no shingles and links
    with nothing, so its component is its own id; so does a null id, which
    stays null.  Rows of one id but different texts are compared each on its
    own.  Tokens are 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    described = stage(
        texts.mapInArrow(_describe, "doc_id bigint, set_id bigint, n_shingles bigint, slice int, counts binary"),
        "ngram-join")
    members = described.where("slice is null").select("doc_id", "set_id", "n_shingles")
    levels = spark.sparkContext.broadcast(_levels(described.where("slice is not null").select("slice", "counts")))

    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = stage(
        texts.mapInArrow(_postings(levels, threshold, buckets), "bucket bigint, tokens binary, sets binary")
        .groupBy("bucket")
        .applyInArrow(_meet(threshold), "place bigint, set_id bigint, n_shingles bigint, shares bigint")
        .groupBy("place", "set_id", "n_shingles").agg(F.sum("shares").alias("shares")),
        "ngram-join")
    totals = places.groupBy("set_id").agg(F.sum("shares").alias("total"))
    places = stage(places.join(totals, "set_id"), "ngram-join")
    firsts = members.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    def verified(tiles: DataFrame) -> DataFrame:
        tile = ["place", "low", "high"]
        met = gathered(tiles, tile).mapInArrow(_could_link(threshold), "place bigint, low bigint, high bigint, set_id bigint")
        with_text = met.join(firsts, "set_id").join(texts, "doc_id").drop("doc_id")
        return stage(gathered(with_text, tile).mapInArrow(_verify(levels, threshold), "a bigint, b bigint"), "ngram-join")

    links = verified(_first_tiles(places))
    links = links.union(verified(_other_tiles(places, links)))

    roots = connected_components(links).toDF("set_id", "root")
    lowest = firsts.join(roots, "set_id", "left").select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    component = lowest.join(lowest.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id")
    return (
        members.join(component, "set_id", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
