"""Near-duplicate vectors by lattice hashing: E8 cells of random projections, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.components import connected_components
from packlens.llm.groups import gathered, runs
from packlens.llm.shingles import mix
from packlens.session import stage

TABLES = 16
SPREAD = 4.0
PROBES = 3
TILE = 512


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum (the lattice D8)."""
    near = np.round(x)
    row, off = np.arange(len(x)), x - near
    worst = np.abs(off).argmax(axis=1)
    odd = near.sum(axis=1) % 2 != 0
    near[row[odd], worst[odd]] += np.where(off[row, worst] >= 0, 1, -1)[odd]
    return near


def e8_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point of each row, and the nearest one of the other coset, its neighbour."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return np.where(first, whole, half), np.where(first, half, whole)


def _name(points: np.ndarray, salt: int) -> np.ndarray:
    h = np.full(len(points), salt, dtype=np.uint64)
    for column in (2 * points).astype(np.int64).T:
        h = mix(h ^ column.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return h


def cells(unit: np.ndarray, label: np.ndarray, seed: int = 3) -> np.ndarray:
    """Keys of each vector: per table its own cell and two neighbouring ones, each made of two E8 points.

    Vectors of different labels or lengths share no key.
    """
    rng = np.random.default_rng(seed)
    keys = []
    group = mix(label.astype(np.int64).view(np.uint64)) ^ np.uint64(unit.shape[1])
    for table in range(TABLES):
        (a, a2), (b, b2) = (
            e8_points(unit @ rng.normal(scale=SPREAD / 8, size=(unit.shape[1], 8))) for _ in range(2))
        own = mix(group * np.uint64(TABLES) + np.uint64(table))
        for p, q in ((a, b), (a2, b), (a, b2)):
            keys.append(mix(_name(p, 1) ^ mix(_name(q, 2)) ^ own).view(np.int64))
    return np.stack(keys, axis=1)


def usable(column: str = "embedding"):
    """Whether a vector is not null, not zero, and free of null and non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    c = F.col(column)
    return c.isNotNull() & F.coalesce(F.forall(c, finite) & F.exists(c, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.diff(batch.column("embedding").offsets.to_numpy())
        for n in np.unique(size):
            part = batch.filter(pa.array(size == n))
            keys = cells(_unit(_matrix(part.column("embedding"))), part.column("label").to_numpy())
            yield part.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))


def _count_links(least: float):
    """Links of one tile that no earlier shared cell has counted, as a count and a root per vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["key", "low", "high"]):
            if len(table) < 2 or len(set(map(len, table.column("embedding").to_pylist()))) > 1:
                continue
            key = table.column("key")[0].as_py()
            low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
            ids, part = table.column("vec_id").to_numpy(), table.column("part").to_numpy()
            unit, keys = _unit(_matrix(table.column("embedding"))), np.stack(table.column("keys").to_numpy())
            i, j = np.nonzero(np.triu(unit @ unit.T >= least, 1))
            if low != high:
                across = part[i] != part[j]
                i, j = i[across], j[across]
            at = int((keys[0] == key).argmax()) // PROBES
            for t in range(at + 1):
                mine = keys[:, t * PROBES : (t + 1) * PROBES]
                earlier = np.zeros(len(i), dtype=bool)
                for p in range(PROBES):
                    for q in range(PROBES):
                        earlier |= (mine[i, p] == mine[j, q]) & ((t < at) | (mine[i, p] < key))
                i, j = i[~earlier], j[~earlier]
            if not len(i):
                continue
            copies = table.column("copies").to_numpy()
            links = np.bincount(np.concatenate([i, j]), weights=copies[np.concatenate([j, i])], minlength=len(ids)).astype(np.int64)
            root = np.arange(len(ids))
            while True:
                lower = root.copy()
                np.minimum.at(lower, i, root[j])
                np.minimum.at(lower, j, root[i])
                lower = lower[lower]
                if (lower == root).all():
                    break
                root = lower
            linked = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(links[linked])], names=["a", "b", "n"])

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links vectors of one label whose cosine is at least ``least``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored and rows repeated under one id count once.  Returns one row per
    id: ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (the
    smallest id that links reach) and ``kept`` (whether that is its own).
    Vectors that are null, zero, or hold null or non-finite components, and
    those without a label, link with nothing.

    Each of 16 tables projects a vector to two points in 8 dimensions and takes
    their E8 lattice cells, and two neighbouring cells.  Vectors that share a
    cell are compared in double precision.  A pair at a cosine of 0.93 shares
    no cell in about one case of a hundred, a closer pair far less often.
    Cells with many vectors are cut into tiles that cover all pairs; a pair is
    counted in its first shared cell only.  Equal vectors are hashed and compared as one.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), F.col("label").cast("bigint"))
    rows = rows.dropDuplicates(["vec_id"])
    name = F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "label", "embedding").alias("b"))
    rows = stage(rows.withColumn("same", F.when(usable() & F.col("label").isNotNull(), name)), "lattice")
    # Equal vectors are one with a count, named after the first.
    classes = rows.where("same is not null").groupBy("same").agg(
        F.min(F.struct("vec_id", "embedding", "label")).alias("v"), F.count(F.lit(1)).alias("copies")).select("same", "v.*", "copies")
    schema = "same struct<a: bigint, b: bigint>, vec_id bigint, embedding array<double>, label bigint, copies bigint, keys array<bigint>"
    hashed = stage(classes.mapInArrow(_hash, schema), "lattice")
    entries = hashed.select("vec_id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "key", F.ceil(F.col("n") / TILE).alias("parts"))
    tiles = (
        entries.join(shared, "key").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        .select("key", "vec_id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    met = gathered(tiles.join(hashed.drop("label", "same"), "vec_id"), ["key", "low", "high"])
    found = stage(met.mapInArrow(_count_links(least), "a bigint, b bigint, n bigint"), "lattice")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    roots = connected_components(found.select("a", "b")).toDF("vec_id", "root")
    component = roots.join(roots.groupBy("root").agg(F.min("vec_id").alias("component_id")), "root").drop("root")
    groups = hashed.select("same", "vec_id", "copies").join(counts, "vec_id", "left").join(component, "vec_id", "left").select(
        "same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return (
        rows.select("vec_id", "same").join(groups, "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
