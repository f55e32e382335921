"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.llm.groups import gathered, runs
from packlens.session import stage

# At most this many vectors are looked at to choose the reference directions.
SAMPLE = 2000
MOST_DIRECTIONS = 32
TILE = 4096
WINDOW = 64
ANCHOR_BLOCK = 256
# Sums of products below this are exact in double precision.
EXACT = float(2**53)
_FAR = 2**60


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    width = len(column[0]) if len(column) else 0
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def spread_directions(sample: list[list[float]], count: int) -> list[np.ndarray]:
    """Up to ``count`` vectors of the sample that lie far from each other, the first one first."""
    width = max((len(v) for v in sample), default=0)
    points = np.array([v + [0.0] * (width - len(v)) for v in sample]).reshape(len(sample), width)
    length = np.sqrt((points**2).sum(axis=1))
    points = points[length > 0] / length[length > 0, None]
    chosen: list[np.ndarray] = []
    closest = np.full(len(points), -1.0)
    while len(chosen) < min(count, len(points)):
        chosen.append(points[closest.argmin()])
        closest = np.maximum(closest, points @ chosen[-1])
    return chosen


def angles_to(x: np.ndarray, norm: np.ndarray, directions: list[np.ndarray]) -> np.ndarray:
    """The angle of each vector to each direction, which is cut or filled up to the vectors' length."""
    out = np.full((len(x), max(1, len(directions))), np.pi / 2)
    for i, whole in enumerate(directions):
        d = np.zeros(x.shape[1])
        d[: len(whole)] = whole[: x.shape[1]]
        length = np.sqrt(d @ d)
        if length > 0:
            cosine = np.divide(x @ d, norm * length, out=np.zeros(len(x)), where=norm > 0)
            out[:, i] = np.arccos(np.clip(cosine, -1, 1))
    return out


def score_bounds(angle: np.ndarray, norm: np.ndarray, near: np.ndarray, far: np.ndarray, short: np.ndarray,
                 long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have with any vector of each window.

    ``near`` and ``far`` are a window's least and greatest angles to the directions,
    ``short`` and ``long`` its least and greatest length.  Two angles to one direction
    differ by no more than the vectors' own angle, and add up to no less.  The
    bounds leave room for rounding.
    """
    angle = angle[:, None]
    least_angle = np.maximum(np.maximum(angle - far, near - angle), 0).max(axis=2)
    greatest_angle = np.where(angle + far <= np.pi, angle + far, np.where(angle + near >= np.pi, 2 * np.pi - angle - near, np.pi)).min(axis=2)
    high, low = np.cos(least_angle), np.cos(greatest_angle)
    room = 1e-6 * norm[:, None] * long + 1
    return (norm[:, None] * low * np.where(low >= 0, short, long) - room,
            norm[:, None] * high * np.where(high >= 0, long, short) + room)


def _measure(directions: list[np.ndarray], scale: int):
    """Whole-number vectors with their length, angles and nearest direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for width in np.unique(size).tolist():
                part = batch.filter(pa.array(size == width))
                x = np.floor(scale * _matrix(part.column("embedding")))
                square = (x * x).sum(axis=1)
                kept = square < EXACT
                x, norm = x[kept], np.sqrt(square[kept])
                angle = angles_to(x, norm, directions)
                lists = lambda m: pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * m.shape[1], m.ravel())
                ids, labels = (part.column(c).filter(pa.array(kept)) for c in ("vec_id", "label"))
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array(np.full(len(x), width, dtype=np.int32)), lists(x), pa.array(norm), lists(angle),
                     pa.array(angle.argmin(axis=1).astype(np.int32))],
                    names=["vec_id", "label", "size", "x", "norm", "angles", "direction"])

    return run


def _route(lists: list[tuple]):
    """Sends each anchor to the directions whose vectors can score within one of its ranges."""
    near, far, short, long = (np.array([row[i] for row in lists]) for i in range(1, 5))
    direction = np.array([row[0] for row in lists], dtype=np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            least, greatest = score_bounds(_matrix(batch.column("angles")), batch.column("norm").to_numpy(), near, far, short, long)
            low, high = _matrix(batch.column("low")), _matrix(batch.column("high"))
            row, to = np.nonzero((greatest >= low.min(axis=1)[:, None]) & (least <= high.max(axis=1)[:, None]))
            sent = batch.take(pa.array(row))
            yield sent.set_column(sent.schema.get_field_index("direction"), "direction", pa.array(direction[to]))

    return run


def top_rows(score: np.ndarray, k: int) -> np.ndarray:
    """Marks the k largest of each row; of equal ones the first."""
    if score.shape[1] <= k:
        return np.isfinite(score)
    least = np.partition(score, -k, axis=1)[:, -k][:, None]
    above, equal = score > least, score == least
    room = k - above.sum(axis=1)[:, None]
    return (above | (equal & (np.cumsum(equal, axis=1) <= room))) & np.isfinite(score)


def _scan(k: int, same_label: bool):
    """The k best of one tile of vectors for each anchor sent there, within each of the anchor's score ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["group", "part", "anchor_part"]):
            asks = table.column("asks").to_numpy().astype(bool)
            anchors, others = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
            if not len(anchors) or not len(others):
                continue
            # Vectors of like angles stand side by side and form windows.
            angle = _matrix(others.column("angles"))
            order = np.lexsort((angle.min(axis=1), angle.argmin(axis=1)))
            ids, label, norm = (others.column(c).to_numpy()[order] for c in ("vec_id", "label", "norm"))
            x, angle, by_id = _matrix(others.column("x"))[order], angle[order], np.argsort(ids)
            edges = np.arange(0, len(ids), WINDOW)
            rows = np.diff(np.append(edges, len(ids)))
            windows = [f.reduceat(m, edges, axis=0) for m in (angle, norm) for f in (np.minimum, np.maximum)]
            for at in range(0, len(anchors), ANCHOR_BLOCK):
                block = anchors.slice(at, ANCHOR_BLOCK)
                anchor, own = block.column("vec_id").to_numpy(), _matrix(block.column("x"))
                partner, low, high = (_matrix(block.column(c)) for c in ("partner", "low", "high"))
                least, greatest = score_bounds(_matrix(block.column("angles")), block.column("norm").to_numpy(), *windows)
                needed = low.min(axis=1)
                if same_label:
                    # A window with more than k vectors holds k others that score no less than its bound.
                    needed = np.maximum(needed, np.where(rows > k, least, -np.inf).max(axis=1))
                open_ = (greatest >= needed[:, None]) & (least <= high.max(axis=1)[:, None])
                score = np.full((len(anchor), len(ids)), -np.inf)
                for w in np.flatnonzero(open_.any(axis=0)).tolist():
                    who, span = np.flatnonzero(open_[:, w]), slice(edges[w], edges[w] + rows[w])
                    score[who, span] = own[who] @ x[span].T
                score[anchor[:, None] == ids] = -np.inf
                if not same_label:
                    score[block.column("label").to_numpy()[:, None] == label] = -np.inf
                score = score[:, by_id]
                for i in range(partner.shape[1]):
                    inside = np.where((score >= low[:, i, None]) & (score <= high[:, i, None]), score, -np.inf)
                    who, found = np.nonzero(top_rows(inside, k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[who]), pa.array(partner[who, i]), pa.array(ids[by_id[found]]), pa.array(inside[who, found].astype(np.int64))],
                        names=["anchor_id", "partner", "vec_id", "score"])

    return run


def _best(others: DataFrame, anchors: DataFrame, group: list[str], k: int, same_label: bool) -> DataFrame:
    """The k best ``others`` of each anchor's groups and score ranges: anchor_id, partner, vec_id, score, rank.

    Both tables are read twice.  A group is cut into tiles of some ``TILE`` vectors and anchors.
    """
    grouped = lambda df, asks: df.withColumns({"group": F.xxhash64(*group), "asks": F.lit(asks)}).drop("size", "direction")
    both = grouped(others, False).unionByName(grouped(anchors, True), allowMissingColumns=True)
    parts = lambda asks: F.ceil(F.count_if(F.col("asks") == asks) / TILE).cast("int")
    cut = both.groupBy("group").agg(parts(False).alias("parts"), parts(True).alias("anchor_parts")).where("parts > 0 and anchor_parts > 0")
    own = lambda n: F.array(F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    tiles = (
        both.join(cut, "group")
        .withColumn("part", F.explode(F.when(F.col("asks"), every("parts")).otherwise(own("parts"))))
        .withColumn("anchor_part", F.explode(F.when(F.col("asks"), own("anchor_parts")).otherwise(every("anchor_parts"))))
        .drop("parts", "anchor_parts")
    )
    found = gathered(tiles, ["group", "part", "anchor_part"]).mapInArrow(
        _scan(k, same_label), "anchor_id bigint, partner bigint, vec_id bigint, score bigint")
    first = Window.partitionBy("anchor_id", "partner").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a little less.

    ``vectors`` needs ``vec_id``, ``embedding`` and a whole-number ``label``; other columns
    are ignored, and of rows repeated under one id the least counts.  Components become
    floor(``scale`` * x), and a row's score is its inner product with the anchor.
    ``is_anchor`` selects the anchors by ``vec_id``.  An anchor's positives are its
    best other rows of the same label; a negative scores from ``least_percent`` to
    ``most_percent`` of the positive.  Ties go to the smaller id.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null label, vector or component, or a component that is not finite,
    take no part, nor do vectors whose score with themselves reaches 2**53.  Vectors
    of different lengths never meet.

    All results are exact.  Each vector's angles to a few reference directions are
    stored.  They bound the score of an anchor with a whole window of vectors, and only
    windows that can reach into a wanted range are scored.
    """
    spark = vectors.sparkSession
    sound = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"))
    rows = rows.dropna().where(sound).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r"))
    rows = stage(rows.select("vec_id", "r.*", F.size("r.embedding").alias("size")), "hard-negatives")
    sample = [r[0] for r in rows.orderBy(F.xxhash64("vec_id")).select("embedding").limit(SAMPLE).collect()]
    directions = spread_directions(sample, min(MOST_DIRECTIONS, max(4, rows.count() // TILE)))
    schema = "vec_id bigint, label bigint, size int, x array<double>, norm double, angles array<double>, direction int"
    rows = stage(rows.mapInArrow(_measure(directions, scale), schema), "hard-negatives")
    anchors = rows.where(is_anchor)
    whole = lambda *numbers: F.array(*[F.lit(n).cast("bigint") for n in numbers])

    anything = anchors.withColumns({"partner": whole(0), "low": whole(-_FAR), "high": whole(_FAR)})
    best = _best(rows, anything, ["label", "size"], positives, same_label=True)
    liked = stage(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "hard-negatives")

    score = F.col("positive_score")
    ranges = F.struct(
        F.col("positive_id").alias("partner"), (-F.floor(-score * least_percent / F.lit(100).cast("decimal(3,0)"))).cast("bigint").alias("low"),
        F.floor(score * most_percent / F.lit(100).cast("decimal(3,0)")).cast("bigint").alias("high"))
    nothing = F.struct(*[F.lit(n).cast("bigint").alias(c) for c, n in (("partner", 0), ("low", _FAR), ("high", -_FAR))])
    wanted = liked.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(ranges).alias("w"))
    wanted = wanted.withColumn("w", F.concat("w", F.array_repeat(nothing, F.lit(positives) - F.size("w"))))
    asking = anchors.join(wanted, "vec_id").select(*anchors.columns, "w.partner", "w.low", "w.high")
    # One row for each direction.
    extent = lambda f: F.array(*[f(F.col("angles")[i]) for i in range(max(1, len(directions)))])
    lists = [tuple(r) for r in rows.groupBy("direction").agg(extent(F.min), extent(F.max), F.min("norm"), F.max("norm")).collect()]
    columns = "partner bigint, low bigint, high bigint".replace("bigint", "array<bigint>")
    sent = stage(asking.mapInArrow(_route(lists), f"{schema}, {columns}"), "hard-negatives") if lists else asking
    best = _best(rows, sent, ["direction", "size"], negatives, same_label=False)
    return best.withColumnRenamed("partner", "positive_id").join(liked, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
