"""Spelling variants: words one edit apart, found by an edit matrix that runs down sorted word lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.session import stage

LETTERS = "[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
# A list that holds more letters than this is cut into parts.
LIST_LETTERS = 1 << 14
# Short lists are compared together until they hold this many letters.
BATCH_LETTERS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``run`` for every run of at least ``least`` letters, with A-Z in lower case."""
    found = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("run")).withColumn("run", F.translate("run", _UPPER, _LOWER))


def word_counts(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = 2) -> DataFrame:
    """``word`` and its number of places ``n``; short and rare words are left out."""
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _letters(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each word, followed by zeros, and the words' lengths."""
    texts = words.to_pylist()
    size = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    table = np.zeros((len(texts), size.max() + 3), dtype=np.uint32)
    table[np.arange(table.shape[1]) < size[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    return table, size


def one_edit_pairs(letters: np.ndarray, size: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions a < b of all words of one list that are exactly one edit apart.

    Words are sorted within each list, and ``lists`` numbers their lists.  For
    every word, the edit matrix runs down the rest of its list one letter at a time.
    Only the three cells around its diagonal can stay at one edit or less.  Words
    that share a prefix are a range of the list and share its row, so a row is
    computed once a prefix.  A range whose row exceeds one edit is skipped with all
    that it holds.
    """
    n = len(letters)
    # How many letters each word shares with the one before it; -1 where a list begins.
    differ = letters[1:] != letters[:-1]
    shared = np.concatenate([[-1], np.where(lists[1:] == lists[:-1], differ.argmax(axis=1), -1)])
    starts = np.flatnonzero(shared < 0)
    high = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    word = np.arange(n)
    low = word + 1
    row = np.tile(np.array([[2], [0], [1]], dtype=np.int8), n)
    found = []
    for depth in range(int(size.max()) + 1):
        kept = (low < high) & (row.min(axis=0) < 2)
        word, low, high, row = word[kept], low[kept], high[kept], row[:, kept]
        if not len(word):
            break
        # The range's first word may end here; the row then holds its distance.
        whole = np.flatnonzero(size[low] == depth)
        cell = size[word[whole]] - depth + 1
        whole, cell = whole[(cell >= 0) & (cell <= 2)], cell[(cell >= 0) & (cell <= 2)]
        near = whole[row[cell, whole] == 1]
        found.append((word[near], low[near]))
        low = low + (size[low] == depth)
        # Cut each range where the next letter changes.
        is_cut = shared <= depth
        cuts = np.append(np.flatnonzero(is_cut), n)
        cuts_before = np.append(0, np.cumsum(is_cut))
        first = cuts_before[np.minimum(low + 1, n)]
        pieces = np.where(low < high, cuts_before[high] - first + 1, 0)
        of = np.repeat(np.arange(len(low)), pieces)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = first[of] + nth
        low = np.where(nth == 0, low[of], cuts[at - 1])
        high = np.minimum(high[of], cuts[np.minimum(at, len(cuts) - 1)])
        word, (left, middle, right) = word[of], row[:, of]
        letter = letters[low, depth]
        differs = lambda place: letters[word, np.minimum(place, letters.shape[1] - 1)] != letter
        left = np.minimum(left + (differs(depth - 1) if depth else True), middle + 1)
        middle = np.minimum(np.minimum(middle + differs(depth), right + 1), left + 1)
        right = np.minimum(right + differs(depth + 1), middle + 1)
        row = np.stack([left, middle, right])
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (word, word)


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of whole lists, each table for one length of words."""
    held: list[pa.RecordBatch] = []
    words, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        length, name = batch.column("length").to_numpy(), batch.column("list").to_numpy()
        begins = np.flatnonzero(np.append(last != (length[0], name[0]), (name[1:] != name[:-1]) | (length[1:] != length[:-1])))
        begin = 0
        for at in begins.tolist():
            before = length[at - 1] if at else last and last[0]
            if (words + at - begin) * (length[at] + 1) >= BATCH_LETTERS or before != length[at]:
                held.append(batch.slice(begin, at - begin))
                if words + at - begin:
                    yield pa.Table.from_batches(held)
                held, words, begin = [], 0, at
        held.append(batch.slice(begin))
        words += batch.num_rows - begin
        last = (length[-1], name[-1])
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_lists(batches):
        table = table.combine_chunks()
        letters, size = _letters(table.column("spelled"))
        name, part, across, back = (table.column(c).to_numpy() for c in ("list", "part", "across", "back"))
        a, b = one_edit_pairs(letters, size, np.cumsum(np.append(0, name[1:] != name[:-1])))
        # A list of a length compares words of that length with each other and with words one longer.
        length = table.column("length")[0].as_py()
        kept = (np.minimum(size[a], size[b]) == length) & (~across[a] | (part[a] != part[b]))
        # Pairs that share both halves are found by their first half.
        twice = back[a].copy()
        for k in range(1, length // 2 + 1):
            twice &= letters[a, size[a] - k] == letters[b, size[b] - k]
        kept &= ~twice
        a, b = pa.array(np.concatenate([a[kept], b[kept]])), pa.array(np.concatenate([b[kept], a[kept]]))
        word, n = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        yield pa.RecordBatch.from_arrays([word.take(a), word.take(b), n.take(b)], names=["word", "near", "near_n"])


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words of ``counts(word, n)`` exactly one edit apart: ``word``, ``near``, ``near_n``, in both directions.

    An edit leaves the first or the last half of the shorter word as it is.  So
    words meet in lists of equal first halves, and of equal last halves, spelled
    backwards there.  A long list is cut into parts, and each part meets each other.
    """
    size = F.length("word")
    entry = lambda length, back: F.struct(
        length.alias("length"), F.lit(back).alias("back"),
        F.substring(F.reverse("word") if back else F.col("word"), F.lit(1), F.floor(length / 2).cast("int")).alias("half"))
    entries = F.explode(F.array(*[entry(length, back) for length in (size, size - 1) for back in (False, True)]))
    filed = counts.select("word", "n", size.alias("size"), entries.alias("e")).select("word", "n", "size", "e.*")
    key = ["length", "back", "half"]
    parts = F.ceil(F.count(F.lit(1)) * (F.col("length") + 1) / LIST_LETTERS).cast("int")
    # A list also needs a word of its own length, as those one longer meet elsewhere.
    shorter = F.count_if(F.col("size") == F.col("length"))
    lists = filed.groupBy(*key).agg(F.count(F.lit(1)).alias("words"), shorter.alias("shorter"), parts.alias("parts"))
    lists = lists.where("words > 1 and shorter > 0").drop("words", "shorter")
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    tiles = F.transform(every, lambda p: F.struct(F.least("part", p).alias("row"), F.greatest("part", p).alias("column")))
    met = filed.join(lists, key).withColumn("part", own).withColumn("tile", F.explode(tiles))
    rows = met.select(
        "length", F.xxhash64("back", "half", "tile").alias("list"), F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")).alias("spelled"),
        "word", "n", "back", "part", (F.col("tile.row") != F.col("tile.column")).alias("across"))
    dealt = rows.repartition("length", "list").sortWithinPartitions("length", "list", "spelled")
    return dealt.mapInArrow(_compare, "word string, near string, near_n bigint")


def spelling_groups(counts: DataFrame, times: int = 10) -> DataFrame:
    """Each word of ``counts(word, n)`` with the usual spelling that it seems to be a variant of.

    A word's ``form`` is its most frequent near word (of equals the first in
    code-point order) if that is at least ``times`` as frequent, else null.  ``root``
    follows forms to the last one and is the word itself where it has no form.  Also
    returns ``n``, ``n_near`` (its near words) and ``form_n``.
    """
    counts = stage(counts.select("word", F.col("n").cast("bigint")), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.less") >= times * F.col("n")
    words = stage(counts.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Each round doubles the steps that a root is away; forms grow ever more frequent, so they never lead back.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.toDF("root", "next")
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
