"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from packlens.llm.groups import added_up

BUCKETS = 1 << 16
SLICES = 64
SIZES = (1, 2, 3)
CHUNK_CHARS = 1 << 19
UNKNOWN = "und"
# A mean of n n-grams may be off by this many standard deviations over the root of n; n-grams overlap, so more than for free draws.
CHANCE = 8.0
# A few training texts can have n-grams that are all about as frequent.
LEAST_SPREAD = 1.0
_FACTORS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _pieces(texts: Sequence[str | None]) -> Iterator[tuple[list[str], list[int]]]:
    """Chunks of joined lower-case texts with the index of each part's text; long texts span several chunks."""
    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        text = (text or "").lower()
        for lo in range(0, len(text), CHUNK_CHARS):
            part = text[lo : lo + CHUNK_CHARS]
            parts.append(part)
            owners.append(i)
            size += len(part)
            if size >= CHUNK_CHARS:
                yield parts, owners
                parts, owners, size = [], [], 0
    if parts:
        yield parts, owners


def hashed_ngrams(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text index of every n-gram of letters; runs of other characters count as one space."""
    letters = _letters()
    for parts, owners in _pieces(texts):
        codes = np.frombuffer((" ".join(parts) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        owner = np.repeat(np.array(owners), [len(p) + 1 for p in parts])
        is_letter = letters[codes]
        kept = is_letter.copy()
        kept[1:] |= is_letter[:-1]
        codes = np.where(is_letter, codes, np.uint32(32))[kept]
        owner, is_letter = owner[kept], is_letter[kept]
        for n in SIZES:
            width = len(codes) - n + 1
            if width <= 0:
                continue
            h = np.full(width, n, dtype=np.uint32)
            for k in range(n):
                h = (h ^ codes[k : k + width]) * _FACTORS[k]
                h ^= h >> np.uint32(15)
            same = owner[:width] == owner[n - 1 :]
            if n == 1:
                same &= is_letter
            yield (h[same] & np.uint32(BUCKETS - 1)).astype(np.int64), owner[:width][same]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language that this task saw, in slices."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
        known = sorted(set(names))
        code = np.array([known.index(n) for n in names])
        for bucket, owner in hashed_ngrams(texts):
            counts = np.bincount(code[owner] * BUCKETS + bucket, minlength=len(known) * BUCKETS).reshape(-1, BUCKETS)
            for n, c in zip(known, counts):
                totals[n] = totals[n] + c if n in totals else c
    if totals:
        slices = [(name, i, c.astype(np.int64).tobytes()) for name, counts in totals.items() for i, c in enumerate(np.split(counts, SLICES))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*slices), (pa.string(), pa.int32(), pa.binary()))], names=["lang", "slice", "counts"])


class LanguageModel:
    """Log-probabilities of n-gram buckets per language: ``BUCKETS`` numbers for each.

    ``usual`` and ``spread`` are their mean and standard deviation over the
    n-grams of the language's own texts.
    """

    def __init__(self, languages: list[str], log_probability: np.ndarray, usual: np.ndarray, spread: np.ndarray):
        self.languages, self.log_probability = languages, log_probability
        self.usual, self.spread = usual, spread

    @classmethod
    def fit(cls, labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
        """Counts the n-grams of ``labelled(text, lang)``; rows without a text or a label teach nothing.

        Languages weigh the same whatever their number of documents.
        """
        rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
        counted = added_up(rows.mapInArrow(_count, "lang string, slice int, counts binary"), ["lang", "slice"]).collect()
        slices = {(r["lang"], r["slice"]): np.frombuffer(r["counts"], dtype=np.int64) for r in counted}
        found = [(name, np.concatenate([slices[name, i] for i in range(SLICES)])) for name in sorted({name for name, _ in slices})]
        found = [(name, c) for name, c in found if c.any()]
        seen = np.array([c for _, c in found], dtype=np.float64).reshape(len(found), BUCKETS).T
        log_probability = np.log((seen + smoothing) / (seen + smoothing).sum(axis=0))
        share = seen / seen.sum(axis=0)
        usual = (share * log_probability).sum(axis=0)
        spread = np.sqrt((share * (log_probability - usual) ** 2).sum(axis=0))
        return cls([name for name, _ in found], log_probability.astype(np.float32), usual, spread)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without a letter."""
        return self.measure(texts)[:2]

    def measure(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """As ``predict``, and how far each text is from its likeliest language.

        The distance is how much less probable the text's mean n-gram is than
        that of the language's own texts, in standard deviations of one n-gram.
        It does not grow with length; what a short text may be off by chance is
        taken away.  It is infinite without a letter.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.inf)
        score = np.zeros((len(texts), len(self.languages)))
        grams = np.zeros(len(texts), dtype=np.int64)
        for bucket, owner in hashed_ngrams(texts):
            if not len(bucket):
                continue
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            at = owner[first]
            score[at] += np.add.reduceat(self.log_probability[bucket], first, axis=0, dtype=np.float64)
            grams += np.bincount(owner, minlength=len(texts))
        best = score.argmax(axis=1)
        share = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
        n = np.maximum(grams, 1)
        mean = score[np.arange(len(texts)), best] / n
        distance = (self.usual[best] - mean) / np.maximum(self.spread[best], LEAST_SPREAD) - CHANCE / np.sqrt(n)
        names = [self.languages[b] if g else UNKNOWN for b, g in zip(best, grams)]
        return names, np.where(grams > 0, share, 0.0), np.where(grams > 0, distance, np.inf)


def identify_languages(docs: DataFrame, model: LanguageModel, distance: str | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1), predicted from ``text`` alone.

    A name for ``distance`` also adds how far the text is from that language
    (see ``LanguageModel.measure``).

    A null text and one without letters get ``und`` and 0, as do all texts if
    the model learned no language.  Columns of the added names are replaced;
    all others stay.
    """
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    added += [StructField(distance, DoubleType())] if distance else []
    kept = docs.drop(*[f.name for f in added])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, *numbers = shared.value.measure(batch.column("text").to_pylist())
            batch = batch.append_column("lang_pred", pa.array(names, pa.string()))
            for field, values in zip(added[1:], numbers):
                batch = batch.append_column(field.name, pa.array(values, pa.float64()))
            yield batch

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that teaches nothing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
