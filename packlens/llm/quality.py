"""Quality rules: how much more a text's words look like trusted texts than like the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from packlens.llm.shingles import chunks, mix, word_hashes

BUCKETS = 1 << 16
# Thresholds are chosen among multiples of 1 / STEPS, so that scores of any number of documents add up to a small table.
STEPS = 4096
# Weight of the corpus in the trusted distribution, in n-grams a bucket.
SMOOTHING = 1.0
# Rules that need no model: too few words, or too many of them in passages that the text repeats.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WIDTH = 5

_SPACES = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _utf8(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _ngrams(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, and the text of each."""
    within = owner[1:] == owner[:-1]
    pairs = mix(words[1:] * np.uint64(3) + words[:-1])[within]
    buckets = np.concatenate([words, pairs]) & np.uint64(BUCKETS - 1)
    return buckets.astype(np.int64), np.concatenate([owner, owner[1:][within]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per bucket that this task saw: in all texts, and in the trusted ones of each half."""
    seen = np.zeros((3, BUCKETS), dtype=np.int64)
    for batch in batches:
        texts, half = _utf8(batch.column("text")), batch.column("trusted_half").to_numpy()
        for lo, hi in chunks(texts):
            bucket, owner = _ngrams(*word_hashes(texts[lo:hi], cased=True))
            seen[0] += np.bincount(bucket, minlength=BUCKETS)
            for h in (0, 1):
                seen[1 + h] += np.bincount(bucket[half[lo:hi][owner] == h], minlength=BUCKETS)
    used = np.flatnonzero(seen[0])
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(s[used]) for s in seen)], names=["bucket", "n", "trusted_0", "trusted_1"])


def repeated_words(words: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many words of each text lie in windows of ``REPEAT_WIDTH`` words that the text holds more than once."""
    windows = len(words) - REPEAT_WIDTH + 1
    if windows < 2:
        return np.zeros(texts, dtype=np.int64)
    name = mix(owner[:windows].astype(np.uint64))
    for k in range(REPEAT_WIDTH):
        name = mix(name ^ words[k : k + windows])
    whole = np.flatnonzero(owner[:windows] == owner[REPEAT_WIDTH - 1 :])
    order = whole[np.argsort(name[whole], kind="stable")]
    same = name[order[1:]] == name[order[:-1]]
    again = order[np.append(same, False) | np.append(False, same)]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[again] += 1
    np.subtract.at(edges, again + REPEAT_WIDTH, 1)
    return np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=texts)


def _weights(everywhere: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in trusted texts than everywhere, as a logarithm."""
    share = everywhere / max(everywhere.sum(), 1)
    ratio = (trusted + SMOOTHING * BUCKETS * share) / (trusted.sum() + SMOOTHING * BUCKETS)
    return np.log(np.divide(ratio, share, out=np.ones(BUCKETS), where=share > 0))


class QualityModel:
    """A weight per n-gram bucket, and the least mean weight of a text that is kept."""

    def __init__(self, weights: np.ndarray, threshold: float = -np.inf):
        self.weights, self.threshold = weights, threshold

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Learns from ``docs(doc_id, text)`` and ``labels(doc_id, trusted)``; null and missing labels teach nothing.

        Weights are the logarithm of how much more frequent a bucket is in
        trusted texts than in the whole corpus.  Every document and every label counts.
        The threshold is the one that errs least often on trusted and on other
        texts.  For it, a hash of the id halves the documents, and each half is
        scored with the trusted texts of the other one, so that no text is judged by itself.
        Without both kinds of labels, the model keeps every text.
        """
        known = labels.select("doc_id", "trusted").dropna().dropDuplicates(["doc_id"])
        half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
        texts = docs.select("doc_id", F.col("text").cast("string"), half.alias("half"))
        # Both sides can be of any size, so neither is broadcast; hashing the ids spares a sort of the texts.
        trusted = known.where("trusted").hint("shuffle_hash")
        teaches = F.when(F.col("trusted"), F.col("half")).otherwise(-1).alias("trusted_half")
        counts = texts.join(trusted, "doc_id", "left").select("text", teaches).mapInArrow(_count, "bucket int, n bigint, trusted_0 bigint, trusted_1 bigint")
        found = counts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]]).toArrow()
        seen = np.zeros((3, BUCKETS))
        seen[:, found.column("bucket").to_numpy()] = [found.column(c).to_numpy() for c in counts.columns[1:]]
        judged = [apply_quality_rules(texts.where(F.col("half") == h), cls(_weights(seen[0], seen[2 - h]))) for h in (0, 1)]
        scores = judged[0].unionByName(judged[1]).where("not base_failed").select("doc_id", (F.ceil(F.col("score") * STEPS) / STEPS).alias("score"))
        tally = scores.join(known, "doc_id").groupBy("score", "trusted").agg(F.count(F.lit(1)).alias("n")).toArrow()
        threshold = least_errors(*(tally.column(c).to_numpy(zero_copy_only=False) for c in ("score", "trusted", "n")))
        return cls(_weights(seen[0], seen[1] + seen[2]), threshold)

    def measure(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """One row of ``MEASURES`` for each text, and its score: the mean weight of its n-grams, 0 without any."""
        counts, score = np.zeros((len(texts), len(MEASURES)), dtype=np.int64), np.zeros(len(texts))
        for lo, hi in chunks(texts):
            words, owner = word_hashes(texts[lo:hi], cased=True)
            bucket, text = _ngrams(words, owner)
            total = np.bincount(text, weights=self.weights[bucket], minlength=hi - lo)
            score[lo:hi] = total / np.maximum(np.bincount(text, minlength=hi - lo), 1)
            counts[lo:hi, 0] = np.bincount(owner, minlength=hi - lo)
            counts[lo:hi, 4] = repeated_words(words, owner, hi - lo)
        for i, text in enumerate(texts):
            lines = [line for line in text.split(b"\n") if line.strip()]
            counts[i, 1] = len(text.translate(None, _SPACES + _CONTINUATION))
            counts[i, 2] = len(text) - len(text.translate(None, _SYMBOLS))
            counts[i, 3] = len(lines) - len(set(lines))
        return counts, score


def least_errors(score: np.ndarray, trusted: np.ndarray, n: np.ndarray | None = None) -> float:
    """The lowest of the bounds below which the share of trusted texts, plus that of others above it, is least.

    ``n`` tells how many texts each entry stands for; one by default.
    """
    trusted, n = trusted.astype(bool), np.ones(len(score)) if n is None else n
    if trusted.all() or not trusted.any():
        return -np.inf
    values, place = np.unique(score, return_inverse=True)
    lost, caught = (np.append(0, np.bincount(place[of], n[of], len(values)).cumsum()) / n[of].sum() for of in (trusted, ~trusted))
    return float(np.append(-np.inf, np.nextafter(values, np.inf))[(lost - caught).argmin()])


def apply_quality_rules(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds the measures of each whole ``text``, ``score``, ``base_failed`` and ``kept``.

    Words are runs of characters other than ASCII white space.  ``word_chars``
    counts their characters, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the
    lines with a word that equal an earlier line, and ``n_repeat_words`` the words in
    five-word windows that the text holds more than once.  ``base_failed`` marks
    texts of few words or many repeated ones.  ``kept`` is false for them and for
    texts that score below the model's threshold.

    A null text counts as empty and fails.  Repeated rows get the same verdict.
    Columns of the added names are replaced; all others stay.
    """
    added = [StructField(c, LongType()) for c in MEASURES]
    added += [StructField("score", DoubleType()), StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
    rest = docs.drop(*[f.name for f in added])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, score = shared.value.measure(_utf8(batch.column("text")))
            failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
            values = [*counts.T.copy(), score, failed, ~failed & (score >= shared.value.threshold)]
            for field, column in zip(added, values):
                batch = batch.append_column(field.name, pa.array(column))
            yield batch

    return rest.mapInArrow(run, StructType([*rest.schema.fields, *added]))
