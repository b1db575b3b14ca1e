"""Toxicity scores by a linear classifier over character n-grams.

A text's features are the distinct character n-grams of the lower-cased text,
hashed into a fixed number of buckets.  Each feature counts as much as its naive
Bayes log-count ratio: how much more often toxic than other training texts have
it.  A logistic regression over these scaled features gives the
score.  The feature weight and its ratio multiply into one table of numbers, and
a text is scored by adding up the entries of its n-grams.

The classifier is fitted on at most ``max_rows`` labelled texts, drawn by a hash
of their ids; all texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from reelkit.llm.storage import settled

_SIZES = (4, 5, 6, 7)
_BUCKET_BITS = 20


@dataclass
class Classifier:
    """``table[bucket]`` adds to the log odds of a text that has the n-gram."""

    table: np.ndarray
    intercept: float


class _Grams:
    """Finds the distinct n-gram buckets of one text after another."""

    def __init__(self, slice_size: int = 200_000):
        self.slice_size = slice_size
        self._owner = np.zeros(1 << _BUCKET_BITS, np.int32)
        self._last = np.zeros(1 << _BUCKET_BITS, np.int32)
        self._number = 0

    def distinct(self, text: str | None) -> np.ndarray:
        """The buckets of the text's n-grams, each once.

        A long text is hashed in overlapping slices, so it takes no more memory
        than a slice and its distinct buckets.
        """
        text, overlap = f" {(text or '').lower()} ", max(_SIZES) - 1
        self._number += 1
        found = []
        for start in range(0, max(1, len(text) - overlap), self.slice_size):
            buckets = self._buckets(text[start : start + self.slice_size + overlap])
            new = buckets[self._last[buckets] != self._number]
            self._last[new] = self._number
            # The last to write its place into a bucket is the one that stays.
            places = np.arange(len(new), dtype=np.int32)
            self._owner[new] = places
            found.append(new[self._owner[new] == places])
        return np.concatenate(found)

    @staticmethod
    def _buckets(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        found, code = [], data
        for size in range(2, max(_SIZES) + 1):
            code = code[:-1] * np.uint64(0x110001) + data[size - 1 :]
            if size in _SIZES:
                found.append(((code + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32))
        return np.concatenate(found)


def _texts_with(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts, and toxic ones, of a partition have each n-gram."""
    grams, counts = _Grams(), np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for frame in frames:
        for toxic, text in zip(frame["toxic"], frame["text"]):
            buckets = grams.distinct(text)
            counts[1, buckets] += 1
            if toxic:
                counts[0, buckets] += 1
    found = np.flatnonzero(counts[1])
    yield pd.DataFrame({"bucket": found.astype(np.int32), "t": counts[0, found], "n": counts[1, found]})


def _log_ratios(texts: DataFrame, toxic: int, total: int, min_texts: int, min_ratio: float) -> np.ndarray:
    """For each bucket the smoothed log ratio of the share of toxic to the share of other texts that have it; 0 if unused."""
    # The sample is bounded; few tasks make few partial tables to shuffle.
    counts = texts.coalesce(3).mapInPandas(_texts_with, "bucket int, t long, n long").groupBy("bucket").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    ratio = F.log((F.col("t") + 1) / (toxic + 2)) - F.log((F.col("n") - F.col("t") + 1) / (total - toxic + 2))
    kept = counts.filter(F.col("n") >= min_texts).select("bucket", ratio.alias("ratio")).filter(F.abs("ratio") >= min_ratio).toArrow()
    ratios = np.zeros(1 << _BUCKET_BITS)
    ratios[kept["bucket"].to_numpy()] = kept["ratio"].to_numpy()  # one entry per bucket at most
    return ratios


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, min_texts: int = 3, min_ratio: float = 1.0, penalty: float = 0.001) -> Classifier:
    """Learn from the texts of ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` marks.

    N-grams in fewer than ``min_texts`` texts, or with a log-count ratio nearer
    to 0 than ``min_ratio``, aren't used.  Null labels are left out.  Without
    texts of both kinds every text gets the share of toxic ones as its score.
    """
    marked = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = settled(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), "labelled-sample")
    texts = settled(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled-texts")
    toxic, total = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    ratios = _log_ratios(texts, toxic, total, min_texts, min_ratio)
    used = np.flatnonzero(ratios)
    if not len(used) or toxic in (0, total):
        return Classifier(np.zeros(len(ratios)), float(np.log((toxic + 0.5) / (total - toxic + 0.5))))
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf(ArrayType(IntegerType()))
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams, place = _Grams(), np.cumsum(sent.value != 0) - 1
        for batch in batches:
            found = (grams.distinct(text) for text in batch)
            yield pd.Series([np.sort(place[buckets[sent.value[buckets] != 0]]).astype(np.int32) for buckets in found], dtype=object)

    size = len(used)

    weights = docs.sparkSession.sparkContext.broadcast(ratios[used])

    def scale(places: list[int]) -> SparseVector:
        return Vectors.sparse(size, places, weights.value[places])

    # Every step shuffles one gradient for each task: the sample is bounded, so few tasks do.
    found = settled(texts.select(F.col("toxic").cast("double").alias("label"), features("text").alias("places")), "ngram-features")
    rows = found.coalesce(4).select("label", F.udf(scale, VectorUDT())("places").alias("features"))
    model = LogisticRegression(regParam=penalty, standardization=False, maxIter=100).fit(rows)
    table = np.zeros(len(ratios))
    table[used] = model.coefficients.toArray() * ratios[used]
    return Classifier(table, model.intercept)


def score(text: Column, classifier: Classifier) -> Column:
    """Probability that each text is toxic, from all its n-grams; null counts as empty."""

    @F.pandas_udf("double")
    def odds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams = _Grams()
        for texts in batches:
            yield pd.Series([classifier.table[grams.distinct(t)].sum() for t in texts], dtype="float64")

    return 1 / (1 + F.exp(-(odds(text) + classifier.intercept)))
