"""Importance resampling of raw text towards a target text.

Two hashed n-gram models, one of the target and one of all raw text, give
every document a log weight: how much likelier it is as target text. Gumbel
top-k then draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataforge.llm.words import SPACED, by_slice, constants, mix, slices, word_hashes
from strataforge.operators.ranks import exact_percentiles
from strataforge.session import store

BUCKETS = 1 << 16
#: Prior count of every bucket, as a share of the mean count.
SMOOTHING = 0.1
PRIOR = 20
#: How many times a weight counts against the noise of the draw.
SHARPNESS = 200.0
#: The target model learns from so many target documents at most, whose ids are sent to every task.
TARGET_SAMPLE = 50_000


def ngram_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often the words and word pairs of all texts fall into each of
    `BUCKETS` hash buckets. Tasks send one count per bucket."""
    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS)
    for bucket, n in counted.collect():
        counts[bucket] = n
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its probability in the target over that in raw text."""
    smooth = [np.log(c + SMOOTHING * max(c.mean(), 1e-9)) - np.log(c.sum() + SMOOTHING * max(c.sum(), 1e-9)) for c in (target, raw)]
    return smooth[0] - smooth[1]


def log_weights(docs: DataFrame, ratio: np.ndarray, text_col: str = "text", weight_col: str = "log_weight") -> DataFrame:
    """Add each row's log importance weight per word or word pair, from its
    whole text. A text counts as `PRIOR` neutral words longer than it is, so a
    short one needs more to stand out; one without words has weight 0. A
    column named `weight_col` is replaced."""
    ratio = ratio.astype(np.float32)

    def weigh(texts: pa.Array) -> np.ndarray:
        buckets, first = _buckets(texts)
        sums = np.concatenate(([0.0], np.cumsum(ratio[buckets], dtype=np.float64)))
        return (sums[first[1:]] - sums[first[:-1]]) / (np.diff(first) + PRIOR)

    return docs.withColumn(weight_col, F.arrow_udf(by_slice(weigh), "double")(F.col(text_col)))


def draw_key(weight: Column, id_: Column, seed: int = 0, sharpness: float = SHARPNESS) -> Column:
    """`sharpness` times the log weight, plus standard Gumbel noise. The k rows
    with the largest keys are a draw without replacement in proportion to the
    weights to the power of `sharpness`. The noise is a hash of the id, so a
    rerun draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    return sharpness * weight - F.log(-F.log(uniform))


def draw_threshold(keys: DataFrame, k: int, key_col: str = "key") -> float:
    """A key that the k largest keys reach, and no others but ties with them.
    With k beyond the table, every key does."""
    n = keys.count()
    if k >= n:
        return -math.inf
    if k <= 0:
        return math.inf
    # Half-way between the smallest key that is drawn and the largest that isn't.
    return exact_percentiles(keys, key_col, [(n - k - 0.5) / (n - 1)]).first()["percentiles"][0]


@dataclass
class Resampler:
    """A fitted draw: which documents resemble the target enough."""

    ratio: np.ndarray
    threshold: float
    sharpness: float = SHARPNESS

    def judge(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add log_weight and selected to every row."""
        weighed = log_weights(docs, self.ratio, text_col)
        return weighed.withColumn("selected", draw_key(F.col("log_weight"), F.col(id_col), sharpness=self.sharpness) >= self.threshold)


def fit_resampler(
    docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lost: float = 0.005,
    k: int | None = None, sharpness: float = SHARPNESS, target_sample: int = TARGET_SAMPLE,
) -> Resampler:
    """Fit both models and the size of the draw.

    Of the documents in `target_ids`, `target_sample` at most are used, chosen
    by the hash of their id. The target model counts three quarters of them,
    the raw model all documents. `k` documents are drawn. Without `k`, the draw
    is as large as the number of documents whose weight reaches all but the
    share `lost` of the other quarter. Without target documents everything is
    drawn.
    """
    ids = target_ids.select(F.col(id_col).alias("id")).dropna().distinct().orderBy(F.xxhash64(F.lit(1), "id"), "id").limit(target_sample)
    ids = F.broadcast(store(ids.withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(4))), "target-ids"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    target = ngram_counts(texts.join(ids.where("fold > 0"), "id"))
    ratio = log_ratio(target, ngram_counts(texts))
    if not target.any():
        return Resampler(ratio, -math.inf, sharpness)
    key = draw_key(F.col("log_weight"), F.col("id"), sharpness=sharpness)
    weights = store(log_weights(texts, ratio).select("id", "log_weight", key.alias("key")), "importance-weights")
    if k is None:
        floor = weights.join(ids.where("fold = 0"), "id").agg(F.percentile_approx("log_weight", lost, 10_000)).first()[0]
        if floor is None:
            return Resampler(ratio, -math.inf, sharpness)
        k = weights.where(F.col("log_weight") >= floor).count()
    return Resampler(ratio, draw_threshold(weights, k), sharpness)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each text's n-grams and where each text's begin: every
    word is followed by the pair that it forms with the next one."""
    words, first = word_hashes(texts, SPACED)
    a, b = constants(2, 31)
    both = np.empty(2 * len(words), np.uint64)
    both[::2] = words
    both[1::2] = mix(words * a + np.append(words[1:], np.uint64(0)) * b) if len(words) else 0
    keep = np.ones(len(both), bool)
    keep[2 * first[1:][first[1:] > first[:-1]] - 1] = False  # a text's last word has no next one
    ends = np.concatenate(([0], np.cumsum(np.maximum(2 * np.diff(first) - 1, 0))))
    return (both[keep] & np.uint64(BUCKETS - 1)).astype(np.int64), ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for part in slices(batches, "text"):
        counts += np.bincount(_buckets(part.column("text"))[0], minlength=BUCKETS)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], ["bucket", "n"])
