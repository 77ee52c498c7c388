"""Toxicity scores from compression distance.

Text that resembles toxic writing compresses better with a zstandard
dictionary of toxic text than with one of ordinary text. Two dictionaries are
trained on labelled documents; every window of a text is compressed with both,
and the differences in length are calibrated to a probability.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge.llm.words import by_slice

WINDOW_WORDS = 6
#: Labelled documents that are learnt from, and the longest text among them. They are fetched to the Spark driver.
TOXIC_SAMPLE = 1500
ORDINARY_SAMPLE = 4500
SAMPLE_CHARS = 50_000
#: Common words of ordinary text in both dictionaries.
COMMON_WORDS = 1000
#: A string is typical of toxic text if this share of toxic documents has it, so many times as often as ordinary ones.
MIN_SHARE = 0.035
MIN_RATIO = 4
PREFIX_CHARS = range(5, 14)

_EDGES = ".,;:!?#&%*$\"'()"


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of the labelled documents, chosen by the hash
    of their id.

    Rows of `labels` without an id or a label are ignored. If the sample lacks
    toxic or ordinary documents, every text gets the share of toxic ones.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    order = [F.xxhash64("id"), "id"]
    chosen = labels.where("label = 1").orderBy(*order).limit(TOXIC_SAMPLE).unionByName(
        labels.where("label = 0").orderBy(*order).limit(ORDINARY_SAMPLE))
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
        .join(F.broadcast(chosen), "id").select("text", "label").distinct().toPandas().sort_values(["text", "label"])
    )
    return ToxicityModel(rows["text"].tolist(), rows["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic to every row, from its whole
    text. A null or blank text is scored as one without toxic windows. A column
    named `score_col` is replaced."""
    scored = by_slice(lambda texts: model.scores(texts.to_pylist()))
    return docs.withColumn(score_col, F.arrow_udf(scored, "double")(F.col(text_col)))


def _words(text: str | None) -> list[str]:
    return [word.strip(_EDGES) for word in (text or "").lower().split()]


class ToxicityModel:
    """The two dictionaries and the calibration of length differences.

    While it learns, every different word is in memory once; a document is an
    array of the numbers of its words.
    """

    def __init__(self, texts: list[str], labels: np.ndarray):
        self.weights = None
        self.base = float(labels.mean()) if len(labels) else 0.0
        if 0 < self.base < 1:
            words, docs = _numbered(texts)
            # Each half is measured with dictionaries of the other one, so that the calibration sees unknown texts.
            half = np.arange(len(texts)) % 2
            features = np.empty((len(texts), 4))
            for part in (0, 1):
                self._learn(words, [d for d, h in zip(docs, half) if h != part], labels[half != part])
                features[half == part] = self._features([t for t, h in zip(texts, half) if h == part])
            self._learn(words, docs, labels)
            self.weights = _logistic(features, labels)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), self.base)
        return 1 / (1 + np.exp(-(self._features(texts) @ self.weights[1:] + self.weights[0])))

    def _learn(self, words: list[str], docs: list[np.ndarray], labels: np.ndarray) -> None:
        toxic, ordinary = ([d for d, label in zip(docs, labels) if label == kind] for kind in (1, 0))
        counts = np.bincount(np.concatenate(ordinary), minlength=len(words)) if ordinary else np.zeros(len(words), int)
        common = nsmallest(COMMON_WORDS, np.flatnonzero(counts), key=lambda i: (-counts[i], words[i]))
        # The most frequent ones come last, where a match costs least.
        self.ordinary = "".join(f" {words[i]}" for i in common[::-1]).encode()
        self.toxic = "".join(_typical(words, toxic, ordinary)[::-1]).encode() + self.ordinary

    def _features(self, texts: list[str | None]) -> np.ndarray:
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        out = np.zeros((len(texts), 4))
        for i, words in enumerate(map(_words, texts)):
            gains = []
            for at in range(0, len(words), WINDOW_WORDS):
                window = f" {' '.join(words[at : at + WINDOW_WORDS])} ".encode()
                gains.append(len(ordinary(window)) - len(toxic(window)))
            if gains:
                gains = np.array(gains)
                strong = np.count_nonzero(gains >= 2)
                out[i] = min(gains.mean(), 2), min(gains.max(), 8) / 4, np.log1p(strong), strong / len(gains)
        return out


def _numbered(texts: list[str]) -> tuple[list[str], list[np.ndarray]]:
    """All different words, and for each text the numbers of those it has."""
    numbers: dict[str, int] = {}
    docs = [np.array([numbers.setdefault(w, len(numbers)) for w in set(_words(text))], np.int32) for text in texts]
    return list(numbers), docs


def _documents(docs: list[np.ndarray], group: np.ndarray, n_groups: int) -> np.ndarray:
    """How many documents have a word of each group. Words of group -1 don't count."""
    if not docs or not n_groups:
        return np.zeros(n_groups, int)
    groups = group[np.concatenate(docs)]
    pairs = (np.repeat(np.arange(len(docs)), [len(d) for d in docs]) * n_groups + groups)[groups >= 0]
    return np.bincount(np.unique(pairs) % n_groups, minlength=n_groups)


def _typical(words: list[str], toxic: list[np.ndarray], ordinary: list[np.ndarray]) -> list[str]:
    """Words and beginnings of words that mark toxic documents, the most
    frequent and longest first; none begins with another."""
    least = max(4, MIN_SHARE * len(toxic))
    found: dict[str, int] = {}
    usual: dict[str, int] = {}
    left = range(len(words))
    # A string is at most as frequent as its beginning, so only words with a frequent one are tried at the next length.
    for n in (*PREFIX_CHARS, None):
        strings: dict[str, int] = {}
        group = np.full(len(words), -1)
        for i in left:
            word = f" {words[i]} "
            if len(word) >= (n or PREFIX_CHARS.stop):
                group[i] = strings.setdefault(word[:n], len(strings))
        counts = _documents(toxic, group, len(strings))
        group[group >= 0] = np.where(counts >= least, np.arange(len(strings)), -1)[group[group >= 0]]
        left = np.flatnonzero(group >= 0)
        for s, in_toxic, in_ordinary in zip(strings, counts.tolist(), _documents(ordinary, group, len(strings)).tolist()):
            if in_toxic >= least:
                found[s], usual[s] = in_toxic, in_ordinary
    share = len(toxic) / max(1, len(ordinary))
    chosen: list[str] = []
    for s, n in sorted(found.items(), key=lambda x: (-x[1], -len(x[0]), x[0])):
        expected = (usual[s] + 0.5) * share
        if n > MIN_RATIO * expected and n - expected > 6 * expected**0.5 and not any(s.startswith(c) or c.startswith(s) for c in chosen):
            chosen.append(s)
    return chosen


def _compressor(dictionary: bytes):
    # Fixed search parameters: those of a level shrink with the window and would then miss most of the dictionary.
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=17, chain_log=17, search_log=6, min_match=4, target_length=64, strategy=zstandard.STRATEGY_GREEDY,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_checksum=False, write_content_size=False, write_dict_id=False)
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=parameters).compress


def _logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept comes first."""
    x = np.column_stack((np.ones(len(features)), features))
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [penalty] * features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-6 * np.eye(len(ridge)), x.T @ (p - labels) + ridge @ weights)
    return weights
