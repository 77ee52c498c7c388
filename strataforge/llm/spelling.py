"""Grouping spelling variants of words.

Comparing every word with every other is out of reach, and so is listing all
words one edit away, of which a full alphabet has hundreds. Here, letters are
first hashed to a few symbols. One edit of a word is one edit of its reduced
word, or none, so all neighbours of a reduced word are listed, those that
occur are joined, and the words behind them are compared themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge.llm.words import constants, slices
from strataforge.session import store

#: Runs of basic and accented Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: A form is at least this many times as frequent as its variant.
DOMINANCE = 5
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000

_U = np.uint64
_BASE = constants(1, 23)[0]
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_BLOCK = 1 << 20


def count_words(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """The words of all texts, A-Z lower-cased, with their occurrences:
    columns word, n. Shorter and rarer words are left out; null and empty
    texts have none."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(pattern).findall, Counter()

        def partial() -> pa.RecordBatch:
            words = [word for word in counts if len(word) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                if text:
                    # Lower-casing bytes leaves all letters but A-Z alone.
                    counts.update(find(text.encode().lower().decode()))
            if len(counts) > COUNTED:
                yield partial()
                counts.clear()
        yield partial()

    partial = docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _reduced(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length each: their indices and their symbols, 1 and up."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == length)
        step = max(1, _BLOCK // (int(length) * symbols))
        for at in (same[i : i + step] for i in range(0, len(same), step)):
            points = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), "<u4").reshape(len(at), length)
            yield at, (points % symbols + 1).astype(_U)


def _terms(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol's part in the key of its reduced word, and the powers used."""
    powers = np.full(symbols.shape[1], _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=_U)
    return symbols * powers, powers


def _keys(words: list[str], symbols: int) -> np.ndarray:
    """A 64-bit key of every reduced word."""
    out = np.zeros(len(words), _U)
    for at, reduced in _reduced(words, symbols):
        out[at] = _terms(reduced)[0].sum(axis=1, dtype=_U)
    return out


def _neighbours(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of the reduced words one edit away, as (keys of the words,
    keys of the neighbours).

    Either word of a pair finds the other, so each pair is listed once: from
    the longer word, or from the one with the smaller symbol."""
    for _, reduced in _reduced(words, symbols):
        terms, powers = _terms(reduced)
        own = terms.sum(axis=1, dtype=_U)[:, None]
        before = np.cumsum(terms, axis=1, dtype=_U)
        deleted = before - terms + (own - before) * _INVERSE
        yield np.broadcast_to(own, deleted.shape).ravel(), deleted.ravel()
        for more in range(1, symbols):
            fits = reduced + _U(more) <= symbols
            yield np.broadcast_to(own, fits.shape)[fits], (own + _U(more) * powers)[fits]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by exactly one inserted,
    deleted or replaced character, each way round: columns word, n, near,
    near_n. `words` has distinct words and their occurrences (word, n).

    The number of symbols follows the number of words, so that the words that
    share a reduced word stay few."""
    words = store(words.select("word", "n").where("word != ''"), "words")
    symbols = max(4, int(np.ceil(words.count() ** (1 / 6))))

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch.column("word").to_pylist(), symbols).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], ["key", "word", "n"])

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, near in _neighbours(batch.column("word").to_pylist(), symbols):
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(near.view(np.int64))], ["key", "near_key"])

    keyed_words = store(words.mapInArrow(keyed, "key long, word string, n long"), "reduced-words")
    # One word stands for all that share its reduced word.
    reduced = keyed_words.groupBy("key").agg(F.min("word").alias("word"))
    present = reduced.select(F.col("key").alias("near_key"))
    keys = reduced.select("word").mapInArrow(listed, "key long, near_key long").join(present, "near_key")
    keys = keys.unionByName(reduced.select("key", F.col("key").alias("near_key")))
    others = keyed_words.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    candidates = keyed_words.join(keys, "key").join(others, "near_key").where((F.col("key") != F.col("near_key")) | (F.col("word") < F.col("near")))
    # Leaving out either of two equal neighbours gives the same key twice.
    pairs = store(candidates.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct(), "near-words")
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned)


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """The usual form of every word, from distinct words and their
    occurrences (word, n).

    A word's form is the most frequent near word (ties: the smallest), if it
    is `dominance` (at least 2) times as frequent or more, else NULL. `root`
    follows forms to the last one. Returns word, form, root, n, n_near (near
    words) and form_n. An empty table gives an empty one.
    """
    words = store(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rest"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.rest")
    usual = form_n >= dominance * F.col("n")
    forms = store(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, form_n).alias("form_n")), "word-forms")

    # Occurrences fit 63 bits and grow by `dominance` with each step of a chain; each round doubles the steps taken.
    longest = 63 / math.log2(dominance)
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
