"""Benchmark passages in training documents, found with a positional inverted
index.

The index is stored in segments: each holds the postings of a few megabytes of
text, so building it needs no shuffle, and it can be searched again for later
benchmarks. A phrase is found from its rarest term on, by intersecting
posting lists shifted by the terms' places in the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge.llm.words import ALPHANUMERIC, slices, word_hashes
from strataforge.session import store

WINDOW = 10
#: Words of test items that are searched for in one pass over the index.
BLOCK_WORDS = 1_000_000

_SEGMENT = "segment long, docs array<struct<id:long,n_words:long>>, terms binary, counts binary, positions binary"
_MATCH = "segment long, doc int, item_id string, item_start long, start long, length long"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional postings of all documents and return the table.

    Words are runs of ASCII letters and digits, lower-cased, and of all
    characters beyond ASCII. Every row of `docs` is a document of its own, also
    if its id is null or repeated; a null text has no words.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return store(texts.mapInArrow(_segments, _SEGMENT), "token-postings")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for part in slices(batches, "text"):
        words, first = word_hashes(part.column("text"), ALPHANUMERIC)
        order = np.argsort(words, kind="stable")
        words = words[order]
        begins = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1]))) if len(words) else np.empty(0, np.int64)
        counts = np.diff(np.append(begins, len(words)))
        docs = pa.StructArray.from_arrays([part.column("id"), pa.array(np.diff(first), pa.int64())], ["id", "n_words"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
             *(pa.array([x.tobytes()], pa.binary()) for x in (words[begins], counts.astype(np.int32), order.astype(np.int32)))],
            ["segment", "docs", "terms", "counts", "positions"],
        )
        number += 1


def find_phrases(
    index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0,
    id_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """Every place where a document repeats `window` consecutive words of a
    test item. An item with fewer words, but not none, is one window.

    With `slack` 0 the match is the exact phrase. Otherwise it is a proximity
    match: every word of the window lies within `slack` words of its place,
    counted from the window's rarest word.

    Columns: segment and doc (the document's place in the index), item_id (as
    text), item_start, start and length in words; adjoining windows are one
    match. Items are searched in blocks of bounded size, each against all
    documents.
    """
    found = None
    for block in _blocks(items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))):
        matches = index.mapInArrow(_Search(block, window, slack), _MATCH)
        found = matches if found is None else found.unionByName(matches)
    return index.sparkSession.createDataFrame([], _MATCH) if found is None else found


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Test items as word hashes, fetched partition by partition."""
    block, size = [], 0
    for row in items.mapInArrow(_item_words, "id string, words binary").toLocalIterator():
        words = np.frombuffer(row.words, np.uint64)
        block.append((row.id, words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        words, first = word_hashes(part.column("text"), ALPHANUMERIC)
        filled = np.diff(first) > 0
        yield pa.RecordBatch.from_arrays(
            [part.column("id").filter(pa.array(filled)),
             pa.array([words[a:b].tobytes() for a, b in zip(first[:-1][filled], first[1:][filled])], pa.binary())],
            ["id", "words"],
        )


class _Search:
    """Search one block of test items in segments of the index."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int, slack: int):
        self.names = [name for name, _ in items]
        self.slack = slack
        self.vocabulary, words = np.unique(np.concatenate([w for _, w in items]), return_inverse=True)
        self.words = words.astype(np.int32)
        sizes = np.array([len(w) for _, w in items])
        first = np.cumsum(sizes) - sizes
        n_windows = np.maximum(sizes - window + 1, 1)
        self.item = np.repeat(np.arange(len(items)), n_windows)
        self.item_start = np.arange(n_windows.sum()) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        self.at = first[self.item] + self.item_start
        self.length = np.minimum(sizes, window)[self.item]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield self._matches(batch.slice(row, 1))

    def _matches(self, segment: pa.RecordBatch) -> pa.RecordBatch:
        terms, counts, positions = (
            np.frombuffer(segment.column(name)[0].as_buffer(), kind)
            for name, kind in (("terms", np.uint64), ("counts", np.int32), ("positions", np.int32))
        )
        sizes = pc.struct_field(segment.column("docs").flatten(), 1).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        found = [np.empty((3, 0), np.int64)]
        if len(terms):
            # Each word of the items as a term of this segment; -1 if it doesn't occur.
            term = np.minimum(np.searchsorted(terms, self.vocabulary), len(terms) - 1)
            term = np.where(terms[term] == self.vocabulary, term, -1)[self.words]
            lists = np.cumsum(counts) - counts
            term_at = np.empty(len(positions), np.int32)
            term_at[positions] = np.repeat(np.arange(len(terms), dtype=np.int32), counts)
            for length in np.unique(self.length):
                windows = np.flatnonzero(self.length == length)
                wanted = term[self.at[windows][:, None] + np.arange(length)]
                there = (wanted >= 0).all(axis=1)
                found.append(self._intersect(windows[there], wanted[there], counts, lists, positions, term_at, ends))
        window, start, doc = np.concatenate(found, axis=1)
        return self._spans(segment.column("segment")[0].as_py(), window, start, doc, ends - sizes)

    def _intersect(self, windows, wanted, counts, lists, positions, term_at, ends) -> np.ndarray:
        """Places (window, first word, document) where all terms of a window
        have a posting at their offset, from its rarest term on."""
        rarest = np.argsort(counts[wanted], axis=1, kind="stable")
        anchor = rarest[:, :1]
        head = np.take_along_axis(wanted, anchor, axis=1)[:, 0]
        n = counts[head]
        row = np.repeat(np.arange(len(windows)), n)
        posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + lists[head][row]
        start = positions[posting].astype(np.int64) - anchor[row, 0]
        doc = np.searchsorted(ends, positions[posting], side="right")
        first = np.concatenate(([0], ends))[doc]
        for k in range(1, wanted.shape[1]):
            offset = rarest[row, k]
            term = wanted[row, offset]
            hit = np.zeros(len(row), bool)
            for shift in range(-self.slack, self.slack + 1):
                at = start + offset + shift
                hit |= (at >= first) & (at < ends[doc]) & (term_at[np.clip(at, 0, len(term_at) - 1)] == term)
            row, start, doc, first = row[hit], start[hit], doc[hit], first[hit]
        return np.stack((windows[row], start, doc))

    def _spans(self, segment: int, window, start, doc, first) -> pa.RecordBatch:
        """Join windows that adjoin in both the item and the document."""
        item, item_start = self.item[window], self.item_start[window]
        order = np.lexsort((start, start - item_start, item, doc))
        item, item_start, start, doc, length = (x[order] for x in (item, item_start, start, doc, self.length[window]))
        new = np.ones(len(start), bool)
        new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (item_start[1:] != item_start[:-1] + 1)
        begins = np.flatnonzero(new)
        last = np.append(begins[1:], len(start)) - 1 if len(begins) else begins
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(begins), segment, np.int64)), pa.array(doc[begins].astype(np.int32)),
             pa.array([self.names[i] for i in item[begins]], pa.string()), pa.array(item_start[begins].astype(np.int64)),
             pa.array((start - first[doc])[begins].astype(np.int64)),
             pa.array((start[last] + length[last] - start[begins]).astype(np.int64))],
            ["segment", "doc", "item_id", "item_start", "start", "length"],
        )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside any repeated
    window) and items (sorted ids of the repeated items, as text).

    A document or item without words matches nothing. Hits of an item without
    an id count, but it is not listed. Other columns are ignored.
    """
    index = build_index(docs, id_col, text_col)
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop"))))
    hits = (
        find_phrases(index, items, window).groupBy("segment", "doc")
        .agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("segment", "doc", "items", F.aggregate(
            "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("stop")),
            lambda done, span: F.struct(
                (done["n"] + F.greatest(span["stop"] - F.greatest(span["start"], done["stop"]), F.lit(0))).alias("n"),
                F.greatest(done["stop"], span["stop"]).alias("stop"),
            ), lambda done: done["n"]).alias("n_hit"))
    )
    return (
        index.select("segment", F.posexplode("docs").alias("doc", "d")).join(hits, ["segment", "doc"], "left")
        .select(F.col("d.id").alias(id_col), F.col("d.n_words").alias("n_words"),
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
