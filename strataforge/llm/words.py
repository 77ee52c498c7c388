"""Vectorised word hashing of Arrow text columns, shared by the operators that
compare word sequences.

Words are runs of word bytes in the UTF-8 text with A-Z folded to a-z. Every
word becomes one 64-bit hash, computed for a whole slice of texts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that a task works on at once. Its arrays take many times as much, and the process keeps that memory for later tasks.
SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def constants(n: int, seed: int) -> np.ndarray:
    """`n` fixed odd 64-bit numbers for a seed."""
    return mix(np.arange(1, n + 1, dtype=_U) * _U(_BASE) + _U(seed)) | _U(1)


def _codes(word_bytes: set[int]) -> np.ndarray:
    """A number for each byte: 0 outside words, the same for A-Z and a-z."""
    folded = [b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)]
    return np.where([b in word_bytes for b in folded], constants(256, 11)[folded], _U(0))


#: Words are everything between ASCII white space.
SPACED = _codes(set(range(256)) - {0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _codes({*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)})

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), _U(base))
        table[0] = 1
        table = np.cumprod(table, dtype=_U)
        if n <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:n]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterable[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold at most `max_bytes`
    (or are a single longer text), which bounds the memory of a task."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def by_slice(score: Callable[[pa.Array], np.ndarray]) -> Callable[[pa.Array], pa.Array]:
    """A function of a text column, applied slice by slice."""

    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [score(part.column("text")) for part in slices([batch], "text")]
        return pa.array(np.concatenate([np.empty(0), *parts]), pa.float64())

    return scored


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's first byte
    (with the total at the end). A null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and the index of each
    text's first word (with the total at the end)."""
    data, first_byte = text_bytes(texts)
    if not len(data):
        return np.empty(0, _U), np.zeros(len(texts) + 1, np.int64)
    terms = codes[data]
    inside = terms != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = first_byte[:-1][first_byte[:-1] < first_byte[1:]]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    first_word = np.searchsorted(at, first_byte)
    if not len(at):
        return np.empty(0, _U), first_word
    # A word's hash is a polynomial over its bytes: the difference of two running sums, moved back to power 0.
    terms *= _power_table(_BASE, len(data))
    sums = np.add.reduceat(terms, at)
    return mix(sums * _power_table(_INVERSE, len(data))[at]), first_word


def runs(hashes: np.ndarray, first_word: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `length` consecutive words inside each text,
    and the index of each text's first run. A text with fewer words, but not
    none, has one run: all its words."""
    factors = constants(length, seed)
    counts = np.diff(first_word)
    n_runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first_run = np.concatenate(([0], np.cumsum(n_runs)))
    if not first_run[-1]:
        return np.empty(0, _U), first_run
    padded = np.concatenate((hashes, np.zeros(length, _U)))
    at = np.arange(first_run[-1]) + np.repeat(first_word[:-1] - first_run[:-1], n_runs)
    total = np.zeros(first_run[-1], _U)
    short = np.repeat(np.where(counts < length, counts, length), n_runs)
    for i, factor in enumerate(factors):
        part = padded[at + i] * factor
        total += part if i == 0 else np.where(short > i, part, _U(0))
    return mix(total), first_run
