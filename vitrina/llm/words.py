"""Hashes of all words of a batch of texts, computed on the bytes at once.

The text operators need one 64-bit hash per word and hashes of word n-grams.
Cutting every text into Python strings would cost most of their time, so the
words of a whole Arrow batch are hashed together: a word's hash is a
polynomial over its bytes, read off one running sum.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; working memory is about 40 times as much.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WEIGHTS[ord("A"):ord("Z") + 1] = _WEIGHTS[ord("a"):ord("z") + 1]  # A-Z count as a-z

#: Byte classes: 0 separates words; a word is a longest run of one other class.
SPACED = np.ones(256, np.uint8)
SPACED[[9, 10, 11, 12, 13, 32]] = 0
#: Like SPACED, but punctuation forms words of its own.
SPACED_AND_MARKS = SPACED.copy()
for _mark in range(33, 127):
    if not chr(_mark).isalnum():
        SPACED_AND_MARKS[_mark] = 2


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a small hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


class WordHasher:
    """Hashes the words of many rows at once; make one per task.

    With ``stems``, numbers of bytes, it also hashes each word's beginnings of
    these lengths; ``stem_hashes`` then has a row for each length.
    """

    def __init__(self, classes: np.ndarray = SPACED, stems: tuple[int, ...] = ()):
        self.classes, self.stems = classes, stems
        self.stem_hashes = np.empty((len(stems), 0), np.uint64)
        self.forward = _powers(_BASE, BLOCK_BYTES)
        self.backward = _powers(_BASE_INVERSE, BLOCK_BYTES)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hashes, starts, bounds): each word's hash and first byte, and where each row's words begin.

        Row ``i`` has the words ``bounds[i]:bounds[i + 1]``.
        """
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        hashes, starts, stems = [], [], []
        classes = self.classes
        at = 0
        while at < len(data):
            end = min(at + BLOCK_BYTES, len(data))
            if end < len(data):
                # Cut where no word is cut, or go on to the end of a word longer than the block.
                cuts = np.flatnonzero((classes[data[at:end]] == 0) | first[at + 1:end + 1])
                if len(cuts):
                    end = at + int(cuts[-1]) + 1
                else:
                    rest = np.flatnonzero((classes[data[end:]] == 0) | first[end + 1:])
                    end += int(rest[0]) + 1 if len(rest) else len(data) - end
            block = data[at:end]
            kind = classes[block]
            border = np.empty(len(block) + 1, bool)
            border[0] = border[-1] = True
            border[1:-1] = (kind[1:] != kind[:-1]) | first[at + 1:end]
            edges = np.flatnonzero(border)
            is_word = kind[edges[:-1]] != 0
            begin, stop = edges[:-1][is_word], edges[1:][is_word]
            forward, backward = self.forward, self.backward
            if len(block) > BLOCK_BYTES:
                forward, backward = _powers(_BASE, len(block)), _powers(_BASE_INVERSE, len(block))
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_WEIGHTS[block] * forward[:len(block)], out=sums[1:])
            hashes.append(mix((sums[stop] - sums[begin]) * backward[begin]))
            starts.append(begin + at)
            if self.stems:
                cuts = np.minimum(begin + np.array(self.stems)[:, None], stop)
                stems.append(mix((sums[cuts] - sums[begin]) * backward[begin] + np.uint64(1)))
            at = end
        self.stem_hashes = np.concatenate(stems, axis=1) if stems else np.empty((len(self.stems), 0), np.uint64)
        if not hashes:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        starts = np.concatenate(starts)
        return np.concatenate(hashes), starts, np.searchsorted(starts, offsets)


def word_ngrams(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of all runs of ``width`` words within each row, in text order."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    if not out[-1]:
        return np.empty(0, np.uint64), out
    combined = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        combined = combined * np.uint64(_BASE) + hashes[k:len(hashes) - width + 1 + k]
    keep = np.ones(len(hashes) + 1, bool)
    for k in range(1, width):  # runs that would leave their row
        last = bounds[1:] - k
        keep[last[last >= bounds[:-1]]] = False
    return mix(combined[keep[:len(combined)]]), out


def per_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """An object that costs much to build, kept for later tasks of the same Python worker.

    Tasks bring their own copies of this package's modules, so it is kept in a
    module of its own.
    """
    kept = vars(sys.modules.setdefault("_vitrina_worker", ModuleType("_vitrina_worker")))
    if key not in kept:
        kept[key] = make()
    return kept[key]


def parts(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """A column in slices of about ``most_bytes``, one row at least: what working memory follows."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """A batch in slices by the size of a text column."""
    at = 0
    for part in parts(batch.column(column)):
        yield batch.slice(at, len(part))
        at += len(part)
