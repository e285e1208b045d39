"""Encoding text by its distinct pieces.

Tokenizers split a text into pieces (words with their leading space, runs of symbols) and
encode each on its own. Pieces repeat, so every worker encodes a distinct piece once and
composes the texts from those results with array indexing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[s : s + n]`` for each pair of ``starts`` and ``lengths``."""
    total = int(lengths.sum())
    if not total:
        return flat[:0]
    ends = np.cumsum(lengths)
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class _Places(dict):
    """Piece -> place in the store; an unseen piece takes the next place."""

    def __missing__(self, piece: str | bytes) -> int:
        place = self[piece] = len(self)
        return place


class PieceStore:
    """Token ids of distinct pieces. ``encode`` turns a list of pieces into (ids, counts).

    When the store holds more than ``limit`` pieces, it forgets all but the most used ones,
    which bounds a worker's memory and changes no result.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self.encode, self.limit, self.places = encode, limit, _Places()
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep pieces used more than once since the last time, at most half of the limit."""
        most = np.argsort(-self.uses, kind="stable")[: self.limit // 2]
        kept = np.sort(most[self.uses[most] > 1])
        pieces = list(self.places)
        self.places = _Places((pieces[old], new) for new, old in enumerate(kept.tolist()))
        self.ids, self.counts = ragged_take(self.ids, self.starts[kept], self.counts[kept]), self.counts[kept]
        self.starts, self.uses = np.cumsum(self.counts) - self.counts, np.zeros(len(kept), np.int64)

    def ids_of(self, texts: Sequence[list]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts given as lists of pieces: (all ids, ids per text)."""
        if len(self.places) > self.limit:
            self._forget()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        known = len(self.starts)
        place = self.places.__getitem__
        at = np.fromiter(map(place, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
        if len(self.places) > known:
            new = list(self.places)[known:]
            ids, counts = self.encode(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        uses = np.bincount(at, minlength=len(self.places))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        counts = self.counts[at]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(sizes)])]
        return ragged_take(self.ids, self.starts[at], counts), np.diff(ends)


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows whose ``sizes`` add up to about ``most``. A larger
    row is in a run with few others."""
    run = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Non-empty runs of rows with about ``max_bytes`` of text, so that a batch of long texts
    is processed piece by piece."""
    for batch in batches:
        if batch.num_rows:
            size = pc.fill_null(pc.binary_length(batch.column(column)), 0)
            yield from slices(batch, np.asarray(size, np.int64), max_bytes)


def list_array(flat: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column whose rows take ``counts`` items of ``flat`` in turn."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
