"""Byte-level BPE encoding and decoding with padded numpy matrices.

A text is split into pieces by the vocabulary's pattern and each distinct piece is encoded
once. Pieces of similar byte length form one matrix of token ids, a row each, padded at
the end. In every round each row merges its leftmost pair of minimum rank, found through a
hashed table of mergeable pairs; the row closes up over the gap, and rows without a
mergeable pair leave the matrix. The result equals applying the merges one by one.

The rank file (under 1 MB) is read where the job is submitted and broadcast.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from podium.llm.pieces import PieceStore, list_array, ragged_take, slices, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces of more bytes are merged over a heap: a matrix round costs the row's length.
MATRIX_BYTES = 256
NO_PAIR = np.int32(2**31 - 1)
DECODED_IDS = 500_000
IDS = T.ArrayType(T.IntegerType())


class PairTable:
    """Open-addressing hash table from a pair of token ids to the token they merge into."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(merged) * 2).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slots, values, self.probes = self._slot(keys), merged.astype(np.int32), 0
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of equal slots, the last write holds
            self.values[slots[free]] = values[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ keys >> 29).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged token of each pair; NO_PAIR where the pair does not merge."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], NO_PAIR)
        open_ = np.flatnonzero((found == NO_PAIR) & (self.keys[slots] != -1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slots[open_] + step) & (len(self.keys) - 1)
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        return found


class ByteBpe:
    """Encoder and decoder for one table of ranks (token bytes -> id, lower merges first)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        size = max(ranks.values()) + 1
        by_id = [b""] * size
        for token, rank in ranks.items():
            by_id[rank] = token
        self.token_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.token_length = np.array([len(t) for t in by_id], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.store = PieceStore(self.encode_pieces)

    @classmethod
    def from_file(cls, content: bytes) -> ByteBpe:
        """From the content of a rank file: a base64 token and its rank on each line."""
        rows = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in rows})

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each piece, one after the other, and their number per piece."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        found: list[np.ndarray | None] = [None] * len(raw)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            rank = self.ranks.get(piece)
            if rank is not None:
                found[i] = np.array([rank], np.int32)
            elif len(piece) > MATRIX_BYTES:
                found[i] = self._encode_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for rows in buckets.values():
            for i, ids in zip(rows, self._encode_matrix([raw[i] for i in rows]), strict=True):
                found[i] = ids
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return (np.concatenate(found) if found else np.zeros(0, np.int32)), counts

    def _encode_matrix(self, pieces: list[bytes]) -> list[np.ndarray]:
        sizes = np.array([len(p) for p in pieces])
        width = int(sizes.max())
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[inside] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        out: list[np.ndarray] = [ids[0]] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            if ids.shape[1] > 1:
                merged = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(row), -1)
                at = merged.argmin(1)  # the first of equal minima is the leftmost
                lowest = merged[np.arange(len(row)), at]
            else:
                at, lowest = np.zeros(len(row), np.int64), np.full(len(row), NO_PAIR)
            done = lowest == NO_PAIR
            for r in np.flatnonzero(done):
                out[row[r]] = ids[r][ids[r] >= 0]
            ids, at, row, lowest = ids[~done], at[~done], row[~done], lowest[~done]
            if not len(row):
                break
            ids[np.arange(len(row)), at] = lowest
            column = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, column + (column > at[:, None]), 1)
        return out

    def _encode_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with the candidate pairs on a heap."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pairs(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n:
                    pair = ids[k], ids[after[k]]
                    next_rank = int(self.pairs(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if next_rank != NO_PAIR:
                        heapq.heappush(heap, (next_rank, k, *pair))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and their number per text (null: none)."""
        return self.store.ids_of([self.split(t) if t else [] for t in texts])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes behind ``ids``, one text after the other, and the byte length of each text."""
        lengths = self.token_length[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return ragged_take(self.token_bytes, self.token_start[ids], lengths), np.diff(ends)


@lru_cache(maxsize=2)
def bpe_of(content: bytes) -> ByteBpe:
    """The encoder of a rank file's content, built once per worker process."""
    return ByteBpe.from_file(content)


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: (``id_col``, ids array<int>), one row per input row.

    ``ranks`` is the content of a rank file. Null and empty texts have no ids. Other
    columns of ``docs`` are not read; ids may be null or repeat.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(ranks)
        for batch in text_slices(batches, "text"):
            ids, counts = bpe.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), list_array(ids, counts, pa.int32())], names=[id_col, "ids"]
            )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(encode, T.StructType([_field(docs, id_col), T.StructField("ids", IDS)]))


def decode_ids(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id") -> DataFrame:
    """The bytes behind each row's ``ids``: (``id_col``, ids, decoded binary).

    Bytes, not text: ids cut out of the middle of a text may split a character.
    """

    def id_counts(batch: pa.RecordBatch) -> np.ndarray:
        return np.asarray(pc.fill_null(pc.list_value_length(batch.column("ids")), 0), np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(ranks)
        for batch in (part for whole in batches if whole.num_rows for part in slices(whole, id_counts(whole), DECODED_IDS)):
            lists, counts = batch.column("ids"), id_counts(batch)
            flat, sizes = bpe.decode(np.asarray(lists.flatten(), np.int64), counts)
            offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
            decoded = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, offsets, pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lists, decoded.cast(pa.binary())], names=[id_col, "ids", "decoded"]
            )

    fields = [_field(encoded, id_col), T.StructField("ids", IDS), T.StructField("decoded", T.BinaryType())]
    return encoded.select(encoded[id_col].alias("id"), "ids").mapInArrow(decode, T.StructType(fields))


def _field(df: DataFrame, name: str) -> T.StructField:
    return T.StructField(name, df.schema[name].dataType)
