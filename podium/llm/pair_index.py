"""BPE encoding and decoding with an index of pair occurrences.

For vocabularies with a list of merges, lower case and word ends. The words of a partition's texts
are laid out in one sequence of symbols, slice by slice; words seen before keep their ids. An index maps each
pair that merges to all its places in the sequence. The merge that comes first in the vocabulary's
list is applied to all its places at once, and the pairs that arise beside them join the lists of
their own merges. So each merge is looked at once per slice, not once per word, and a word of any
length costs time in proportion to its symbols.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from podium.llm.pieces import PieceStore, ragged_take, text_slices

MARK = "\x01"
END, GONE = -1, -2
DECODED_IDS = 300_000
WORDS_HELD = 250_000


class PairIndexBpe:
    """Encoder and decoder for a tokenizer definition in JSON: BPE with word ends and no unknown token.

    The definition's own normalizer and pre-tokenizer split a text into words. Its added
    tokens are found in the text as written, as the tokenizers library does.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, added = parsed["model"], parsed["added_tokens"]
        plain = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if model["type"] != "BPE" or parsed["decoder"] or parsed["post_processor"] or not plain:
            raise ValueError("only BPE vocabularies with plain added tokens and without decoder are supported")
        library = Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        vocabulary, self.word_end = model["vocab"], model["end_of_word_suffix"] or ""
        self.symbols = vocabulary
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split
        tokens = {i: token for token, i in (vocabulary | self.added).items()}
        spelt = [(tokens.get(i, "") + " ").encode() for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(spelt), np.uint8)
        self.token_length = np.array([len(t) for t in spelt], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.words = PieceStore(self.merge, WORDS_HELD)
        self.parts = PieceStore(self.encode_parts, WORDS_HELD)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pre-tokenized words, and their number per word."""
        symbols: list[int] = []
        for word in words:
            named = [*word[:-1], word[-1] + self.word_end]
            symbols += [self.symbols[s] for s in named if s in self.symbols]
            symbols.append(END)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        places: dict[int, list[int]] = {}
        for at, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
            rank = self.ranks.get(pair)
            if rank is not None:
                places.setdefault(rank, []).append(at)
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            wait = -1  # an earlier merge has become possible in the word that ends there, and goes first
            for at in sorted(places.pop(rank)):
                following = after[at]
                if symbols[at] != left or symbols[following] != right:
                    continue  # another merge has taken one of the two
                if at < wait:
                    self._add(places, active, rank, at)
                    continue
                beyond, previous = after[following], before[at]
                symbols[at], symbols[following] = merged, GONE
                after[at], before[beyond] = beyond, at
                for place, pair in ((previous, (symbols[previous], merged)), (at, (merged, symbols[beyond]))):
                    new = self.ranks.get(pair)
                    if new is not None:
                        self._add(places, active, new, place)
                        if new < rank:
                            wait = beyond
                            while symbols[wait] != END:
                                wait = after[wait]
        ids = np.array(symbols, np.int32)
        ids = ids[ids != GONE]
        ends = np.flatnonzero(ids == END)
        return ids[ids != END], np.diff(ends, prepend=-1) - 1

    @staticmethod
    def _add(places: dict[int, list[int]], active: list[int], rank: int, at: int) -> None:
        if rank in places:
            places[rank].append(at)
        else:
            places[rank] = [at]
            heappush(active, rank)

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of parts of texts without spaces, and their number per part."""
        texts, owner, fixed = [], [], []
        together = MARK.join(parts)
        split = self.find_added if any(token in together for token in self.added) else lambda part: [part]
        for i, part in enumerate(parts):
            for text in split(part):
                if text in self.added:
                    fixed.append((len(owner), self.added[text]))
                texts.append("" if text in self.added else text)
                owner.append(i)
        marked = [MARK in t for t in texts]
        normal = self.normalize(MARK.join("" if m else t for t, m in zip(texts, marked, strict=True))).split(MARK)
        normal = [self.normalize(t) if m else n for t, n, m in zip(texts, normal, marked, strict=True)]
        starts = np.cumsum([0, *(len(t) + 1 for t in normal[:-1])])
        words = self.split(" ".join(normal))
        first = np.searchsorted(np.array([a for _, (a, _) in words], np.int64), [*starts, starts[-1] + len(normal[-1]) + 1])
        words = [word for word, _ in words]
        ids, per_text = self.words.ids_of([words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)])
        if fixed:
            at = np.array([i for i, _ in fixed])
            ids = np.insert(ids, (np.cumsum(per_text) - per_text)[at], [token for _, token in fixed])
            per_text[at] += 1
        return ids, np.bincount(owner, per_text, len(parts)).astype(np.int64)

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given in UTF-8, and their number per text (null: none). A-Z are
        lower-cased first, which leaves fewer distinct words, unless an added token might arise."""
        added = [token.encode().lower() for token in self.added]
        parts = []
        for text in texts:
            low = (text or b"").lower()
            kept = text if text and any(token in low for token in added) else low
            parts.append(kept.decode().replace("\n", " ").split(" ") if kept else [])
        return self.parts.ids_of(parts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens behind ``ids`` in UTF-8 with a space after each, one text after the other,
        and the bytes per text."""
        lengths = self.token_length[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return ragged_take(self.token_bytes, self.token_start[ids], lengths), np.diff(ends)


@lru_cache(maxsize=2)
def bpe_of(definition: str) -> PairIndexBpe:
    """The encoder of a tokenizer definition, built once per worker process."""
    return PairIndexBpe(definition)


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: (``id_col``, ids binary), one row per input row.

    ``ids`` holds little-endian unsigned 32-bit integers. ``definition`` is the JSON text of a tokenizer that
    ``PairIndexBpe`` supports. Null and empty texts have no ids; ids of rows may be null or
    repeat. Other columns of ``docs`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(definition)
        for batch in text_slices(batches, "text"):
            ids, counts = bpe.encode(batch.column("text").cast(pa.binary()).to_pylist())
            packed = binary_array(ids.astype("<u4").tobytes(), 4 * counts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed], [id_col, "ids"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType())]
    return rows.mapInArrow(encode, T.StructType(fields))


def decode_ids(encoded: DataFrame, definition: str, id_col: str = "doc_id") -> DataFrame:
    """The tokens behind each row's ``ids``, joined by one space: (``id_col``, ids, decoded).

    A vocabulary without decoder gives its tokens as they are, word ends and special tokens
    included. Null ``ids`` count as none.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(definition)
        for batch in text_slices(batches, "ids", 4 * DECODED_IDS):
            packed = [ids or b"" for ids in batch.column("ids").to_pylist()]
            counts = np.array([len(ids) // 4 for ids in packed])
            flat, sizes = bpe.decode(np.frombuffer(b"".join(packed), "<u4"), counts)
            raw, ends = flat.tobytes(), np.cumsum(sizes)
            texts = b"".join(raw[a : b - 1] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True) if b > a)
            decoded = binary_array(texts, np.maximum(sizes - 1, 0)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("ids"), decoded], [id_col, "ids", "decoded"])

    fields = [
        T.StructField(id_col, encoded.schema[id_col].dataType),
        T.StructField("ids", T.BinaryType()),
        T.StructField("decoded", T.StringType()),
    ]
    return encoded.select(encoded[id_col].alias("id"), "ids").mapInArrow(decode, T.StructType(fields))


def binary_array(content: bytes, sizes: np.ndarray) -> pa.BinaryArray:
    """An Arrow column whose rows take ``sizes`` bytes of ``content`` in turn."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(content)])
