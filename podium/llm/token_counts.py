"""Token counts per section of a document, from one encoding of the whole document.

Encoding each section on its own would count tokens that the tokenizer never makes,
because pieces run across section ends. So the whole text is encoded once, every token
gets its span in the text, and the spans are joined to the sections by interval. A token
that crosses a boundary is counted once, by a stated rule:

- ``first``: in the section that holds its first byte,
- ``last``: in the section that holds its last byte,
- ``most``: in the section that holds most of its bytes, the earlier one of equals.

The counts of a document's sections always add up to the tokens of its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from podium.llm.byte_bpe import bpe_of
from podium.llm.pieces import text_slices

RULES = ("first", "last", "most")


def line_starts(text: str) -> np.ndarray:
    """Sections that are lines: each starts after a line break and keeps its own."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.flatnonzero(codes == ord("\n")) + 1])
    return starts[starts < max(len(codes), 1)]


def byte_places(text: str, raw: bytes, places: np.ndarray) -> np.ndarray:
    """Byte places of character places in the text's UTF-8 form ``raw``."""
    if len(raw) == len(text):
        return places
    codes = np.frombuffer(raw, np.uint8)
    return np.append(np.flatnonzero(codes & 0xC0 != 0x80), len(raw))[places]


def attribute(ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, given the byte ends of the tokens (which follow each
    other from 0) and the ascending byte starts of the sections (the first is 0)."""
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(sections, starts, "right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(sections, ends - 1, "right") - 1
    if rule == "last":
        return last
    chosen = first.copy()
    for t in np.flatnonzero(first != last):
        cuts = np.clip(sections[first[t] : last[t] + 2], starts[t], ends[t])
        held = np.diff(cuts if len(cuts) == last[t] - first[t] + 2 else np.append(cuts, ends[t]))
        chosen[t] = first[t] + held.argmax()
    return chosen


def count_section_tokens(
    docs: DataFrame,
    ranks: bytes,
    rule: str = "most",
    section_starts: Callable[[str], np.ndarray] = line_starts,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(``id_col``, section, start, end, n_tokens): one row per section of every document.

    ``section_starts`` gives the ascending character places where a text's sections start,
    the first being 0; each section runs to the next one. ``start`` and ``end`` count
    characters. A null or empty text has one section without tokens. Ids may be null or
    repeat; other columns are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(ranks)
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, counts = bpe.encode(texts)
            lengths, at = bpe.token_length[ids], 0
            found = []
            for text, n in zip(texts, counts.tolist(), strict=True):
                starts = section_starts(text)
                sections = byte_places(text, text.encode(), starts)
                tokens = attribute(np.cumsum(lengths[at : at + n]), sections, rule) if n else np.zeros(0, np.int64)
                found.append((starts, np.append(starts[1:], len(text)), np.bincount(tokens, minlength=len(starts))))
                at += n
            sizes = np.array([len(starts) for starts, _, _ in found])
            begin, end, n_tokens = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                    pa.array(np.arange(len(begin)) - np.repeat(np.cumsum(sizes) - sizes, sizes), pa.int32()),
                    pa.array(begin, pa.int64()), pa.array(end, pa.int64()), pa.array(n_tokens, pa.int64()),
                ],
                names=[id_col, "section", "start", "end", "n_tokens"],
            )

    columns = [("section", T.IntegerType()), ("start", T.LongType()), ("end", T.LongType()), ("n_tokens", T.LongType())]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *(T.StructField(*c) for c in columns)])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(count, schema)
