"""Token ids in directly addressable files.

Every id is cut into chunks of eight bits. Level 0 holds the lowest chunk of all ids; a
bitmap marks the ids that go on, and the next level holds the next chunk of those alone.
A rank directory counts the marks before every 512th bit, so the place of an id's next
chunk is known at once and any single id is read without decoding its neighbours. Small
ids, the frequent ones, take one byte.

Files are written in ascending document order as Parquet rows, one per segment of about
``SEGMENT_IDS`` ids. Spark commits and retries them like any table, and readers skip the
segments they don't need. Documents end with the id ``end_id``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm.pieces import PieceStore, text_slices
from podium.operators.joins import materialize

CHUNK_BITS = 8
RANK_BITS = 512
SEGMENT_IDS = 1_000_000
MARK = "\x01"
LEVEL = pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT_SCHEMA = """part int, segment int, start long, n_ids long, doc_ids array<long>, doc_starts array<long>,
    levels array<struct<codes: binary, more: binary, ranks: binary>>"""


def pack_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The chunk levels of an array of non-negative ids."""
    rest, levels = ids.astype(np.uint32), []
    while len(rest) or not levels:
        more = rest >> CHUNK_BITS > 0
        marks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64) if len(more) else more
        levels.append(
            {
                "codes": (rest & (1 << CHUNK_BITS) - 1).astype(np.uint8).tobytes(),
                "more": np.packbits(more, bitorder="little").tobytes(),
                "ranks": (np.cumsum(marks) - marks).astype("<u4").tobytes(),
            }
        )
        rest = rest[more] >> CHUNK_BITS
        if not len(rest):
            break
    return levels


def unpack_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        codes = np.frombuffer(level["codes"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(codes), bitorder="little")
        codes[more == 1] |= ids << CHUNK_BITS
        ids = codes
    return ids


def id_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one place of a segment, read directly."""
    found = 0
    for depth, level in enumerate(levels):
        found |= level["codes"][place] << CHUNK_BITS * depth
        if not level["more"][place // 8] >> place % 8 & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(level["more"][block * RANK_BITS // 8 : place // 8], "little").bit_count()
        within = (level["more"][place // 8] & (1 << place % 8) - 1).bit_count()
        place = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before + within
    return found


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space and case, word by word.

    No token of such a vocabulary spans a space or line break, so a text's ids are those
    of its parts between them, and each distinct part is encoded once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids[0]
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.store = PieceStore(self._encode_words)

    def _encode_words(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words as one text, with a marked word after each to find its end."""
        words = [p.decode() for p in parts]
        plain = [w.replace(MARK, "") if MARK in w else w for w in words]
        line = f" {MARK} ".join([*plain, ""])
        ids = np.array(self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.int32)
        marked = ids == self.mark
        ends = np.flatnonzero(marked)
        counts = np.diff(ends, prepend=-1) - 1
        ids = ids[~marked]
        odd = [i for i, w in enumerate(words) if MARK in w]
        if odd:  # words that hold the mark themselves
            own = np.split(ids, np.cumsum(counts)[:-1])
            for i in odd:
                own[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.int32)
            ids, counts = np.concatenate(own), np.array([len(o) for o in own])
        return ids, counts

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given in UTF-8, and their number per text. The vocabulary ignores
        case, so A-Z are lower-cased first, which leaves fewer distinct words. Its added tokens
        do have a case, so texts that may hold one are left as they are."""
        folded = [t.lower() if t else b"" for t in texts]
        parts = [t if any(a in low for a in self.added) else low for t, low in zip(texts, folded, strict=True)]
        return self.store.ids_of([p.replace(b"\n", b" ").split(b" ") if p else [] for p in parts])


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, built once per worker process."""
    return WordEncoder(definition)


def write_token_files(
    docs: DataFrame, definition: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and write the ids to ``folder`` in ascending document order.

    ``definition`` is the JSON text of a tokenizer that drops white space and case. Null and empty
    texts hold the end id alone. Rows with equal ids follow each other in text order, null
    ids come first. Other columns of ``docs`` are not read. Texts are moved once, by ranges
    of their id.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(definition), TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        start = segment = 0

        def close() -> pa.RecordBatch:
            counts, ids = np.concatenate(sizes), np.concatenate(parts)
            row = {
                "part": part, "segment": segment, "start": start, "n_ids": len(ids), "doc_ids": list(doc_ids),
                "doc_starts": (np.cumsum(counts) - counts).tolist(), "levels": pack_ids(ids),
            }
            schema = pa.schema(
                [("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                 ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL))]
            )
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in text_slices(batches, "text"):
            ids, counts = encoder.encode(batch.column("text").cast(pa.binary()).to_pylist())
            doc_ids += batch.column("id").to_pylist()
            parts.append(np.insert(ids, np.cumsum(counts), end_id))
            sizes.append(counts + 1)
            if sum(map(len, parts)) >= SEGMENT_IDS:
                yield close()
                start, segment = start + sum(map(len, parts)), segment + 1
                doc_ids, parts, sizes = [], [], []
        if doc_ids:
            yield close()

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(pack, SEGMENT_SCHEMA).write.parquet(folder)


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments with ``start`` counted over all files. One total per file part is
    summed up in order; the ids themselves stay where they are."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offsets = materialize(sizes.select("part", before.alias("offset")))
    return stored.join(offsets, "part").withColumn("start", F.col("start") + F.col("offset")).drop("offset")


def read_documents(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: (``id_col``, start, ids_le): the ids of all documents
    before it, and its own ids as little-endian unsigned 32-bit integers."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = unpack_ids(row["levels"]).astype("<u4").tobytes()
                starts = row["doc_starts"]
                ends = [*starts[1:], row["n_ids"]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["start"] + s for s in starts], pa.int64()),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=[id_col, "start", "ids_le"],
                )

    return read_segments(spark, folder).mapInArrow(unpack, f"`{id_col}` long, start long, ids_le binary")


def token_at(spark: SparkSession, folder: str, place: int) -> int | None:
    """The id at one place of the whole stream (from 0); null beyond its end."""
    here = read_segments(spark, folder).where((F.col("start") <= place) & (F.col("start") + F.col("n_ids") > place))
    row = here.select("start", "levels").first()
    return None if row is None else id_at([level.asDict() for level in row.levels], place - row.start)
