"""Recurring lines, found as templates of a fixed-depth parse tree.

Lines that many documents share (headers, licences, navigation) often differ in a field:
a number, a name, a date. A line is therefore parsed like a log message:

- words with a digit become a wildcard,
- the tree's first level is the number of words, the next ones the leading words,
- below that, the rest of the line is cut into ``PARTS`` parts, and a template keeps all
  parts but one, the variable field. Short rests are kept whole.

A template recurs when it occurs in at least ``min_docs`` different documents. Copies of
one document don't count as different, so that lines of a copied document are not taken for
boilerplate, and whole copies are left to document deduplication. Equal texts count once.
Edited copies are known by what a text holds besides the line in question:

- A line is the text's own if no other text has its first words, its last ones or its mark, four
  words from within that an edit elsewhere in the line leaves alone. All lines of one template have
  their first or last words in common, so a recurring line is never an own line.
- A text with an own line of some length differs from all others, however little that is beside the
  lines it shares: pages are often boilerplate for the most part.
- The remaining texts are copies of each other if the longest line of the rest starts alike.

At least a quarter of the texts that hold a template must be different documents. A text
counts once, however many of its lines fit the template.

All counting is grouped counting of hashes: no two lines are ever compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from podium.llm.pieces import list_array, text_slices
from podium.operators.joins import lookup_join, materialize

LEADING_WORDS = 3
PARTS = 4
# A rest of fewer words has no part that could vary without making unlike lines equal.
MIN_REST = 2 * PARTS
# Words at either end of a line by which it is found again in other texts.
EDGE_WORDS = 6
DIGIT = re.compile(r"\d")
DIGIT_WORD = re.compile(r"\S*\d\S*")


def masked_words(line: str) -> list[str]:
    """The words of a line, those with a digit as a wildcard."""
    return (DIGIT_WORD.sub("<*>", line) if DIGIT.search(line) else line).split()


def edges(words: list[str]) -> list[str]:
    """The first and the last words of a line, and its mark. The last ones stay within the second half of
    what varies, so lines of one template share one of the two. The mark is the last four words in a row by
    alphabet: wherever a line was edited, most likely the same ones. Lines of few words are nobody's own."""
    if len(words) < EDGE_WORDS:
        return ["short"] * 3
    rest = len(words) - LEADING_WORDS
    last = min(EDGE_WORDS, (rest + 1) // 2) if rest >= MIN_REST else EDGE_WORDS
    mark = max(zip(words, words[1:], words[2:], words[3:], strict=False))
    return [f"first {' '.join(words[:EDGE_WORDS])}", f"last {' '.join(words[-last:])}", f"mark {' '.join(mark)}"]


def templates(line: str) -> list[str]:
    """The templates a line belongs to: its exact form first, then one per variable part."""
    return word_templates(masked_words(line))


def word_templates(words: list[str]) -> list[str]:
    """``templates`` of a line given as its masked words."""
    path, rest = f"{len(words)} {' '.join(words[:LEADING_WORDS])}", words[LEADING_WORDS:]
    found = [f"{path}|{' '.join(rest)}"]
    if len(rest) >= MIN_REST:
        cuts = [len(rest) * i // PARTS for i in range(PARTS + 1)]
        parts = [" ".join(rest[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        found += [f"{path}|{i}|{'|'.join(parts[:i] + parts[i + 1 :])}" for i in range(PARTS)]
    return found


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _hash(text: str) -> int:
    return _signed(xxh3_64_intdigest(text.encode()))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text -> a row per distinct line: text hash, line hash, characters of the line and of the
    text's other lines, hash of the start of the longest other line, edge hashes, hashes of the templates that the
    text's earlier lines don't fit, and of those that they do."""
    for batch in text_slices(batches, "text"):
        docs, lines, sizes, rests, bodies, ends = [], [], [], [], [], []
        new, again = ([], []), ([], [])
        for text in batch.column("text").to_pylist():
            own = [line for line in dict.fromkeys((text or "").split("\n")) if line and not line.isspace()]
            if not own:
                continue
            doc, total = _hash(text), sum(map(len, own))
            longest = nlargest(2, own, key=len)
            starts = [_hash(" ".join(line.split(None, LEADING_WORDS)[:LEADING_WORDS])) for line in longest]
            seen = set()
            for line in own:
                words = masked_words(line)
                found = [_hash(template) for template in word_templates(words)]
                docs.append(doc)
                lines.append(_signed(xxh64_intdigest(line.encode(), 42)))
                sizes.append(len(line))
                rests.append(total - len(line))
                bodies.append(starts[0] if line != longest[0] else starts[1] if len(own) > 1 else 0)
                ends += map(_hash, edges(words))
                for (keys, counts), known in ((new, False), (again, True)):
                    fitting = [key for key in found if (key in seen) == known]
                    keys += fitting
                    counts.append(len(fitting))
                seen.update(found)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(docs, pa.int64()), pa.array(lines, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(rests, pa.int64()), pa.array(bodies, pa.int64()),
                list_array(np.array(ends, np.int64), np.full(len(docs), 3), pa.int64()),
                *[list_array(np.array(keys, np.int64), np.array(counts, np.int64), pa.int64()) for keys, counts in (new, again)],
            ],
            names=["doc", "line", "size", "rest", "body", "edges", "templates", "again"],
        )


def _shared_sizes(parsed: DataFrame) -> DataFrame:
    """(doc, shared): characters of the lines of a text that have an edge in common with another text."""
    edge = parsed.select("doc", "line", "size", F.explode("edges").alias("edge"))
    shared = edge.groupBy("edge").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("edge")
    return (
        edge.join(shared, "edge", "left_semi").groupBy("doc", "line").agg(F.max("size").alias("size"))
        .groupBy("doc").agg(F.sum("size").alias("shared"))
    )


def recurring_lines(docs: DataFrame, min_docs: int = 3, text_col: str = "text") -> DataFrame:
    """(line, documents): hashes (``xxhash64``) of the lines whose template recurs, with the
    number of different documents that hold the template."""
    parsed = materialize(
        docs.select(docs[text_col].alias("text"))
        .mapInArrow(
            _parse,
            "doc long, line long, size long, rest long, body long, edges array<long>, templates array<long>, again array<long>",
        )
        .distinct()
    )
    own = F.col("size") + F.col("rest") - F.coalesce("shared", F.lit(0))
    bodies = lookup_join(parsed, _shared_sizes(parsed), ["doc"], "left").withColumn(
        "body", F.when(own > 0, F.col("doc")).otherwise(F.col("body"))
    )
    recurring = materialize(  # its size is known then, and a join with a frequent template is split
        bodies.select("body", F.explode("templates").alias("template"))
        .groupBy("template", "body").agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("template").agg(F.count(F.lit(1)).alias("documents"), F.sum("texts").alias("texts"))
        .where((F.col("documents") >= min_docs) & (4 * F.col("documents") >= F.col("texts")))
    )
    return (
        parsed.select("line", F.explode(F.concat("templates", "again")).alias("template"))
        .join(recurring.select("template", "documents"), "template")
        .groupBy("line").agg(F.max("documents").alias("documents"))
    )


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` with its recurring lines removed and the column dropped_lines added.

    All occurrences of a recurring line go; the other lines keep their order and bytes. A
    null text stays null, and a text may become empty. Ids may be null or repeat.
    """
    others = [c for c in docs.columns if c not in (text_col, "dropped_lines")]
    rows = docs.select(
        F.struct(*[docs[c] for c in others]).alias("others"), docs[id_col].alias("id"), docs[text_col].alias("text")
    )
    recurring = materialize(recurring_lines(docs, min_docs, text_col))
    held = rows.select("id", F.explode(F.split("text", "\n")).alias("line")).select("id", F.xxhash64("line").alias("line"))
    hits = held.join(recurring, "line", "left_semi").groupBy(F.col("id").alias("hit")).agg(F.collect_set("line").alias("drop"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("drop", F.xxhash64(line)))
    joined = rows.join(hits, F.col("id").eqNullSafe(F.col("hit")), "left").withColumn(
        "left", F.when(F.col("drop").isNotNull(), left)
    )
    text = F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n"))
    return joined.select(
        *[text.alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns if c != "dropped_lines"],
        F.coalesce(F.size(lines) - F.size("left"), F.lit(0)).alias("dropped_lines"),
    )
