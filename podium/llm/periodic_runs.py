"""Passages that repeat themselves back to back, found in every text.

A run is a stretch of words with smallest period q (words q apart are identical), at least
2q long, that no neighbouring word extends. Scraped pages, broken exports and looping
generators leave such runs; the words after the first period add nothing.

Runs are found with a suffix automaton over the words. Its states form a tree in which the
path from a prefix's state to the root holds all suffixes of that prefix, shortest at the
top. Words are appended one after the other, and each one takes over its path, as the access
operation of a link-cut tree does: the path falls into segments that were last taken by the
same earlier word, the last occurrence of all suffixes in that segment. Where the distance
d from there to the new word is a suffix length of the segment, the last d words repeat the d
before them, and d is the smallest period. Squares that end at consecutive words with the
same d are one run. The tree no longer changes once the automaton is built, so the paths are
kept as stacks of segments on heavy chains; a word takes over O(log n) segments on average.

Every word of a run lies in a phrase of half the shortest run's length that occurs twice in
its text. Only stretches of such phrases enter the automaton, which loses no run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from podium.llm.pieces import text_slices

MIN_WORDS = 12
SLICE_BYTES = 1_000_000
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class SuffixAutomaton:
    """States of all factors of a word sequence: longest length, suffix link and the state
    of each prefix."""

    def __init__(self, words: list[int]):
        self.length, self.link, self.prefixes = [0], [-1], []
        length, link, after = self.length, self.link, [{}]
        last = 0
        for word in words:
            new, state = len(length), last
            length.append(length[last] + 1)
            link.append(0)
            after.append({})
            while state >= 0 and word not in after[state]:
                after[state][word] = new
                state = link[state]
            if state >= 0:
                target = after[state][word]
                if length[target] != length[state] + 1:  # its shorter suffixes now end at more places
                    split = len(length)
                    length.append(length[state] + 1)
                    link.append(link[target])
                    after.append(after[target].copy())
                    link[target] = split
                    while state >= 0 and after[state].get(word) == target:
                        after[state][word] = split
                        state = link[state]
                    target = split
                link[new] = target
            self.prefixes.append(new)
            last = new

    def chain_tops(self) -> list[int]:
        """The top state of each state's heavy chain: every state goes on to its largest child."""
        link, order = self.link, sorted(range(1, len(self.length)), key=self.length.__getitem__)
        size, heavy, largest = [1] * len(link), [0] * len(link), [0] * len(link)
        for state in reversed(order):
            above = link[state]
            size[above] += size[state]
            if size[state] > largest[above]:
                largest[above], heavy[above] = size[state], state
        top = [0] * len(link)
        for state in order:
            above = link[state]
            top[state] = top[above] if above and heavy[above] == state else state
        return top


def find_squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(end, d), ascending by end: the d words up to ``end`` equal the d before them, and
    have no smaller period that divides d."""
    automaton = SuffixAutomaton(words)
    length, link, top = automaton.length, automaton.link, automaton.chain_tops()
    segments: dict[int, list[tuple[int, int]]] = {}  # of a chain: (longest suffix, last word), the shortest last
    for end, state in enumerate(automaton.prefixes):
        while state:
            head, reach = top[state], length[state]
            above = link[head]
            shorter = length[above]
            held = segments.setdefault(head, [])
            while held:
                longest, before = held[-1]
                if shorter < end - before <= min(longest, reach):
                    yield end, end - before
                if longest > reach:
                    break
                held.pop()
                shorter = longest
                if longest == reach:
                    break
            held.append((reach, end))
            state = above


def find_runs(words: list[int], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_words`` words."""
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    runs = []
    for end, period in find_squares(words):
        if last.get(period) != end - 1:
            if period in last:
                runs.append((first[period], last[period], period))
            first[period] = end
        last[period] = end
    runs += [(first[period], last[period], period) for period in last]
    spans = ((a - 2 * period + 1, b - a + 2 * period, period) for a, b, period in runs)
    return [span for span in spans if span[1] >= min_words]


def repeated_stretches(ids: np.ndarray, owner: np.ndarray, words: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches covered by phrases of ``words`` words that occur twice in
    their text. Equal hashes count as equal phrases, which can only add stretches."""
    n = len(ids) - words + 1
    if n < 2:
        return []
    factors = np.random.default_rng(7).integers(1, 2**63, words + 1, np.uint64) | np.uint64(1)
    hashes = owner[:n].astype(np.uint64) * factors[words]
    for k in range(words):
        hashes += ids[k : k + n].astype(np.uint64) * factors[k]
    whole = np.flatnonzero(owner[:n] == owner[words - 1 :])
    order = whole[np.argsort(hashes[whole])]
    same = hashes[order[1:]] == hashes[order[:-1]]
    starts = np.zeros(len(ids) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[twice] += 1
    np.subtract.at(starts, twice + words, 1)
    covered = np.cumsum(starts[:-1]) > 0
    breaks = np.ones(len(ids) + 1, bool)
    breaks[1:-1] = (covered[1:] != covered[:-1]) | (owner[1:] != owner[:-1])
    edges = np.flatnonzero(breaks)
    return [(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True) if covered[a]]


def text_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, by start and then period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    owner, offset = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for a, b in repeated_stretches(ids, owner, min_words // 2):
        if b - a >= min_words:
            text = int(owner[a])
            shift = a - int(offset[text])
            found[text] += [(s + shift, n, period) for s, n, period in find_runs(ids[a:b].tolist(), min_words)]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that repeat a run's first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(``id_col``, runs, collapsed): the runs of every whole text and the text without their repeats.

    ``runs`` are structs of start (word number from 0), length and period, by start and then
    period; runs under ``min_words`` (at least 2) words don't count. ``collapsed`` holds the kept
    words, joined by one space. Words lie between ASCII white space. One row per input row: ids may be
    null or repeat, null and empty texts have no runs and an empty ``collapsed``. Other
    columns of ``docs`` are not read.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    run = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            runs = text_runs(texts, min_words)
            collapsed = [collapse(words, own).decode() for words, own in zip(texts, runs, strict=True)]
            rows = [[dict(zip(RUN.names, r, strict=True)) for r in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(rows, run), pa.array(collapsed, pa.string())],
                names=[id_col, "runs", "collapsed"],
            )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    fields = [
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("runs", T.ArrayType(RUN)),
        T.StructField("collapsed", T.StringType()),
    ]
    return rows.mapInArrow(search, T.StructType(fields))
