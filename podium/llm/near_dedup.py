"""Near-duplicate documents: MinHash signatures joined coordinate by coordinate.

A document is the set of its distinct word shingles. Documents are linked when the
Jaccard similarity of their sets reaches ``similarity``; linked documents form groups.

1. Documents with equal sets are one entry from here on, so copies cost nothing more.
2. Every (coordinate, value) pair of a signature is a posting. Two documents at the wanted
   similarity share at least ``MATCHES`` of ``COORDINATES`` pairs, all but about 1 in 5,000
   times at the threshold itself and less above it. A document with fewer pairs that
   anybody shares is done. The others are posted under their rarest pairs only (prefix
   merging): two documents with ``MATCHES`` common pairs always meet under one of those.
3. In each posting list collisions are counted over the whole signatures, skipping pairs
   that are already connected; so a list gives a star per component, never all its pairs.
   Its components are candidate groups that hold every link.
4. Links are confirmed on the full shingle sets inside each candidate group, again
   skipping pairs that are connected, and the groups are the components of true links.

Long posting lists and large candidate groups are cut into blocks, so no task holds an
unbounded list. All blocks meet the first one. Most members of a large group are near copies
of each other and are connected by then; only members outside the largest component still
meet the other blocks. So no link between blocks is lost, and a group of near copies costs
about as much as it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from podium.llm.pieces import list_array, text_slices
from podium.operators.components import linked_components
from podium.operators.joins import materialize

COORDINATES = 32
MATCHES = 17
LIST_ROWS = 1_000
GROUP_SHINGLES = 300_000
TASK_ROWS = 2_000
WORD_LIMIT = 100_000
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Odd multipliers: one per word of a shingle, and one per signature coordinate.
FACTORS = np.random.default_rng(20).integers(1, 2**63, 64 + COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_sets(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending: (all hashes, hashes per text).

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer words
    than a shingle is one shingle; a text without words has none.
    """
    if len(_hashes) > WORD_LIMIT:
        _hashes.clear()
    value, sets = _hashes.__getitem__, []
    for text in texts:
        parts = text.lower().split() if text else []
        found = np.fromiter(map(value, parts), np.uint64, len(parts))
        width = min(words, len(found))
        if width:
            n = len(found) - width + 1
            mixed = np.full(n, width, np.uint64)
            for i in range(width):
                mixed += found[i : i + n] * FACTORS[i % 64]
            mixed ^= mixed >> np.uint64(31)
            found = np.unique(mixed * MIX)
        sets.append(found)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array([len(s) for s in sets], np.int64)


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash signatures of non-empty sets, a row of ``COORDINATES`` values each."""
    starts = np.cumsum(counts) - counts
    out = np.empty((len(counts), COORDINATES), np.uint32)
    for j in range(COORDINATES):
        out[:, j] = np.minimum.reduceat(hashes * FACTORS[64 + j] >> np.uint64(32), starts)
    return out.view(np.int32)


def _describe(words: int):
    """Arrow batches of (id, text) -> id, set size, two set checksums, signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, counts = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), words)
            full = counts > 0
            sums = np.zeros((2, len(counts)), np.uint64)
            marks = np.zeros((len(counts), COORDINATES), np.int32)
            if full.any():
                starts = (np.cumsum(counts) - counts)[full]
                sums[0, full] = np.add.reduceat(hashes, starts)
                sums[1, full] = np.add.reduceat((hashes ^ hashes >> np.uint64(29)) * MIX, starts)
                marks[full] = signatures(hashes, counts[full])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(counts), pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    list_array(marks.ravel(), np.full(len(counts), COORDINATES), pa.int32()),
                ],
                names=["id", "n_shingles", "sum_a", "sum_b", "signature"],
            )

    return describe


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if (above == parent).all():
            return parent
        parent = above


def list_links(lists: np.ndarray, docs: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connect ``docs`` of equal ``lists`` whose signatures agree in ``MATCHES`` places or more:
    each connected doc, except the smallest of its component, with that smallest one. Rows are
    compared with the d-th row before them, for all lists at once, while any list is that long."""
    order = np.lexsort((docs, lists))
    lists, marks = lists[order], marks[order]
    names, code = np.unique(docs[order], return_inverse=True)
    parent = np.arange(len(names))
    at, step = np.arange(1, len(lists)), 1
    while len(at := at[(at >= step)]) and len(at := at[lists[at] == lists[at - step]]):
        parent = _roots(parent)
        open_ = at[parent[code[at]] != parent[code[at - step]]]
        agree = (marks[open_] == marks[open_ - step]).sum(1) >= MATCHES
        for i in open_[agree]:
            a, b = code[i], code[i - step]
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
        step += 1
    parent = _roots(parent)
    linked = parent != np.arange(len(names))
    return names[linked], names[parent[linked]]


def confirmed_groups(flat: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Label sets by the components of ``100 * common >= percent * union``: each set gets
    the place of the first set of its component. Sets already reached aren't compared again."""
    codes = np.unique(flat, return_inverse=True)[1]
    starts, label = np.cumsum(counts) - counts, np.arange(len(counts))
    marked = np.zeros(int(codes.max(initial=-1)) + 1, bool)
    left, held, sizes = np.arange(len(counts)), codes, counts
    stack: list[int] = []
    while len(left):
        if not stack:
            stack.append(int(left[0]))
            held, left, sizes = held[sizes[0] :], left[1:], sizes[1:]
            continue
        one = stack.pop()
        mine = codes[starts[one] : starts[one] + counts[one]]
        marked[mine] = True
        common = np.add.reduceat(marked[held], np.cumsum(sizes) - sizes, dtype=np.int64)
        marked[mine] = False
        linked = 100 * common >= percent * (counts[one] + sizes - common)
        if linked.any():
            label[left[linked]] = label[one]
            stack += left[linked].tolist()
            held = held[np.repeat(~linked, sizes)]
            left, sizes = left[~linked], sizes[~linked]
    return label


def _block_links(members: DataFrame, task_weight: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of all links between ``members`` (id, key, blocks, weight) of equal keys.

    ``compare`` gets (id, meeting, task) and returns the links (src, dst) between ids of equal
    ``meeting``; a task holds about ``task_weight``. The members of a key are dealt over its
    ``blocks``. Members of the first block meet everybody. Of the others, those in the largest
    component found so far are not compared with each other again.
    """

    def links(met: DataFrame) -> DataFrame:
        meeting = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
        met = materialize(met.select("id", "weight", meeting.alias("meeting")))
        tasks = max(1, (met.agg(F.sum("weight")).first()[0] or 0) // task_weight)
        return compare(met.select("id", "meeting", F.pmod("meeting", F.lit(tasks)).alias("task")))

    dealt = members.withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    last = F.col("blocks") - 1
    everybody = F.sequence(F.least(F.lit(1).cast("long"), last), last)
    # the first block is 0 to all others, which bring their own number
    first = dealt.withColumn("other", F.explode(F.when(F.col("own") == 0, everybody).otherwise(F.array("own"))))
    stars = linked_components(links(first.withColumn("own", F.lit(0).cast("long"))))

    apart = dealt.where(F.col("own") > 0)
    if apart.isEmpty():
        return stars
    rooted = materialize(
        apart.join(stars, F.col("id") == F.col("src"), "left").select(
            "id", "key", "blocks", "weight", F.coalesce("dst", "id").alias("root")
        )
    )
    sizes = rooted.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("key").agg(
        F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("total")
    ).where(F.col("top.n") < F.col("total"))
    largest = materialize(largest)
    if largest.isEmpty():
        return stars
    share = F.col("top.n") / F.col("total")
    known = F.col("root") == F.col("top.root")
    rest = rooted.join(largest, "key").select(
        "id", "key", "weight", known.alias("known"),
        F.ceil(F.col("blocks") * (1 - share)).alias("new_blocks"), F.ceil(F.col("blocks") * share).alias("known_blocks"),
    )
    place = F.xxhash64("id", F.lit(1))
    rest = rest.withColumn(
        "own",
        F.when(F.col("known"), F.col("new_blocks") + F.pmod(place, "known_blocks")).otherwise(F.pmod(place, "new_blocks")),
    )
    until = F.col("new_blocks") + F.when(F.col("known"), 0).otherwise(F.col("known_blocks")) - 1
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), until)))
    return linked_components(stars.unionByName(links(rest)))


def _candidate_groups(entries: DataFrame) -> DataFrame:
    """(src, dst): entries that may be linked, with the smallest of their candidate group."""
    pairs = entries.select("id", F.posexplode("signature").alias("place", "value")).select(
        "id", F.xxhash64("place", "value").alias("pair")
    )
    shared = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") > 1)
    rarest = (
        pairs.join(shared, "pair")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("docs", "pair"))).alias("pairs"))
        .where(F.size("pairs") >= MATCHES)
        .select("id", F.explode(F.slice("pairs", F.lit(1), F.size("pairs") - MATCHES + 1)).alias("p"))
    )
    posted = rarest.select(
        "id", F.col("p.pair").alias("key"), F.ceil(F.col("p.docs") / LIST_ROWS).alias("blocks"), F.lit(1).alias("weight")
    )

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        marks = np.asarray(table.column("signature").combine_chunks().flatten()).reshape(-1, COORDINATES)
        src, dst = list_links(np.asarray(table.column("meeting")), np.asarray(table.column("id")), marks)
        return pa.table({"src": src, "dst": dst})

    def compare(met: DataFrame) -> DataFrame:
        return met.join(entries, "id").groupBy("task").applyInArrow(links, "src long, dst long")

    return _block_links(materialize(posted), TASK_ROWS, compare)


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(``id_col``, n_shingles, component_id, kept): one row per input row.

    ``component_id`` is the smallest id reachable over links and ``kept`` marks that
    document. Null and empty texts have no shingles and are linked with nothing. Rows that
    repeat an id are one document; rows without an id take no part and are kept. ``words``
    is the shingle length, up to 64. Other columns of ``docs`` are not read.
    """
    percent = round(100 * similarity)
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    described = materialize(
        texts.mapInArrow(
            _describe(words), "id long, n_shingles long, sum_a long, sum_b long, signature array<int>"
        )
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    filled = described.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    firsts = materialize(filled.groupBy(*same).agg(F.min("id").alias("first")))
    entries = filled.join(firsts, [*same]).where(F.col("id") == F.col("first")).dropDuplicates(["id"])
    groups = _candidate_groups(entries.select("id", "signature"))

    members = groups.select(F.col("src").alias("id"), F.col("dst").alias("candidate")).unionByName(
        groups.select(F.col("dst").alias("id"), F.col("dst").alias("candidate")).distinct()
    )
    sized = materialize(members.join(entries.select("id", "n_shingles"), "id"))
    blocks = sized.groupBy("candidate").agg(
        F.greatest(
            F.ceil(F.sum("n_shingles") / GROUP_SHINGLES), F.ceil(F.count(F.lit(1)) / LIST_ROWS), F.lit(1)
        ).alias("blocks")
    )
    grouped = materialize(
        sized.join(materialize(blocks), "candidate").select(
            "id", F.col("candidate").alias("key"), "blocks", F.col("n_shingles").alias("weight")
        )
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, counts = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), list_array(hashes.view(np.int64), counts, pa.int64())], names=["id", "shingles"]
            )

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("meeting", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, meeting = np.asarray(table.column("id")), np.asarray(table.column("meeting"))
        lists = table.column("shingles").combine_chunks()
        flat, counts = np.asarray(lists.flatten()), np.asarray(lists.value_lengths(), np.int64)
        ends = np.concatenate([[0], np.cumsum(counts)])
        cuts = [0, *(np.flatnonzero(np.diff(meeting)) + 1).tolist(), len(ids)]
        label = np.concatenate(
            [a + confirmed_groups(flat[ends[a] : ends[b]], counts[a:b], percent) for a, b in zip(cuts, cuts[1:], strict=False)]
        )
        linked = label != np.arange(len(ids))
        return pa.table({"src": ids[linked], "dst": ids[label[linked]]})

    def compare(met: DataFrame) -> DataFrame:
        wanted = texts.join(met.select("id"), "id", "left_semi")
        full = wanted.mapInArrow(sets, "id long, shingles array<long>").join(met, "id")
        return full.groupBy("task").applyInArrow(confirm, "src long, dst long")

    links = _block_links(grouped, GROUP_SHINGLES, compare)

    component = F.coalesce("dst", "first", "id")
    return (
        described.drop("signature")
        .join(firsts, same, "left")
        .join(links, F.col("first") == F.col("src"), "left")
        .select(
            F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_shingles",
            component.alias("component_id"), (F.col("id").isNull() | (F.col("id") == component)).alias("kept"),
        )
    )
