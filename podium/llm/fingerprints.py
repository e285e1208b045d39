"""Document fingerprints: a Merkle tree over paragraphs and sections.

- A paragraph is a line; its digest covers its bytes.
- A section is ``SECTION`` paragraphs; its digest covers theirs.
- The root covers the section digests, so equal roots mean equal texts.

Every node also keeps marks: the ``MARKS`` smallest codes of all runs of characters in its text. The marks of
a node are the smallest ones of its children, up to the root. How many marks two roots share tells
how much of the texts is alike. A run is ``RUN`` pieces of up to ``PIECE`` letters, or fewer at the start of a
paragraph, so there is one per piece and a text of any length is measured in the same way.

Comparing two trees from the root down finds the paragraphs that differ. Everything is
built from Spark's own functions, so it runs inside the query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.keys import assign_ids

SECTION = 16
RUN = 5
MARKS = 128
# Up to three letters with the blanks after them, or blanks alone.
PIECE = r"\S{1,3}+\s*+|\s++"
CODE_MASK = (1 << 31) - 1


def _smallest(codes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(codes)), 1, MARKS)


def _marks(paragraph: Column) -> Column:
    """The smallest codes of the runs that end at each piece of a paragraph."""
    pieces = F.transform(F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece))

    def run(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.xxhash64(code, *[F.get(codes, i - back) for back in range(1, RUN)])
            .bitwiseAND(F.lit(CODE_MASK)).cast("int"),
        )

    return _smallest(F.flatten(F.transform(F.array(pieces), run)))


def with_tree(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Adds the tree of ``text_col`` as ``name``: root, sections, paragraphs (digests) and the root's marks. A
    null text counts as empty."""
    leaves = F.transform(
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"),
        lambda p: F.struct(F.md5(p.cast("binary")).alias("digest"), _marks(p).alias("marks")),
    )

    def above(nodes: Column) -> Column:
        return F.struct(
            F.md5(F.array_join(nodes["digest"], "").cast("binary")).alias("digest"),
            _smallest(F.flatten(nodes["marks"])).alias("marks"),
        )

    def sections(nodes: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(SECTION))
        return F.transform(firsts, lambda i: above(F.slice(nodes, i, F.lit(SECTION))))

    # Each level is bound to a variable, so that it is computed once.
    def tree(paragraphs: Column, nodes: Column) -> Column:
        root = F.transform(F.array(nodes), above)[0]
        return F.struct(
            root["digest"].alias("root"), root["marks"].alias("marks"), nodes["digest"].alias("sections"),
            paragraphs["digest"].alias("paragraphs"),
        )

    built = F.transform(F.array(leaves), lambda p: F.transform(F.array(sections(p)), lambda nodes: tree(p, nodes))[0])
    return df.withColumn(name, built[0])


def fingerprint(tree: str) -> Column:
    """A tree's root as text: its digest, then its marks in hexadecimal digits, all joined by ``-``."""
    return F.concat_ws("-", F.col(f"{tree}.root"), F.transform(f"{tree}.marks", lambda mark: F.lower(F.hex(mark))))


def likeness(a: str, b: str) -> Column:
    """How much of two texts is alike, by their roots alone: 1 for equal texts, 0 for nothing in common.

    Of the smallest marks of both together, the share that both have estimates the share of common
    runs; it is exact where both have fewer than ``MARKS``. Returned is the part that the common runs
    make up of an average one of the two texts.
    """
    left, right = F.col(f"{a}.marks"), F.col(f"{b}.marks")
    together = _smallest(F.concat(left, right))
    common = F.size(F.array_intersect(together, F.array_intersect(left, right)))
    alike = 2.0 * common / F.greatest(F.size(together) + common, F.lit(1))
    return F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), F.lit(1.0)).otherwise(alike)


def changed_paragraphs(a: str, b: str) -> Column:
    """Places (from 0) of the paragraphs that differ, found by descending only into sections
    whose digests differ. A paragraph that one text lacks differs."""
    longer = F.greatest(F.size(f"{a}.paragraphs"), F.size(f"{b}.paragraphs"))
    sections = F.sequence(F.lit(0), F.floor((longer - 1) / SECTION).cast("int"))

    def differ(level: str, i: Column) -> Column:
        return ~F.get(F.col(f"{a}.{level}"), i).eqNullSafe(F.get(F.col(f"{b}.{level}"), i))

    def within(s: Column) -> Column:
        last = F.least((s + 1) * SECTION, longer) - 1
        return F.filter(F.sequence(s * SECTION, last), lambda i: differ("paragraphs", i))

    found = F.flatten(F.transform(F.filter(sections, lambda s: differ("sections", s)), within))
    return F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), F.array().cast("array<int>")).otherwise(found)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form that ends with the next document.

    The last quarter of the characters (rounded down) is replaced by as many from the start
    of the next document in ascending id order (all of it, if shorter); the last document is
    followed by the first. Returns (``id_col``, n_chars, edited, tree, edited_tree, next_tree,
    next_id), a row per input row. Null texts are empty. Null ids come first, rows with equal ids are
    ordered by a hash of their text, and repeated rows take one place in the order.

    The order is found on ids alone. Both joins read one shuffle of the texts, and only the
    characters that are needed travel on to the document before.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].alias("id"), text.alias("text"),
        F.xxhash64(docs[id_col], text).alias("key"), F.hash(text, docs[id_col]).alias("check"),
    )
    keys = rows.select("id", "key", "check", F.length("text").alias("n_chars")).distinct()
    places = assign_ids(keys, ["id", "key", "check"], "place")
    n = max(places.count(), 1)
    before = places.select(
        F.col("key").alias("to_key"), F.col("check").alias("to_check"),
        F.floor(F.col("n_chars") / 4).cast("int").alias("wanted"), (F.col("place") % n + 1).alias("place"),
    )
    steps = places.select("key", "check", "place").join(before, "place").drop("place")
    given = with_tree(rows.join(steps, ["key", "check"]), "text", "next_tree").select(
        F.col("to_key").alias("key"), F.col("to_check").alias("check"), F.col("id").alias("next_id"), "next_tree",
        F.substring("text", F.lit(1), F.col("wanted")).alias("given"),
    ).dropDuplicates(["key", "check"])
    n_chars = F.length("text")
    kept = F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 4).cast("int"))
    edited = rows.join(given, ["key", "check"]).withColumn("edited", F.concat(kept, "given"))
    trees = with_tree(with_tree(edited, "text", "tree"), "edited", "edited_tree")
    return trees.select(
        F.col("id").alias(id_col), n_chars.cast("long").alias("n_chars"), "edited", "tree", "edited_tree", "next_tree",
        "next_id",
    )
