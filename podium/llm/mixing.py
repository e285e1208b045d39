"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and their words cut into blocks of ``BLOCK_WORDS``.
A schedule of slots decides which source comes next: slot n takes the point
``frac(n * golden ratio)``, and the cumulative target weights map points to sources. Such
points are spread evenly over every stretch of the schedule, so each source appears at its
weight from the start, not only in the end. The k-th slot of a source takes its k-th block,
starting over when the source has been read once.

Ranks and running totals are computed in two levels, within buckets and over bucket
totals, so a source that holds most of the data is still spread over many tasks. A word
total per source is all that is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import materialize

BLOCK_WORDS = 2048
BUCKETS = 1024
CELLS = 1024
SLOT_BUCKET = 1 << 16
GOLDEN = (5**0.5 - 1) / 2
# Added per bucket of slots, so that large slot numbers keep their precision.
GOLDEN_BUCKET = SLOT_BUCKET * GOLDEN % 1
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_start(df: DataFrame, group: str, bucket: str, order: list[str], value: str) -> DataFrame:
    """Adds ``start``: the sum of ``value`` over the rows before this one, by ``group`` in the
    order of ``bucket`` and then ``order``."""
    earlier = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, bucket, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = df.withColumn("_within", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    return within.join(offsets, [group, bucket]).withColumn("start", F.col("_offset") + F.col("_within")).drop(
        "_offset", "_within"
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Word targets of the sources: (source, source_no, source_size, target).

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share``
    times all words. A target stops at ``most`` times its source's size and the excess goes
    to the others by weight: every target is min(cap, level * weight) for one level, which is
    found by going through the sources in the order in which they fill up.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    full, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.col("source_no") % len(weights)
    return (
        sizes.withColumn("source_no", F.row_number().over(named) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(full), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level"))).over(everything)["level"])
        .select(
            "source", "source_no", "source_size",
            F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).cast("double").alias("target"),
        )
    )


def _schedule(targets: DataFrame) -> DataFrame:
    """(source_no, place, order): the slots of each source, ``place`` counting from 0.

    A source gets as many slots as its target needs. The few that a source still lacks when
    the points end are put after them.
    """
    words, size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    readings = F.floor(words / size)
    blocks = readings * F.ceil(size / BLOCK_WORDS) + F.ceil((words - readings * size) / BLOCK_WORDS)
    targets = targets.withColumn("needs", blocks)
    total, last, slots = targets.agg(F.sum("target"), F.max("source_no"), F.sum("needs")).first()
    slots = slots or 0
    upto = Window.orderBy("source_no")
    ranges = (
        targets.where(F.col("needs") > 0)
        .withColumn("high", F.sum("target").over(upto) / F.lit(total or 1.0))
        .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0)))
        .withColumn("high", F.when(F.col("source_no") == last, F.lit(1.0)).otherwise(F.col("high")))
    )
    cells = ranges.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))))
    )
    number = F.col("id")
    point = F.pmod(
        F.floor(number / SLOT_BUCKET) * F.lit(GOLDEN_BUCKET) + (number % SLOT_BUCKET) * F.lit(GOLDEN), F.lit(1.0)
    )
    points = targets.sparkSession.range(slots).withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = (
        points.join(cells, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("source_no", "needs", F.col("id").alias("order"), F.floor(number / SLOT_BUCKET).alias("bucket"), F.lit(1).alias("one"))
    )
    ranked = running_start(drawn, "source_no", "bucket", ["order"], "one").where(F.col("start") < F.col("needs"))
    counts = drawn.groupBy("source_no").agg(F.count(F.lit(1)).alias("drawn"))
    lacking = (
        ranges.join(counts, "source_no", "left")
        .withColumn("drawn", F.coalesce("drawn", F.lit(0)))
        .where(F.col("drawn") < F.col("needs"))
        .select("source_no", F.explode(F.sequence("drawn", F.col("needs") - 1)).alias("place"))
        .withColumn("order", F.lit(slots) + F.col("place"))
    )
    return ranked.select("source_no", F.col("start").alias("place"), "order").unionByName(lacking)


def _shuffle(docs: DataFrame, seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents; texts are only counted, not moved.

    Returns two tables:

    - documents: (row, ``id_col``, ``source_col``, size, shuffle, source_size, target), a row per
      input row; ``shuffle`` is a hash of id and text,
    - pieces: (row, order, reading, begin, words): the mix itself. In ascending ``order``, it
      takes ``words`` words of the document from word ``begin`` on; ``reading`` counts how often
      the source has been read before.

    Null and empty texts have no words and get no pieces. A null source is a source of its
    own. Ids may be null or repeat. The same input and ``seed`` give the same mix.
    """
    sized = docs.select(
        docs[id_col].alias("id"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"),
        _shuffle(docs, seed, id_col, text_col).alias("shuffle"),
    )
    sized = materialize(sized.withColumn("row", F.monotonically_increasing_id()))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, most))
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    filled = rows.where(F.col("size") > 0).select(
        "row", "source_no", "source_size", "target", "size", "shuffle", F.pmod("shuffle", F.lit(BUCKETS)).alias("bucket")
    )
    placed = running_start(filled, "source_no", "bucket", ["shuffle", "row"], "size")
    end = F.col("start") + F.col("size")
    block = F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))
    parts = placed.withColumn("block", block)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = (
        _schedule(targets)
        .join(targets.select("source_no", "source_size"), "source_no")
        .select("source_no", "order", (F.col("place") % blocks).alias("block"), F.floor(F.col("place") / blocks).alias("reading"))
    )
    # In reading r, the words of the source from 0 up to target - r * source_size are taken.
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    until = F.least(end, (F.col("block") + 1) * BLOCK_WORDS, F.round("target") - F.col("reading") * F.col("source_size"))
    pieces = (
        parts.join(slots, ["source_no", "block"])
        .select("row", "order", "reading", (begin - F.col("start")).alias("begin"), (until - begin).cast("long").alias("words"))
        .where(F.col("words") > 0)
    )
    documents = rows.select("row", F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "shuffle", "source_size", "target")
    return documents, pieces


def words_from(text: Column, begin: Column, words: Column) -> Column:
    """``words`` words of ``text`` from word ``begin`` on, with the white space after each."""
    blank = r"[\x20\x09-\x0D]"
    parts = F.split(text, f"(?<={blank})(?=[^\\x20\\x09-\\x0D])")
    lead = F.when(text.rlike(f"^{blank}"), 1).otherwise(0)
    return F.array_join(F.slice(parts, (begin + lead + 1).cast("int"), words.cast("int")), "")


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7,
    position_col: str | None = None,
) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: a row for every time that a
    document is read. Only the last document of a source's target is cut short.

    Rows are sorted as the schedule has them, so files written from here hold every source at its weight
    from the first to the last. ``position_col`` adds the slot in which a row begins. Rows of ``docs``
    with the same id and text count as copies of one of them, whatever their other columns hold.
    """
    documents, pieces = mix_sources(docs, seed=seed, id_col=id_col, text_col=text_col, source_col=source_col)
    read = pieces.groupBy("row", "reading").agg(
        F.min("begin").alias("begin"), F.sum("words").alias("words"), F.min("order").alias("order")
    )
    wanted = read.join(documents.select("row", "size", "shuffle"), "row").select("shuffle", "size", "begin", "words", "order")
    whole = docs.select(
        _shuffle(docs, seed, id_col, text_col).alias("shuffle"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    ).dropDuplicates(["shuffle"])
    text = F.col("doc")[text_col]
    cut = F.when(F.col("words") == F.col("size"), text).otherwise(words_from(text, F.col("begin"), F.col("words")))
    columns = [cut.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns]
    position = [F.col("order").alias(position_col)] if position_col else []
    return whole.join(wanted, "shuffle").orderBy("order", "shuffle").select(*columns, *position)
