"""Generated ids and key, reference and width checks.

The stored model has no write-time constraints, so keys and references are checked by
queries: each check is a grouped count or an anti join, never a per-row lookup.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.joins import materialize

# Row numbers live in the low bits of monotonically_increasing_id; the partition index
# sits above them.
_PARTITION_SHIFT = 33


def assign_ids(df: DataFrame, order_cols: Sequence[str], id_col: str) -> DataFrame:
    """Number the rows of a distinct table 1..N in ``order_cols`` order (NULLs first).

    A distributed sort orders the rows; each sorted partition numbers its own rows, and
    partition offsets come from the per-partition row counts, one small row per
    partition, turned into a literal map. The sorted, numbered rows are materialised
    once so the counts and the numbers come from the same run, and the result reads
    from that materialisation. Ids are the same for the same rows, whatever the
    partitioning. ``df`` must be distinct on ``order_cols``.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    numbered = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn("__part", F.shiftright("__mid", _PARTITION_SHIFT))
    numbered = materialize(numbered)
    sizes = sorted(
        (r["__part"], r["__size"])
        for r in numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__size")).collect()
    )
    offsets, running = [], 0
    for part, size in sizes:
        offsets += [F.lit(part), F.lit(running)]
        running += size
    offset = F.element_at(F.create_map(*offsets), F.col("__part")) if offsets else F.lit(0)
    within = F.col("__mid") - F.shiftleft(F.col("__part"), _PARTITION_SHIFT)
    return numbered.select((offset + within + F.lit(1)).cast("bigint").alias(id_col), *df.columns)


def numbered_values(rows: DataFrame, columns: Sequence[str], number: str) -> DataFrame:
    """The distinct values of ``columns``, each with a number of its own, staged. Short numbers can then
    stand for long texts while many rows are sorted or shuffled."""
    return materialize(materialize(rows.select(*columns).distinct()).withColumn(number, F.monotonically_increasing_id()))


def distinct_values(rows: DataFrame, *keys: Sequence[str]) -> list[DataFrame]:
    """The distinct values of each of several lists of columns, found in one pass over ``rows`` and staged.

    Tasks reduce their rows to distinct values first, so values should be few: names that many rows share.
    """
    columns = list(dict.fromkeys(c for key in keys for c in key))
    found = materialize(rows.groupingSets(keys, *columns).agg(F.grouping_id().alias("_left_out")))
    left_out = [int("".join("01"[c not in key] for c in columns), 2) for key in keys]
    return [found.where(F.col("_left_out") == code).select(*key) for key, code in zip(keys, left_out, strict=True)]


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, or with a NULL part (NULLs grouped as equal).

    Columns: the key columns and ``n``, the number of rows holding the value.
    Aggregated map-side first, so a hot key costs one partial count per task.
    """
    counted = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n"))
    return counted.where((F.col("n") >= 2) | any_null(key_cols))


def wide_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """``key_violations`` for keys of long texts, in two passes over ``df``.

    The first one shuffles only a 64-bit hash of each key. Full keys are compared in the second, for
    rows whose hash repeats or that lack a part of the key; these are few in a sound table.
    """
    code = F.xxhash64(*key_cols)
    repeated = materialize(df.select(code.alias("code")).groupBy("code").count().where("count > 1").select("code"))
    complete = df.where(~any_null(key_cols)).select(*key_cols, code.alias("_code"))
    suspects = complete.join(repeated, complete["_code"] == repeated["code"], "left_semi").select(*key_cols)
    return key_violations(suspects.unionByName(df.where(any_null(key_cols)).select(*key_cols)), key_cols)


def count_key_violations(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Aggregate over ``key_violations`` rows: distinct values held by two or more rows,
    plus every row with a NULL key part."""
    duplicated = F.when(F.col("n") >= 2, F.lit(1)).otherwise(F.lit(0))
    null_rows = F.when(any_null(key_cols), F.col("n")).otherwise(F.lit(0))
    return F.coalesce(F.sum(duplicated + null_rows), F.lit(0)).cast("bigint")


def key_text(cols: Sequence[str]) -> Column:
    """Key parts as text joined by ``|``, NULL written as ``null``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL values of ``child.column`` with no parent row, each with its row count ``n``."""
    counted = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(parent_column).alias(column))
    return counted.join(parents, column, "left_anti")


def text_width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Columns with values longer than their declared width, counted in characters.

    One pass over ``df``. Columns: column_name, width, n_over (values too long) and
    max_length (the longest value). NULLs are never too long.
    """
    aggs = []
    for c, w in widths.items():
        length = F.char_length(F.col(c))
        aggs.append(F.count_if(length > w).alias(f"{c}__over"))
        aggs.append(F.max(length).alias(f"{c}__max"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(w).cast("int").alias("width"),
            F.col(f"{c}__over").alias("n_over"),
            F.col(f"{c}__max").cast("int").alias("max_length"),
        )
        for c, w in widths.items()
    ]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return long.where(F.col("n_over") > 0)
