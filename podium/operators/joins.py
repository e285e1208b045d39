"""Joins of a large table to a lookup derived from data.

Lookups such as "first delivery time per edition" or "committee-team ids built from
this delivery" have few keys, and one key may carry a large share of the big side.
Hash-shuffling the big side on such keys would send a whole edition or committee to
one task. So the lookup is staged as Parquet in the shared checkpoint folder: Spark then
plans with its real size and broadcasts it below ``spark.sql.autoBroadcastJoinThreshold``,
and otherwise uses a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from podium.session import checkpoint_root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, removed when the application ends."""
    folder = f"{checkpoint_root(spark)}/{name}-{uuid4()}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and continue from there.

    Cuts lineage: later steps, and retries after a lost executor, read the files. Spark
    knows their size, so joins with a small staged table are broadcast by its own
    threshold.
    """
    folder = f"{scratch_folder(df.sparkSession, 'staged')}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``big`` to a data-derived ``lookup`` on ``on``, staged so that Spark knows its size.

    With ``null_safe`` the keys match NULL to NULL, and the lookup's copies of the key
    columns are dropped from the result.
    """
    small = materialize(lookup)
    if not null_safe:
        return big.join(small, list(on), how)
    renamed = small
    for k in on:
        renamed = renamed.withColumnRenamed(k, f"__lookup_{k}")
    cond = None
    for k in on:
        c = big[k].eqNullSafe(renamed[f"__lookup_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"__lookup_{k}" for k in on])
