"""The athlete-keyed tables in buckets, so that joins by athlete need no shuffle.

Most reports join participations and results by athlete. Stored in the same number of buckets
by athlete id, sorted within, both sides of such a join already lie where it needs them. A session has to
know that files are bucketed; ``bucketed_model`` tells it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from podium.schema import MODEL_SCHEMAS
from podium.sources.store import Model

BUCKETED = ("athletes", "athlete_game", "athlete_event_medal")
KEY = "athlete_id"


def _folder(root: str, table: str, buckets: int) -> str:
    """The number of buckets is part of the path, since reading with another one would lose rows."""
    return f"{root.rstrip('/')}/by-athlete-{buckets}/{table}.parquet"


def store_in_buckets(model: Model, root: str, buckets: int) -> None:
    """Write the athlete-keyed tables under ``root`` in ``buckets`` buckets, replacing earlier ones of that number.

    A bucket should fit a task: about one per 128 MB of the largest table. Rows are first brought together by
    bucket, so each bucket is one file.
    """
    for table in BUCKETED:
        rows, name = getattr(model, table), f"bucketed_{uuid4().hex}"
        writer = rows.repartition(buckets, KEY).write.format("parquet").mode("overwrite")
        writer.bucketBy(buckets, KEY).sortBy(KEY).option("path", _folder(root, table, buckets)).saveAsTable(name)
        rows.sparkSession.sql(f"DROP TABLE {name}")  # the files stay


def bucketed_table(spark: SparkSession, root: str, table: str, buckets: int) -> DataFrame:
    name = f"{table}_{uuid4().hex}"
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in MODEL_SCHEMAS[table])
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS "
        f"LOCATION '{_folder(root, table, buckets)}'"
    )
    return spark.table(name)


def bucketed_model(model: Model, root: str, buckets: int) -> Model:
    """``model`` with its athlete-keyed tables read from the buckets under ``root``, in any session."""
    spark = model.noc.sparkSession
    return model.replace(**{table: bucketed_table(spark, root, table, buckets) for table in BUCKETED})
