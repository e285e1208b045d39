"""Streaming jobs over landing result files.

Files land in a folder over time. A stream reads them with the fixed text schema (no
inference), oldest first, cleans every line as the batch load does, and:

* ``start_ingest`` appends the cleaned lines to the flat table (file sink: exactly once
  across restarts, tracked in the checkpoint);
* ``start_medal_tally`` keeps a running medal count per committee code and edition;
* ``start_daily_counts`` keeps line and medal-line counts per UTC day and edition.

The two aggregations keep their state in the checkpoint and renew their (small)
result table after every micro-batch, so a re-run batch gives the same rows; ``read_counts`` always finds a
complete table. They
use no watermark on purpose: lines may land weeks late and must still count. Their
state holds one row per group (committee x edition, or day x edition), which grows
with the number of editions and days, not with the number of lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.cleaning import clean_lines
from podium.operators.relational import medal_count_columns
from podium.schema import CSV_TEXT_SCHEMA, MEDALS, RAW_LINE_SCHEMA
from podium.sources.delivery import csv_options
from podium.sources.store import commit_tables, read_table, remove_version

EDITION = ["year", "season", "city"]
COUNTS = "counts"


def read_landing(spark: SparkSession, landing: str, fmt: str = "csv", files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw text lines from the files landing in ``landing``.

    ``fmt="csv"``: delivery CSV files; the landing file and its modification time become
    ``src_file`` and ``delivered_at``. ``fmt="parquet"``: files already holding the text
    fields plus ``src_file`` and ``delivered_at``.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        raw = reader.schema(CSV_TEXT_SCHEMA).options(**csv_options()).csv(landing)
        return raw.select(
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_TEXT_SCHEMA.fieldNames()],
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
        )
    return reader.schema(RAW_LINE_SCHEMA).parquet(landing)


def start_ingest(
    lines: DataFrame, flat_sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append cleaned lines to the flat table at ``flat_sink``."""
    return (
        clean_lines(lines)
        .writeStream.format("parquet")
        .option("path", flat_sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def medal_tally(lines: DataFrame) -> DataFrame:
    """Medal counts per committee code and edition over cleaned lines (NULLs group)."""
    medal = F.col("medal")
    return (
        clean_lines(lines)
        .groupBy("noc", *EDITION)
        .agg(*medal_count_columns(), F.count_if(medal.isNull() | ~medal.isin(*MEDALS)).alias("other_lines"))
    )


def daily_counts(lines: DataFrame) -> DataFrame:
    """Lines and medal lines per UTC day of delivery and edition."""
    day = F.window("delivered_at", "1 day")
    medal_line = F.col("medal").isin(*MEDALS)
    return (
        clean_lines(lines)
        .groupBy(day.alias("day"), *EDITION)
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(medal_line).alias("medal_lines"))
        .select(F.col("day.start").alias("day_start"), *EDITION, "lines", "medal_lines")
    )


def _publish_to(folder: str) -> Callable[[DataFrame, int], None]:
    """Put each batch before readers of ``folder`` in one step. The version before the last one stays for
    readers that are still at it; older ones of this run are removed."""
    made: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        made.append(commit_tables(batch.sparkSession, folder, {COUNTS: batch}))
        if len(made) > 2:
            remove_version(batch.sparkSession, folder, made.pop(0))

    return publish


def _start_aggregate(agg: DataFrame, folder: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_publish_to(folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_medal_tally(lines: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the running medal tally in ``folder``, renewed after every micro-batch."""
    return _start_aggregate(medal_tally(lines), folder, checkpoint, trigger)


def start_daily_counts(lines: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-day delivery counts in ``folder``, renewed after every micro-batch."""
    return _start_aggregate(daily_counts(lines), folder, checkpoint, trigger)


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tally or counts as of the last finished micro-batch, also while the next one is written."""
    return read_table(spark, folder, COUNTS)
