"""Publish the fixed reports: each report over the stored model written to its own folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from podium.operators.parallel import run_concurrently
from podium.plans import reports
from podium.sources.store import Model

# The reports that take no caller value, in publishing order, with their literals.
FIXED_REPORTS = {
    "list_sports": reports.list_sports,
    "events_per_games": reports.events_per_games,
    "medalist_avg_age": reports.medalist_avg_age,
    "oldest_athletes": reports.oldest_athletes,
    "medal_table": reports.medal_table,
    "top_gold_medalists": reports.top_gold_medalists,
    "youngest_athletes": reports.youngest_athletes,
    "dual_season_medals": reports.dual_season_medals,
    "repeat_champions": reports.repeat_champions,
    "absent_teams": reports.absent_teams,
    # The sport profile of every sport at once, one row per sport.
    "sport_profile": reports.sport_profile_all,
}

PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def publish_reports(spark: SparkSession, model: Model, out: str) -> DataFrame:
    """Write each fixed report to ``out/<report_name>`` (replacing earlier output) and
    return each report's row count, read back from what was written.

    Sorted reports are written range-partitioned by their sort key, so the part files,
    read in name order, hold the rows in report order. The reports are independent
    jobs and are written concurrently.
    """
    def publish_one(name: str, report) -> int:
        path = f"{out.rstrip('/')}/{name}"
        report(model).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).count()

    counts = run_concurrently(
        {name: (lambda name=name, report=report: publish_one(name, report)) for name, report in FIXED_REPORTS.items()}
    )
    return spark.createDataFrame([(name, counts[name]) for name in FIXED_REPORTS], PUBLISHED_SCHEMA)
