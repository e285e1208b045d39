"""The stored model as result CSV files in the layout in which deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.cleaning import null_token_to_null
from podium.schema import CSV_FIELDS, FLAT_SCHEMA, NUMBER_FIELDS
from podium.sources.store import Model

EXPORT_SCHEMA = T.StructType([FLAT_SCHEMA[f] for f in CSV_FIELDS])
CSV_FORMAT = {
    "header": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def result_rows(m: Model) -> DataFrame:
    """Every result with each participation of its athlete at the event's games, or with none.

    Parent rows that are missing give NULLs; no result is lost.
    """
    events = m.sport_events.select("event_id", F.col("event_name").alias("event"), "sport_id", "game_id")
    return (
        m.athlete_event_medal.join(events, "event_id", "left")
        .join(m.athlete_game, ["athlete_id", "game_id"], "left")
        .join(m.athletes, "athlete_id", "left")
        .join(m.noc, "noc_id", "left")
        .join(m.games, "game_id", "left")
        .join(m.sports.select("sport_id", F.col("name").alias("sport")), "sport_id", "left")
        .withColumn("id", F.col("athlete_id"))
        .withColumn("games", F.concat(F.col("year").cast("string"), F.lit(" "), F.col("season")))
        .select(*CSV_FIELDS)
    )


def write_result_csv(rows: DataFrame, folder: str) -> None:
    """Write result rows as CSV files with a header line each, replacing an earlier export in
    ``folder``. Fields are quoted, quotes in them are doubled, NULL is ``\\N``."""
    rows.write.mode("overwrite").options(**CSV_FORMAT, quoteAll="true", emptyValue="").csv(folder)


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of exported files with their types; text is as it was stored, to the byte,
    except that a text ``\\N`` or ``NULL`` reads as NULL."""
    rows = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**CSV_FORMAT, multiLine="true", mode="FAILFAST")
        .csv(folder)
    )
    return rows.select(*[F.col(f) if f in NUMBER_FIELDS else null_token_to_null(F.col(f)).alias(f) for f in CSV_FIELDS])
