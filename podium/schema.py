"""Schemas, table names, declared text widths and medal values of the results model.

The model has one staging table of flat result lines and seven normalised tables:
four small reference tables (committee teams, editions, sports, events) and three
fact tables (athletes, participations, results).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Medal values as they appear in results; "No medal" marks an entry without a medal.
GOLD = "Gold"
SILVER = "Silver"
BRONZE = "Bronze"
NO_MEDAL = "No medal"
MEDALS = (GOLD, SILVER, BRONZE)

# Text tokens that a delivery uses for a missing value.
NULL_TOKENS = ("\\N", "NULL")

SUMMER = "Summer"
WINTER = "Winter"

# The fifteen CSV fields of a delivery line, in file order.
CSV_FIELDS = (
    "id", "name", "sex", "age", "height", "weight", "team", "noc", "games",
    "year", "season", "city", "sport", "event", "medal",
)
NUMBER_FIELDS = ("id", "age", "height", "weight", "year")
TEXT_FIELDS = tuple(f for f in CSV_FIELDS if f not in NUMBER_FIELDS)

# Declared widths, in characters, of the text columns of the flat table.
FLAT_TEXT_WIDTHS = {
    "name": 128, "sex": 64, "team": 64, "noc": 64, "games": 128,
    "season": 128, "city": 64, "sport": 64, "event": 128, "medal": 64,
}

# Delivery lines as they land: every CSV field is text, plus the landing metadata.
RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in CSV_FIELDS]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

# The fifteen CSV fields alone, as a delivery file is read.
CSV_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CSV_FIELDS])

_INT_FIELDS = {"age", "height", "weight", "year"}

# Cleaned ("flat") lines: typed numbers, text kept as delivered.
FLAT_SCHEMA = T.StructType(
    [
        T.StructField(
            f,
            T.LongType() if f == "id" else T.IntegerType() if f in _INT_FIELDS else T.StringType(),
        )
        for f in CSV_FIELDS
    ]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

L, I, S = T.LongType(), T.IntegerType(), T.StringType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


MODEL_SCHEMAS: dict[str, T.StructType] = {
    "noc": _struct(("noc_id", L), ("noc", S), ("team", S)),
    "athletes": _struct(("athlete_id", L), ("name", S), ("sex", S)),
    "games": _struct(("game_id", L), ("season", S), ("city", S), ("year", I)),
    "sports": _struct(("sport_id", L), ("name", S)),
    "sport_events": _struct(("event_id", L), ("event_name", S), ("sport_id", L), ("game_id", L)),
    "athlete_game": _struct(
        ("athlete_id", L), ("game_id", L), ("age", I), ("height", I), ("weight", I), ("noc_id", L)
    ),
    "athlete_event_medal": _struct(("athlete_id", L), ("event_id", L), ("medal", S)),
}

MODEL_TABLES = tuple(MODEL_SCHEMAS)

# Primary key of each normalised table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "noc": ("noc_id",),
    "athletes": ("athlete_id",),
    "games": ("game_id",),
    "sports": ("sport_id",),
    "sport_events": ("event_id",),
    "athlete_game": ("athlete_id", "game_id", "noc_id"),
    "athlete_event_medal": ("athlete_id", "event_id"),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("sport_events", "sport_id", "sports", "sport_id"),
    ("sport_events", "game_id", "games", "game_id"),
    ("athlete_game", "athlete_id", "athletes", "athlete_id"),
    ("athlete_game", "game_id", "games", "game_id"),
    ("athlete_game", "noc_id", "noc", "noc_id"),
    ("athlete_event_medal", "athlete_id", "athletes", "athlete_id"),
    ("athlete_event_medal", "event_id", "sport_events", "event_id"),
)

# Natural key of one result in the flat lines.
RESULT_NATURAL_KEY = ("id", "year", "season", "city", "sport", "event")
