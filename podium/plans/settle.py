"""Load a delivery whose lines contradict each other.

Deliveries send the same result again with another medal, or an athlete with two spellings of
a name. Built as it is, such a delivery violates the model's keys. Here every value is settled
first: of all lines that speak of the same thing, the latest one that gives a value counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.cleaning import CLEAN_LINES_SQL, clean_lines
from podium.operators.joins import materialize
from podium.operators.keys import distinct_values, numbered_values
from podium.plans.normalise import build_model
from podium.plans.validation import validate_or_fail
from podium.schema import FLAT_TEXT_WIDTHS, MEDALS, NO_MEDAL
from podium.sources.store import write_model

EDITION = ["year", "season", "city"]
LINE_KEY = ["id", *EDITION, "sport", "event", "noc", "team"]
# What each value belongs to: all lines with the same key share one value.
SETTLED_BY = {
    "name": ["id"],
    "sex": ["id"],
    "age": ["id", *EDITION, "noc", "team"],
    "height": ["id", *EDITION, "noc", "team"],
    "weight": ["id", *EDITION, "noc", "team"],
    "medal": ["id", *EDITION, "sport", "event"],
}
SETTLED_COLUMNS = [
    "id", "name", "sex", "age", "height", "weight", "team", "noc", *EDITION, "sport", "event", "medal",
]


def loadable() -> Column:
    """Whether a cleaned line can be part of a model: it names everything its keys need, its medal
    is a known one or missing, and no text is longer than declared."""
    named = [F.col(c).isNotNull() for c in LINE_KEY]
    fits = [F.coalesce(F.char_length(c) <= width, F.lit(True)) for c, width in FLAT_TEXT_WIDTHS.items()]
    medal = F.col("medal").isNull() | F.col("medal").isin(*MEDALS, NO_MEDAL)
    return reduce(lambda a, b: a & b, [*named, *fits, medal])


def settle_lines(flat: DataFrame, staged: bool = False) -> DataFrame:
    """One row per distinct athlete, edition, sport, event and team of the loadable lines.

    Each value is the latest delivered one that is not null; of equally late ones the greatest. Events and teams
    are few, so numbers stand for their texts while lines are shuffled. Repeated lines are reduced to their latest
    delivery before any shuffle, and only then do an athlete's rows meet.

    ``staged``: ``flat`` holds loadable lines only and is staged already, so it is read as given.
    """
    event, team = [*EDITION, "sport", "event"], ["noc", "team"]
    lines = flat if staged else materialize(flat.where(loadable()).select(*SETTLED_COLUMNS, "delivered_at"))
    events, teams = distinct_values(lines, event, team)
    events, teams = numbered_values(events, event, "event_number"), numbered_values(teams, team, "team_number")
    events = materialize(events.join(numbered_values(events, EDITION, "edition_number"), EDITION))
    numbers = ["id", "event_number", "edition_number", "team_number"]
    rows = lines.join(events, event).join(teams, team).groupBy(*numbers, *SETTLED_BY).agg(F.max("delivered_at").alias("delivered_at"))
    keys = {("name", "sex"): ["id"], ("age", "height", "weight"): ["id", "edition_number", "team_number"], ("medal",): ["id", "event_number"]}
    for columns, key in keys.items():
        latest = {c: F.max(F.when(F.col(c).isNotNull(), F.struct("delivered_at", c))).over(Window.partitionBy(*key))[c] for c in columns}
        rows = rows.withColumns(latest)
    settled = rows.select("id", "event_number", "team_number", *SETTLED_BY).distinct()
    return settled.join(events, "event_number").join(teams, "team_number").select(*SETTLED_COLUMNS)


def sorted_out(raw: DataFrame) -> DataFrame:
    """Cleaned lines with ``loadable``, and as ``line`` what was delivered if they are not.

    As a column, the check reads the cleaned values; as a filter, Spark would clean them once more for it, in
    a method too long for Java to compile.
    """
    cleaned = clean_lines(raw.withColumn("line", F.struct(*raw.columns)), keep=("line",)).withColumn("loadable", loadable())
    return cleaned.select(*SETTLED_COLUMNS, "delivered_at", "loadable", F.when(~F.col("loadable"), F.col("line")).alias("line"))


def load_settled(spark: SparkSession, raw: DataFrame, store: str, quarantine: str, report: str) -> DataFrame:
    """Replace the model under ``store`` by the one of a settled delivery; returns the settled rows.

    Lines that cannot be loaded are written to ``quarantine`` as delivered. The new model is checked before readers see
    any of it: a violated key or width is written to ``report`` and raises an error, and the stored model stays
    as it was.
    """
    lines = materialize(sorted_out(raw))
    lines.where(~F.col("loadable")).select("line.*").write.mode("overwrite").parquet(quarantine)
    settled = materialize(settle_lines(lines.where("loadable").drop("loadable", "line"), staged=True))
    labelled = settled.withColumn("games", F.concat_ws(" ", "year", "season"))
    model = build_model(labelled)
    model = model.replace(**{t: materialize(getattr(model, t)) for t in ("athletes", "athlete_game", "athlete_event_medal")})
    validate_or_fail(labelled, report, model)
    write_model(model, store)
    return settled


def _settled_sql(column: str) -> str:
    key = ", ".join(SETTLED_BY[column])
    return f"first_value({column}) OVER (PARTITION BY {key} ORDER BY {column} IS NULL, delivered_at DESC, {column} DESC) AS {column}"


SETTLED_LINES_SQL = f"""
SELECT DISTINCT {', '.join(_settled_sql(c) if c in SETTLED_BY else c for c in SETTLED_COLUMNS)}
FROM ({CLEAN_LINES_SQL})
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in LINE_KEY)}
  AND {' AND '.join(f'coalesce(length({c}), 0) <= {width}' for c, width in FLAT_TEXT_WIDTHS.items())}
  AND coalesce(medal, 'Gold') IN ('Gold', 'Silver', 'Bronze', 'No medal')
"""
