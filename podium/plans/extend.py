"""Add to a stored model what a delivery names and the store lacks.

Rows are compared by natural key, never by generated id: a committee team by its two texts,
an edition by year, season and city, an event by its name, sport and edition, participations
and results by athlete and the keys of what they refer to. NULLs are equal. A store may hold
one natural key under several ids; the smallest stands for all of them.

Facts meet the reference tables as small staged lookups and are compared as narrow id rows,
so delivered text is never shuffled against the stored facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.joins import materialize
from podium.operators.keys import assign_ids
from podium.plans.delivery import EDITION
from podium.schema import FOREIGN_KEYS, MODEL_SCHEMAS, MODEL_TABLES
from podium.sources.store import Model, commit_tables


def _next_id(m: Model, table: str, id_col: str) -> int:
    """An id above all stored ones, also above those that only other tables still refer to."""
    users = [(child, column) for child, column, parent, _ in FOREIGN_KEYS if parent == table]
    highest = [getattr(m, t).agg(F.max(c)).first()[0] or 0 for t, c in [(table, id_col), *users]]
    return max(0, *highest) + 1


def _missing(built: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``built`` whose key no row of ``stored`` has, NULLs equal."""
    known = stored.select(*[F.col(c).alias(f"_known_{c}") for c in key]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in key]
    return built.join(known, same, "left_anti")


def _new_references(m: Model, table: str, built: DataFrame, id_col: str, stored: DataFrame | None = None) -> DataFrame:
    """Rows of ``built`` that the store lacks, numbered after the stored ones."""
    key = built.columns
    added = assign_ids(_missing(built, getattr(m, table) if stored is None else stored, key), key, id_col)
    first = _next_id(m, table, id_col)
    return materialize(added.withColumn(id_col, F.col(id_col) + F.lit(first - 1)).select(*MODEL_SCHEMAS[table].names))


def _same(table: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """``table`` with ``same``, the smallest id that has the row's key."""
    return materialize(table.withColumn("same", F.min(id_col).over(Window.partitionBy(*key))))


def _standing(table: DataFrame, id_col: str, **columns: str) -> DataFrame:
    """One row per key of a table from ``_same``, to find ids by; columns renamed as given."""
    return table.where(F.col("same") == F.col(id_col)).drop("same").withColumnsRenamed(columns)


def _latest(lines: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key with the values of its latest line, and whether its lines disagree."""
    given = F.struct(*values)
    grouped = lines.groupBy(*key).agg(
        F.max(F.struct("delivered_at", given.alias("given"))).alias("latest"), F.min(given).alias("low"), F.max(given).alias("high")
    )
    return grouped.select(*key, "latest.given.*", (~F.col("low").eqNullSafe(F.col("high"))).alias("conflict"))


def added_rows(flat: DataFrame, m: Model) -> dict[str, DataFrame]:
    """Per table, the rows that ``flat``, which is read many times, adds to the model, staged. Those of ``athletes``,
    ``athlete_game`` and ``athlete_event_medal`` carry ``conflict``: whether the delivery
    gave several values for the row; the latest line's are taken."""
    with_id = flat.where(F.col("id").isNotNull()).withColumnRenamed("id", "athlete_id")
    added = {
        "noc": _new_references(m, "noc", flat.select("noc", "team").distinct(), "noc_id"),
        "games": _new_references(m, "games", flat.select(*EDITION).distinct(), "game_id"),
        "sports": _new_references(m, "sports", flat.select(F.col("sport").alias("name")).distinct(), "sport_id"),
    }
    noc, games, sports = (
        _same(getattr(m, t).unionByName(added[t]), key, id_col)
        for t, key, id_col in [("noc", ["noc", "team"], "noc_id"), ("games", EDITION, "game_id"), ("sports", ["name"], "sport_id")]
    )
    game_ids, sport_ids = _standing(games, "game_id"), _standing(sports, "sport_id", name="sport")

    def stands_for(rows: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
        same = table.select(id_col, F.col("same").alias("_same"))
        return rows.join(same, id_col, "left").withColumn(id_col, F.col("_same")).drop("_same")

    event_key = ["event_name", "sport_id", "game_id"]
    stored_events = stands_for(stands_for(m.sport_events, games, "game_id"), sports, "sport_id")
    built_events = (
        flat.select(F.col("event").alias("event_name"), "sport", *EDITION).distinct()
        .join(sport_ids, "sport").join(game_ids, EDITION).select(*event_key)
    )
    added["sport_events"] = _new_references(m, "sport_events", built_events, "event_id", stored_events)
    events = _same(stored_events.unionByName(added["sport_events"]), event_key, "event_id")

    people = _latest(with_id, ["athlete_id"], ["name", "sex"])
    added["athletes"] = materialize(people.join(m.athletes.select("athlete_id"), "athlete_id", "left_anti"))

    entry_key = ["athlete_id", "game_id", "noc_id"]
    entries = with_id.join(game_ids, EDITION).join(_standing(noc, "noc_id"), ["noc", "team"])
    stored_entries = stands_for(stands_for(m.athlete_game.select(*entry_key), games, "game_id"), noc, "noc_id")
    added["athlete_game"] = materialize(
        _latest(entries, entry_key, ["age", "height", "weight"]).join(stored_entries, entry_key, "left_anti")
    )

    result_key = ["athlete_id", "event_id"]
    results = (
        with_id.withColumnRenamed("event", "event_name")
        .join(sport_ids, "sport").join(game_ids, EDITION).join(_standing(events, "event_id"), event_key)
    )
    stored_results = stands_for(m.athlete_event_medal.select(*result_key), events, "event_id")
    added["athlete_event_medal"] = materialize(
        _latest(results, result_key, ["medal"]).join(stored_results, result_key, "left_anti")
    )
    return added


def extend_model(spark: SparkSession, flat: DataFrame, store: str) -> DataFrame:
    """Append what ``flat`` adds to the model stored under ``store``; stored rows and ids stay.

    All tables change at once, and a rerun adds only what is still missing. Returns (table_name, stored,
    added, conflicts), a row per table: its rows before, the rows added, and how many of those
    had several values in the delivery.
    """
    m = Model.read(spark, store)
    added = added_rows(materialize(flat), m)

    def summary(table: str) -> tuple[str, int, int, int]:
        conflict: Column = F.col("conflict") if "conflict" in added[table].columns else F.lit(False)
        rows, conflicts = added[table].agg(F.count(F.lit(1)), F.count_if(conflict)).first()
        return table, getattr(m, table).count(), rows, conflicts

    counts = [summary(t) for t in MODEL_TABLES]
    commit_tables(spark, store, added={t: added[t].select(*MODEL_SCHEMAS[t].names) for t in MODEL_TABLES})
    return spark.createDataFrame(counts, "table_name string, stored bigint, added bigint, conflicts bigint")
