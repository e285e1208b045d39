"""Keep a stored medal table up to date without counting the whole model again.

A delivery touches few athletes. Their medals are counted as they were and as they are now, and
the difference is added to the stored table, which has a row per committee code and games and is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.joins import materialize
from podium.operators.relational import medal_count_columns
from podium.plans.delivery import latest_medals, resolve_lines
from podium.plans.extend import added_rows
from podium.plans.scoped import scoped_medals
from podium.schema import MODEL_SCHEMAS
from podium.sources.store import Model, commit_tables, read_table, stored_folders

MEDAL_TABLE = "medal_table"
KEY = ["noc", "city", "year", "season"]
COUNTS = ["gold", "silver", "bronze"]


def count_medals(m: Model, athletes: DataFrame | None = None) -> DataFrame:
    """Medals per committee code and games, of some athletes or of all. Games that are equal in
    city, year and season are one."""
    if athletes is not None:
        own = {t: getattr(m, t).join(athletes, "athlete_id", "left_semi") for t in ("athlete_game", "athlete_event_medal")}
        m = m.replace(**own)
    medals = scoped_medals(m).join(m.games.select("game_id", "city", "year", "season"), "game_id")
    return medals.groupBy(*KEY).agg(*medal_count_columns())


def _ranked(table: DataFrame) -> DataFrame:
    games = Window.partitionBy("city", "year", "season").orderBy(*[F.col(c).desc() for c in COUNTS])
    return table.withColumn("rank", F.rank().over(games).cast("int"))


def changed_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Codes and games whose counts or rank differ between two medal tables. A code without
    medals at a games has counts of 0 and no rank there."""
    values = F.struct(*COUNTS, "rank")
    both = _ranked(old).select(*KEY, values.alias("old"), F.lit(None).alias("new")).unionByName(
        _ranked(new).select(*KEY, F.lit(None).alias("old"), values.alias("new"))
    )
    met = both.groupBy(*KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return met.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *KEY, *[F.coalesce(f"new.{c}", F.lit(0)).alias(c) for c in COUNTS], "new.rank",
        *[F.coalesce(f"old.{c}", F.lit(0)).alias(f"old_{c}") for c in COUNTS], F.col("old.rank").alias("old_rank"),
    )


def update_medal_table(spark: SparkSession, flat: DataFrame, store: str) -> DataFrame:
    """Take a delivery into the model under ``store`` and bring its medal table up to date.

    What the delivery names and the store lacks is added, then the latest medals of its lines are set. The
    tables and the medal table change in one step. Returns the codes and games whose counts or rank have
    changed; the same delivery again changes nothing. The first time, the medal table is counted in full.
    """
    before, flat = Model.read(spark, store), materialize(flat)
    added = added_rows(flat, before)
    added = {t: rows.select(*MODEL_SCHEMAS[t].names) for t, rows in added.items()}
    extended = before.replace(**{t: getattr(before, t).unionByName(rows) for t, rows in added.items()})

    pair = ["athlete_id", "event_id"]
    latest = latest_medals(resolve_lines(flat, extended)[0])
    same = extended.athlete_event_medal.select(*pair, F.struct("medal").alias("stored")).distinct()
    changed = latest.join(same, pair, "left").where(~F.col("stored").eqNullSafe(F.struct("medal"))).select(*pair, "medal")
    changed = materialize(changed)
    kept = extended.athlete_event_medal.join(changed.select(*pair), pair, "left_anti")
    after = extended.replace(athlete_event_medal=kept.select(*pair, "medal").unionByName(changed))

    touched = [rows.select("athlete_id") for rows in (added["athlete_game"], added["athlete_event_medal"], changed)]
    athletes = materialize(touched[0].union(touched[1]).union(touched[2]).distinct())
    known = MEDAL_TABLE in stored_folders(spark, store)
    old = read_table(spark, store, MEDAL_TABLE) if known else materialize(count_medals(before))
    gone = count_medals(before, athletes).select(*KEY, *[(-F.col(c)).alias(c) for c in COUNTS])
    parts = old.unionByName(gone).unionByName(count_medals(after, athletes))
    sums = parts.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in COUNTS])
    new = materialize(sums.where(F.greatest(*COUNTS) > 0))

    changes = materialize(changed_counts(old, new))
    results = {} if changed.isEmpty() else {"athlete_event_medal": after.athlete_event_medal}
    others = {t: rows for t, rows in added.items() if t not in results}
    renewed = {} if known and changes.isEmpty() else {MEDAL_TABLE: new}
    commit_tables(spark, store, results | renewed, others)
    return changes
