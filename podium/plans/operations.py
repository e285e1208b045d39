"""The relational operations the reports are made of, each as a small query of its own.

Every function runs one operation (a projection, filter, join, aggregate, sort, set
difference or scalar function) on a fixed instance over the stored model or the
delivery, so each operation can be run, timed and checked alone. The reports compose
the same building blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.cleaning import CLEAN_LINES_SQL, text_to_integer
from podium.operators.keys import assign_ids, key_text, orphans
from podium.operators.relational import (
    single_value,
    flag_any,
    games_id,
    medal_count_columns,
    top_k,
)
from podium.plans.reports import FIRST_GAMES, SECOND_GAMES, default_athlete
from podium.schema import FOREIGN_KEYS, GOLD, NO_MEDAL, SUMMER, WINTER
from podium.sources.store import Model

EDITION = ["year", "season", "city"]


def project_alias(flat: DataFrame) -> DataFrame:
    """Delivery lines projected to athlete columns, ``id`` renamed ``athlete_id``."""
    return flat.select(F.col("id").alias("athlete_id"), "name", "sex")


PROJECT_ALIAS_SQL = f"SELECT id AS athlete_id, name, sex FROM ({CLEAN_LINES_SQL})"


def filter_equal_and(m: Model) -> DataFrame:
    """Gold results of female athletes: two equality tests joined by AND."""
    return (
        m.athlete_event_medal.join(m.athletes.select("athlete_id", "sex"), "athlete_id")
        .where((F.col("medal") == GOLD) & (F.col("sex") == "F"))
        .select("athlete_id", "event_id", "medal", "sex")
    )


FILTER_EQUAL_AND_SQL = """
SELECT r.athlete_id, r.event_id, r.medal, a.sex
FROM athlete_event_medal r JOIN athletes a ON a.athlete_id = r.athlete_id
WHERE r.medal = 'Gold' AND a.sex = 'F'
"""


def filter_not_equal(m: Model) -> DataFrame:
    """Results other than ``No medal``; an inequality also drops NULL medals."""
    return m.athlete_event_medal.where(F.col("medal") != NO_MEDAL)


FILTER_NOT_EQUAL_SQL = "SELECT * FROM athlete_event_medal WHERE medal != 'No medal'"


def filter_in_list(m: Model) -> DataFrame:
    """Games whose season is in a literal list."""
    return m.games.where(F.col("season").isin(SUMMER, WINTER))


FILTER_IN_LIST_SQL = "SELECT * FROM games WHERE season IN ('Summer', 'Winter')"


def filter_parameter(m: Model, athlete_id: int | None = None) -> DataFrame:
    """Participations of one athlete, the id passed as a parameter (a literal that
    reaches the Parquet scan)."""
    if athlete_id is None:
        athlete_id = default_athlete(m)
    return m.athlete_game.where(F.col("athlete_id") == F.lit(athlete_id).cast("bigint"))


FILTER_PARAMETER_SQL = """
SELECT * FROM athlete_game WHERE athlete_id = (
  SELECT athlete_id FROM athlete_event_medal GROUP BY athlete_id ORDER BY count(*) DESC, athlete_id LIMIT 1)
"""


def filter_extreme(m: Model) -> DataFrame:
    """Participations at the highest age, ties included."""
    top = m.athlete_game.agg(F.max("age").alias("age")).scalar()
    return m.athlete_game.where(F.col("age") == top)


FILTER_EXTREME_SQL = "SELECT * FROM athlete_game WHERE age = (SELECT max(age) FROM athlete_game)"


def filter_scalar_lookup(m: Model) -> DataFrame:
    """Participations at the one games row of (2012, London)."""
    return m.athlete_game.where(F.col("game_id") == games_id(m.games, *FIRST_GAMES))


FILTER_SCALAR_LOOKUP_SQL = """
SELECT * FROM athlete_game WHERE game_id = (SELECT game_id FROM games WHERE year = 2012 AND city = 'London')
"""


def cte_cohort(m: Model) -> DataFrame:
    """A named intermediate cohort: athletes at London 2012 with a Gold result anywhere."""
    golds = m.athlete_event_medal.where(F.col("medal") == GOLD).select("athlete_id").distinct()
    return (
        m.athlete_game.where(F.col("game_id") == games_id(m.games, *FIRST_GAMES))
        .select("athlete_id", "game_id")
        .join(golds, "athlete_id", "left_semi")
        .join(m.athletes.select("athlete_id", "name"), "athlete_id")
        .select("name", "athlete_id", "game_id")
        .distinct()
    )


def join_inner(m: Model) -> DataFrame:
    """Games joined to their events on one key."""
    return m.games.join(m.sport_events, "game_id").select(
        "game_id", "season", "city", "year", "event_id", "event_name", "sport_id"
    )


JOIN_INNER_SQL = """
SELECT g.game_id, g.season, g.city, g.year, e.event_id, e.event_name, e.sport_id
FROM games g JOIN sport_events e ON g.game_id = e.game_id
"""


def join_composite(flat: DataFrame, m: Model) -> DataFrame:
    """Delivery lines joined to stored games on the multi-column edition key."""
    return flat.join(m.games, EDITION).select("id", "event", "game_id", *EDITION)


JOIN_COMPOSITE_SQL = f"""
SELECT f.id, f.event, g.game_id, f.year, f.season, f.city
FROM ({CLEAN_LINES_SQL}) f JOIN games g ON f.year = g.year AND f.season = g.season AND f.city = g.city
"""


def join_multiway(m: Model) -> DataFrame:
    """A six-table chain: each participation with its team, athlete, games, and the
    athlete's results counted by colour (results reduced per athlete before the join, so
    no join in the chain multiplies rows)."""
    results = (
        m.athlete_event_medal.join(m.sport_events.select("event_id"), "event_id")
        .groupBy("athlete_id")
        .agg(F.count(F.lit(1)).alias("results"), *medal_count_columns())
    )
    return (
        m.athlete_game.join(m.noc.select("noc_id", "team"), "noc_id")
        .join(m.athletes.select("athlete_id", "name"), "athlete_id")
        .join(m.games.select("game_id", "season", "city", "year"), "game_id")
        .join(results, "athlete_id")
        .select("athlete_id", "name", "age", "team", "season", "city", "year", "results", "gold", "silver", "bronze")
    )


JOIN_MULTIWAY_SQL = """
WITH r AS (SELECT aem.athlete_id, count(*) AS results, count(*) FILTER (WHERE aem.medal = 'Gold') AS gold,
                  count(*) FILTER (WHERE aem.medal = 'Silver') AS silver,
                  count(*) FILTER (WHERE aem.medal = 'Bronze') AS bronze
           FROM athlete_event_medal aem JOIN sport_events e ON aem.event_id = e.event_id GROUP BY aem.athlete_id)
SELECT a.athlete_id, a.name, ag.age, n.team, g.season, g.city, g.year, r.results, r.gold, r.silver, r.bronze
FROM athlete_game ag JOIN noc n ON n.noc_id = ag.noc_id JOIN athletes a ON ag.athlete_id = a.athlete_id
JOIN games g ON ag.game_id = g.game_id JOIN r ON r.athlete_id = a.athlete_id
"""


def join_left(m: Model) -> DataFrame:
    """Every athlete, left-joined to their results, left-joined to the events."""
    return (
        m.athletes.select("athlete_id", "name")
        .join(m.athlete_event_medal.select("athlete_id", "event_id", "medal"), "athlete_id", "left")
        .join(m.sport_events.select("event_id", "event_name"), "event_id", "left")
        .select("athlete_id", "name", "event_id", "medal", "event_name")
    )


JOIN_LEFT_SQL = """
SELECT a.athlete_id, a.name, r.event_id, r.medal, e.event_name
FROM athletes a LEFT JOIN athlete_event_medal r ON a.athlete_id = r.athlete_id
LEFT JOIN sport_events e ON r.event_id = e.event_id
"""


def join_many_to_many(m: Model) -> DataFrame:
    """The fan-out of joining participations to results on the athlete alone: per
    participation, how many result rows the partial-key join pairs it with. Results are
    counted per athlete first, so the join is many-to-one and no pair is formed."""
    per_athlete = m.athlete_event_medal.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("paired_results"))
    return m.athlete_game.select("athlete_id", "game_id", "noc_id", "age").join(per_athlete, "athlete_id")


JOIN_MANY_TO_MANY_SQL = """
SELECT ag.athlete_id, ag.game_id, ag.noc_id, ag.age, count(*) AS paired_results
FROM athlete_game ag JOIN athlete_event_medal r ON ag.athlete_id = r.athlete_id
GROUP BY ag.athlete_id, ag.game_id, ag.noc_id, ag.age
"""


def join_semi(m: Model) -> DataFrame:
    """The London cohort, kept where the athlete has a Gold and attended Rio 2016 (EXISTS)."""
    rio = m.athlete_game.where(F.col("game_id") == games_id(m.games, *SECOND_GAMES)).select("athlete_id")
    golds = m.athlete_event_medal.where(F.col("medal") == GOLD).select("athlete_id")
    kept = cte_cohort(m).join(rio, "athlete_id", "left_semi").join(golds, "athlete_id", "left_semi")
    return kept.select("name", "athlete_id", "game_id")


def join_anti(m: Model) -> DataFrame:
    """The London cohort without any ``No medal`` result (NOT EXISTS on athlete and games)."""
    nones = (
        m.athlete_game.select("athlete_id", "game_id")
        .join(m.athlete_event_medal.where(F.col("medal") == NO_MEDAL).select("athlete_id"), "athlete_id", "left_semi")
    )
    kept = cte_cohort(m).join(nones, ["athlete_id", "game_id"], "left_anti")
    return kept.select("name", "athlete_id", "game_id")


def join_not_in(m: Model) -> DataFrame:
    """Teams with no participation at the 2014 games, with NOT IN semantics: a NULL among
    the excluded ids would empty the result."""
    at_2014 = m.athlete_game.where(F.col("game_id") == games_id(m.games, 2014)).select("noc_id").distinct()
    nulls = at_2014.agg(F.count_if(F.col("noc_id").isNull()).alias("nulls"))
    return m.noc.join(at_2014, "noc_id", "left_anti").where(single_value(nulls, "nulls") == 0).select(*m.noc.columns)


JOIN_NOT_IN_SQL = """
SELECT * FROM noc WHERE noc_id NOT IN (
  SELECT noc_id FROM athlete_game WHERE game_id = (SELECT game_id FROM games WHERE year = 2014))
"""


def join_correlated_lookup(flat: DataFrame, m: Model) -> DataFrame:
    """Delivery lines resolved to stored event ids through sport, edition and event name
    (ordinary joins in place of correlated lookups)."""
    return (
        flat.where(F.col("id").isNotNull())
        .join(m.sports.select(F.col("name").alias("sport"), "sport_id"), "sport")
        .join(m.games.select(*EDITION, "game_id"), EDITION)
        .join(m.sport_events.select(F.col("event_name").alias("event"), "sport_id", "game_id", "event_id"),
              ["event", "sport_id", "game_id"])
        .select("id", "event_id", "medal")
    )


def distinct_rows(flat: DataFrame) -> DataFrame:
    """Distinct (id, year, age, height, weight) of the delivery; NULLs compare equal."""
    return flat.select("id", "year", "age", "height", "weight").distinct()


DISTINCT_ROWS_SQL = f"SELECT DISTINCT id, year, age, height, weight FROM ({CLEAN_LINES_SQL})"


def group_count(m: Model) -> DataFrame:
    """Events with a sport per games: non-NULL values counted per group."""
    return m.sport_events.groupBy("game_id").agg(F.count("sport_id").alias("n"))


GROUP_COUNT_SQL = "SELECT game_id, count(sport_id) AS n FROM sport_events GROUP BY game_id"


def global_avg(m: Model) -> DataFrame:
    """Ungrouped means of height, weight and age (each skipping its NULLs), to 6 places."""
    return m.athlete_game.agg(*[F.round(F.avg(c), 6).alias(f"avg_{c}") for c in ("height", "weight", "age")])


GLOBAL_AVG_SQL = """
SELECT round(avg(height), 6) AS avg_height, round(avg(weight), 6) AS avg_weight, round(avg(age), 6) AS avg_age
FROM athlete_game
"""


def global_min_max(m: Model) -> DataFrame:
    """Ungrouped youngest and oldest age."""
    return m.athlete_game.agg(F.min("age").alias("min_age"), F.max("age").alias("max_age"))


GLOBAL_MIN_MAX_SQL = "SELECT min(age) AS min_age, max(age) AS max_age FROM athlete_game"


def conditional_count(m: Model) -> DataFrame:
    """Medal colours turned into count columns per athlete; absent colours count 0."""
    return m.athlete_event_medal.groupBy("athlete_id").agg(*medal_count_columns())


CONDITIONAL_COUNT_SQL = """
SELECT athlete_id, count(*) FILTER (WHERE medal = 'Gold') AS gold, count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze
FROM athlete_event_medal GROUP BY athlete_id
"""


def count_distinct(m: Model) -> DataFrame:
    """Distinct seasons per athlete over their participations."""
    return (
        m.athlete_game.select("athlete_id", "game_id")
        .join(m.games.select("game_id", "season"), "game_id")
        .groupBy("athlete_id")
        .agg(F.count_distinct("season").alias("n_seasons"))
    )


COUNT_DISTINCT_SQL = """
SELECT ag.athlete_id, count(DISTINCT g.season) AS n_seasons
FROM athlete_game ag JOIN games g ON ag.game_id = g.game_id GROUP BY ag.athlete_id
"""


def group_having(m: Model) -> DataFrame:
    """Athletes whose participations span both seasons (a filter on an aggregate)."""
    return (
        m.athlete_game.select("athlete_id", "game_id")
        .join(m.games.where(F.col("season").isin(SUMMER, WINTER)).select("game_id", "season"), "game_id")
        .groupBy("athlete_id")
        .agg(flag_any(F.col("season") == SUMMER).alias("s"), flag_any(F.col("season") == WINTER).alias("w"))
        .where(F.col("s") & F.col("w"))
        .select("athlete_id", F.lit(2).cast("bigint").alias("n_seasons"))
    )


def group_dependent_columns(m: Model) -> DataFrame:
    """Gold counts per athlete with the name the athlete id determines."""
    counts = m.athlete_event_medal.where(F.col("medal") == GOLD).groupBy("athlete_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(m.athletes.select("athlete_id", "name"), "athlete_id").select("athlete_id", "name", "n")


def sort_rows(m: Model) -> DataFrame:
    """Games sorted by year (NULLs first), then id."""
    return m.games.orderBy(F.col("year").asc_nulls_first(), "game_id")


SORT_ROWS_SQL = "SELECT * FROM games ORDER BY year NULLS FIRST, game_id"


def top_gold_athletes(m: Model, k: int = 10) -> DataFrame:
    """The ``k`` athletes with the most Gold results, ties broken by id."""
    counts = m.athlete_event_medal.where(F.col("medal") == GOLD).groupBy("athlete_id").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, "n", "athlete_id")


TOP_GOLD_ATHLETES_SQL = """
SELECT athlete_id, count(*) AS n FROM athlete_event_medal WHERE medal = 'Gold'
GROUP BY athlete_id ORDER BY n DESC, athlete_id LIMIT 10
"""


def surrogate_key(m: Model) -> DataFrame:
    """Editions of the stored games renumbered 1..N in (year, season, city) order."""
    editions = m.games.select("season", "city", "year").distinct()
    return assign_ids(editions, ["year", "season", "city"], "number")


SURROGATE_KEY_SQL = """
SELECT row_number() OVER (ORDER BY year NULLS FIRST, season NULLS FIRST, city NULLS FIRST) AS number, season, city, year
FROM (SELECT DISTINCT season, city, year FROM games)
"""


def check_foreign_key(m: Model) -> DataFrame:
    """Non-NULL child keys without a parent row, for every reference of the model."""
    parts = [
        orphans(getattr(m, child), col, getattr(m, parent), pcol).select(
            F.lit(f"{child}.{col}").alias("reference"), key_text([col]).alias("value"), "n"
        )
        for child, col, parent, pcol in FOREIGN_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS reference, CAST(c.{col} AS VARCHAR) AS value, count(*) AS n FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}) GROUP BY c.{col}"
    for child, col, parent, pcol in FOREIGN_KEYS
)


def blank_to_null(raw: DataFrame) -> DataFrame:
    """Empty age, weight and year text becomes NULL (text kept otherwise)."""
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("age", "weight", "year")])


BLANK_TO_NULL_SQL = "SELECT nullif(age, '') AS age, nullif(weight, '') AS weight, nullif(year, '') AS year FROM result_lines"


def case_when(raw: DataFrame) -> DataFrame:
    """Height text: empty or ``N`` becomes NULL (a searched CASE with OR)."""
    h = F.col("height")
    return raw.select(F.when((h == "") | (h == "N"), F.lit(None)).otherwise(h).alias("height"))


CASE_WHEN_SQL = "SELECT CASE WHEN height = '' OR height = 'N' THEN NULL ELSE height END AS height FROM result_lines"


def text_to_int(raw: DataFrame) -> DataFrame:
    """Delivered number text to integers, rounded half away from zero; junk becomes NULL."""
    return raw.select(
        *[text_to_integer(F.col(c), "bigint" if c == "id" else "int").alias(c) for c in ("id", "age", "height", "weight", "year")]
    )


TEXT_TO_INT_SQL = f"SELECT id, age, height, weight, year FROM ({CLEAN_LINES_SQL})"


def table_scan(m: Model) -> DataFrame:
    """Every row and column of a stored table (the participations)."""
    return m.athlete_game


TABLE_SCAN_SQL = "SELECT * FROM athlete_game"
