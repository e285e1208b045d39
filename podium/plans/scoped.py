"""Per-edition readings of the reports: each result counted at the games where it was won.

A scoped result is a result joined to its event, then matched to the athlete's
participation at the event's games (see ``podium.operators.scoped``). These reports
answer the questions the fixed reports are titled with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.display import rounded_mean
from podium.operators.relational import (
    career_order,
    flag_any,
    games_id,
    is_medal,
    is_not_no_medal,
    medal_count_columns,
    single_value,
)
from podium.operators.scoped import scoped_results
from podium.plans.reports import FIRST_GAMES, SECOND_GAMES, default_athlete, default_sport
from podium.schema import BRONZE, GOLD, NO_MEDAL, SUMMER, WINTER
from podium.sources.store import Model

# Scoped result as DuckDB SQL, shared by the statements below.
_SCOPED_SQL = """
    SELECT r.athlete_id, r.event_id, r.medal, e.game_id, e.sport_id, e.event_name,
           ag.noc_id, ag.age, ag.height, ag.weight
    FROM athlete_event_medal r
    JOIN sport_events e ON r.event_id = e.event_id
    JOIN athlete_game ag ON ag.athlete_id = r.athlete_id AND ag.game_id = e.game_id"""


def _rounded_sql(total: str, count: str) -> str:
    return (
        f"CASE WHEN {count} > 0 THEN CAST(((20 * CAST({total} AS BIGINT) + {count}) "
        f"// (2 * {count})) AS DOUBLE) / 10 END"
    )


def athlete_career_scoped(m: Model, athlete_id: int | None = None) -> DataFrame:
    """One athlete's results, each under the games (and team) where it was won."""
    if athlete_id is None:
        athlete_id = default_athlete(m)
    aid = F.lit(athlete_id).cast("bigint")
    mm = m.replace(
        athlete_event_medal=m.athlete_event_medal.where(F.col("athlete_id") == aid),
        athlete_game=m.athlete_game.where(F.col("athlete_id") == aid),
    )
    rows = (
        scoped_results(mm, ("event_name",))
        .join(m.athletes.select("athlete_id", "name"), "athlete_id")
        .join(m.noc.select("noc_id", "team"), "noc_id")
        .join(m.games.select("game_id", "season", "city", "year"), "game_id")
        .select("name", "age", "height", "weight", "team", "season", "city", "year", "medal", "event_name")
    )
    return career_order(rows.distinct())


ATHLETE_CAREER_SCOPED_SQL = f"""
WITH s AS ({_SCOPED_SQL})
SELECT DISTINCT a.name, s.age, s.height, s.weight, n.team, g.season, g.city, g.year, s.medal, s.event_name
FROM s
JOIN athletes a ON a.athlete_id = s.athlete_id
JOIN noc n ON n.noc_id = s.noc_id
JOIN games g ON g.game_id = s.game_id
WHERE s.athlete_id = (SELECT athlete_id FROM athlete_event_medal
                      GROUP BY athlete_id ORDER BY count(*) DESC, athlete_id LIMIT 1)
ORDER BY s.age NULLS FIRST,
         CASE WHEN s.medal = 'Gold' THEN 1 WHEN s.medal = 'Silver' THEN 2 ELSE 3 END,
         s.medal NULLS FIRST
"""


def medalist_avg_age_scoped(m: Model) -> DataFrame:
    """Mean age of medal winners: each athlete's age once per games at which they won a medal."""
    winners = (
        scoped_results(m)
        .where(is_not_no_medal(F.col("medal")))
        .select("athlete_id", "game_id", "age")
        .distinct()
    )
    totals = winners.agg(F.sum("age").alias("s"), F.count("age").alias("n"))
    return totals.select(rounded_mean(F.col("s"), F.col("n")).alias("age"))


MEDALIST_AVG_AGE_SCOPED_SQL = f"""
SELECT {_rounded_sql('sum(age)', 'count(age)')} AS age FROM (
  SELECT DISTINCT athlete_id, game_id, age FROM ({_SCOPED_SQL})
  WHERE medal IS NOT NULL AND medal != 'No medal')
"""


def oldest_athletes_scoped(m: Model) -> DataFrame:
    """Participations at the highest recorded age, each with the events of that same games."""
    oldest = single_value(m.athlete_game.agg(F.max("age").alias("age")), "age")
    parts = (
        m.athlete_game.where(F.col("age") == oldest)
        .select("athlete_id", "game_id", "age", "height")
        .join(m.athletes.select("athlete_id", "name", "sex"), "athlete_id")
    )
    events = m.athlete_event_medal.select("athlete_id", "event_id").join(
        m.sport_events.select("event_id", "game_id", "event_name"), "event_id"
    )
    return (
        parts.join(events, ["athlete_id", "game_id"], "left")
        .select("athlete_id", "name", "sex", "age", "height", "event_name")
        .distinct()
    )


OLDEST_ATHLETES_SCOPED_SQL = """
SELECT DISTINCT a.athlete_id, a.name, a.sex, ag.age, ag.height, e.event_name
FROM athlete_game ag
JOIN athletes a ON a.athlete_id = ag.athlete_id
LEFT JOIN (SELECT r.athlete_id, e.game_id, e.event_name
           FROM athlete_event_medal r JOIN sport_events e ON r.event_id = e.event_id) e
  ON e.athlete_id = ag.athlete_id AND e.game_id = ag.game_id
WHERE ag.age = (SELECT max(age) FROM athlete_game)
"""


def scoped_medals(m: Model) -> DataFrame:
    """Distinct (noc code, athlete, event, games, medal) of scoped Gold/Silver/Bronze results,
    the team's code taken from the participation."""
    medals = scoped_results(m).where(is_medal(F.col("medal"))).select("athlete_id", "event_id", "game_id", "noc_id", "medal")
    return (
        medals.join(m.noc.select("noc_id", "noc"), "noc_id")
        .select("noc", "athlete_id", "event_id", "game_id", "medal")
        .distinct()
    )


def _scoped_medal_counts(m: Model) -> DataFrame:
    counts = scoped_medals(m).groupBy("noc", "game_id").agg(*medal_count_columns())
    return counts.join(m.games.select("game_id", "city", "year", "season"), "game_id")


def medal_table_scoped(m: Model) -> DataFrame:
    """Medals per committee code and games, each athlete's medal in each event counted once."""
    return (
        _scoped_medal_counts(m)
        .select("noc", "city", "year", "season", "gold", "silver", "bronze",
                (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"))
        .orderBy(F.col("total").desc())
    )


_SCOPED_MEDALS_SQL = f"""
    SELECT DISTINCT n.noc, s.athlete_id, s.event_id, s.game_id, s.medal
    FROM ({_SCOPED_SQL}) s JOIN noc n ON n.noc_id = s.noc_id
    WHERE s.medal IN ('Gold', 'Silver', 'Bronze')"""

MEDAL_TABLE_SCOPED_SQL = f"""
SELECT x.noc, g.city, g.year, g.season,
       count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
       count(*) AS total
FROM ({_SCOPED_MEDALS_SQL}) x JOIN games g ON g.game_id = x.game_id
GROUP BY x.noc, x.game_id, g.city, g.year, g.season
ORDER BY total DESC
"""


def medal_table_overall(m: Model) -> DataFrame:
    """Medals per committee code over all games, each athlete's medal in each event once."""
    counts = scoped_medals(m).groupBy("noc").agg(*medal_count_columns())
    return counts.select(
        "noc", "gold", "silver", "bronze",
        (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"),
    ).orderBy(F.col("total").desc())


MEDAL_TABLE_OVERALL_SQL = f"""
SELECT noc,
       count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
       count(*) AS total
FROM ({_SCOPED_MEDALS_SQL})
GROUP BY noc
ORDER BY total DESC
"""


def committee_medal_ranking(m: Model) -> DataFrame:
    """Rank committee codes within each games by golds, then silvers, then bronzes.

    Codes equal in all three share a rank and the next rank skips. The window runs over
    the per-(code, games) counts, a table no larger than codes times editions.
    """
    table = _scoped_medal_counts(m)
    w = Window.partitionBy("game_id").orderBy(
        F.col("gold").desc(), F.col("silver").desc(), F.col("bronze").desc()
    )
    return table.select(
        "noc", "city", "year", "season", "gold", "silver", "bronze", F.rank().over(w).cast("int").alias("rank")
    )


COMMITTEE_MEDAL_RANKING_SQL = f"""
SELECT noc, city, year, season, gold, silver, bronze,
       CAST(rank() OVER (PARTITION BY city, year, season
                         ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank
FROM ({MEDAL_TABLE_SCOPED_SQL})
"""


def sport_profile_scoped(m: Model, sport_id: int | None = None) -> DataFrame:
    """Mean height, weight and age of the athletes who competed in the sport, once per games."""
    if sport_id is None:
        sport_id = default_sport(m)
    sid = F.lit(sport_id).cast("bigint")
    mm = m.replace(sport_events=m.sport_events.where(F.col("sport_id") == sid))
    athletes = scoped_results(mm).select("athlete_id", "game_id", "height", "weight", "age").distinct()
    means = athletes.agg(
        *[rounded_mean(F.coalesce(F.sum(c), F.lit(0)), F.count(c)).alias(f"avg_{c}") for c in ("height", "weight", "age")]
    )
    name = single_value(m.sports.where(F.col("sport_id") == sid).agg(F.max("name").alias("name")), "name")
    return means.select(name.alias("name"), "avg_height", "avg_weight", "avg_age")


SPORT_PROFILE_SCOPED_SQL = f"""
WITH sid AS (SELECT min(sport_id) AS sport_id FROM sports),
d AS (SELECT DISTINCT athlete_id, game_id, height, weight, age FROM ({_SCOPED_SQL})
      WHERE sport_id = (SELECT sport_id FROM sid))
SELECT (SELECT max(name) FROM sports WHERE sport_id = (SELECT sport_id FROM sid)) AS name,
       {_rounded_sql('sum(height)', 'count(height)')} AS avg_height,
       {_rounded_sql('sum(weight)', 'count(weight)')} AS avg_weight,
       {_rounded_sql('sum(age)', 'count(age)')} AS avg_age
FROM d
"""


def _medal_at(m: Model, first: tuple[int, str], second: tuple[int, str]) -> DataFrame:
    """Per athlete, scoped results at the two games only, with the games tagged 1 or 2."""
    g1 = games_id(m.games, *first)
    g2 = games_id(m.games, *second)
    results = scoped_results(m).where((F.col("game_id") == g1) | (F.col("game_id") == g2))
    return results.select(
        "athlete_id", "medal", F.when(F.col("game_id") == g1, 1).otherwise(2).alias("which")
    )


def repeat_champions_scoped(
    m: Model, first: tuple[int, str] = FIRST_GAMES, second: tuple[int, str] = SECOND_GAMES
) -> DataFrame:
    """Athletes with Gold at both games and no ``No medal`` result at the first."""
    flags = (
        _medal_at(m, first, second)
        .groupBy("athlete_id")
        .agg(
            flag_any((F.col("which") == 1) & (F.col("medal") == GOLD)).alias("gold1"),
            flag_any((F.col("which") == 2) & (F.col("medal") == GOLD)).alias("gold2"),
            flag_any((F.col("which") == 1) & (F.col("medal") == NO_MEDAL)).alias("none1"),
        )
        .where(F.col("gold1") & F.col("gold2") & ~F.col("none1"))
    )
    return m.athletes.select("athlete_id", "name").join(flags, "athlete_id", "left_semi")


def _games_sql(year: int, city: str) -> str:
    return f"(SELECT game_id FROM games WHERE year = {year} AND city = '{city}')"


REPEAT_CHAMPIONS_SCOPED_SQL = f"""
WITH s AS ({_SCOPED_SQL})
SELECT a.athlete_id, a.name FROM athletes a
WHERE EXISTS (SELECT 1 FROM s WHERE s.athlete_id = a.athlete_id AND s.game_id = {_games_sql(*FIRST_GAMES)} AND s.medal = 'Gold')
  AND EXISTS (SELECT 1 FROM s WHERE s.athlete_id = a.athlete_id AND s.game_id = {_games_sql(*SECOND_GAMES)} AND s.medal = 'Gold')
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.athlete_id = a.athlete_id AND s.game_id = {_games_sql(*FIRST_GAMES)} AND s.medal = 'No medal')
"""


def medal_progression(
    m: Model,
    first: tuple[int, str] = FIRST_GAMES,
    second: tuple[int, str] = SECOND_GAMES,
    first_medal: str = BRONZE,
    second_medal: str = GOLD,
) -> DataFrame:
    """Athletes with ``first_medal`` at the first games and ``second_medal`` at the second."""
    flags = (
        _medal_at(m, first, second)
        .groupBy("athlete_id")
        .agg(
            flag_any((F.col("which") == 1) & (F.col("medal") == first_medal)).alias("m1"),
            flag_any((F.col("which") == 2) & (F.col("medal") == second_medal)).alias("m2"),
        )
        .where(F.col("m1") & F.col("m2"))
    )
    return m.athletes.select("athlete_id", "name").join(flags, "athlete_id", "left_semi")


MEDAL_PROGRESSION_SQL = f"""
WITH s AS ({_SCOPED_SQL})
SELECT a.athlete_id, a.name FROM athletes a
WHERE EXISTS (SELECT 1 FROM s WHERE s.athlete_id = a.athlete_id AND s.game_id = {_games_sql(*FIRST_GAMES)} AND s.medal = 'Bronze')
  AND EXISTS (SELECT 1 FROM s WHERE s.athlete_id = a.athlete_id AND s.game_id = {_games_sql(*SECOND_GAMES)} AND s.medal = 'Gold')
"""


def two_season_medalists(m: Model) -> DataFrame:
    """Every medal of athletes who won a medal at Summer games and one at Winter games."""
    medals = (
        m.athlete_event_medal.where(is_medal(F.col("medal")))
        .select("athlete_id", "event_id", "medal")
        .join(m.sport_events.select("event_id", "event_name", "game_id"), "event_id")
        .join(m.games.select("game_id", "season", "city", "year"), "game_id")
    )
    cohort = (
        medals.groupBy("athlete_id")
        .agg(flag_any(F.col("season") == SUMMER).alias("s"), flag_any(F.col("season") == WINTER).alias("w"))
        .where(F.col("s") & F.col("w"))
        .select("athlete_id")
    )
    return (
        medals.join(cohort, "athlete_id", "left_semi")
        .join(m.athletes.select("athlete_id", "name", "sex"), "athlete_id")
        .select("name", "sex", "event_name", "season", "city", "year", "medal", "athlete_id")
    )


TWO_SEASON_MEDALISTS_SQL = """
WITH md AS (
  SELECT r.athlete_id, r.medal, e.event_name, g.season, g.city, g.year
  FROM athlete_event_medal r
  JOIN sport_events e ON r.event_id = e.event_id
  JOIN games g ON g.game_id = e.game_id
  WHERE r.medal IN ('Gold', 'Silver', 'Bronze'))
SELECT a.name, a.sex, md.event_name, md.season, md.city, md.year, md.medal, md.athlete_id
FROM md JOIN athletes a ON a.athlete_id = md.athlete_id
WHERE md.athlete_id IN (SELECT athlete_id FROM md WHERE season = 'Summer')
  AND md.athlete_id IN (SELECT athlete_id FROM md WHERE season = 'Winter')
"""


def medal_table_by_sport(m: Model) -> DataFrame:
    """Medals per committee code and sport over all games, each athlete's medal in each
    event counted once (through the participation at the event's games)."""
    medals = (
        scoped_results(m)
        .where(is_medal(F.col("medal")))
        .select("athlete_id", "event_id", "sport_id", "noc_id", "medal")
        .join(m.noc.select("noc_id", "noc"), "noc_id")
        .select("noc", "athlete_id", "event_id", "sport_id", "medal")
        .distinct()
    )
    counts = medals.groupBy("noc", "sport_id").agg(*medal_count_columns())
    return (
        counts.join(m.sports.select("sport_id", F.col("name").alias("sport")), "sport_id", "left")
        .select(
            "noc", "sport_id", "sport", "gold", "silver", "bronze",
            (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"),
        )
        .orderBy(F.col("total").desc())
    )


MEDAL_TABLE_BY_SPORT_SQL = f"""
WITH x AS (
  SELECT DISTINCT n.noc, s.athlete_id, s.event_id, s.sport_id, s.medal
  FROM ({_SCOPED_SQL}) s JOIN noc n ON n.noc_id = s.noc_id
  WHERE s.medal IN ('Gold', 'Silver', 'Bronze'))
SELECT x.noc, x.sport_id, sp.name AS sport,
       count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
       count(*) AS total
FROM x LEFT JOIN sports sp ON sp.sport_id = x.sport_id
GROUP BY x.noc, x.sport_id, sp.name
ORDER BY total DESC
"""


def first_medal_age(m: Model) -> DataFrame:
    """Per medallist: the games of their first scoped medal (earliest year, then smallest
    games id) and their age there (the lowest recorded, if two teams recorded two)."""
    medals = (
        scoped_results(m)
        .where(is_medal(F.col("medal")))
        .select("athlete_id", "game_id", "age")
        .join(m.games.where(F.col("year").isNotNull()).select("game_id", "year", "season", "city"), "game_id")
    )
    first = medals.groupBy("athlete_id").agg(F.min(F.struct("year", "game_id")).alias("first")).select(
        "athlete_id", F.col("first.game_id").alias("game_id")
    )
    at_first = medals.join(first, ["athlete_id", "game_id"]).groupBy(
        "athlete_id", "year", "season", "city"
    ).agg(F.min("age").alias("age"))
    return at_first.join(m.athletes.select("athlete_id", "name"), "athlete_id").select(
        "athlete_id", "name", F.col("year").alias("first_medal_year"), "season", "city", "age"
    )


FIRST_MEDAL_AGE_SQL = f"""
WITH md AS (
  SELECT s.athlete_id, s.game_id, s.age, g.year, g.season, g.city
  FROM ({_SCOPED_SQL}) s JOIN games g ON g.game_id = s.game_id
  WHERE s.medal IN ('Gold', 'Silver', 'Bronze') AND g.year IS NOT NULL),
f AS (SELECT athlete_id, arg_min(game_id, (year, game_id)) AS game_id FROM md GROUP BY athlete_id)
SELECT a.athlete_id, a.name, md.year AS first_medal_year, md.season, md.city, min(md.age) AS age
FROM f JOIN md ON md.athlete_id = f.athlete_id AND md.game_id = f.game_id
JOIN athletes a ON a.athlete_id = f.athlete_id
GROUP BY a.athlete_id, a.name, md.year, md.season, md.city
"""


def committee_sport_share(m: Model) -> DataFrame:
    """Per committee code and sport: its share of the sport's medals, its share of all medals,
    and the first divided by the second (specialisation).

    Medals are those of ``medal_table_overall``. Totals are sums over the small table of
    medals per code and sport, where a null code is a code of its own.
    """
    events = m.sport_events.select("event_id", "sport_id").join(
        m.sports.select("sport_id", F.col("name").alias("sport")), "sport_id"
    )
    medals = scoped_medals(m).select("noc", "athlete_id", "event_id").distinct().join(events, "event_id")
    table = medals.groupBy("noc", "sport_id", "sport").agg(F.count(F.lit(1)).alias("medals"))
    in_sport, of_code = Window.partitionBy("sport_id"), Window.partitionBy("noc")
    total = single_value(table.agg(F.sum("medals").alias("total")), "total")
    return (
        table.withColumn("sport_share", F.col("medals") / F.sum("medals").over(in_sport))
        .withColumn("overall_share", F.sum("medals").over(of_code) / total)
        .select(
            "noc", "sport_id", "sport", "medals", "sport_share", "overall_share",
            (F.col("sport_share") / F.col("overall_share")).alias("specialisation"),
        )
    )


def title_streaks(m: Model) -> DataFrame:
    """Committees that won gold in an event at two or more of its games in a row.

    An event is a (sport, event name) over all games, its turns the distinct years that held
    it. Each unbroken run of won turns is a row. Only one row per event and year, and per
    event, year and winning code, reaches the windows.
    """
    event = ["sport_id", "event_name"]
    held = (
        m.sport_events.dropna(subset=event)
        .join(m.games.where(F.col("year").isNotNull()).select("game_id", "year"), "game_id")
        .select("event_id", *event, "year")
    )
    turns = held.select(*event, "year").distinct().withColumn(
        "turn", F.row_number().over(Window.partitionBy(*event).orderBy("year"))
    )
    golds = scoped_medals(m).where((F.col("medal") == "Gold") & F.col("noc").isNotNull()).select("noc", "event_id")
    won = golds.join(held, "event_id").select("noc", *event, "year").distinct().join(turns, [*event, "year"])
    run = F.col("turn") - F.row_number().over(Window.partitionBy("noc", *event).orderBy("turn"))
    runs = won.withColumn("run", run).groupBy("noc", *event, "run").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("wins")
    )
    sports = m.sports.select("sport_id", F.col("name").alias("sport"))
    return runs.where(F.col("wins") >= 2).join(sports, "sport_id", "left").select(
        "sport_id", "sport", "event_name", "noc", "first_year", "last_year", "wins"
    )
