"""Normalise cleaned delivery lines into the seven model tables.

Reference tables (committee teams, editions, sports, events) get generated ids 1..N in
the order of their natural key; athletes keep the id the delivery gives. Lines find
their reference rows by plain equality on natural keys, so a NULL in a compared field
drops the line. Conflicting duplicates (an id with two names,
a participation with two ages) are kept as separate rows: the checks report them.

Reference builds first reduce the lines to the distinct combinations they need. Participations
and results are reduced once the (small, staged) reference tables have given them ids, so that
ids are shuffled and not texts. The lines are never shuffled on a low-cardinality key such as an
edition or committee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.joins import materialize
from podium.operators.keys import assign_ids, distinct_values
from podium.operators.parallel import run_concurrently
from podium.sources.store import Model

EDITION = ["year", "season", "city"]


def build_noc(flat: DataFrame) -> DataFrame:
    """Every distinct (committee code, team) pair, numbered by (noc, team)."""
    pairs = flat.select("noc", "team").distinct()
    return assign_ids(pairs, ["noc", "team"], "noc_id")


def build_athletes(flat: DataFrame) -> DataFrame:
    """Every distinct (id, name, sex) of the lines, keeping the delivered id."""
    return flat.select(F.col("id").alias("athlete_id"), "name", "sex").distinct()


def build_games(flat: DataFrame) -> DataFrame:
    """Every distinct edition (season, city, year), numbered by (year, season, city)."""
    editions = flat.select("season", "city", "year").distinct()
    return assign_ids(editions, ["year", "season", "city"], "game_id").select("game_id", "season", "city", "year")


def build_sports(flat: DataFrame) -> DataFrame:
    """Every distinct sport name, numbered by name."""
    names = flat.select(F.col("sport").alias("name")).distinct()
    return assign_ids(names, ["name"], "sport_id")


def _lookup(table: DataFrame, sized: bool) -> DataFrame:
    """A reference table ready to join: staged here unless the caller already did."""
    return table if sized else materialize(table)


def _with_sport_and_games(lines: DataFrame, sports: DataFrame, games: DataFrame, sized: bool) -> DataFrame:
    sport_ids = _lookup(sports.select(F.col("name").alias("sport"), "sport_id"), sized)
    game_ids = _lookup(games.select(*EDITION, "game_id"), sized)
    return lines.join(sport_ids, "sport").join(game_ids, EDITION)


def build_sport_events(flat: DataFrame, sports: DataFrame, games: DataFrame, sized: bool = False) -> DataFrame:
    """Every distinct event name per built sport and edition, numbered by (game, sport, name).

    ``sized``: the reference tables are already staged, so they are joined
    as given.
    """
    lines = flat.select("event", "sport", *EDITION).distinct()
    events = (
        _with_sport_and_games(lines, sports, games, sized)
        .select(F.col("event").alias("event_name"), "sport_id", "game_id")
        .distinct()
    )
    return assign_ids(events, ["game_id", "sport_id", "event_name"], "event_id").select(
        "event_id", "event_name", "sport_id", "game_id"
    )


def _athlete_lines(flat: DataFrame, columns: list[str], athletes: DataFrame | None) -> DataFrame:
    lines = flat.where(F.col("id").isNotNull()).select(F.col("id").alias("athlete_id"), *columns)
    if athletes is not None:
        lines = lines.join(athletes.select("athlete_id"), "athlete_id", "left_semi")
    return lines


def build_athlete_game(
    flat: DataFrame,
    games: DataFrame,
    noc: DataFrame,
    athletes: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Every distinct (athlete, edition, measures, team) of the lines.

    ``athletes`` restricts to known athletes; when it was built from the same lines every
    non-null id is known, so it may be left out.
    """
    lines = _athlete_lines(flat, [*EDITION, "age", "height", "weight", "noc", "team"], athletes)
    game_ids = _lookup(games.select(*EDITION, "game_id"), sized)
    team_ids = _lookup(noc.select("noc", "team", "noc_id"), sized)
    return lines.join(game_ids, EDITION).join(team_ids, ["noc", "team"]).select(
        "athlete_id", "game_id", "age", "height", "weight", "noc_id"
    ).distinct()


def build_athlete_event_medal(
    flat: DataFrame,
    sports: DataFrame,
    games: DataFrame,
    sport_events: DataFrame,
    athletes: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Every distinct (athlete, event, medal), the event found by sport, edition and name."""
    lines = _athlete_lines(flat, ["sport", *EDITION, "event", "medal"], athletes)
    event_ids = _lookup(
        sport_events.select(F.col("event_name").alias("event"), "sport_id", "game_id", "event_id"), sized
    )
    return (
        _with_sport_and_games(lines, sports, games, sized)
        .join(event_ids, ["event", "sport_id", "game_id"])
        .select("athlete_id", "event_id", "medal")
        .distinct()
    )


def build_model(flat: DataFrame) -> Model:
    """All seven tables from one delivery.

    One pass over the lines finds the teams and events that they name, reduced to distinct values
    map-side, so it shuffles almost nothing; all reference tables are built from these. Each reference table is staged
    once (the independent ones concurrently), then joined as is by the builds that need it.
    """
    teams, events = distinct_values(flat, ["noc", "team"], ["event", "sport", *EDITION])
    refs = run_concurrently(
        {
            "noc": lambda: build_noc(teams),
            "games": lambda: build_games(events),
            "sports": lambda: build_sports(events),
        }
    )
    noc, games, sports = refs["noc"], refs["games"], refs["sports"]
    sport_events = build_sport_events(events, sports, games, sized=True)
    return Model(
        {
            "noc": noc,
            "athletes": build_athletes(flat),
            "games": games,
            "sports": sports,
            "sport_events": sport_events,
            "athlete_game": build_athlete_game(flat, games, noc, sized=True),
            "athlete_event_medal": build_athlete_event_medal(flat, sports, games, sport_events, sized=True),
        }
    )
