"""Scoped results: a result tied to the participation at which it was won.

Results carry no edition or team. A result's edition comes from its event, and the
participation is the athlete's row at that edition; an athlete who entered one
edition for two teams gets the result under both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from podium.sources.store import Model


def scoped_results(m: Model, event_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per (result, matching participation).

    Columns: athlete_id, event_id, medal, game_id, sport_id, noc_id, age, height, weight,
    plus any extra ``event_columns`` of the event (such as ``event_name``).
    """
    events = m.sport_events.select("event_id", "game_id", "sport_id", *event_columns)
    results = m.athlete_event_medal.select("athlete_id", "event_id", "medal").join(events, "event_id")
    parts = m.athlete_game.select("athlete_id", "game_id", "noc_id", "age", "height", "weight")
    return results.join(parts, ["athlete_id", "game_id"])
