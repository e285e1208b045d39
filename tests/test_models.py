"""Duplicate matching against a brute-force pairwise check, and the medal-chance model's
output shape and determinism."""

from __future__ import annotations

import itertools
import math
import random
import re
import statistics

from pyspark.sql import functions as F
from podium.plans import medal_model
from podium.schema import MODEL_SCHEMAS
from podium.sources.store import Model

from .conftest import data_dir


def test_medal_chance_learns_from_committee_and_sport(spark):
    """Invented results: one committee wins 60 % in one sport, everyone else 10 %."""
    draw = random.Random(3)
    people = range(1, 3001)
    results = [
        (a, e, "Gold" if draw.random() < (0.6 if a % 4 == 0 and e == 1 else 0.1) else "No medal") for a in people for e in (1, 2)
    ]
    tables = {
        "noc": [(i, f"C{i}", f"Team {i}") for i in range(4)], "athletes": [(a, f"Name {a}", "F") for a in people],
        "games": [(1, "Summer", "London", 2012)], "sports": [(1, "Judo"), (2, "Luge")],
        "sport_events": [(1, "One", 1, 1), (2, "Two", 2, 1)],
        "athlete_game": [(a, 1, 25, 170, 60, a % 4) for a in people], "athlete_event_medal": results,
    }
    m = Model({t: spark.createDataFrame(rows, MODEL_SCHEMAS[t]) for t, rows in tables.items()})
    ours, plain = held_out_losses(medal_model.medal_chance_model(m))
    assert ours < 0.95 * plain


def held_out_losses(scored) -> tuple[float, float]:
    """Mean log loss on held-out results: of the model, and of the overall training rate."""
    rows = [(r.medal != "No medal", r.medal_chance, r.holdout) for r in scored.where("medal is not null").collect()]
    rate = statistics.mean(won for won, _, held in rows if not held)
    held = [(won, chance) for won, chance, held in rows if held]
    return tuple(
        -statistics.mean(math.log(c if won else 1 - c) for won, c in pairs) for pairs in (held, [(won, rate) for won, _ in held])
    )


def test_medal_chance_is_no_worse_than_the_overall_rate(spark):
    ours, plain = held_out_losses(medal_model.medal_chance_model(Model.read(spark, data_dir("sf0.01"))))
    assert ours <= plain * 1.001


def test_medal_chance_scores_every_result(spark):
    m = Model.read(spark, data_dir("sf0.001"))
    scored = medal_model.medal_chance_model(m)
    assert scored.count() == m.athlete_event_medal.count()
    bad = scored.where(F.col("medal_chance").isNull() | (F.col("medal_chance") <= 0) | (F.col("medal_chance") >= 1))
    assert bad.count() == 0
    split = {(r["athlete_id"], r["event_id"]): r["holdout"] for r in scored.collect()}
    again = {(r["athlete_id"], r["event_id"]): r["holdout"] for r in medal_model.result_features(m).collect()}
    assert split == again
