"""A small invented delivery with hand-computed answers, run through the CSV reader,
cleaning, normalisation and every report.

The 19 lines are made up for the test: an exact duplicate, two athletes with one name,
a team medal, one athlete on two teams at one games, ties at both age extremes, and
missing measures.
"""

from __future__ import annotations

import os

import pytest

from podium.functions.cleaning import clean_lines
from podium.plans import operations, scoped
from podium.plans.normalise import build_model
from podium.sources.delivery import read_result_csv

GOLDEN_CSV = """id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,event,medal
1,Ada,F,20,170,60,Alpha,ALP,2012 Summer,2012,Summer,London,Swimming,Swim 100,Gold
1,Ada,F,20,170,60,Alpha,ALP,2012 Summer,2012,Summer,London,Swimming,Swim 100,Gold
1,Ada,F,20,170,60,Alpha,ALP,2012 Summer,2012,Summer,London,Swimming,Swim 200,Silver
1,Ada,F,24,170,60,Alpha,ALP,2016 Summer,2016,Summer,Rio de Janeiro,Swimming,Swim 100,Gold
2,Bea,F,22,176,66,Beta,BET,2012 Summer,2012,Summer,London,Swimming,Swim 200,Gold
2,Bea,F,26,176,66,Beta,BET,2016 Summer,2016,Summer,Rio de Janeiro,Swimming,Swim 200,Gold
2,Bea,F,26,176,66,Beta,BET,2016 Summer,2016,Summer,Rio de Janeiro,Swimming,Swim 100,No medal
3,Cai,M,28,190,90,Alpha,ALP,2012 Summer,2012,Summer,London,Rowing,Row Pair,Bronze
3,Cai,M,32,190,90,Alpha,ALP,2016 Summer,2016,Summer,Rio de Janeiro,Rowing,Row Pair,Gold
4,Dov,M,71,186,88,Alpha,ALP,2016 Summer,2016,Summer,Rio de Janeiro,Rowing,Row Pair,Gold
5,Eli,F,27,165,58,Alpha,ALP,2012 Summer,2012,Summer,London,Athletics,Sprint,Gold
5,Eli,F,29,165,58,Alpha,ALP,2014 Winter,2014,Winter,Sochi,Bobsleigh,Bob Two,Silver
6,Fin,M,30,182,95,Beta-1,BET,2010 Winter,2010,Winter,Vancouver,Bobsleigh,Bob Two,No medal
6,Fin,M,30,182,95,Beta-2,BET,2010 Winter,2010,Winter,Vancouver,Bobsleigh,Bob Four,Bronze
6,Fin,M,32,182,95,Beta,BET,2012 Summer,2012,Summer,London,Athletics,Sprint,No medal
7,Gus,M,71,N,,Gamma,GAM,2010 Winter,2010,Winter,Vancouver,Bobsleigh,Bob Two,No medal
8,Hal,F,13,150,,Gamma,GAM,2016 Summer,2016,Summer,Rio de Janeiro,Swimming,Swim 100,No medal
9,Ivy,F,13,,45,Beta,BET,2016 Summer,2016,Summer,Rio de Janeiro,Swimming,Swim 200,No medal
10,Ada,F,,172,70,Beta-1,BET,2014 Winter,2014,Winter,Sochi,Bobsleigh,Bob Two,Gold
"""


@pytest.fixture(scope="module")
def model(spark, scratch):
    folder = os.path.join(scratch, "golden")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "results.csv"), "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    flat = clean_lines(read_result_csv(spark, folder))
    return build_model(flat)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_table_sizes(model):
    sizes = {t: df.count() for t, df in model.tables().items()}
    assert sizes == {
        "noc": 5, "athletes": 10, "games": 4, "sports": 4, "sport_events": 10,
        "athlete_game": 16, "athlete_event_medal": 18,
    }


def test_medal_table_scoped(model):
    got = {(r["noc"], r["year"]): (r["gold"], r["silver"], r["bronze"], r["total"]) for r in scoped.medal_table_scoped(model).collect()}
    assert got == {
        ("ALP", 2012): (2, 1, 1, 4), ("ALP", 2014): (0, 1, 0, 1), ("ALP", 2016): (3, 0, 0, 3),
        ("BET", 2010): (0, 0, 1, 1), ("BET", 2012): (1, 0, 0, 1), ("BET", 2014): (1, 0, 0, 1),
        ("BET", 2016): (1, 0, 0, 1),
    }


def test_cohort_and_its_filters(model):
    london = 2
    cohort = [("Ada", 1, london), ("Bea", 2, london), ("Cai", 3, london), ("Eli", 5, london)]
    assert rows(operations.cte_cohort(model), "name", "athlete_id", "game_id") == cohort
    assert rows(operations.join_semi(model), "athlete_id") == [(1,), (2,), (3,)]
    assert rows(operations.join_anti(model), "athlete_id") == [(1,), (3,), (5,)]


def test_grouped_athletes(model):
    assert rows(operations.group_having(model), "athlete_id", "n_seasons") == [(5, 2), (6, 2)]
    assert rows(operations.group_dependent_columns(model), "athlete_id", "name", "n") == [
        (1, "Ada", 2), (2, "Bea", 2), (3, "Cai", 1), (4, "Dov", 1), (5, "Eli", 1), (10, "Ada", 1),
    ]


def test_every_line_finds_its_event(spark, scratch, model):
    flat = clean_lines(read_result_csv(spark, os.path.join(scratch, "golden")))
    found = operations.join_correlated_lookup(flat, model)
    assert found.count() == 19 and found.where("id = 1").select("event_id").distinct().count() == 3


def test_committee_sport_share(model):
    found = {(r.noc, r.sport): r for r in scoped.committee_sport_share(model).collect()}
    assert {k: r.medals for k, r in found.items()} == {
        ("ALP", "Swimming"): 3, ("ALP", "Rowing"): 3, ("ALP", "Athletics"): 1, ("ALP", "Bobsleigh"): 1,
        ("BET", "Swimming"): 2, ("BET", "Bobsleigh"): 2,
    }
    beta = found["BET", "Bobsleigh"]
    assert (beta.sport_share, beta.overall_share, beta.specialisation) == pytest.approx((2 / 3, 1 / 3, 2))


def test_title_streaks(model):
    found = rows(scoped.title_streaks(model), "sport", "event_name", "noc", "first_year", "last_year", "wins")
    assert found == [("Swimming", "Swim 100", "ALP", 2012, 2016, 2), ("Swimming", "Swim 200", "BET", 2012, 2016, 2)]


def test_quoted_fields_may_hold_line_breaks(spark, scratch):
    folder = os.path.join(scratch, "line-breaks")
    os.makedirs(folder)
    with open(os.path.join(folder, "results.csv"), "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV.split("\n")[0] + "\n" + '1,"Ada\nAnn",F,20,170,60,Alpha,ALP,2012 Summer,2012,Summer,London,Judo,Judo,Gold\n')
    assert [r.name for r in read_result_csv(spark, folder).collect()] == ["Ada\nAnn"]
