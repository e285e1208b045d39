"""Extending a stored model, exporting it as CSV, and medal share forecasts."""

from __future__ import annotations

import datetime
import os
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.functions.cleaning import clean_lines
from podium.plans.extend import extend_model
from podium.schema import CSV_FIELDS, FOREIGN_KEYS, MODEL_SCHEMAS, MODEL_TABLES, RAW_LINE_SCHEMA
from podium.sources.delivery import read_result_csv
from podium.sources.export import read_exported_csv, result_rows, write_result_csv
from podium.sources.store import Model, read_table, write_model

from .conftest import bag, data_dir

DAY = datetime.datetime(2017, 1, 1)

# Invented model: London is stored under two ids, and athlete 1 entered under the second one.
STORED = {
    "noc": [(1, "ALP", "Alpha")],
    "athletes": [(1, "Ada", "F")],
    "games": [(1, "Summer", "London", 2012), (2, "Summer", "London", 2012)],
    "sports": [(1, "Judo")],
    "sport_events": [(1, "Judo One", 1, 2)],
    "athlete_game": [(1, 2, 20, 170, 60, 1)],
    "athlete_event_medal": [(1, 1, "Gold")],
}


def tables(spark, rows):
    return Model({t: spark.createDataFrame(rows.get(t, []), MODEL_SCHEMAS[t]) for t in MODEL_TABLES})


def line(athlete, name, age, team, city, event, medal, day=0):
    """Invented delivery line."""
    return (athlete, name, "F", age, "170", "60", team, team[:3].upper(), f"2012 {city}", "2012", "Summer", city,
            "Judo", event, medal, "f.csv", DAY + datetime.timedelta(days=day))


@pytest.fixture
def folder(scratch):
    return os.path.join(scratch, f"model-{uuid.uuid4().hex[:8]}")


def test_extending_adds_only_what_is_missing(spark, folder):
    write_model(tables(spark, STORED), folder)
    lines = [
        line("1", "Ada B", "21", "Alpha", "London", "Judo One", "Silver"),  # all stored: changes nothing
        line("2", "Bea", "30", "Alpha", "London", "Judo One", "Silver", 1),
        line("2", "Bea C", "31", "Alpha", "London", "Judo One", "Gold", 0),
        line("2", "Bea", "30", "Alpha", "London", "Judo One", "Silver", 1),
        line("3", "Cleo", "25", "Beta", "Oslo", "Judo Two", None),
        line("\\N", "Nobody", "25", "Beta", "Oslo", "Judo Two", "Gold"),
    ]
    flat = clean_lines(spark.createDataFrame(lines, RAW_LINE_SCHEMA))
    found = {r[0]: tuple(r)[1:] for r in extend_model(spark, flat, folder).collect()}
    assert found == {
        "noc": (1, 1, 0), "athletes": (1, 2, 1), "games": (2, 1, 0), "sports": (1, 0, 0), "sport_events": (1, 1, 0),
        "athlete_game": (1, 2, 1), "athlete_event_medal": (1, 2, 1),
    }
    stored = {t: bag(read_table(spark, folder, t).collect()) for t in MODEL_TABLES}
    assert all(stored[t] >= bag(STORED[t]) for t in MODEL_TABLES)
    assert (2, "Bea", "F") in stored["athletes"] and (2, 1, "Silver") in stored["athlete_event_medal"]
    assert (2, 1, 30, 170, 60, 1) in stored["athlete_game"]
    again = extend_model(spark, flat, folder)
    assert again.where("added > 0 or conflicts > 0").isEmpty()
    assert stored == {t: bag(read_table(spark, folder, t).collect()) for t in MODEL_TABLES}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_extending_keeps_references_and_settles(spark, folder, scale):
    counts = jobs.extend_model(spark, data_dir(scale), folder)
    assert counts.agg(F.sum("added")).first()[0] > 0
    before, after = Model.read(spark, data_dir(scale)), Model.read(spark, folder)

    def dangling(m, child, column, parent, key):
        parents = getattr(m, parent).select(F.col(key).alias(column))
        return getattr(m, child).where(F.col(column).isNotNull()).join(parents, column, "left_anti").count()

    for reference in FOREIGN_KEYS:
        assert dangling(after, *reference) <= dangling(before, *reference)
    for r in counts.collect():
        assert getattr(after, r.table_name).count() == r.stored + r.added
    again = extend_model(spark, clean_lines(jobs.read_result_lines(spark, data_dir(scale))), folder)
    assert again.where("added > 0").isEmpty()


def test_export_keeps_every_text(spark, folder):
    texts = ["", " a, b ", 'say "hi"', '"', "back\\slash\\", "two\nlines", "cr\rlf\r\nend\r", "ünï", "\\N", None, "#x", "\\\"", ","]
    m = tables(spark, STORED | {
        "athletes": [(i, text, "F") for i, text in enumerate(texts)],
        "athlete_event_medal": [(i, 1, "Gold\r") for i in range(len(texts) + 1)] + [(1, 99, None)],
    })
    rows = result_rows(m).repartition(3)
    write_result_csv(rows, folder)
    found = read_exported_csv(spark, folder).collect()
    assert len(found) == len(texts) + 2
    names = {r.id: r.name for r in found}
    assert names == {i: None if t == "\\N" else t for i, t in enumerate(texts)} | {len(texts): None}
    assert {r.medal for r in found} == {"Gold\r", None}
    entered = [r for r in found if r.id == 1 and r.event]
    assert tuple(entered[0])[3:14] == (20, 170, 60, "Alpha", "ALP", "2012 Summer", 2012, "Summer", "London", "Judo", "Judo One")
    assert [r.games for r in found if r.event is None] == [None]
    delivered = clean_lines(read_result_csv(spark, folder)).where("name is not null").select("id", "name")
    assert dict(map(tuple, delivered.collect())) == {i: t for i, t in names.items() if t is not None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_reads_back_the_stored_rows(spark, folder, scale):
    expected = result_rows(Model.read(spark, data_dir(scale)))
    for _ in range(2):  # the second export replaces the first
        found = jobs.export_results_csv(spark, data_dir(scale), folder)
        assert found.columns == list(CSV_FIELDS)
        assert bag(found.collect()) == bag(expected.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_repeating_the_last_share(spark, scale):
    m = Model.read(spark, data_dir(scale))
    rows = jobs.medal_share_forecast(spark, data_dir(scale)).collect()
    from podium.plans.forecast import medal_shares

    shares, years = defaultdict(float), defaultdict(set)
    for r in medal_shares(m).collect():
        shares[r.season, r.year, r.noc] = r.share
        years[r.season].add(r.year)
    assert {(r.season, r.year) for r in rows} == {
        (s, y) for s, all_years in years.items() for y in [*sorted(all_years)[3:], None]
    }
    sums = defaultdict(float)
    ours = naive = 0.0
    for r in rows:
        sums[r.season, r.year] += r.forecast_share
        if r.year is None:
            assert r.actual_share is None
            continue
        assert r.actual_share == shares[r.season, r.year, r.noc]
        last = max(y for y in years[r.season] if y < r.year)
        ours += (r.forecast_share - r.actual_share) ** 2
        naive += (shares[r.season, last, r.noc] - r.actual_share) ** 2
    assert all(abs(total - 1) < 1e-9 for total in sums.values())
    assert ours <= naive
