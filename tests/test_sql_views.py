"""Spark SQL over the registered views reads the stored tables."""

from __future__ import annotations

from podium.sources.store import Model

from .conftest import data_dir


def test_views_hold_the_tables(spark):
    model = Model.read(spark, data_dir("sf0.001"))
    model.register_views("sv_")
    tallest = spark.sql("SELECT noc_id, max(height) AS height FROM sv_athlete_game GROUP BY noc_id")
    expected = model.athlete_game.groupBy("noc_id").max("height")
    assert {tuple(r) for r in tallest.collect()} == {tuple(r) for r in expected.collect()}
