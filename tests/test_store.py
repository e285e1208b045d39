"""The stored model's versions: readers find complete tables at any time."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from podium.schema import MODEL_SCHEMAS, MODEL_TABLES
from podium.sources import store
from podium.sources.store import Model, commit_tables, read_table, write_model

from .conftest import bag


def small_model(spark, sport: str) -> Model:
    """An invented model with one row per table."""
    values = {"name": sport, "noc": "ALP", "team": "Alpha", "sex": "F", "medal": "Gold"}
    rows = {t: [tuple(values.get(f.name, 1 if f.dataType.typeName() != "string" else "x") for f in s)] for t, s in MODEL_SCHEMAS.items()}
    return Model({t: spark.createDataFrame(rows[t], MODEL_SCHEMAS[t]) for t in MODEL_TABLES})


@pytest.fixture
def folder(scratch) -> str:
    return tempfile.mkdtemp(dir=scratch)


def test_a_refresh_that_breaks_off_leaves_the_old_model(spark, folder):
    write_model(small_model(spark, "Judo"), folder)
    broken = small_model(spark, "Luge")
    failing = broken.athlete_game.withColumn("age", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        write_model(broken.replace(athlete_game=failing), folder)
    assert Model.read(spark, folder).sports.first().name == "Judo"
    write_model(broken, folder)
    assert Model.read(spark, folder).sports.first().name == "Luge"


def test_a_reader_keeps_its_version(spark, folder):
    write_model(small_model(spark, "Judo"), folder)
    reader = Model.read(spark, folder)
    write_model(small_model(spark, "Luge"), folder)
    assert reader.sports.first().name == "Judo" and reader.athletes.first().name == "Judo"


def test_a_folder_of_plain_tables_is_read_and_extended(spark, folder):
    model = small_model(spark, "Judo")
    for name, rows in model.tables().items():
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert {t: bag(df.collect()) for t, df in Model.read(spark, folder).tables().items()} == {
        t: bag(df.collect()) for t, df in model.tables().items()
    }
    more = small_model(spark, "Luge")
    commit_tables(spark, folder, {"athletes": more.athletes}, {"sports": more.sports, "games": more.games.limit(0)})
    assert {r.name for r in read_table(spark, folder, "sports").collect()} == {"Judo", "Luge"}
    assert [r.name for r in read_table(spark, folder, "athletes").collect()] == ["Luge"]
    assert set(store.stored_folders(spark, folder)) == {"athletes", "sports"}


def test_a_second_writer_is_refused(spark, folder):
    """A writer whose store was changed while it wrote."""
    write_model(small_model(spark, "Judo"), folder)
    found = store.stored_folders

    def changed(*where):
        monkeypatch.setattr(store, "stored_folders", lambda *_: {"sports": ["elsewhere"]})
        return found(*where)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(store, "stored_folders", changed)
        with pytest.raises(RuntimeError, match="another writer"):
            write_model(small_model(spark, "Luge"), folder)
    assert Model.read(spark, folder).sports.first().name == "Judo"
