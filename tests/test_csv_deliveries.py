"""CSV deliveries: files are split where they can be, and contradicting lines are settled."""

from __future__ import annotations

import os
import tempfile

import pytest

from podium.functions.cleaning import clean_lines
from podium.plans import settle
from podium.schema import CSV_FIELDS
from podium.sources.delivery import files_with_broken_fields, read_result_csv
from podium.sources.store import Model

from .conftest import bag

HEADER = ",".join(CSV_FIELDS)
# Invented lines: quotes, commas and both line ends, but no line break within a field.
PLAIN = '{},"Ada ""Ace"", B.",F,20,170,60,Alpha,ALP,2012 Summer,2012,Summer,London,Judo,Judo -52,{}'
BROKEN = '1,"Ada\nAnn",F,20,170,60,Alpha,ALP,2012 Summer,2012,Summer,London,Judo,Judo -52,"Gold"'


@pytest.fixture
def landing(scratch) -> str:
    return tempfile.mkdtemp(dir=scratch)


def land(folder: str, name: str, lines: list[str], end: str = "\n", header: str = HEADER) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(end.join([header, *lines, ""]))


def test_only_files_with_line_breaks_in_fields_are_read_whole(spark, landing):
    land(landing, "plain.csv", [PLAIN.format(i, "Gold") for i in range(3_000)])
    land(landing, "windows {1}.csv", [PLAIN.format(i, '"Silver"') for i in range(10)], "\r\n")
    land(landing, "broken [2] 100%.csv", [BROKEN] * 5)
    broken = files_with_broken_fields(spark, landing)
    assert len(broken) == 1 and "broken" in broken[0]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = read_result_csv(spark, landing)
        parts = lines.where("src_file like '%plain%'").selectExpr("spark_partition_id() as part").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert parts > 4
    found = bag((r.name, r.medal) for r in clean_lines(lines).collect())
    assert found == {('Ada "Ace", B.', "Gold"): 3_000, ('Ada "Ace", B.', "Silver"): 10, ("Ada\nAnn", "Gold"): 5}


def test_backslash_escapes_are_no_field_ends(spark, landing):
    land(landing, "a.csv", [PLAIN.format(1, "Gold").replace('""', '\\"')])
    assert files_with_broken_fields(spark, landing, "\\") == []
    assert read_result_csv(spark, landing, "\\").first().name == 'Ada "Ace", B.'


def relayed(time: str, **changes: str) -> str:
    """An invented line of a relayed delivery."""
    line = dict(zip(CSV_FIELDS, "1,Ada,F,20,170,60,Alpha,ALP,2012 Summer,2012,Summer,London,Judo,Judo -52,Gold".split(","), strict=True))
    return ",".join([*(line | changes).values(), "a.csv", f"2017-01-{time} 10:00:00.000001Z"])


def test_the_latest_value_settles_a_contradiction(spark, landing, scratch):
    lines = [
        relayed("01"), relayed("02", medal="Silver", age=""), relayed("02", medal="No medal"), relayed("01"),
        relayed("03", name="Ada B.", event="Judo Team", medal="\\N"), relayed("04", medal="gold"), relayed("04", year=""),
        relayed("05", id="2", name="x" * 200), relayed("02", id="3", name="Zoe"), relayed("02", id="3", name="Éva"),
    ]
    land(landing, "a.csv", lines, "\r\n", f"{HEADER},src_file,delivered_at")
    out = tempfile.mkdtemp(dir=scratch)
    raw = read_result_csv(spark, landing, relayed=True)
    settled = settle.load_settled(spark, raw, f"{out}/store", f"{out}/left", f"{out}/report").collect()
    assert {(r.id, r.name, r.age, r.event, r.medal) for r in settled} == {
        (1, "Ada B.", 20, "Judo -52", "Silver"), (1, "Ada B.", 20, "Judo Team", None), (3, "Éva", 20, "Judo -52", "Gold"),
    }
    assert bag((r.id, r.medal, r.year) for r in spark.read.parquet(f"{out}/left").collect()) == {
        ("1", "gold", "2012"): 1, ("1", "Gold", ""): 1, ("2", "Gold", "2012"): 1,
    }
    model = Model.read(spark, f"{out}/store")
    assert {t: df.count() for t, df in model.tables().items()} == {
        "noc": 1, "athletes": 2, "games": 1, "sports": 1, "sport_events": 2, "athlete_game": 2, "athlete_event_medal": 3,
    }


def test_a_violated_key_leaves_the_stored_model(spark, landing, scratch):
    land(landing, "a.csv", [relayed("01")], header=f"{HEADER},src_file,delivered_at")
    out = tempfile.mkdtemp(dir=scratch)
    folders = (f"{out}/store", f"{out}/left", f"{out}/report")
    settle.load_settled(spark, read_result_csv(spark, landing, relayed=True), *folders)
    contradicting = spark.createDataFrame([(1, "Ada"), (1, "Eve")], "athlete_id long, name string").selectExpr("*", "'F' as sex")
    with pytest.MonkeyPatch.context() as patch:
        build = settle.build_model
        patch.setattr(settle, "build_model", lambda flat: build(flat).replace(athletes=contradicting))
        with pytest.raises(ValueError, match="delivery rejected: 1 primary_key"):
            settle.load_settled(spark, read_result_csv(spark, landing, relayed=True), *folders)
    assert Model.read(spark, folders[0]).athletes.count() == 1
