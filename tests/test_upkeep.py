"""A medal table that is kept up to date equals one that is counted anew."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.plans import delivery, extend, operations, repair, upkeep
from podium.sources.buckets import bucketed_model, store_in_buckets
from podium.sources.delivery import load_results_csv, read_result_lines
from podium.sources.store import Model, read_table, write_model

from .conftest import bag, data_dir


@pytest.fixture
def folder(scratch):
    return os.path.join(scratch, f"upkeep-{uuid.uuid4().hex[:8]}")


def ranked(m: Model) -> dict[tuple, tuple]:
    """Counts and rank per committee code and games, ranked by comparing every two codes."""
    counts = {tuple(r)[:4]: tuple(r)[4:] for r in upkeep.count_medals(m).collect()}
    return {key: (*own, 1 + sum(k[1:] == key[1:] and c > own for k, c in counts.items())) for key, own in counts.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_equal_two_full_counts(spark, folder, scale):
    root = data_dir(scale)
    before, flat = Model.read(spark, root), load_results_csv(spark, root)
    changes = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.update_medal_table(spark, root, folder).collect()}

    other = f"{folder}-step-by-step"
    write_model(before, other)
    extend.extend_model(spark, flat, other)
    delivery.upsert_delivery(spark, flat, other, f"{other}/unresolved")
    old, new = ranked(before), ranked(Model.read(spark, other))
    nothing = (0, 0, 0, None)
    assert changes == {
        k: new.get(k, nothing) + old.get(k, nothing) for k in old.keys() | new.keys() if old.get(k) != new.get(k)
    }
    stored = Model.read(spark, folder)
    assert bag(stored.athlete_event_medal.select("athlete_id", "medal").collect()) == bag(
        Model.read(spark, other).athlete_event_medal.select("athlete_id", "medal").collect()
    )
    assert bag(read_table(spark, folder, upkeep.MEDAL_TABLE).collect()) == bag(upkeep.count_medals(stored).collect())
    assert upkeep.update_medal_table(spark, flat, folder).isEmpty()


def test_only_touched_athletes_are_counted_again(spark, folder):
    """One changed medal: the stored table changes although the rest of the results is out of reach."""
    root = data_dir("sf0.001")
    jobs.update_medal_table(spark, root, folder)
    kept = {tuple(r)[:4]: tuple(r)[4:] for r in read_table(spark, folder, upkeep.MEDAL_TABLE).collect()}
    flat = load_results_csv(spark, root).where("medal = 'Gold' and year = 2012 and id is not null").limit(1)
    later = flat.withColumn("medal", F.lit("Silver")).withColumn("delivered_at", F.lit("2018-01-01").cast("timestamp"))
    changes = upkeep.update_medal_table(spark, later, folder).where("gold <> old_gold").collect()
    assert [(r.gold - r.old_gold, r.silver - r.old_silver) for r in changes] == [(-1, 1)]
    now = {tuple(r)[:4]: tuple(r)[4:] for r in read_table(spark, folder, upkeep.MEDAL_TABLE).collect()}
    assert {k for k in now if now[k] != kept.get(k)} == {tuple(changes[0])[:4]}


def test_repaired_results_reach_the_store(spark, folder):
    root = data_dir("odd")
    lines = read_result_lines(spark, root)
    repaired = jobs.repair_delivery_lines(spark, root, folder)
    left = spark.read.parquet(f"{folder}/beyond-repair.parquet")
    flat = load_results_csv(spark, root)
    usable = delivery.resolve_lines(flat, Model.read(spark, root))[0].where(
        F.col("medal").isNull() | F.col("medal").isin(*repair.WORDS)
    )
    assert lines.count() == left.count() + repaired.count() + usable.count() and not repaired.isEmpty()
    pairs = ["athlete_id", "event_id"]
    latest = delivery.latest_medals(repaired.select(*pairs, "medal", "delivered_at").unionByName(
        usable.select(*pairs, "medal", "delivered_at")
    )).join(repaired.select(*pairs), pairs, "left_semi")
    stored = read_table(spark, folder, "athlete_event_medal")
    assert bag(stored.join(repaired.select(*pairs), pairs, "left_semi").collect()) == bag(latest.collect())


def test_joins_by_athlete_read_buckets_without_a_shuffle(spark, folder):
    model = Model.read(spark, data_dir("sf0.001"))
    store_in_buckets(model, folder, 4)
    session = spark.newSession()  # knows nothing of the tables that the first one wrote
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bucketed = bucketed_model(Model.read(session, data_dir("sf0.001")), folder, 4)
    found = operations.join_many_to_many(bucketed)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" in plan
    assert bag(found.collect()) == bag(operations.join_many_to_many(model).collect())
