"""Invariants of the builds: repeating or reshuffling a delivery's lines changes no table."""

from __future__ import annotations

from podium.functions.cleaning import clean_lines
from podium.operators.keys import distinct_values
from podium.plans.normalise import build_model
from podium.sources.delivery import load_results_csv, read_result_lines

from .conftest import bag, data_dir


def tables(model):
    return {t: bag(df.collect()) for t, df in model.tables().items()}


def test_repeated_and_reshuffled_lines_build_the_same_model(spark):
    flat = clean_lines(read_result_lines(spark, data_dir("sf0.001")))
    once = tables(build_model(flat))
    doubled = tables(build_model(flat.unionByName(flat)))
    shuffled = tables(build_model(flat.repartition(7, "noc").sortWithinPartitions("delivered_at")))
    assert doubled == once
    assert shuffled == once


def test_distinct_values_of_several_keys_keep_nulls_apart(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 1, None), (None, 1, "x"), (None, None, None)], "a string, b int, c string")
    one, two = distinct_values(rows, ["b", "a"], ["c"])
    assert one.columns == ["b", "a"] and bag(one.collect()) == {(1, "a"): 1, (1, None): 1, (None, None): 1}
    assert bag(two.collect()) == {(None,): 1, ("x",): 1}
    assert [df.count() for df in distinct_values(rows.limit(0), ["a"], ["b", "c"])] == [0, 0]


def test_reference_tables_come_from_one_pass_over_the_lines(spark):
    flat = load_results_csv(spark, data_dir("sf0.001"))
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    model = build_model(flat.mapInArrow(counted, flat.schema))
    assert model.sport_events.count() > 0 and read.value == flat.count()
