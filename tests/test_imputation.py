"""Measure imputation: coverage, known values untouched, ranges, and held-out accuracy
against predicting the median of the same sex."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.plans import imputation as I
from podium.sources.store import Model

from .conftest import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return Model.read(spark, data_dir("sf0.01"))


def test_fills_every_gap_and_keeps_known_values(spark, model):
    out = I.measure_imputation(model)
    stored = model.athlete_game.where(F.col("height").isNull() | F.col("weight").isNull())
    assert out.count() == stored.count()
    joined = out.join(stored.withColumnRenamed("height", "h0").withColumnRenamed("weight", "w0"), I.KEY)
    assert joined.count() == stored.count()
    assert joined.where(F.col("height").isNull() | F.col("weight").isNull()).count() == 0
    assert joined.where(F.col("h0").isNotNull() & (F.col("h0") != F.col("height"))).count() == 0
    assert joined.where(F.col("w0").isNotNull() & (F.col("w0") != F.col("weight"))).count() == 0
    assert joined.where((F.col("height") < 120) | (F.col("height") > 230)).count() == 0
    assert joined.where((F.col("weight") < 30) | (F.col("weight") > 200)).count() == 0


def test_held_out_error_no_worse_than_sex_median(spark, model):
    feats = I.participation_features(model)
    complete = feats.where(F.col("height").isNotNull() & F.col("weight").isNotNull())
    hold = complete.sample(False, 0.1, seed=5)
    train = complete.join(hold.select(*I.KEY), I.KEY, "left_anti")
    masked = hold.withColumn("height", F.lit(None).cast("int")).withColumn("weight", F.lit(None).cast("int"))
    pred = I.fill(masked, train).select(*I.KEY, F.col("height").alias("ph"), F.col("weight").alias("pw"))
    medians = train.groupBy("sex").agg(
        F.percentile_approx("height", 0.5, 100000).alias("mh"), F.percentile_approx("weight", 0.5, 100000).alias("mw")
    )
    scored = hold.join(pred, I.KEY).join(medians, hold["sex"].eqNullSafe(medians["sex"]), "left")
    r = scored.agg(
        F.avg(F.abs(F.col("ph") - F.col("height"))).alias("h"), F.avg(F.abs(F.col("mh") - F.col("height"))).alias("hb"),
        F.avg(F.abs(F.col("pw") - F.col("weight"))).alias("w"), F.avg(F.abs(F.col("mw") - F.col("weight"))).alias("wb"),
    ).first()
    assert r["h"] <= r["hb"] + 1e-9
    assert r["w"] <= r["wb"] + 1e-9
