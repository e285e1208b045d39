"""Chance of a medal for every result, learned from the results themselves.

Features per result: the athlete's age, height and weight at the event's games
(missing values replaced by the training mean, with a flag), sex, the event's field
size (results in the event), and the medal rates of the committee and of the sport
(smoothed towards the overall rate, so small ones borrow strength). The label is
a Gold, Silver or Bronze medal; results with a NULL medal are scored but do not train.

Training results are dealt into folds, and the rates of a training result come from the
other folds, so its own label is never among its features.

Training is Spark MLlib logistic regression (distributed gradient aggregation). One fold
chooses the penalty on weights: a weaker one must lower the log loss by two standard
errors, so features that tell nothing get no weight. The
split between training and held-out results hashes (athlete, event), so it is the same
on every run and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.joins import materialize
from podium.operators.relational import is_medal
from podium.sources.store import Model

HOLDOUT_PERCENT = 20
FOLDS = 5
PRIOR_WEIGHT = 20.0
# Strongest first; it leaves little more than the overall medal rate.
PENALTIES = (0.1, 0.01, 0.001)
MEASURES = ("age", "height", "weight")


def result_features(m: Model) -> DataFrame:
    """One row per result with its raw features, label and split."""
    events = m.sport_events.select("event_id", "game_id", "sport_id")
    place = F.xxhash64("athlete_id", "event_id")
    field = m.athlete_event_medal.groupBy("event_id").agg(F.count(F.lit(1)).alias("field_size"))
    parts = (
        m.athlete_game.select("athlete_id", "game_id", "noc_id", *MEASURES)
        .groupBy("athlete_id", "game_id")
        .agg(F.min("noc_id").alias("noc_id"), *[F.avg(c).alias(c) for c in MEASURES])
    )
    return (
        m.athlete_event_medal.select("athlete_id", "event_id", "medal")
        .join(events, "event_id", "left")
        .join(field, "event_id", "left")
        .join(parts, ["athlete_id", "game_id"], "left")
        .join(m.noc.select("noc_id", "noc"), "noc_id", "left")
        .join(m.athletes.select("athlete_id", "sex"), "athlete_id", "left")
        .withColumn("label", F.when(F.col("medal").isNull(), None).otherwise(is_medal(F.col("medal")).cast("double")))
        .withColumn("holdout", F.pmod(place, F.lit(100)) < HOLDOUT_PERCENT)
        .withColumn("fold", F.when(F.col("holdout") | F.col("label").isNull(), -1).otherwise(F.pmod(F.shiftright(place, 20), F.lit(FOLDS))))
    )


def _with_rate(rows: DataFrame, train: DataFrame, key: str, base: float) -> DataFrame:
    """Adds ``<key>_rate``: the smoothed medal rate of the row's ``key`` over the training rows
    of other folds. Rows outside training have fold -1 and use all training rows.

    The rates are one row per key and fold, a staged table that Spark can broadcast, so the
    results need no shuffle by committee or sport (one can hold a large share of them).
    """
    own = train.groupBy(key, "fold").agg(F.sum("label").alias("medals"), F.count(F.lit(1)).alias("n"))
    total = own.groupBy(key).agg(F.sum("medals").alias("all_medals"), F.sum("n").alias("all_n"))
    folds = F.explode(F.array(*[F.lit(f).cast("bigint") for f in range(-1, FOLDS)])).alias("fold")
    own = own.select(F.col(key).alias("own"), F.col("fold").alias("own_fold"), "medals", "n")
    others = (
        total.select("*", folds)
        .join(own, F.col(key).eqNullSafe(F.col("own")) & (F.col("fold") == F.col("own_fold")), "left")
        .fillna(0, ["medals", "n"])
    )
    rate = (F.col("all_medals") - F.col("medals") + F.lit(PRIOR_WEIGHT * base)) / (F.col("all_n") - F.col("n") + F.lit(PRIOR_WEIGHT))
    rates = materialize(others.select(F.col(key).alias("_key"), F.col("fold").alias("_fold"), rate.alias(f"{key}_rate")))
    joined = rows.join(rates, F.col(key).eqNullSafe(F.col("_key")) & (F.col("fold") == F.col("_fold")), "left")
    return joined.drop("_key", "_fold").fillna(base, [f"{key}_rate"])


def _design(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Numeric feature columns, every statistic taken from ``train`` only."""
    means = train.agg(*[F.avg(c).alias(f"mean_{c}") for c in MEASURES], F.avg("label").alias("base_rate")).first()
    base = means["base_rate"] or 0.0
    out = _with_rate(_with_rate(rows, train, "noc", base), train, "sport_id", base)
    cols = [F.col("noc_rate"), F.col("sport_id_rate")]
    for c in MEASURES:
        mean = means[f"mean_{c}"] or 0.0
        cols.append(F.coalesce(F.col(c), F.lit(mean)).cast("double").alias(f"{c}_f"))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    cols.append((F.col("sex") == "F").cast("double").alias("female"))
    cols.append((F.lit(1.0) / F.coalesce(F.col("field_size"), F.lit(1))).alias("inverse_field"))
    return out.select("athlete_id", "event_id", "medal", "label", "holdout", "fold", *cols).fillna(0.0, ["female"])


FEATURES = ["noc_rate", "sport_id_rate", *[f"{c}_f" for c in MEASURES], *[f"{c}_missing" for c in MEASURES], "female", "inverse_field"]


def medal_chance_model(m: Model) -> DataFrame:
    """Every result with ``medal_chance``, the fitted probability of a medal, and whether
    it was held out from training."""
    rows = materialize(result_features(m))
    train = rows.where(~F.col("holdout") & F.col("label").isNotNull())
    design = materialize(_design(rows, train))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(design)
    training = assembled.where(F.col("fold") >= 0)

    def fit(results: DataFrame, penalty: float) -> LogisticRegressionModel:
        return LogisticRegression(maxIter=25, regParam=penalty, elasticNetParam=1.0).fit(results)

    right = vector_to_array(F.col("probability"))[F.col("label").cast("int")]
    checked = training.where("fold = 0")
    for penalty in PENALTIES:
        scored = fit(training.where("fold > 0"), penalty).transform(checked)
        checked = scored.withColumn(f"loss_{penalty}", -F.log(right)).drop("rawPrediction", "probability", "prediction")
    gains = [F.col(f"`loss_{PENALTIES[0]}`") - F.col(f"`loss_{p}`") for p in PENALTIES]
    sure = checked.agg(*[F.avg(g) - 2 * F.stddev_pop(g) / F.sqrt(F.count(g)) for g in gains]).first()
    penalty = max(zip(PENALTIES, sure, strict=True), key=lambda choice: choice[1] or 0.0)[0]
    model = fit(training, penalty)
    scored = model.transform(assembled)
    return scored.select(
        "athlete_id", "event_id", "medal",
        vector_to_array(F.col("probability"))[1].alias("medal_chance"),
        "holdout",
    )
