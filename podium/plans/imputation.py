"""Fill missing heights and weights of participations.

A missing measure is predicted as the median of that measure in a group of training
participations (both measures known). Which grouping is used is chosen from the data:
candidate groupings by sex, sport, age bucket and the other measure's bucket are each
fitted on 90% of the training rows and scored (mean absolute error) on the other 10%;
grouping by sex alone is always a candidate, and a richer grouping is chosen only when
it beats it by ``MIN_GAIN``. Groups smaller than ``MIN_GROUP_ROWS`` fall back to the
sex median, then to the overall median. Rows without the other measure use the best
grouping that does not need it.

Every fit is a grouped aggregation with a mergeable quantile sketch, so no group is
ever gathered in one task; the per-group medians are small lookup tables (bounded by
sexes x sports x buckets) that are size-checked and broadcast back. Known values are
never changed; predictions are whole units clipped to a plausible range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.joins import materialize
from podium.operators.parallel import run_concurrently
from podium.operators.relational import single_value
from podium.sources.store import Model

MEASURES = {"height": (120, 230), "weight": (30, 200)}
# Bucket widths (cm, kg, years) for the measure used as a predictor and for age.
BUCKET = {"height": 4, "weight": 4, "age": 3}
PRIOR_ROWS = 30
MIN_GAIN = 0.01
MEDIAN_ACCURACY = 100_000
VALIDATION_FRACTION = 0.1
KEY = ["athlete_id", "game_id", "noc_id"]


def participation_features(m: Model) -> DataFrame:
    """One row per participation: key, sex, age, height, weight and its sport (the
    smallest sport id among its scoped results, NULL when it has none)."""
    sports = (
        m.athlete_event_medal.select("athlete_id", "event_id")
        .join(m.sport_events.select("event_id", "game_id", "sport_id"), "event_id")
        .groupBy("athlete_id", "game_id")
        .agg(F.min("sport_id").alias("sport_id"))
    )
    return (
        m.athlete_game.select(*KEY, "age", "height", "weight")
        .join(m.athletes.select("athlete_id", "sex"), "athlete_id", "left")
        .join(sports, ["athlete_id", "game_id"], "left")
    )


def _bucketed(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.floor(F.col(c) / w).cast("int").alias(f"{c}_b") for c, w in BUCKET.items()]
    )


def candidate_groupings(target: str) -> list[list[str]]:
    """Groupings tried for ``target``; the first is the baseline (sex alone)."""
    other = "weight_b" if target == "height" else "height_b"
    return [
        ["sex"],
        ["sex", "sport_id"],
        ["sex", "age_b"],
        ["sex", "sport_id", "age_b"],
        ["sex", other],
        ["sex", "sport_id", other],
    ]


def _medians(train: DataFrame, keys: list[str], target: str, column: str = "group_median") -> DataFrame:
    """Per-group medians of ``target``, with the rows each one rests on (``<column>_rows``).
    NULL sex is a group of its own; NULL sport or buckets are not grouped."""
    keyed = train.where(F.col(target).isNotNull())
    for k in keys:
        if k != "sex":
            keyed = keyed.where(F.col(k).isNotNull())
    stats = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(target, 0.5, MEDIAN_ACCURACY).alias(column)
    )
    return materialize(stats.withColumnRenamed("n", f"{column}_rows"))


def _join_medians(rows: DataFrame, medians: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, matching NULL sex to NULL sex."""
    renamed = medians
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__m_{k}")
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"__m_{k}"]) if k == "sex" else rows[k] == renamed[f"__m_{k}"]
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "left").drop(*[f"__m_{k}" for k in keys])


def _blend(column: str, overall: Column) -> Column:
    """The group median drawn towards the median of the sex: a group of n rows weighs
    n / (n + ``PRIOR_ROWS``), so small groups count for little and large ones for nearly all."""
    wide = F.coalesce(F.col("sex_median"), overall)
    n = F.col(f"{column}_rows")
    return F.coalesce((n * F.col(column) + PRIOR_ROWS * wide) / (n + PRIOR_ROWS), wide)


def _fallback(train: DataFrame, target: str) -> tuple[DataFrame, Column]:
    by_sex = _medians(train, ["sex"], target, "sex_median")
    overall = single_value(
        train.agg(F.percentile_approx(target, 0.5, MEDIAN_ACCURACY).alias("overall_median")), "overall_median"
    )
    return by_sex, overall


def _clip(pred: Column, target: str) -> Column:
    lo, hi = MEASURES[target]
    return F.least(F.greatest(F.round(pred), F.lit(lo)), F.lit(hi)).cast("int")


def choose_groupings(train: DataFrame, target: str) -> tuple[list[str], list[str]]:
    """(best grouping when the other measure is known, best grouping without it).

    Every candidate is fitted on 90% of ``train`` and all are scored together in one pass
    over the other 10%. Sex alone wins unless another candidate beats it by ``MIN_GAIN``.
    """
    other = "weight_b" if target == "height" else "height_b"
    candidates = candidate_groupings(target)
    fit = materialize(train.sample(False, 1 - VALIDATION_FRACTION, seed=11))
    valid = train.join(fit.select(*KEY), KEY, "left_anti")
    by_sex, overall = _fallback(fit, target)
    fitted = run_concurrently(
        {i: (lambda i=i, keys=keys: _medians(fit, keys, target, f"m{i}")) for i, keys in enumerate(candidates)}
    )
    scored = _join_medians(valid, by_sex, ["sex"])
    for i, keys in enumerate(candidates):
        scored = _join_medians(scored, fitted[i], keys)
    errors = scored.agg(
        *[
            F.avg(F.abs(_clip(_blend(f"m{i}", overall), target) - F.col(target)))
            for i in range(len(candidates))
        ]
    ).first()
    scores = [(keys, float("inf") if e is None else e) for keys, e in zip(candidates, errors)]

    def best(allowed):
        baseline = scores[0][1]
        keys, error = min(allowed, key=lambda s: s[1])
        return keys if error < baseline * (1 - MIN_GAIN) else scores[0][0]

    return best(scores), best([s for s in scores if other not in s[0]])


def _predict(rows: DataFrame, keys: list[str], medians: DataFrame, fallback, target: str) -> DataFrame:
    by_sex, overall = fallback
    joined = _join_medians(_join_medians(rows, medians, keys), by_sex, ["sex"])
    pred = _blend("group_median", overall)
    return joined.withColumn(f"pred_{target}", _clip(pred, target)).drop("group_median", "group_median_rows", "sex_median", "sex_median_rows")


def fill(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` with missing heights and weights filled from medians fitted on ``train``."""
    train = materialize(_bucketed(train))
    out = _bucketed(rows)
    for target in MEASURES:
        other = "weight" if target == "height" else "height"
        fallback = _fallback(train, target)
        with_other, without_other = choose_groupings(train, target)
        known = out.where(F.col(other).isNotNull())
        unknown = out.where(F.col(other).isNull())
        out = _predict(known, with_other, _medians(train, with_other, target), fallback, target).unionByName(
            _predict(unknown, without_other, _medians(train, without_other, target), fallback, target)
        )
    return out.select(
        *KEY,
        F.coalesce(F.col("height"), F.col("pred_height")).alias("height"),
        F.coalesce(F.col("weight"), F.col("pred_weight")).alias("weight"),
    )


def impute_measures(m: Model) -> DataFrame:
    """Participations with a missing height or weight, with both filled; every complete
    participation trains."""
    features = participation_features(m)
    complete = features.where(F.col("height").isNotNull() & F.col("weight").isNotNull())
    missing = features.where(F.col("height").isNull() | F.col("weight").isNull())
    return fill(missing, complete)


def measure_imputation(m: Model) -> DataFrame:
    """One row per participation with a missing height or weight, both measures filled."""
    return impute_measures(m)
