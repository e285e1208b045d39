"""Forecasts of each committee's share of the medals at coming games.

A forecast is a mean of the committee's earlier shares in which each earlier games weighs
``memory`` times the next one: 0 repeats the last share, 1 weighs all games alike. For every
forecast the memory is the one that would have forecast the games before it best, so
nothing is learned from the games to be forecast or from later ones.

The medals are counted first; everything after that works on one row per committee and games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import materialize
from podium.plans.scoped import scoped_medals
from podium.sources.store import Model

MEMORIES = (0.0, 0.3, 0.5, 0.7, 0.85, 1.0)
FIRST_FORECAST = 4


def medal_shares(m: Model) -> DataFrame:
    """(season, year, turn, noc, share) of medal-winning codes; ``turn`` numbers the years of
    a season that have medals from 1. Games of one season and year are one."""
    games = m.games.select("game_id", "season", "year").dropna()
    counts = scoped_medals(m).where(F.col("noc").isNotNull()).join(games, "game_id").groupBy("season", "year", "noc").count()
    return counts.select(
        "season", "year", "noc",
        F.dense_rank().over(Window.partitionBy("season").orderBy("year")).alias("turn"),
        (F.col("count") / F.sum("count").over(Window.partitionBy("season", "year"))).alias("share"),
    )


def medal_share_forecast(m: Model) -> DataFrame:
    """(season, year, noc, forecast_share, actual_share) for every year with medals from a
    season's fourth on, and for its next games, whose year and actual share are NULL.

    Each has a row per code that ever won a medal in the season; shares add up to 1.
    """
    shares = materialize(medal_shares(m))
    years = shares.select("season", "year", "turn").distinct()
    coming = years.groupBy("season").agg((F.max("turn") + 1).alias("turn")).withColumn("year", F.lit(None).cast("int"))
    targets = years.unionByName(coming).where(F.col("turn") > 1)

    earlier = shares.select("season", F.col("turn").alias("past"), "noc", "share")
    memory = F.explode(F.array(*map(F.lit, MEMORIES))).alias("memory")
    weighted = (
        earlier.join(targets.select("season", "turn"), "season").where(F.col("past") < F.col("turn"))
        .select("*", memory)
        .groupBy("season", "turn", "memory", "noc")
        .agg(F.sum(F.col("share") * F.pow("memory", F.col("turn") - 1 - F.col("past"))).alias("weight"))
    )
    whole = Window.partitionBy("season", "turn", "memory")
    forecasts = weighted.select("season", "turn", "memory", "noc", (F.col("weight") / F.sum("weight").over(whole)).alias("forecast_share"))
    codes = shares.select("season", "noc").distinct()
    rows = materialize(
        targets.join(codes, "season").select("*", memory)
        .join(forecasts, ["season", "turn", "memory", "noc"], "left")
        .join(shares.select("season", "turn", "noc", F.col("share").alias("actual_share")), ["season", "turn", "noc"], "left")
        .fillna(0.0, ["forecast_share"])
        .withColumn("actual_share", F.when(F.col("year").isNotNull(), F.coalesce("actual_share", F.lit(0.0))))
    )
    errors = rows.groupBy("season", "turn", "memory").agg(
        F.sum(F.pow(F.col("forecast_share") - F.col("actual_share"), F.lit(2))).alias("error")
    )
    before = Window.partitionBy("season", "memory").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    record = errors.select("season", "turn", "memory", F.coalesce(F.sum("error").over(before), F.lit(0.0)).alias("past_error"))
    best = record.groupBy("season", "turn").agg(F.min_by("memory", F.struct("past_error", "memory")).alias("memory"))
    return (
        rows.join(best, ["season", "turn", "memory"])
        .where((F.col("turn") >= FIRST_FORECAST) | F.col("year").isNull())
        .select("season", "year", "noc", "forecast_share", "actual_share")
    )
