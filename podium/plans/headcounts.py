"""Exact distinct athletes for any set of games, from stored bitmaps.

Distinct counts of several games can't be added up, as athletes come back. A bitmap with a bit per athlete can:
the bitmaps of some games are merged bit by bit and then counted, without reading the participations
again. Bitmaps cover 32,768 ids each, which suits ids that are given out in sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.schema import SUMMER, WINTER
from podium.sources.store import Model


def athlete_bitmaps(m: Model) -> DataFrame:
    """(noc, game_id, ids, athletes): the athletes of every committee code and games, by range of ids."""
    entries = m.athlete_game.select("athlete_id", "game_id", "noc_id").join(m.noc.select("noc_id", "noc"), "noc_id")
    ids = F.bitmap_bucket_number("athlete_id").alias("ids")
    return entries.groupBy("noc", "game_id", ids).agg(F.bitmap_construct_agg(F.bitmap_bit_position("athlete_id")).alias("athletes"))


def count_athletes(bitmaps: DataFrame, *by: str) -> DataFrame:
    """Distinct athletes per ``by`` over all games that ``bitmaps`` holds; filter or join it first to choose some."""
    merged = bitmaps.groupBy(*by, "ids").agg(F.bitmap_or_agg("athletes").alias("athletes"))
    return merged.groupBy(*by).agg(F.sum(F.bitmap_count("athletes")).alias("athletes"))


def athletes_by_season(bitmaps: DataFrame, games: DataFrame) -> DataFrame:
    """Per committee code: distinct athletes at summer games, at winter games and at any games.
    Athletes of both seasons count once in ``athletes``."""
    seasons = bitmaps.join(games.select("game_id", "season"), "game_id")
    parts = count_athletes(bitmaps, "noc").select("noc", F.lit("athletes").alias("kind"), "athletes").unionByName(
        count_athletes(seasons.where(F.col("season").isin(SUMMER, WINTER)), "noc", "season").withColumnRenamed("season", "kind")
    )
    kinds = {"athletes": "athletes", "summer_athletes": SUMMER, "winter_athletes": WINTER}
    return parts.groupBy("noc").agg(
        *[F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("athletes"))), F.lit(0)).alias(name) for name, kind in kinds.items()]
    )


ATHLETES_BY_SEASON_SQL = """
SELECT n.noc, count(DISTINCT p.athlete_id) AS athletes,
       count(DISTINCT p.athlete_id) FILTER (WHERE g.season = 'Summer') AS summer_athletes,
       count(DISTINCT p.athlete_id) FILTER (WHERE g.season = 'Winter') AS winter_athletes
FROM athlete_game p JOIN noc n USING (noc_id) LEFT JOIN games g USING (game_id)
GROUP BY n.noc
"""
