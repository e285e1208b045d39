"""Relational building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.schema import BRONZE, GOLD, NO_MEDAL, SILVER


def single_value(df: DataFrame, column: str) -> Column:
    """A scalar subquery over a one-row lookup.

    No row gives NULL (so comparisons with it match nothing); several rows fail the
    query when it runs, as a scalar subquery must.
    """
    return df.select(column).scalar()


def games_id(games: DataFrame, year: int, city: str | None = None) -> Column:
    """The id of the one games row of ``year`` (and ``city``, when given)."""
    cond = F.col("year") == F.lit(year)
    if city is not None:
        cond = cond & (F.col("city") == F.lit(city))
    return single_value(games.where(cond), "game_id")


def medal_count_columns(medal: Column | str = "medal", total: bool = False) -> list[Column]:
    """gold, silver, bronze: rows with that exact medal; ``total`` adds non-null medals."""
    m = F.col(medal) if isinstance(medal, str) else medal
    cols = [
        F.count_if(m == GOLD).alias("gold"),
        F.count_if(m == SILVER).alias("silver"),
        F.count_if(m == BRONZE).alias("bronze"),
    ]
    if total:
        cols.append(F.count(m).alias("total"))
    return cols


def is_medal(medal: Column) -> Column:
    """A real medal: Gold, Silver or Bronze, exact text."""
    return medal.isin(GOLD, SILVER, BRONZE)


def is_not_no_medal(medal: Column) -> Column:
    """Non-null and not exactly ``No medal`` (so lower-case variants count as medals)."""
    return medal.isNotNull() & (medal != NO_MEDAL)


def medal_rank(medal: Column) -> Column:
    """Sort rank of a medal: Gold, then Silver, then anything else."""
    return F.when(medal == GOLD, 1).when(medal == SILVER, 2).otherwise(3)


def career_order(df: DataFrame) -> DataFrame:
    """Order career rows by age (NULL first), then Gold, Silver, the rest, then medal text."""
    return df.orderBy(
        F.col("age").asc_nulls_first(),
        medal_rank(F.col("medal")),
        F.col("medal").asc_nulls_first(),
    )


def top_k(df: DataFrame, k: int, by: str, tiebreak: str) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by ascending ``tiebreak``.

    Planned as a distributed take-ordered: each partition keeps its own k best rows.
    """
    return df.orderBy(F.col(by).desc(), F.col(tiebreak).asc_nulls_first()).limit(k)


def flag_any(cond: Column) -> Column:
    """Aggregate: whether any row of the group satisfies ``cond`` (NULLs count as false)."""
    return F.coalesce(F.max(F.coalesce(cond, F.lit(False))), F.lit(False))
