"""Display values: games labels and means rounded to one decimal place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def games_label(city: Column, year: Column, season: Column, year_first: bool = False) -> Column:
    """``City Year (Season)``, or ``Year City (Season)``; a NULL part is written as empty text."""
    first, second = (year, city) if year_first else (city, year)
    return F.concat(_text(first), F.lit(" "), _text(second), F.lit(" ("), _text(season), F.lit(")"))


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded to one decimal place, exact halves upward; NULL when count is 0.

    Computed in integers, floor((20 * total + count) / (2 * count)) / 10, so the result
    does not depend on floating-point summation order.
    """
    total = total.cast("bigint")
    count = count.cast("bigint")
    numerator = total * 20 + count
    denominator = count * 2
    tenths = (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)") / denominator
    return F.when(count > 0, tenths.cast("bigint").cast("double") / 10.0)
