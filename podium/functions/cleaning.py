"""Column expressions that clean delivered text into typed values.

All of them are built-in Spark expressions, so cleaning stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.schema import CSV_FIELDS, NULL_TOKENS, NUMBER_FIELDS

# A number as deliveries write it: optional minus, digits, optional dot and digits.
NUMBER_PATTERN = r"^(-?)([0-9]+)(?:\.([0-9]+))?\z"


def strip_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return (left by CRLF line ends)."""
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.char_length(c) - 1)).otherwise(c)


def null_token_to_null(c: Column) -> Column:
    """Text equal to a missing-value token (``\\N`` or ``NULL``) becomes NULL."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)


def text_to_integer(c: Column, dtype: str = "bigint") -> Column:
    """Parse delivered number text and round it to the nearest integer, halves away from zero.

    The rounding is done on the digits themselves (whole part plus one when the first
    fractional digit is 5 or more), so it is exact for any length of fraction. Once the
    text matches the number pattern, plain string functions split it (no regex capture
    groups per value). Empty text, tokens, junk such as ``abc`` or ``1,80`` and values
    too large for ``dtype`` become NULL.

    Each part is stated once: Spark generates one method for all fields of a line, and Java leaves
    methods of over 8,000 bytes uncompiled, which makes every line several times slower.
    """
    matched = c.rlike(NUMBER_PATTERN)
    whole = F.substring_index(F.ltrim(c, F.lit("-")), ".", 1).try_cast("bigint")
    round_up = c.contains(".") & c.rlike(r"\.[5-9]")
    sign = F.when(c.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    value = F.try_add(whole, round_up.cast("bigint")) * sign
    result = F.when(matched, value)
    return result if dtype == "bigint" else result.try_cast(dtype)


def clean_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean delivered text lines into typed flat rows, one output row per input line.

    Text fields keep their bytes; ``medal`` loses one trailing carriage return, then any
    text equal to ``\\N`` or ``NULL`` becomes NULL. Number fields become integers, with
    ``N`` also meaning missing for ``height``. Landing metadata and the columns
    in ``keep`` pass through.
    """
    cols = []
    for f in CSV_FIELDS:
        c = F.col(f)
        if f in NUMBER_FIELDS:
            cols.append(text_to_integer(c, "bigint" if f == "id" else "int").alias(f))
        elif f == "medal":
            cols.append(null_token_to_null(strip_trailing_cr(c)).alias(f))
        else:
            cols.append(null_token_to_null(c).alias(f))
    return raw.select(*cols, "src_file", "delivered_at", *keep)


def _number_sql(field: str, sql_type: str) -> str:
    digits = f"TRY_CAST(regexp_extract({field}, '^-?([0-9]+)', 1) AS HUGEINT)"
    round_up = f"CASE WHEN regexp_extract({field}, '\\.([0-9])', 1) >= '5' THEN 1 ELSE 0 END"
    sign = f"CASE WHEN starts_with({field}, '-') THEN -1 ELSE 1 END"
    return (
        f"CASE WHEN regexp_full_match({field}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({sign} * ({digits} + {round_up}) AS {sql_type}) END"
    )


def _text_sql(expr: str) -> str:
    return f"CASE WHEN ({expr}) IN ('\\N', 'NULL') THEN NULL ELSE ({expr}) END"


def _clean_lines_sql() -> str:
    cols = []
    for f in CSV_FIELDS:
        if f in NUMBER_FIELDS:
            cols.append(f"{_number_sql(f, 'BIGINT' if f == 'id' else 'INTEGER')} AS {f}")
        elif f == "medal":
            stripped = "CASE WHEN ends_with(medal, chr(13)) THEN left(medal, length(medal) - 1) ELSE medal END"
            cols.append(f"{_text_sql(stripped)} AS medal")
        else:
            cols.append(f"{_text_sql(f)} AS {f}")
    cols += ["src_file", "timezone('UTC', delivered_at) AS delivered_at"]
    return "SELECT " + ",\n       ".join(cols) + "\nFROM result_lines"


# The cleaning of ``clean_lines`` as a DuckDB query over the text table ``result_lines``.
CLEAN_LINES_SQL = _clean_lines_sql()
