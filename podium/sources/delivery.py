"""Deliveries of flat result lines: landing CSV files, or a Parquet table of the same text lines.

Every CSV field is read as text with a fixed positional schema (never inferred), so a
junk value can never fail the read or change a column's type; cleaning happens after.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.cleaning import clean_lines
from podium.schema import CSV_TEXT_SCHEMA, FLAT_SCHEMA, RAW_LINE_SCHEMA

RESULT_LINES_TABLE = "result_lines"
RAW_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_LINE_SCHEMA.names])


def read_result_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines kept as a text table ``result_lines`` under ``root``."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(f"{root.rstrip('/')}/{RESULT_LINES_TABLE}.parquet")


def csv_options(escape: str = '"', whole_files: bool = True) -> dict[str, str]:
    """Reader options for delivery files: comma-separated, ``"``-quoted, one header line.

    Quotes inside a field are doubled by default (``escape='"'``); pass ``escape='\\\\'``
    for backslash-escaped files. With ``whole_files``, quoted fields may hold line breaks, and a
    file is read by one task; without, large files are split. Line ends may be LF or CRLF. Spark reads an empty
    unquoted field as NULL whatever the options say, so the null marker is a character
    deliveries never hold and ``read_result_csv`` turns NULL back into empty text;
    ``\\N`` and ``NULL`` stay text until cleaning.
    """
    lines = {"multiLine": "true"} if whole_files else {"multiLine": "false", "lineSep": "\n"}
    return lines | {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": escape,
        "nullValue": "\u0000",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "enforceSchema": "true",
    }


def files_with_broken_fields(spark: SparkSession, path: str, escape: str = '"') -> list[str]:
    """Files in which a quoted field may hold a line break, found by one scan of the text.

    A field that goes on in the next line leaves an odd number of quotes in its own, as quotes
    inside a field are doubled or escaped.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    line = F.col("value") if escape == '"' else F.regexp_replace("value", r"\\.", "")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    odd = text.where(quotes % 2 == 1).select("_metadata.file_path").distinct()
    return sorted(row.file_path for row in odd.collect())


def _as_path(file_path: str) -> str:
    """A file's reported address as a path to read, without meaning for wildcards."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(file_path))


def read_result_csv(spark: SparkSession, path: str, escape: str = '"', relayed: bool = False) -> DataFrame:
    """Read landing CSV files as raw text lines.

    Files whose fields hold no line breaks are split over tasks, however large they are; only the others
    are read by one task each. ``src_file`` is the file a line came from and ``delivered_at`` the
    file's landing (modification) time. In ``relayed`` files every line carries these two after the fifteen
    fields, the time as ``2017-01-31 10:20:30.123456Z``.
    """
    schema = RAW_TEXT_SCHEMA if relayed else CSV_TEXT_SCHEMA

    def read(paths: str | list[str], whole_files: bool) -> DataFrame:
        lines = spark.read.schema(schema).options(**csv_options(escape, whole_files)).csv(paths)
        return lines.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("landed"))

    broken = files_with_broken_fields(spark, path, escape)
    lines = read(path, False)
    if broken:
        lines = lines.where(~F.col("file").isin(broken)).unionAll(read([_as_path(f) for f in broken], True))
    landed = ("src_file", F.rtrim("delivered_at", F.lit("\r")).cast("timestamp")) if relayed else ("file", F.col("landed"))
    return lines.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_TEXT_SCHEMA.fieldNames()],
        F.col(landed[0]).alias("src_file"), landed[1].alias("delivered_at"),
    )


def load_results_csv(spark: SparkSession, root: str) -> DataFrame:
    """The delivery under ``root`` cleaned into typed flat rows (one per line)."""
    return clean_lines(read_result_lines(spark, root))


def write_flat(flat: DataFrame, path: str) -> None:
    """Store cleaned lines as the typed flat table (overwritten on rerun)."""
    flat.select(*FLAT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)


def load_delivery(
    spark: SparkSession, csv_path: str, flat_path: str, escape: str = '"', relayed: bool = False
) -> DataFrame:
    """Read landing CSV files, clean them and write the typed flat table; returns it."""
    write_flat(clean_lines(read_result_csv(spark, csv_path, escape, relayed)), flat_path)
    return spark.read.schema(FLAT_SCHEMA).parquet(flat_path)
