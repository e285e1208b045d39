"""Cleaning of delivered text: numbers, tokens, quotes, line ends, and the CSV round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from podium.functions.cleaning import clean_lines, text_to_integer
from podium.plans.settle import sorted_out
from podium.schema import CSV_FIELDS, RAW_LINE_SCHEMA
from podium.sources.delivery import read_result_csv, read_result_lines, write_flat

from .conftest import bag, data_dir


@pytest.mark.parametrize(
    "text, expected",
    [
        ("72", 72), ("72.5", 73), ("72.4999", 72), ("23.0", 23), ("-2.5", -3), ("-2.4", -2),
        ("0.5", 1), ("007", 7), ("", None), ("\\N", None), ("NULL", None), ("NA", None), ("N", None),
        ("abc", None), ("?", None), ("2O", None), (" ", None), ("1,80", None), ("n/a", None),
        (" 5", None), ("5.", None), (".5", None), ("+5", None), ("12\n", None),
        ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), (None, None),
    ],
)
def test_text_to_integer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(text_to_integer(F.col("s")).alias("v")).first()["v"] == expected


def _raw(spark, **overrides):
    base = dict(zip(CSV_FIELDS, ["1", "Ada", "F", "20", "170", "60", "Alpha", "ALP", "2012 Summer",
                                 "2012", "Summer", "London", "Swimming", "Swim 100", "Gold"]))
    base.update(overrides)
    import datetime

    row = tuple(base[f] for f in CSV_FIELDS) + ("f.csv", datetime.datetime(2017, 1, 2))
    return spark.createDataFrame([row], RAW_LINE_SCHEMA)


def test_clean_lines_tokens_and_text(spark):
    row = clean_lines(_raw(spark, medal="No medal\r", team="", name="\\N", sex="NULL", city="London ",
                           height="N", weight="72.5", age="abc")).first()
    assert row["medal"] == "No medal"
    assert row["team"] == ""
    assert row["name"] is None and row["sex"] is None
    assert row["city"] == "London "
    assert (row["height"], row["weight"], row["age"]) == (None, 73, None)


def test_only_one_trailing_cr_is_removed(spark):
    assert clean_lines(_raw(spark, medal="Gold\r\r")).first()["medal"] == "Gold\r"
    assert clean_lines(_raw(spark, medal="\\N\r")).first()["medal"] is None
    assert clean_lines(_raw(spark, medal="gold")).first()["medal"] == "gold"


def test_csv_quotes_crlf_and_nulls(spark, scratch):
    folder = os.path.join(scratch, "csv-edge")
    os.makedirs(folder, exist_ok=True)
    # Invented lines: a quoted name with doubled quotes and a comma, CRLF line ends,
    # an empty team, \N in a text field.
    text = (
        "id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,event,medal\r\n"
        '1,"A ""Q"" B, Jr",M,30,N,,,ALP,2012 Summer,2012,Summer,London,Rowing,Row Pair,Gold\r\n'
        "2,Bo,\\N,,180,80.5,Beta,BET,2012 Summer,,Summer,London,Rowing,Row Pair,No medal\r\n"
    )
    with open(os.path.join(folder, "lines.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    got = clean_lines(read_result_csv(spark, folder)).orderBy("id").collect()
    assert got[0]["name"] == 'A "Q" B, Jr'
    assert got[0]["medal"] == "Gold" and got[1]["medal"] == "No medal"
    assert got[0]["team"] == "" and got[0]["height"] is None and got[0]["weight"] is None
    assert got[1]["sex"] is None and got[1]["year"] is None and got[1]["age"] is None and got[1]["weight"] == 81
    assert got[0]["src_file"].endswith("lines.csv")


def test_csv_round_trip_of_a_delivery(spark, scratch):
    """Writing the delivery's text lines as CSV and reading them back cleans to the same rows."""
    lines = read_result_lines(spark, data_dir("sf0.001"))
    folder = os.path.join(scratch, "round-trip")
    # A carriage return inside a quoted field would split the line on read; real CRLF
    # deliveries end lines with it, which test_csv_quotes_crlf_and_nulls covers.
    text = lines.withColumn("medal", F.regexp_replace("medal", "\r$", ""))
    text.select(*CSV_FIELDS).write.mode("overwrite").option("header", True).option("escape", '"') \
        .option("nullValue", "\\N").option("emptyValue", '""') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    back = clean_lines(read_result_csv(spark, folder)).select(*CSV_FIELDS).collect()
    direct = clean_lines(lines).select(*CSV_FIELDS).collect()
    assert bag(back) == bag(direct)


def test_flat_table_written_typed(spark, scratch):
    flat = clean_lines(read_result_lines(spark, data_dir("sf0.001")))
    path = os.path.join(scratch, "flat")
    write_flat(flat, path)
    written = spark.read.parquet(path)
    assert dict(written.dtypes)["id"] == "bigint" and dict(written.dtypes)["age"] == "int"
    assert written.count() == flat.count()


def test_csv_with_backslash_escaped_quotes(spark, scratch):
    folder = os.path.join(scratch, "csv-backslash")
    os.makedirs(folder, exist_ok=True)
    # Invented line whose name carries backslash-escaped quotes and a comma.
    text = (
        "id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,event,medal\n"
        '5,"A \\"Q\\" B, Jr",F,22,170,61,Alpha,ALP,2016 Summer,2016,Summer,Rio de Janeiro,Judo,Judo -57,Gold\n'
    )
    with open(os.path.join(folder, "lines.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    row = clean_lines(read_result_csv(spark, folder, escape="\\")).first()
    assert row["name"] == 'A "Q" B, Jr'
    assert (row["id"], row["age"], row["medal"]) == (5, 22, "Gold")


def longest_method(df) -> int:
    """Bytes of the longest method that Spark generates for ``df``. Java only interprets those of more than 8,000."""
    debug = getattr(getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def test_java_compiles_the_cleaning_of_a_line(spark):
    assert 0 < longest_method(clean_lines(read_result_lines(spark, data_dir("sf0.001")))) < 8000


def test_java_compiles_the_sorting_out_of_a_line(spark):
    assert 0 < longest_method(sorted_out(read_result_lines(spark, data_dir("sf0.001")))) < 8000
