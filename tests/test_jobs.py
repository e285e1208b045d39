"""Jobs that write (refresh, upsert, quarantine, publish), streams, sketches, sampling,
name search and teammate components, each against a brute-force or exact check."""

from __future__ import annotations

import datetime
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.functions.cleaning import clean_lines
from podium.plans import delivery, publish
from podium.schema import CSV_FIELDS, RAW_LINE_SCHEMA
from podium.sources.delivery import read_result_lines
from podium.sources.store import Model, read_table, write_model
from podium.streaming import results

from .conftest import bag, data_dir


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def model(spark):
    return Model.read(spark, data_dir("sf0.01"))


def test_upsert_merges_and_reruns_unchanged(spark, scratch):
    src = data_dir("sf0.001")
    store = fresh(scratch, "upsert")
    write_model(Model.read(spark, src), store)
    flat = clean_lines(read_result_lines(spark, src))
    expected = bag(delivery.merge_results(flat, Model.read(spark, src)).collect())
    quarantine = fresh(scratch, "quarantine")
    first = bag(delivery.upsert_delivery(spark, flat, store, quarantine).collect())
    assert first == expected
    athletes_after = read_table(spark, store, "athletes").count()
    second = bag(delivery.upsert_delivery(spark, flat, store, quarantine).collect())
    assert second == first
    assert read_table(spark, store, "athletes").count() == athletes_after
    assert spark.read.parquet(quarantine).count() > 0
    known = read_table(spark, store, "athletes").select("athlete_id")
    assert flat.where(F.col("id").isNotNull()).select(F.col("id").alias("athlete_id")).join(known, "athlete_id", "left_anti").count() == 0


def test_publish_writes_each_report(spark, scratch, model):
    out = fresh(scratch, "published")
    counts = {r["report_name"]: r["row_count"] for r in publish.publish_reports(spark, model, out).collect()}
    assert set(counts) == set(publish.FIXED_REPORTS)
    assert counts["sport_profile"] == model.sports.count()
    medal = spark.read.parquet(os.path.join(out, "medal_table")).collect()
    assert len(medal) == counts["medal_table"]
    totals = [r["total"] for r in medal]
    assert totals == sorted(totals, reverse=True)


def test_streams_resume_without_loss_or_repeats(spark, scratch):
    base = fresh(scratch, "stream")
    landing, sink, ck = (os.path.join(base, p) for p in ("landing", "flat", "ck"))
    tally_t, tally_ck = os.path.join(base, "tally"), os.path.join(base, "tally_ck")
    header = ",".join(CSV_FIELDS)
    # Invented delivery files landing in two rounds; the second round repeats a line on purpose.
    files = [
        ["1,Ada,F,20,170,60,Alpha,ALP,2012 Summer,2012,Summer,London,Swimming,Swim 100,Gold",
         "2,Bo,M,,180,80,Beta,BET,2012 Summer,2012,Summer,London,Swimming,Swim 100,No medal"],
        ["3,Cy,M,30,N,,Gamma,GAM,2010 Winter,2010,Winter,Vancouver,Luge,Luge One,Bronze",
         "3,Cy,M,30,N,,Gamma,GAM,2010 Winter,2010,Winter,Vancouver,Luge,Luge One,Bronze"],
    ]
    os.makedirs(landing)
    for i, body in enumerate(files):
        with open(os.path.join(landing, f"results_{i}.csv"), "w", encoding="utf-8") as f:
            f.write(header + "\n" + "\n".join(body) + "\n")
        lines = results.read_landing(spark, landing, fmt="csv", files_per_batch=1)
        results.start_ingest(lines, sink, ck).awaitTermination()
        results.start_medal_tally(lines, tally_t, tally_ck).awaitTermination()
    got = spark.read.parquet(sink).orderBy("id").collect()
    assert [r["id"] for r in got] == [1, 2, 3, 3]
    assert got[1]["age"] is None and got[2]["height"] is None
    tally = {(r["noc"], r["year"]): (r["gold"], r["silver"], r["bronze"], r["other_lines"])
             for r in results.read_counts(spark, tally_t).collect()}
    assert tally == {("ALP", 2012): (1, 0, 0, 0), ("BET", 2012): (0, 0, 0, 1), ("GAM", 2010): (0, 0, 2, 0)}


def test_daily_counts_use_utc_days(spark):
    late = datetime.datetime(2017, 3, 1, 23, 59, 59)
    rows = [tuple(["1"] * 9 + ["2012", "Summer", "London", "S", "E", m]) + ("f", t)
            for m, t in [("Gold", late), ("No medal", late), ("Gold", late + datetime.timedelta(seconds=2))]]
    got = results.daily_counts(spark.createDataFrame(rows, RAW_LINE_SCHEMA)).orderBy("day_start").collect()
    assert [(r["day_start"], r["lines"], r["medal_lines"]) for r in got] == [
        (datetime.datetime(2017, 3, 1), 2, 1), (datetime.datetime(2017, 3, 2), 1, 1)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_edition_sample_is_repeatable_and_within_bounds(spark, scale):
    lines = read_result_lines(spark, data_dir(scale))
    sample = delivery.sample_lines_by_edition(lines)
    first = bag(sample.collect())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        assert bag(delivery.sample_lines_by_edition(lines).collect()) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    every = bag(clean_lines(lines).collect())
    assert first and all(n <= every[row] for row, n in first.items())
    edition = ["year", "season", "city"]
    totals = {tuple(r[:3]): r["count"] for r in clean_lines(lines).groupBy(*edition).count().collect()}
    kept = {tuple(r[:3]): r["count"] for r in sample.groupBy(*edition).count().collect()}
    for key, n in totals.items():
        assert abs(kept.get(key, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_load_delivery_writes_the_typed_flat_table(spark, scratch):
    from podium.sources.delivery import load_delivery

    landing = fresh(scratch, "landing")
    os.makedirs(landing)
    # Invented delivery file.
    with open(os.path.join(landing, "results_0001.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(CSV_FIELDS) + "\n")
        f.write("7,Eve,F,19.5,165,N,Delta,DEL,2016 Summer,2016,Summer,Rio de Janeiro,Judo,Judo -52,Bronze\n")
    flat_path = fresh(scratch, "flat")
    flat = load_delivery(spark, landing, flat_path)
    row = flat.first()
    assert (row["id"], row["age"], row["height"], row["weight"], row["medal"]) == (7, 20, 165, None, "Bronze")
    assert dict(spark.read.parquet(flat_path).dtypes)["year"] == "int"


def test_writing_jobs_fill_their_output_folder(spark, scratch):
    root, out = data_dir("sf0.001"), fresh(scratch, "outputs")
    flat = bag(jobs.load_results_csv(spark, root, out).collect())
    assert flat == bag(clean_lines(read_result_lines(spark, root)).collect())
    bad = jobs.quarantine_bad_lines(spark, root, out)
    passed = spark.read.parquet(f"{out}/flat.parquet").count()
    assert bad.count() and bad.count() + passed == sum(flat.values())
    merged = bag(jobs.upsert_delivery(spark, root, out).collect())
    assert merged == bag(read_table(spark, out, "athlete_event_medal").collect())
    assert merged == bag(jobs.upsert_delivery(spark, root, out).collect())
    athletes = Model.read(spark, root).athletes
    added = jobs.insert_select(spark, root, fresh(scratch, "athletes"))
    assert added.count() and read_table(spark, out, "athletes").count() == athletes.count() + added.count()


def test_repeated_lines_are_found_without_sorting_event_texts(spark):
    found = delivery.dedupe_lines(clean_lines(read_result_lines(spark, data_dir("sf0.001"))))
    plan = found._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Exchange hashpartitioning(id#" in line]
    assert grouped and all("event_number#" in line and " event#" not in line for line in grouped)
