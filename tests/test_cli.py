"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from podium.__main__ import job_names, main

from .conftest import data_dir


def test_cli_writes_a_job_result(spark, scratch):
    assert "medal_table" in job_names() and "refresh_model" in job_names()
    out = os.path.join(scratch, "cli-medal-table")
    assert main(["medal_table", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0


def test_cli_passes_values_to_a_job(spark, scratch):
    athlete = spark.read.parquet(f"{data_dir('sf0.001')}/athlete_event_medal.parquet").first().athlete_id
    out = os.path.join(scratch, "cli-career")
    values = ["--set", f"athlete_id={athlete}", "--out", out]
    assert main(["athlete_career", data_dir("sf0.001"), *values]) == 0
    names = {r.name for r in spark.read.parquet(out).select("name").distinct().collect()}
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/athletes.parquet").where(f"athlete_id = {athlete}").first()
    assert names <= {stored.name}
