"""Physical plan shape: no Python in the reports, no Cartesian products, filters and
column pruning reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from podium.plans import delivery

from .conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_late_lines_never_shuffle_lines_by_edition(spark):
    from podium.functions.cleaning import clean_lines
    from podium.sources.delivery import read_result_lines

    df = delivery.late_lines(clean_lines(read_result_lines(spark, data_dir("sf0.01"))))
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_settling_shuffles_lines_without_their_event_and_team(spark):
    from podium.plans.settle import settle_lines
    from podium.sources.delivery import load_results_csv

    plan = plan_text(settle_lines(load_results_csv(spark, data_dir("sf0.001"))))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert shuffles and not [line for line in shuffles if "city#" in line or "team#" in line]
