"""Runnable jobs: each takes a SparkSession and the folder holding the tables, and returns
the job's result as a DataFrame.

A folder holds the stored model (``noc``, ``athletes``, ``games``, ``sports``,
``sport_events``, ``athlete_game``, ``athlete_event_medal``) and a delivery of text lines
(``result_lines``), each as ``<name>.parquet``. Jobs that write take the
output folder as ``out`` and replace what an earlier run left there; the input folder is
only read. Without ``out`` they write to a temporary folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators.joins import materialize, scratch_folder
from podium.plans import (
    analytics,
    delivery,
    extend,
    forecast,
    headcounts,
    imputation,
    matching,
    medal_model,
    normalise,
    operations,
    publish,
    repair,
    reports,
    scoped,
    upkeep,
    validation,
)
from podium.schema import FLAT_SCHEMA, MODEL_SCHEMAS, MODEL_TABLES
from podium.sources.buckets import bucketed_model, store_in_buckets
from podium.sources.delivery import load_results_csv as _clean_delivery
from podium.sources.delivery import read_result_lines, write_flat
from podium.sources.export import read_exported_csv, result_rows, write_result_csv
from podium.sources.store import Model, commit_tables, read_table, write_model


def _model(spark: SparkSession, root: str) -> Model:
    return Model.read(spark, root)


# Fixed reports over the stored model.
def list_sports(spark: SparkSession, root: str) -> DataFrame:
    return reports.list_sports(_model(spark, root))


def athlete_career(spark: SparkSession, root: str, athlete_id: int | None = None) -> DataFrame:
    return reports.athlete_career(_model(spark, root), athlete_id)


def events_per_games(spark: SparkSession, root: str) -> DataFrame:
    return reports.events_per_games(_model(spark, root))


def medalist_avg_age(spark: SparkSession, root: str) -> DataFrame:
    return reports.medalist_avg_age(_model(spark, root))


def oldest_athletes(spark: SparkSession, root: str) -> DataFrame:
    return reports.oldest_athletes(_model(spark, root))


def oldest_athlete_first(spark: SparkSession, root: str) -> DataFrame:
    return reports.oldest_athlete_first(_model(spark, root))


def medal_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.medal_table(_model(spark, root))


def top_gold_medalists(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_gold_medalists(_model(spark, root))


def youngest_athletes(spark: SparkSession, root: str) -> DataFrame:
    return reports.youngest_athletes(_model(spark, root))


def sport_profile(spark: SparkSession, root: str, sport_id: int | None = None) -> DataFrame:
    return reports.sport_profile(_model(spark, root), sport_id)


def sport_profile_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.sport_profile_all(_model(spark, root))


def dual_season_medals(spark: SparkSession, root: str) -> DataFrame:
    return reports.dual_season_medals(_model(spark, root))


def repeat_champions(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_champions(_model(spark, root))


def absent_teams(spark: SparkSession, root: str) -> DataFrame:
    return reports.absent_teams(_model(spark, root))


def absent_teams_distinct(spark: SparkSession, root: str) -> DataFrame:
    return reports.absent_teams_distinct(_model(spark, root))


def absent_committees(spark: SparkSession, root: str) -> DataFrame:
    return reports.absent_committees(_model(spark, root))


def athlete_career_batch(spark: SparkSession, root: str) -> DataFrame:
    return reports.athlete_career_batch(_model(spark, root))


def games_label(spark: SparkSession, root: str) -> DataFrame:
    return reports.games_label_table(_model(spark, root))


def sports_per_games(spark: SparkSession, root: str) -> DataFrame:
    return reports.sports_per_games(_model(spark, root))


# Per-edition readings.
def athlete_career_scoped(spark: SparkSession, root: str) -> DataFrame:
    return scoped.athlete_career_scoped(_model(spark, root))


def medalist_avg_age_scoped(spark: SparkSession, root: str) -> DataFrame:
    return scoped.medalist_avg_age_scoped(_model(spark, root))


def oldest_athletes_scoped(spark: SparkSession, root: str) -> DataFrame:
    return scoped.oldest_athletes_scoped(_model(spark, root))


def medal_table_scoped(spark: SparkSession, root: str) -> DataFrame:
    return scoped.medal_table_scoped(_model(spark, root))


def medal_table_overall(spark: SparkSession, root: str) -> DataFrame:
    return scoped.medal_table_overall(_model(spark, root))


def committee_medal_ranking(spark: SparkSession, root: str) -> DataFrame:
    return scoped.committee_medal_ranking(_model(spark, root))


def sport_profile_scoped(spark: SparkSession, root: str) -> DataFrame:
    return scoped.sport_profile_scoped(_model(spark, root))


def repeat_champions_scoped(spark: SparkSession, root: str) -> DataFrame:
    return scoped.repeat_champions_scoped(_model(spark, root))


def medal_progression(spark: SparkSession, root: str) -> DataFrame:
    return scoped.medal_progression(_model(spark, root))


def two_season_medalists(spark: SparkSession, root: str) -> DataFrame:
    return scoped.two_season_medalists(_model(spark, root))


# Delivery: cleaning and normalisation.
def load_results_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the delivery as the typed flat table ``out/flat.parquet``; returns that table."""
    path = f"{out or scratch_folder(spark, 'load')}/flat.parquet"
    write_flat(_clean_delivery(spark, root), path)
    return spark.read.schema(FLAT_SCHEMA).parquet(path)


def build_noc(spark: SparkSession, root: str) -> DataFrame:
    return normalise.build_noc(_clean_delivery(spark, root))


def build_athletes(spark: SparkSession, root: str) -> DataFrame:
    return normalise.build_athletes(_clean_delivery(spark, root))


def build_games(spark: SparkSession, root: str) -> DataFrame:
    return normalise.build_games(_clean_delivery(spark, root))


def build_sports(spark: SparkSession, root: str) -> DataFrame:
    return normalise.build_sports(_clean_delivery(spark, root))


def build_sport_events(spark: SparkSession, root: str) -> DataFrame:
    flat = _clean_delivery(spark, root)
    return normalise.build_sport_events(flat, normalise.build_sports(flat), normalise.build_games(flat), sized=True)


def build_athlete_game(spark: SparkSession, root: str) -> DataFrame:
    flat = _clean_delivery(spark, root)
    return normalise.build_athlete_game(flat, normalise.build_games(flat), normalise.build_noc(flat), sized=True)


def build_athlete_event_medal(spark: SparkSession, root: str) -> DataFrame:
    flat = _clean_delivery(spark, root)
    sports, games = normalise.build_sports(flat), normalise.build_games(flat)
    events = normalise.build_sport_events(flat, sports, games, sized=True)
    return normalise.build_athlete_event_medal(flat, sports, games, events, sized=True)


# Delivery: checks, validation and refresh.
def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_primary_key(_clean_delivery(spark, root))


def check_text_width(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_text_width(_clean_delivery(spark, root))


def check_stored_model(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_stored_model(_model(spark, root))


def check_delivery_references(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_delivery_references(_clean_delivery(spark, root), _model(spark, root))


def validate_model(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_model(_clean_delivery(spark, root))


def refresh_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the model from the delivery and store it in ``out`` if every key holds."""
    return validation.refresh_model(spark, _clean_delivery(spark, root), out or scratch_folder(spark, "model"))


def quarantine_bad_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write failing lines to ``out/quarantine.parquet`` and load the others into
    ``out/flat.parquet``; returns the failing lines."""
    folder = out or scratch_folder(spark, "quarantine")
    lines = read_result_lines(spark, root)
    return validation.quarantine_delivery(lines, f"{folder}/quarantine.parquet", f"{folder}/flat.parquet")


# Delivery: duplicates, lateness, sampling and merging.
def dedupe_lines(spark: SparkSession, root: str) -> DataFrame:
    return delivery.dedupe_lines(_clean_delivery(spark, root))


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    return delivery.late_lines(_clean_delivery(spark, root))


def sample_lines_by_edition(spark: SparkSession, root: str) -> DataFrame:
    return delivery.sample_lines_by_edition(read_result_lines(spark, root))


def athlete_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return delivery.athlete_identity_conflicts(_clean_delivery(spark, root), _model(spark, root).athletes)


def medal_corrections(spark: SparkSession, root: str) -> DataFrame:
    return delivery.medal_corrections(_clean_delivery(spark, root), _model(spark, root))


def upsert_delivery(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the model of ``root`` merged with its delivery in ``out``, with the lines that
    name no stored event in ``out/unresolved.parquet``; returns the merged results."""
    folder = _copied(spark, root, out, "merged")
    return delivery.upsert_delivery(spark, _clean_delivery(spark, root), folder, f"{folder}/unresolved.parquet")


def delivery_medal_table(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_medal_table(_clean_delivery(spark, root))


# Analytics over the stored model.
def event_participation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.event_participation(_model(spark, root))


def committee_participation_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.committee_participation_trend(_model(spark, root))


def sex_balance_per_games(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sex_balance_per_games(_model(spark, root))


def age_extremes_per_sport(spark: SparkSession, root: str) -> DataFrame:
    return analytics.age_extremes_per_sport(_model(spark, root))


def approx_athletes_by_committee(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_athletes_by_committee(_model(spark, root))


def approx_age_quantiles_by_sport(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_age_quantiles_by_sport(_model(spark, root))


def athlete_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.athlete_career_summary(_model(spark, root))


def results_outside_attendance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.results_outside_attendance(_model(spark, root))


def athlete_name_search(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    return analytics.athlete_name_search(_model(spark, root), name)


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    return analytics.teammate_components(_model(spark, root))


def publish_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each fixed report to its own folder in ``out``; returns their row counts."""
    return publish.publish_reports(spark, _model(spark, root), out or scratch_folder(spark, "published"))


def measure_imputation(spark: SparkSession, root: str) -> DataFrame:
    return imputation.measure_imputation(_model(spark, root))


def duplicate_athlete_matching(spark: SparkSession, root: str) -> DataFrame:
    return matching.duplicate_athlete_matching(_model(spark, root))


def medal_chance_model(spark: SparkSession, root: str) -> DataFrame:
    return medal_model.medal_chance_model(_model(spark, root))


# Single relational operations on fixed instances.
def project_alias(spark: SparkSession, root: str) -> DataFrame:
    return operations.project_alias(_clean_delivery(spark, root))


def filter_equal_and(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_equal_and(_model(spark, root))


def filter_not_equal(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_not_equal(_model(spark, root))


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_in_list(_model(spark, root))


def filter_parameter(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_parameter(_model(spark, root))


def filter_extreme(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_extreme(_model(spark, root))


def filter_scalar_lookup(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_scalar_lookup(_model(spark, root))


def cte_cohort(spark: SparkSession, root: str) -> DataFrame:
    return operations.cte_cohort(_model(spark, root))


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    return operations.join_inner(_model(spark, root))


def join_composite(spark: SparkSession, root: str) -> DataFrame:
    return operations.join_composite(_clean_delivery(spark, root), _model(spark, root))


def join_multiway(spark: SparkSession, root: str) -> DataFrame:
    return operations.join_multiway(_model(spark, root))


def join_left(spark: SparkSession, root: str) -> DataFrame:
    return operations.join_left(_model(spark, root))


def join_many_to_many(spark: SparkSession, root: str) -> DataFrame:
    return operations.join_many_to_many(_model(spark, root))


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    return operations.join_semi(_model(spark, root))


def join_anti(spark: SparkSession, root: str) -> DataFrame:
    return operations.join_anti(_model(spark, root))


def join_not_in(spark: SparkSession, root: str) -> DataFrame:
    return operations.join_not_in(_model(spark, root))


def join_correlated_lookup(spark: SparkSession, root: str) -> DataFrame:
    return operations.join_correlated_lookup(_clean_delivery(spark, root), _model(spark, root))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return operations.distinct_rows(_clean_delivery(spark, root))


def group_count(spark: SparkSession, root: str) -> DataFrame:
    return operations.group_count(_model(spark, root))


def global_avg(spark: SparkSession, root: str) -> DataFrame:
    return operations.global_avg(_model(spark, root))


def global_min_max(spark: SparkSession, root: str) -> DataFrame:
    return operations.global_min_max(_model(spark, root))


def conditional_count(spark: SparkSession, root: str) -> DataFrame:
    return operations.conditional_count(_model(spark, root))


def count_distinct(spark: SparkSession, root: str) -> DataFrame:
    return operations.count_distinct(_model(spark, root))


def group_having(spark: SparkSession, root: str) -> DataFrame:
    return operations.group_having(_model(spark, root))


def group_dependent_columns(spark: SparkSession, root: str) -> DataFrame:
    return operations.group_dependent_columns(_model(spark, root))


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    return operations.sort_rows(_model(spark, root))


def top_gold_athletes(spark: SparkSession, root: str) -> DataFrame:
    return operations.top_gold_athletes(_model(spark, root))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    return operations.surrogate_key(_model(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return operations.check_foreign_key(_model(spark, root))


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    return operations.blank_to_null(read_result_lines(spark, root))


def case_when(spark: SparkSession, root: str) -> DataFrame:
    return operations.case_when(read_result_lines(spark, root))


def text_to_int(spark: SparkSession, root: str) -> DataFrame:
    return operations.text_to_int(read_result_lines(spark, root))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return operations.table_scan(_model(spark, root))


def insert_select(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the delivered athletes that the store lacks to a copy of its athletes table in
    ``out``; returns the appended rows."""
    folder, model = out or scratch_folder(spark, "athletes"), _model(spark, root)
    added = materialize(delivery.new_athletes(_clean_delivery(spark, root), model.athletes))
    if folder.rstrip("/") != root.rstrip("/"):
        write_model(model, folder, ("athletes",))
    commit_tables(spark, folder, added={"athletes": added})
    return added


def medal_table_by_sport(spark: SparkSession, root: str) -> DataFrame:
    return scoped.medal_table_by_sport(_model(spark, root))


def first_medal_age(spark: SparkSession, root: str) -> DataFrame:
    return scoped.first_medal_age(_model(spark, root))


def committee_sport_share(spark: SparkSession, root: str) -> DataFrame:
    return scoped.committee_sport_share(_model(spark, root))


def title_streaks(spark: SparkSession, root: str) -> DataFrame:
    return scoped.title_streaks(_model(spark, root))


def delivery_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_file_summary(read_result_lines(spark, root), _model(spark, root))


def result_history(spark: SparkSession, root: str) -> DataFrame:
    return delivery.result_history(_clean_delivery(spark, root), _model(spark, root))


def debut_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.debut_cohorts(_model(spark, root))


def medal_share_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.medal_share_forecast(_model(spark, root))


def extend_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the model of ``root`` in ``out`` with everything its delivery adds; returns the
    row counts per table."""
    return extend.extend_model(spark, _clean_delivery(spark, root), _copied(spark, root, out, "extended"))


def export_results_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the model as result CSV files to ``out/results``; returns the files' rows."""
    folder = f"{out or scratch_folder(spark, 'export')}/results"
    write_result_csv(result_rows(_model(spark, root)), folder)
    return read_exported_csv(spark, folder)


def event_doubles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.event_doubles(_model(spark, root))


def _copied(spark: SparkSession, root: str, out: str | None, name: str) -> str:
    """``out`` (or a temporary folder) with the model of ``root``, unless it is the same folder."""
    folder = out or scratch_folder(spark, name)
    if folder.rstrip("/") != root.rstrip("/"):
        write_model(_model(spark, root), folder)
    return folder


def update_medal_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the model of ``root`` with its delivery in ``out`` and keep a medal table there;
    returns the counts and ranks that changed."""
    return upkeep.update_medal_table(spark, _clean_delivery(spark, root), _copied(spark, root, out, "medals"))


def repair_delivery_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the model of ``root`` in ``out`` with the results of misspelt lines, and what no
    repair helps in ``out/beyond-repair.parquet``; returns the repaired lines."""
    folder = _copied(spark, root, out, "repaired")
    return repair.repair_delivery(spark, read_result_lines(spark, root), folder, f"{folder}/beyond-repair.parquet")


def merge_duplicate_athletes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the duplicate athletes of the archive tables into ``out``; returns the id that stays for each athlete."""
    tables = {t: read_table(spark, root, t) for t in MODEL_TABLES}
    for table in ("athletes", "athlete_game", "athlete_event_medal"):
        tables[table] = spark.read.schema(MODEL_SCHEMAS[table]).parquet(f"{root}/archive_{table}.parquet")
    return matching.merge_duplicate_athletes(spark, Model(tables), out or scratch_folder(spark, "people"))


def join_in_buckets(spark: SparkSession, root: str, out: str | None = None, buckets: int = 16) -> DataFrame:
    """Store the athlete-keyed tables in ``out`` in buckets and run the many-to-many join on them, without a shuffle."""
    model, folder = _model(spark, root), out or scratch_folder(spark, "buckets")
    store_in_buckets(model, folder, buckets)
    return operations.join_many_to_many(bucketed_model(model, folder, buckets))


def athletes_by_season(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a bitmap of athletes per committee code and games in ``out`` and count them by season."""
    path, model = f"{out or scratch_folder(spark, 'headcounts')}/athlete_bitmaps.parquet", _model(spark, root)
    headcounts.athlete_bitmaps(model).write.mode("overwrite").parquet(path)
    return headcounts.athletes_by_season(spark.read.parquet(path), model.games)
