"""Quality, profile, season-total, correlation and score-ledger reports over a
folder of tables.  Each function takes a session and the folder and returns the
report as a lazy DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import calibration, comparison, correlation, evaluation, profiling, quality, ratings, totals
from tipoff.plans import jobs
from tipoff.plans.gamelog import clean_log, landed_log, season_catalog
from tipoff.session import materialize, new_folder
from tipoff.sources.tables import read_table


def current_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The newest season-totals snapshot per team-season."""
    return totals.current_season_totals(read_table(spark, tables, "team_season_totals"))


def settled_scores(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.settled_predictions(read_table(spark, tables, "model_scores"))


# Landed and raw log checks.

def missing_season_extracts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.missing_season_extracts(season_catalog(spark, tables), landed_log(spark, tables))


def validate_raw_columns(spark: SparkSession, tables: str) -> DataFrame:
    return quality.validate_raw_columns(landed_log(spark, tables))


def validate_clean_log(spark: SparkSession, tables: str) -> DataFrame:
    return quality.validate_clean_log(clean_log(spark, tables))


def dedup_audit(spark: SparkSession, tables: str) -> DataFrame:
    return quality.dedup_audit(landed_log(spark, tables), season_catalog(spark, tables))


def duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_rows(landed_log(spark, tables))


def duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_keys(landed_log(spark, tables))


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.null_counts(landed_log(spark, tables))


def value_counts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.value_counts(landed_log(spark, tables))


def raw_defect_counts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.raw_defect_counts(landed_log(spark, tables))


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.approx_distinct_counts(landed_log(spark, tables))


# Clean log profiles.

def table_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.table_profile(clean_log(spark, tables))


def describe_measures(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.describe_measures(clean_log(spark, tables))


def approx_measure_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.approx_measure_quantiles(clean_log(spark, tables))


def date_range(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.date_range(clean_log(spark, tables))


def teams_per_season(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.teams_per_season(clean_log(spark, tables))


def season_summary(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.season_summary(clean_log(spark, tables))


def game_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.game_size_distribution(clean_log(spark, tables))


def measure_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.measure_histogram(clean_log(spark, tables))


def team_name_history(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.team_name_history(clean_log(spark, tables))


def team_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the teams of the clean log into a team dimension, and return it."""
    return jobs.merge_team_directory(spark, clean_log(spark, tables), read_table(spark, tables, "teams"), new_folder(spark, "teams"))


def team_form_as_of(spark: SparkSession, tables: str, season: str = "2025-26",
                    as_of: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    return profiling.team_form_as_of(clean_log(spark, tables), season, as_of)


# Season totals.

def season_totals_from_logs(spark: SparkSession, tables: str) -> DataFrame:
    return totals.season_totals_from_logs(clean_log(spark, tables))


def upsert_season_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all snapshots into a table of current totals, and return it."""
    return jobs.merge_season_totals(spark, read_table(spark, tables, "team_season_totals"), new_folder(spark, "totals"))


def totals_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return totals.totals_reconciliation(season_totals_from_logs(spark, tables), current_totals(spark, tables))


def team_power_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Each team's scoring margin, adjusted for its opponents."""
    return ratings.team_power_ratings(clean_log(spark, tables))


def standings(spark: SparkSession, tables: str) -> DataFrame:
    return totals.standings(current_totals(spark, tables))


def leaderboards(spark: SparkSession, tables: str) -> DataFrame:
    return totals.leaderboards(current_totals(spark, tables))


def metric_ranks(spark: SparkSession, tables: str) -> DataFrame:
    return totals.metric_ranks(current_totals(spark, tables))


def pair_correlation(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.pair_correlation(current_totals(spark, tables))


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.correlation_matrix(current_totals(spark, tables))


def target_correlations(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.target_correlations(current_totals(spark, tables))


def trend_outliers(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.trend_outliers(current_totals(spark, tables))


# Score ledger.

def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.classification_metrics(settled_scores(spark, tables))


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.roc_auc(settled_scores(spark, tables))


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.confusion_matrix(settled_scores(spark, tables))


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.classification_report(settled_scores(spark, tables))


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.model_comparison(settled_scores(spark, tables))


def best_model_per_metric(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.best_model_per_metric(model_comparison(spark, tables))


def calibrate_scores(spark: SparkSession, tables: str, save_to: str | None = None) -> DataFrame:
    """Settled scores with calibrated probabilities; the models' maps are saved under ``save_to`` or a new shared folder."""
    settled = materialize(settled_scores(spark, tables))
    maps = calibration.fit_calibration(settled)
    calibration.save_calibration(maps, save_to or new_folder(spark, "calibration"))
    return calibration.calibrate(settled, maps)


def paired_probability_gap(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.paired_probability_gap(read_table(spark, tables, "model_scores"))


def team_efficiency(spark: SparkSession, tables: str) -> DataFrame:
    """Offence, defence and pace of every team-season by possessions."""
    return ratings.team_efficiency(clean_log(spark, tables))


def model_difference_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each two logged models differ by more than chance."""
    return comparison.model_difference_tests(settled_scores(spark, tables))
