"""Game-log reports over a folder of landed tables.

Each function takes a session and the folder holding the ``team_game_log`` and
``season_catalog`` tables, builds the raw and clean logs lazily, and returns
the report as a DataFrame.  The clean log looks once at the size of the largest
game and team-season; nothing else is collected, and the caller decides the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff import schema as S
from tipoff.operators import cleaning, history, matchups, quality, results, summaries
from tipoff.plans import jobs
from tipoff.session import materialize, new_folder
from tipoff.sources import csv, versions
from tipoff.sources.tables import read_table


def landed_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "team_game_log")


def season_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "season_catalog")


def raw_log(spark: SparkSession, tables: str) -> DataFrame:
    """The raw game log: requested seasons, normalised ids, first arrival per key."""
    return cleaning.ingest_game_logs(landed_log(spark, tables), season_catalog(spark, tables))


def clean_log(spark: SparkSession, tables: str) -> DataFrame:
    """The clean team-game log, as a lazy plan.

    It stays lazy so that each report prunes it to the columns it needs: a
    report on seasons and teams never parses the box-score text.
    """
    lines = cleaning.keyed_lines(landed_log(spark, tables))
    return _clean_lines(lines, season_catalog(spark, tables), cleaning.groups_fit_tasks(lines))


def _clean_lines(lines: DataFrame, catalog: DataFrame, small: bool) -> DataFrame:
    return cleaning.finish_clean(cleaning.clean_keyed_lines(lines, catalog, small), whole_groups=small)


def numbered_log(spark: SparkSession, tables: str) -> tuple[DataFrame, int | None]:
    """The clean log for plans that need all its rows more than once, and the block size for their history.

    If every team-season fits a task, the log is one lazy plan and needs no blocks.
    Otherwise the landed lines are read and deduplicated once, and copied.
    """
    lines, catalog = cleaning.keyed_lines(landed_log(spark, tables)), season_catalog(spark, tables)
    if cleaning.groups_fit_tasks(lines):
        return _clean_lines(lines, catalog, True), None
    rows = materialize(cleaning.clean_keyed_lines(lines, catalog, False))
    return materialize(cleaning.finish_clean(rows)), history.DEFAULT_BLOCK_ROWS


def matchup_table(spark: SparkSession, tables: str, names: bool = True) -> DataFrame:
    """The modelling table: clean rows with own history, opponent features and differences, and the opponent's name if ``names``."""
    clean, block_rows = numbered_log(spark, tables)
    return matchups.matchup_features(clean, names, block_rows=block_rows)


def ingest_game_logs(spark: SparkSession, tables: str) -> DataFrame:
    return raw_log(spark, tables)


def clean_game_logs(spark: SparkSession, tables: str) -> DataFrame:
    return numbered_log(spark, tables)[0]


def quarantine_rejected_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Set aside the raw rows that cleaning drops, whole and with the reason, in a table of their own."""
    return jobs.quarantine_job(raw_log(spark, tables), new_folder(spark, "quarantine")).select("source_file", "line_no", "reason")


def own_history_features(spark: SparkSession, tables: str) -> DataFrame:
    clean, block_rows = numbered_log(spark, tables)
    return history.own_history_features(clean, block_rows=block_rows)


def opponent_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return matchups.opponent_pairs(clean_log(spark, tables))


def matchup_features(spark: SparkSession, tables: str) -> DataFrame:
    return matchup_table(spark, tables)


def head_to_head_records(spark: SparkSession, tables: str) -> DataFrame:
    return matchups.head_to_head_records(clean_log(spark, tables))


def home_court_advantage(spark: SparkSession, tables: str) -> DataFrame:
    return matchups.home_court_advantage(clean_log(spark, tables))


def rest_advantage_win_rates(spark: SparkSession, tables: str) -> DataFrame:
    return matchups.rest_advantage_win_rates(matchup_table(spark, tables, names=False))


def difference_identity_check(spark: SparkSession, tables: str) -> DataFrame:
    return matchups.difference_identity_check(matchup_table(spark, tables, names=False))


def export_clean_csv(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the clean log as headed CSV (ISO dates, no index), replacing earlier output,
    and return the files read back with each column cast to its clean type."""
    path = out or new_folder(spark, "clean-csv")
    csv.write_csv(clean_log(spark, tables), path)
    return csv.read_csv_typed(spark, path, S.CLEAN_TYPES).select(*S.CLEAN_COLUMNS)


def game_results(spark: SparkSession, tables: str) -> DataFrame:
    """Write one result per game, and the games whose sides disagree to a second table; return both."""
    agreed, disputed = jobs.results_job(clean_log(spark, tables), new_folder(spark, "results"), new_folder(spark, "disputed"))
    return agreed.union(disputed)


def team_schedule_density(spark: SparkSession, tables: str) -> DataFrame:
    """Games of each team in the seven days before each of its games."""
    return results.schedule_density(clean_log(spark, tables))


def settle_score_ledger(spark: SparkSession, tables: str, ledger: str | None = None) -> DataFrame:
    """Fill in missing outcomes of the ledger from the clean log; without ``ledger``, a new one begins as the ``model_scores`` table."""
    if ledger is None:
        ledger = new_folder(spark, "ledger")
        versions.replace_table(read_table(spark, tables, "model_scores"), ledger)
    return jobs.settle_ledger(spark, clean_log(spark, tables), ledger)


def sorted_game_log(spark: SparkSession, tables: str) -> DataFrame:
    """Write the clean log in one order and number its rows: positions 1 to 5 are its preview."""
    rows = jobs.sort_job(clean_log(spark, tables), new_folder(spark, "sorted"))
    return rows.select("position", "SEASON", "GAME_DATE", "GAME_ID", "TEAM_ID", "TEAM_NAME")


def season_span_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Save a summary of each season, and answer every span of seasons from the summaries."""
    return summaries.span_quartiles(jobs.summarize_job(spark, clean_log(spark, tables), new_folder(spark, "summaries")))


def extract_type_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Columns whose values have different types in different extracts."""
    return quality.extract_type_drift(landed_log(spark, tables))
