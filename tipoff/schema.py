"""Column names and fixed lists shared by the jobs.

The game log is one team's side of one game; the season totals are one row per
team and season.  Everything here is a name or a list of names, so each job can
take other names as parameters and use these as defaults.
"""

from __future__ import annotations

# Box-score measures of the game log, in feed order (MIN to PLUS_MINUS).
MEASURES = [
    "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT",
    "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS", "PLUS_MINUS",
]

# Columns a landed extract must carry before any work starts.
REQUIRED_RAW_COLUMNS = [
    "SEASON", "SEASON_TYPE", "GAME_ID", "GAME_DATE", "TEAM_ID", "TEAM_NAME", "MATCHUP", "WL", "PTS",
]

# Landing columns added by the extract feed, and the order in which lines arrived.
LANDING_COLUMNS = ["source_file", "line_no", "landed_at"]
ARRIVAL_ORDER = ["landed_at", "source_file", "line_no"]

# Raw game-log columns in the order the ingest job writes them.
RAW_COLUMNS = [
    "source_file", "line_no", "landed_at", "SEASON_ID", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME",
    "GAME_ID", "GAME_DATE", "MATCHUP", "WL", *MEASURES, "VIDEO_AVAILABLE", "SEASON", "SEASON_TYPE",
]

# Keys: first-arrival deduplication, uniqueness of the clean log, a game, a team-season.
DEDUP_KEY = ["SEASON", "SEASON_TYPE", "GAME_ID", "TEAM_ID"]
CLEAN_KEY = ["SEASON", "GAME_ID", "TEAM_ID"]
GAME_KEY = ["SEASON", "GAME_ID"]
TEAM_SEASON = ["SEASON", "TEAM_ID"]

# Rows that lack any of these after parsing are dropped by cleaning, in this order of reasons.
CLEAN_NOT_NULL = ["SEASON", "GAME_ID", "GAME_DATE", "TEAM_ID", "TEAM_NAME", "MATCHUP", "WL", "WIN"]

# Clean game-log columns and Spark SQL types, in output order.
CLEAN_TYPES = [
    ("SEASON", "string"), ("SEASON_TYPE", "string"), ("SEASON_ID", "string"), ("GAME_ID", "string"),
    ("GAME_DATE", "date"), ("TEAM_ID", "bigint"), ("TEAM_ABBREVIATION", "string"), ("TEAM_NAME", "string"),
    ("MATCHUP", "string"), ("WL", "string"),
    *[(m, "double") for m in MEASURES],
    ("VIDEO_AVAILABLE", "string"), ("WIN", "bigint"), ("HOME_GAME", "tinyint"), ("AWAY_GAME", "tinyint"),
    ("OPPONENT_ABBREVIATION", "string"), ("TEAM_GAME_NUMBER", "bigint"),
]
CLEAN_COLUMNS = [name for name, _ in CLEAN_TYPES]

# Measures averaged over the five previous games, plus the win rate over them.
ROLLING_MEASURES = ["PTS", "FG_PCT", "FG3_PCT", "FT_PCT", "REB", "AST", "STL", "BLK", "TOV", "PLUS_MINUS"]
ROLLING_COLUMNS = [f"{m}_ROLL5" for m in ROLLING_MEASURES] + ["WIN_PCT_ROLL5"]
ROLLING_WINDOW = 5

# Pre-game columns taken from the opponent's row, and the own-minus-opponent differences.
OPPONENT_FEATURES = ROLLING_COLUMNS + ["REST_DAYS"]
DIFFERENCE_BASES = [
    "PTS_ROLL5", "FG_PCT_ROLL5", "FG3_PCT_ROLL5", "REB_ROLL5", "AST_ROLL5", "TOV_ROLL5",
    "PLUS_MINUS_ROLL5", "WIN_PCT_ROLL5", "REST_DAYS",
]
DIFFERENCE_COLUMNS = [f"{c}_DIFF" for c in DIFFERENCE_BASES]

# The 36 model features in their fixed order, and the label.
FEATURES = (
    ["HOME_GAME", "REST_DAYS", "SEASON_WIN_PCT", "TEAM_GAME_NUMBER"]
    + ROLLING_COLUMNS
    + [f"OPP_{c}" for c in OPPONENT_FEATURES]
    + DIFFERENCE_COLUMNS
)
LABEL = "WIN"
HOLDOUT_SEASON = "2025-26"

# Season-total measures, in the statistics service's order.
TOTAL_MEASURES = [
    "GP", "W", "L", "W_PCT", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA",
    "FT_PCT", "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK", "BLKA", "PF", "PFD", "PTS", "PLUS_MINUS",
]
# Measures where a smaller value ranks better.
ASCENDING_RANK_MEASURES = ["L", "TOV", "BLKA", "PF"]

# Season-total columns and types as delivered by the statistics service.
SEASON_TOTALS_TYPES = [
    ("SEASON", "string"), ("TEAM_ID", "bigint"), ("TEAM_NAME", "string"), ("GP", "bigint"),
    ("W", "bigint"), ("L", "bigint"), ("W_PCT", "double"), ("MIN", "double"), ("FGM", "bigint"),
    ("FGA", "bigint"), ("FG_PCT", "double"), ("FG3M", "bigint"), ("FG3A", "bigint"),
    ("FG3_PCT", "double"), ("FTM", "bigint"), ("FTA", "bigint"), ("FT_PCT", "double"),
    ("OREB", "bigint"), ("DREB", "bigint"), ("REB", "bigint"), ("AST", "bigint"), ("TOV", "double"),
    ("STL", "bigint"), ("BLK", "bigint"), ("BLKA", "bigint"), ("PF", "bigint"), ("PFD", "bigint"),
    ("PTS", "bigint"), ("PLUS_MINUS", "double"), ("pulled_at", "timestamp"),
]

# Measures whose correlation with winning percentage is reported and fitted as a trend.
WIN_PCT_PARTNERS = ["FG_PCT", "TOV", "FG3_PCT", "DREB", "REB", "PLUS_MINUS"]
TREND_MEASURES = ["FG_PCT", "TOV", "FG3_PCT", "DREB", "REB"]
LEADERBOARD_MEASURES = ["W_PCT", "FG_PCT", "FG3_PCT", "REB", "TOV"]

# Evaluation metrics in report order.
METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]
