"""Games as single results, how tightly they are scheduled, and settling logged scores with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def game_results(clean: DataFrame) -> DataFrame:
    """One row per game with both sides, and a ``status`` that names the first disagreement between them."""
    home, away = F.col("HOME_GAME") == 1, F.col("HOME_GAME") != 1
    side = lambda where, column: F.max(F.when(where, F.col(column)))
    games = clean.groupBy("SEASON", "GAME_ID").agg(
        F.min("GAME_DATE").alias("GAME_DATE"), F.count("*").alias("rows"), F.count_if(home).alias("homes"), F.count_if(F.col("WIN") == 1).alias("wins"),
        side(home, "TEAM_ID").alias("HOME_TEAM_ID"), side(away, "TEAM_ID").alias("AWAY_TEAM_ID"), side(home, "PTS").alias("HOME_PTS"),
        side(away, "PTS").alias("AWAY_PTS"), side(home, "WIN").cast("bigint").alias("HOME_WIN"))
    margin = (F.col("HOME_PTS") - F.col("AWAY_PTS")) * F.when(F.col("HOME_WIN") == 1, 1).otherwise(-1)
    status = (F.when(F.col("rows") != 2, "not_two_teams").when(F.col("homes") != 1, "home_unclear").when(F.col("wins") != 1, "result_conflict")
              .when(margin <= 0, "score_conflict").otherwise("ok"))
    sides = ("HOME_TEAM_ID", "AWAY_TEAM_ID", "HOME_PTS", "AWAY_PTS", "HOME_WIN")
    clear = ~F.col("status").isin("not_two_teams", "home_unclear")
    return games.withColumn("status", status).select(
        "SEASON", "GAME_ID", "GAME_DATE", *[F.when(clear, F.col(c)).alias(c) for c in sides], "status")


def schedule_density(clean: DataFrame, days: int = 7) -> DataFrame:
    """For each team-game, the team's games of the season on the ``days`` days before its day.

    Games are counted per day first and each count is passed on to the next
    days, so no task orders a team's whole season.
    """
    keys = ["SEASON", "TEAM_ID", "GAME_DATE"]
    counted = clean.groupBy(*keys).agg(F.count("*").alias("games"))
    later = counted.select("SEASON", "TEAM_ID", "games", F.explode(F.sequence(F.date_add("GAME_DATE", 1), F.date_add("GAME_DATE", days))).alias("GAME_DATE"))
    recent = later.groupBy(*keys).agg(F.sum("games").alias("recent"))
    return clean.join(recent, keys, "left").select(
        "SEASON", "GAME_ID", "TEAM_ID", "GAME_DATE", F.coalesce("recent", F.lit(0)).cast("bigint").alias(f"GAMES_LAST_{days}_DAYS"))


def settle_scores(scores: DataFrame, clean: DataFrame) -> DataFrame:
    """Ledger rows with missing outcomes filled from the clean log; ``status`` flags what changed or disagrees."""
    keys = ["SEASON", "GAME_ID", "TEAM_ID"]
    results = clean.groupBy(*keys).agg(F.min("WL").alias("result"))
    logged, result = F.col("outcome"), F.col("result")
    status = (F.when(logged.isNull() & result.isNotNull(), "settled").when(logged.isNull(), "open")
              .when(logged != result, "conflict").otherwise("unchanged"))
    return scores.join(results, keys, "left").select(
        "score_id", "model_name", *keys, "prob_win", F.coalesce(logged, result).alias("outcome"), "scored_at", status.alias("status"))
