"""Season totals per team: computed from the game log, merged from snapshots of
the statistics service, and ranked into standings, leaderboards and metric ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff import schema as S
from tipoff.functions.util import ratio, round_half_up
from tipoff.operators.cleaning import keep_first
from tipoff.operators.running import total_before

_SUMMED = ["FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "REB", "AST", "TOV", "PTS", "PLUS_MINUS"]


def season_totals_from_logs(clean: DataFrame) -> DataFrame:
    """Per (SEASON, TEAM_ID): games, wins, losses, summed measures and ratio-of-sums
    percentages rounded half up to 3 places.  BLKA and PFD are the BLK and PF of
    the other teams' rows of each game, taken as game total minus own value
    (one window per game, no pairing)."""
    game = Window.partitionBy(*S.GAME_KEY)
    with_opp = clean.withColumns({
        f"_opp_{m}": F.when(F.count(m).over(game) - F.when(F.col(m).isNotNull(), 1).otherwise(0) > 0,
                            F.sum(m).over(game) - F.coalesce(F.col(m), F.lit(0.0)))
        for m in ("BLK", "PF")
    })
    agg = with_opp.groupBy("SEASON", "TEAM_ID").agg(
        F.count(F.lit(1)).alias("GP"), F.count_if(F.col("WIN") == 1).alias("W"),
        F.count_if(F.col("WIN") == 0).alias("L"),
        *[F.sum(m).alias(m) for m in _SUMMED],
        F.sum("_opp_BLK").alias("BLKA"), F.sum("_opp_PF").alias("PFD"),
    )
    pct = {
        "W_PCT": round_half_up(ratio("W", "GP"), 3),
        "FG_PCT": round_half_up(ratio("FGM", "FGA"), 3),
        "FG3_PCT": round_half_up(ratio("FG3M", "FG3A"), 3),
        "FT_PCT": round_half_up(ratio("FTM", "FTA"), 3),
    }
    return agg.withColumns(pct).select(
        "SEASON", "TEAM_ID", "GP", "W", "L", "W_PCT", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT",
        "FTM", "FTA", "FT_PCT", "REB", "AST", "TOV", "PTS", "PLUS_MINUS", "BLKA", "PFD",
    )


def typed_season_totals(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with the declared column types, in the service's column order."""
    return snapshots.select(*[F.col(c).cast(t).alias(c) for c, t in S.SEASON_TOTALS_TYPES])


def current_season_totals(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot per (SEASON, TEAM_ID), all columns unchanged.

    Exact repeats collapse; merging the same snapshots again, in any order or in
    batches, gives the same rows, and an older snapshot never wins.
    """
    typed = typed_season_totals(snapshots)
    return keep_first(typed, ["SEASON", "TEAM_ID"], [F.col("pulled_at").desc()])


def standings(current: DataFrame) -> DataFrame:
    """Teams of each season ordered by W_PCT descending (nulls last), then TEAM_ID."""
    placed = total_before(current, ["SEASON"], [F.col("W_PCT").desc_nulls_last(), F.col("TEAM_ID").asc()], F.lit(1), "_ahead")
    return placed.select("SEASON", (F.col("_ahead") + 1).cast("int").alias("position"), "TEAM_ID", "TEAM_NAME", "W", "L", "W_PCT")


def _long(current: DataFrame, measures: list[str]) -> DataFrame:
    """(SEASON, TEAM_ID, measure, value) for the non-null values of ``measures``."""
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                for m in measures]))
    return current.select("SEASON", "TEAM_ID", cells.alias("c")).select("SEASON", "TEAM_ID", "c.*") \
        .where(F.col("value").isNotNull())


def leaderboards(current: DataFrame, measures=S.LEADERBOARD_MEASURES, top: int = 5) -> DataFrame:
    """The ``top`` highest non-null values per season and measure, ties by TEAM_ID.

    ``row_number() <= top`` plans as a WindowGroupLimit, so each task keeps only
    its own top rows per (season, measure) before the shuffle.
    """
    w = Window.partitionBy("SEASON", "measure").orderBy(F.col("value").desc(), F.col("TEAM_ID").asc())
    ranked = _long(current, list(measures)).withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= top).select("SEASON", "measure", "position", "TEAM_ID", "value")


def metric_ranks(current: DataFrame, measures=S.TOTAL_MEASURES, ascending=S.ASCENDING_RANK_MEASURES) -> DataFrame:
    """``<measure>_RANK`` = 1 + teams of the season with a strictly better value.

    The measures are unpivoted and the teams counted per distinct value; a rank
    is one more than the teams at better values.  Null values have null ranks.
    """
    long = _long(current, list(measures))
    value = ["SEASON", "measure", "value"]
    better_first = F.when(F.col("measure").isin(*ascending), F.col("value")).otherwise(-F.col("value"))
    ranks = total_before(long.groupBy(*value).count(), ["SEASON", "measure"], [better_first], F.col("count"), "_better")
    ranked = long.join(ranks.select(*value, (F.col("_better") + 1).alias("_rank")), value)
    wide = ranked.groupBy("SEASON", "TEAM_ID").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("_rank"))).alias(f"{m}_RANK") for m in measures])
    teams = current.select("SEASON", "TEAM_ID")
    return teams.join(wide, ["SEASON", "TEAM_ID"], "left").select(
        "SEASON", "TEAM_ID", *[F.col(f"{m}_RANK").cast("int") for m in measures])


def totals_reconciliation(from_logs: DataFrame, current: DataFrame) -> DataFrame:
    """Season totals from the game log beside the service's newest snapshot, per team-season.

    The two sources need not agree (the service counts games the log may lack);
    this lists games, wins, losses and points from each side and the
    differences (log minus service), with NULL where a side has no row.
    """
    log = from_logs.select("SEASON", "TEAM_ID", *[F.col(c).alias(f"log_{c}") for c in ("GP", "W", "L", "PTS")])
    svc = current.select("SEASON", "TEAM_ID", *[F.col(c).cast("double" if c == "PTS" else "bigint")
                                                .alias(f"service_{c}") for c in ("GP", "W", "L", "PTS")])
    both = log.join(svc, ["SEASON", "TEAM_ID"], "full_outer")
    return both.select(
        "SEASON", "TEAM_ID", "log_GP", "service_GP", "log_W", "service_W", "log_L", "service_L",
        "log_PTS", "service_PTS",
        *[(F.col(f"log_{c}") - F.col(f"service_{c}")).alias(f"{c}_diff") for c in ("GP", "W", "L", "PTS")],
    )
