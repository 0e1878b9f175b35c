"""Pair each team-game with the other side of the same game, and the reports
built on those pairs.

A game is the rows sharing (SEASON, GAME_ID).  Each row is paired with every
row of its game whose TEAM_ID differs, so a game with k distinct teams gives
k(k-1) ordered pairs: a lone row gives none, three rows give six.  The pairing
is the result these reports ask for; a game has a handful of rows, so the
per-game window that forms it stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff import schema as S
from tipoff.functions.util import ratio
from tipoff.operators.history import HISTORY_COLUMNS, own_history


def pair_with_opponents(df: DataFrame, carry: dict[str, str]) -> DataFrame:
    """Every row joined to each other team's row of its game, with ``carry`` columns renamed.

    Built as one window per game rather than a self-join: each row gathers the
    game's rows (a handful) and keeps the other teams', so whatever produced
    ``df`` is computed once and shuffled once, on the game key.
    """
    side = F.struct(F.col("TEAM_ID").alias("OPPONENT_TEAM_ID"), *[F.col(s).alias(d) for s, d in carry.items()])
    game = Window.partitionBy(*S.GAME_KEY)
    gathered = df.withColumn("_game", F.collect_list(side).over(game))
    others = F.filter("_game", lambda o: o["OPPONENT_TEAM_ID"] != F.col("TEAM_ID"))
    opp = gathered.withColumn("_opp", F.explode(others))
    return opp.select(*df.columns, *[F.col(f"_opp.{c}").alias(c) for c in ["OPPONENT_TEAM_ID", *carry.values()]])


def opponent_pairs(clean: DataFrame) -> DataFrame:
    """Ordered pairs of different teams' rows within one game."""
    base = clean.select("SEASON", "GAME_ID", "TEAM_ID", "HOME_GAME", "TEAM_NAME")
    pairs = pair_with_opponents(base, {"TEAM_NAME": "OPPONENT_TEAM_NAME"})
    return pairs.select("SEASON", "GAME_ID", "TEAM_ID", "OPPONENT_TEAM_ID", "OPPONENT_TEAM_NAME", "HOME_GAME")


def matchup_features(clean: DataFrame, names: bool = True, **history_kw) -> DataFrame:
    """The modelling table: clean rows, own history, the opponent's pre-game
    features (``OPP_*``), and own-minus-opponent differences (``*_DIFF``).

    Without ``names`` it lacks OPPONENT_TEAM_NAME, so that reports on figures
    need not move any team names.
    """
    hist = own_history(clean, **history_kw)
    named = {"TEAM_NAME": "OPPONENT_TEAM_NAME"} if names else {}
    carry = {**named, **{c: f"OPP_{c}" for c in S.OPPONENT_FEATURES}}
    pairs = pair_with_opponents(hist, carry)
    diffs = {f"{c}_DIFF": F.col(c) - F.col(f"OPP_{c}") for c in S.DIFFERENCE_BASES}
    out = pairs.withColumns(diffs)
    return out.select(*S.CLEAN_COLUMNS, *HISTORY_COLUMNS, "OPPONENT_TEAM_ID", *named.values(),
                      *[f"OPP_{c}" for c in S.OPPONENT_FEATURES], *S.DIFFERENCE_COLUMNS)


def head_to_head_records(clean: DataFrame) -> DataFrame:
    """Season record of every team against every opponent it met."""
    base = clean.select("SEASON", "GAME_ID", "TEAM_ID", "WIN", "PTS")
    pairs = pair_with_opponents(base, {"PTS": "OPP_PTS"})
    return pairs.groupBy("SEASON", "TEAM_ID", "OPPONENT_TEAM_ID").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("WIN") == 1).alias("wins"),
        F.count_if(F.col("WIN") == 0).alias("losses"),
        F.sum("PTS").alias("points_for"),
        F.sum("OPP_PTS").alias("points_against"),
    )


def home_court_advantage(clean: DataFrame) -> DataFrame:
    """Per season, how often the home side wins (rows without ``vs.`` count as away)."""
    home = clean.where(F.col("HOME_GAME") == 1)
    return home.groupBy("SEASON").agg(
        F.count(F.lit(1)).alias("home_games"), F.count_if(F.col("WIN") == 1).alias("home_wins")
    ).withColumn("home_win_rate", ratio("home_wins", "home_games"))


def rest_advantage_win_rates(matchups: DataFrame) -> DataFrame:
    """Win rate by the difference in rest days between a team and its opponent."""
    rows = matchups.where(F.col("REST_DAYS_DIFF").isNotNull())
    return rows.groupBy("REST_DAYS_DIFF").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("WIN") == 1).alias("wins")
    ).withColumn("win_rate", ratio("wins", "games"))


def difference_identity_check(matchups: DataFrame) -> DataFrame:
    """For each difference column, the largest |own - opponent - difference| and null mismatches.

    One aggregation pass computes every column's figures; the result is then
    unpivoted to one row per difference column.
    """
    aggs = []
    for base in S.DIFFERENCE_BASES:
        own, opp, diff = F.col(base), F.col(f"OPP_{base}"), F.col(f"{base}_DIFF")
        full = own.isNotNull() & opp.isNotNull() & diff.isNotNull()
        both = own.isNotNull() & opp.isNotNull()
        aggs += [
            F.max(F.when(full, F.abs(own - opp - diff))).cast("double").alias(f"{base}__res"),
            F.count_if(full).alias(f"{base}__n"),
            F.count_if((diff.isNull() & both) | (diff.isNotNull() & ~both)).alias(f"{base}__mis"),
        ]
    wide = matchups.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f"{b}_DIFF").alias("diff_column"), F.col(f"{b}__res").alias("max_abs_residual"),
                 F.col(f"{b}__n").alias("rows_checked"), F.col(f"{b}__mis").alias("null_mismatch"))
        for b in S.DIFFERENCE_BASES
    ]))
    return wide.select(stacked.alias("r")).select("r.*")
