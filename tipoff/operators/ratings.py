"""Team strength from scoring margins, adjusted for the opponents met."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.functions.util import ratio
from tipoff.session import materialize

TEAM = ["SEASON", "TEAM_ID"]
PRECISION = 1e-6
MAX_STEPS = 1000


def opponent_margins(clean: DataFrame) -> DataFrame:
    """Per team and opponent of a season: games and summed margin, over games with two scored sides."""
    side = F.struct("TEAM_ID", "PTS")
    games = clean.groupBy("SEASON", "GAME_ID").agg(
        F.count("*").alias("sides"), F.count("PTS").alias("scored"), F.min(side).alias("a"), F.max(side).alias("b"),
    ).where("sides = 2 and scored = 2")
    both = F.array(*[F.struct(F.col(f"{own}.TEAM_ID").alias("TEAM_ID"), F.col(f"{other}.TEAM_ID").alias("opponent"),
                              (F.col(f"{own}.PTS") - F.col(f"{other}.PTS")).alias("margin")) for own, other in ("ab", "ba")])
    return games.select("SEASON", F.explode(both).alias("side")).select("SEASON", "side.*").groupBy(*TEAM, "opponent").agg(
        F.count("*").alias("games"), F.sum("margin").alias("margin"))


def _met(pairs: DataFrame, teams: DataFrame, value: str, name: str) -> DataFrame:
    """Per team, ``value`` of its opponents summed over its games."""
    opponents = teams.select("SEASON", F.col("TEAM_ID").alias("opponent"), F.col(value).alias("_value"))
    return pairs.join(opponents, ["SEASON", "opponent"]).groupBy(*TEAM).agg(F.sum(F.col("games") * F.col("_value")).alias(name))


def team_power_ratings(clean: DataFrame) -> DataFrame:
    """Ratings whose differences fit the margins of each season's games best (least squares).

    The fit is solved by conjugate gradients on one row per team.  They start
    from zero, which leads to the smallest ratings among equally good ones, so
    the ratings of teams linked by games sum to zero.  Seasons share the step
    sizes but no games, hence no ratings.  Each step joins the teams with their
    opponents and brings four sums to the driver.
    """
    pairs = materialize(opponent_margins(clean))
    teams = pairs.groupBy(*TEAM).agg(F.sum("games").alias("games"), F.sum("margin").alias("margin")).select(
        "*", F.lit(0.0).alias("rating"), F.col("margin").alias("rest"), F.col("margin").alias("way"))
    for _ in range(MAX_STEPS):
        teams = materialize(teams.join(_met(pairs, teams, "way", "_met"), TEAM).withColumn(
            "pull", F.col("games") * F.col("way") - F.col("_met")).drop("_met"))
        rest, slope, mixed, pull = teams.selectExpr(
            "sum(rest * rest)", "sum(way * pull)", "sum(rest * pull)", "sum(pull * pull)").first()
        if not rest or rest <= PRECISION ** 2:
            break
        step = rest / slope
        turn = max(rest - 2 * step * mixed + step * step * pull, 0.0) / rest
        left = F.col("rest") - step * F.col("pull")
        teams = teams.select(*TEAM, "games", "margin", (F.col("rating") + step * F.col("way")).alias("rating"),
                             left.alias("rest"), (left + turn * F.col("way")).alias("way"))
    else:
        raise RuntimeError(f"ratings did not settle in {MAX_STEPS} steps")
    return teams.join(_met(pairs, teams, "rating", "_met"), TEAM).select(
        *TEAM, "games", ratio("margin", "games").alias("avg_margin"), "rating", ratio("_met", "games").alias("schedule_strength"))


def team_efficiency(clean: DataFrame) -> DataFrame:
    """Per team-season, points for and against per 100 possessions, their difference, and possessions per 48 minutes.

    Only games with exactly two rows and all needed measures in both count.
    Every figure is a ratio of sums; five players' minutes add up to ``MIN``.
    """
    possessions = F.col("FGA") + 0.44 * F.col("FTA") - F.col("OREB") + F.col("TOV")
    sides = clean.select(*TEAM, "GAME_ID", "PTS", "MIN", possessions.alias("own"))
    game = Window.partitionBy("SEASON", "GAME_ID")
    full = F.count(F.when(F.col("PTS").isNotNull() & F.col("MIN").isNotNull() & F.col("own").isNotNull(), 1)).over(game)
    rows = sides.select("*", F.count("*").over(game).alias("sides"), full.alias("full"), (F.sum("own").over(game) - F.col("own")).alias("other"),
                        (F.sum("PTS").over(game) - F.col("PTS")).alias("allowed")).where("sides = 2 and full = 2")
    sums = rows.groupBy(*TEAM).agg(F.count("*").alias("games"), *[F.sum(c).alias(c) for c in ("PTS", "MIN", "own", "other", "allowed")])
    rated = sums.select(*TEAM, "games", ratio(100 * F.col("PTS"), "own").alias("offensive_rating"), ratio(100 * F.col("allowed"), "other").alias("defensive_rating"),
                        ratio(120 * (F.col("own") + F.col("other")), "MIN").alias("pace"))
    return rated.select(*TEAM, "games", "offensive_rating", "defensive_rating", (F.col("offensive_rating") - F.col("defensive_rating")).alias("net_rating"), "pace")
