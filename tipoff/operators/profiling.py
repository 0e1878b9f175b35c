"""Profiles of the clean game log: shape, summary statistics, distributions and
per-team summaries.

Each report is a single aggregation over the log.  Measure summaries unpivot
the measures into one (measure, value) stream and group it by measure, with
partial aggregation in every task.  Exact quartiles come from the rows counted
per distinct value; ``approx_measure_quantiles`` is the one-pass sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff import schema as S
from tipoff.functions.parse import strip_whitespace
from tipoff.operators.running import total_before

_QUARTILES = [0.25, 0.5, 0.75]


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark SQL type, 1-based position, non-null count, row count."""
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(i).cast("int").alias("position"), F.col(f.name).cast("bigint").alias("non_null"),
                     F.col("__rows").cast("bigint").alias("row_count"))
            for i, f in enumerate(df.schema.fields, start=1)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _measure_values(clean: DataFrame, measures: list[str]) -> DataFrame:
    """(measure, value) for every row and measure: one narrow stream that a single
    grouped aggregation summarises, so the plan stays small however many measures."""
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                for m in measures]))
    return clean.select(cells.alias("c")).select("c.*")


def _all_measures(summary: DataFrame, measures: list[str]) -> DataFrame:
    """Every listed measure, with NULL statistics when none of its values is present."""
    names = summary.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return names.join(summary, "measure", "left")


def describe_measures(clean: DataFrame, measures=S.MEASURES) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per measure."""
    ms, v, n = list(measures), F.col("value"), F.col("n")
    counts = _measure_values(clean, ms).where(v.isNotNull()).groupBy("measure", "value").agg(F.count("*").alias("n"))
    placed = total_before(counts, ["measure"], [v], n, "before")
    whole = placed.groupBy("measure").agg(F.sum("n").alias("count"), (F.sum(v * n) / F.sum("n")).alias("mean"),
                                          F.min(v).alias("min"), F.max(v).alias("max"))

    def quartile(q: float):
        at = (F.col("count") - 1) * q
        below, above = [F.max(F.when((F.col("before") <= i) & (i < F.col("before") + n), v)) for i in (F.floor(at), F.ceil(at))]
        return below + (above - below) * (at - F.floor(at))

    spread = F.sqrt(F.try_divide(F.sum(n * (v - F.col("mean")) ** 2), F.col("count") - 1))
    summary = placed.join(whole, "measure").groupBy("measure", "count", "mean", "min", "max").agg(
        F.when((F.col("min") == F.col("max")) & (F.col("count") > 1), 0.0).otherwise(spread).alias("std"),
        *[quartile(q).alias(f"q{q * 100:.0f}") for q in _QUARTILES])
    return _all_measures(summary, ms).select(
        "measure", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_measure_quantiles(clean: DataFrame, measures=S.MEASURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per measure (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    ms = list(measures)
    v = F.col("value")
    summary = _measure_values(clean, ms).groupBy("measure").agg(
        F.count(v).alias("count"), F.percentile_approx(v, _QUARTILES, accuracy).alias("_q"))
    out = _all_measures(summary, ms)
    return out.select("measure", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def date_range(clean: DataFrame) -> DataFrame:
    return clean.agg(F.min("GAME_DATE").alias("first_game"), F.max("GAME_DATE").alias("last_game"),
                     F.count(F.lit(1)).alias("rows"))


def teams_per_season(clean: DataFrame) -> DataFrame:
    return clean.groupBy("SEASON").agg(F.count_distinct("TEAM_ID").alias("teams"))


def season_summary(clean: DataFrame) -> DataFrame:
    """Per season: rows, distinct games, distinct teams, first and last date."""
    return clean.groupBy("SEASON").agg(
        F.count(F.lit(1)).alias("TEAM_GAME_ROWS"), F.count_distinct("GAME_ID").alias("UNIQUE_GAMES"),
        F.count_distinct("TEAM_ID").alias("TEAMS"), F.min("GAME_DATE").alias("FIRST_GAME"),
        F.max("GAME_DATE").alias("LAST_GAME"),
    )


def game_size_distribution(clean: DataFrame) -> DataFrame:
    """How many games have each number of team rows."""
    sizes = clean.groupBy(*S.GAME_KEY).agg(F.count(F.lit(1)).alias("rows_per_game"))
    return sizes.groupBy("rows_per_game").agg(F.count(F.lit(1)).alias("games"))


def measure_histogram(clean: DataFrame, measure: str = "PTS", bins: int = 10) -> DataFrame:
    """Equal-width bins from the minimum to the maximum; the last bin holds the maximum.

    The two bounds are a one-row aggregate read back as literals; every bin is
    kept, empty ones with count 0.
    """
    spark = clean.sparkSession
    values = clean.select(F.col(measure).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.lit(bins), F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("x") - F.lit(lo)) / F.lit(hi - lo)))
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return frame.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def team_name_history(clean: DataFrame) -> DataFrame:
    """Every (team, name) with the seasons it spans and games played under it."""
    return clean.groupBy("TEAM_ID", strip_whitespace("TEAM_NAME").alias("name")).agg(
        F.min("SEASON").alias("first_season"), F.max("SEASON").alias("last_season"),
        F.count(F.lit(1)).alias("games"),
    )


def team_directory(clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Every team in the log with its latest name and abbreviation, span of games,
    and its directory entry (full name, league) where one exists."""
    latest = F.struct("GAME_DATE", "GAME_ID", "SEASON")
    seen = clean.groupBy("TEAM_ID").agg(
        F.max_by(F.struct("TEAM_NAME", "TEAM_ABBREVIATION"), latest).alias("_latest"),
        F.min("GAME_DATE").alias("first_game"), F.max("GAME_DATE").alias("last_game"),
        F.count(F.lit(1)).alias("games"),
    )
    directory = teams.select(F.col("id").alias("TEAM_ID"), F.col("full_name").alias("directory_name"), "league")
    return seen.join(directory, "TEAM_ID", "left").select(
        "TEAM_ID", F.col("_latest.TEAM_NAME").alias("TEAM_NAME"),
        F.col("_latest.TEAM_ABBREVIATION").alias("TEAM_ABBREVIATION"),
        "first_game", "last_game", "games", "directory_name", "league",
    )


def team_form_as_of(clean: DataFrame, season: str = "2025-26", as_of: dt.date = dt.date(2026, 3, 1),
                    last: int = 5) -> DataFrame:
    """Each team's record, five-game form and current streak before ``as_of``.

    Games before a date are a prefix of a team-season's numbered games, so the
    last five are those numbered above ``games - 5`` and the streak is the
    distance from the last loss: two aggregations and a join on the team, with
    no per-team sort.  The per-team side has one row per team; adaptive
    execution broadcasts it once its measured size is small, and otherwise
    splits a team that plays a large share of all games across tasks.
    """
    rows = clean.where((F.col("SEASON") == season) & (F.col("GAME_DATE") < F.lit(as_of)))
    per_team = rows.groupBy("TEAM_ID").agg(
        F.max("GAME_DATE").alias("last_game"), F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("WIN") == 1).alias("wins"),
        F.max("TEAM_GAME_NUMBER").alias("_last_no"),
        F.max(F.when(F.col("WIN") == 0, F.col("TEAM_GAME_NUMBER"))).alias("_last_loss"),
    )
    recent = rows.join(per_team.select("TEAM_ID", "_last_no"), "TEAM_ID").where(
        F.col("TEAM_GAME_NUMBER") > F.col("_last_no") - last
    ).groupBy("TEAM_ID").agg(F.avg("PTS").alias("PTS_FORM5"), F.avg("WIN").cast("double").alias("WIN_PCT_FORM5"))
    return per_team.join(recent, "TEAM_ID", "left").select(
        "TEAM_ID", F.lit(season).alias("SEASON"), "last_game", "games", "wins", "PTS_FORM5", "WIN_PCT_FORM5",
        (F.col("_last_no") - F.coalesce(F.col("_last_loss"), F.lit(0))).cast("int").alias("streak"),
    )
