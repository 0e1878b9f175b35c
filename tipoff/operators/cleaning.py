"""Ingest landed extract lines into the raw game log, and clean the raw log into
the typed team-game log.

Both steps are plain ``DataFrame -> DataFrame`` functions.  Keep-first
deduplication is a ``row_number() == 1`` filter over arrival order, which Spark
plans as a WindowGroupLimit: each map task keeps only its first row per key
before the shuffle, so a key repeated millions of times costs one shuffled row
per task, not millions.

Game numbering runs in two levels so that no team-season has to be sorted by a
single task: per-day row counts give each (team-season, day) its offset, then
rows are numbered inside their day.

Usually no game and no team-season is that large (``groups_fit_tasks``).  Then
the lines of a game are brought together once for both deduplications, and those
of a team-season once for all that follows.  If only team-seasons are large, the
former still holds (``games_fit_tasks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff import schema as S
from tipoff.functions.parse import (
    encode_outcome,
    home_flag,
    normalize_game_id,
    opponent_abbreviation,
    parse_game_date,
    parse_integer_id,
    parse_measure,
)


GROUP_ROWS = 1 << 20  # a game or team-season of more lines is spread over several tasks
KEY_BUCKETS = 1 << 16


def missing_columns(df: DataFrame, required=S.REQUIRED_RAW_COLUMNS) -> list[str]:
    """Required columns absent from ``df`` (names match exactly)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required=S.REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Fail before any work when a required column is absent."""
    absent = missing_columns(df, required)
    if absent:
        raise ValueError(f"missing required columns: {', '.join(absent)}")
    return df


def requested_lines(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose (SEASON, SEASON_TYPE) is a requested catalogue pair, exact text.

    The catalogue holds a row per season and season type, so it is broadcast
    after a size check; a null SEASON never matches an equi-join key.
    """
    wanted = catalog.where(F.col("requested")).select("SEASON", "SEASON_TYPE").distinct()
    return landed.join(wanted, ["SEASON", "SEASON_TYPE"], "left_semi")


def keep_first(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """Keep the first row per ``key`` in ``order``; null key values group together.

    ``order`` holds column names (ascending, nulls last) or sort expressions.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def keyed_lines(landed: DataFrame) -> DataFrame:
    """Landed lines that name a season, a game and a team; cleaning keeps no others."""
    require_columns(landed)
    return landed.where(F.col("SEASON").isNotNull() & F.col("GAME_ID").isNotNull() & parse_integer_id("TEAM_ID").isNotNull())


def groups_fit_tasks(lines: DataFrame, limit: int = GROUP_ROWS) -> bool:
    """Whether every game and every team-season has at most ``limit`` of these lines.

    Lines are counted per bucket of keys.  No group is larger than its bucket, and
    a task sends one count for each bucket, however many groups there are.
    """
    keys = [F.xxhash64("SEASON", normalize_game_id("GAME_ID")), F.xxhash64("SEASON", parse_integer_id("TEAM_ID"))]
    buckets = lines.select(F.explode(F.array(*[F.pmod(k, F.lit(KEY_BUCKETS)) for k in keys])).alias("bucket"))
    return (buckets.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0) <= limit


def games_fit_tasks(lines: DataFrame, limit: int = GROUP_ROWS) -> bool:
    """Whether every game has at most ``limit`` of these lines, however many a team-season has."""
    buckets = lines.select(F.pmod(F.xxhash64("SEASON", normalize_game_id("GAME_ID")), F.lit(KEY_BUCKETS)).alias("bucket"))
    return (buckets.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0) <= limit


def ingest_game_logs(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landed extract lines -> raw game log.

    Requested seasons only; GAME_ID normalised; the first arrival per
    (SEASON, SEASON_TYPE, GAME_ID, raw TEAM_ID) kept, so a later correction
    never replaces an earlier line; GAME_DATE parsed to a date.  Every other
    column passes through as text.  Running it on its own output changes nothing.
    """
    require_columns(landed)
    lines = requested_lines(landed, catalog).withColumn("GAME_ID", normalize_game_id("GAME_ID"))
    first = keep_first(lines, S.DEDUP_KEY, S.ARRIVAL_ORDER)
    return first.withColumn("GAME_DATE", parse_game_date("GAME_DATE")).select(*S.RAW_COLUMNS)


def parse_raw(raw: DataFrame) -> DataFrame:
    """Typed values and derived flags of raw game-log rows; the landing columns are kept."""
    return raw.withColumns(
        {
            "GAME_DATE": parse_game_date("GAME_DATE"),
            "TEAM_ID": parse_integer_id("TEAM_ID"),
            **{m: parse_measure(m) for m in S.MEASURES},
            "WIN": encode_outcome("WL"),
            "HOME_GAME": home_flag("MATCHUP"),
        }
    ).withColumns(
        {
            "AWAY_GAME": (F.lit(1) - F.col("HOME_GAME")).cast("tinyint"),
            "OPPONENT_ABBREVIATION": opponent_abbreviation("MATCHUP"),
        }
    )


def number_games(df: DataFrame, group=S.TEAM_SEASON, day="GAME_DATE", tiebreak=("GAME_ID", "SEASON_TYPE"),
                 out="TEAM_GAME_NUMBER", per_day: DataFrame | None = None) -> DataFrame:
    """1-based position of each row within ``group`` ordered by ``day`` then ``tiebreak``.

    Rows per (group, day) are counted with a partial aggregation, the per-day
    counts are prefix-summed (a group has at most one row per calendar day in
    that small table), and each row is numbered within its own day.  A hot
    team-season is thus spread over as many tasks as it has days.  ``per_day`` may
    give these counts, as ``games``, if they are known.
    """
    keys = [*group, day]
    per_day = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("games")) if per_day is None else per_day
    before = Window.partitionBy(*group).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*keys, F.coalesce(F.sum("games").over(before), F.lit(0)).alias("_offset"))
    in_day = Window.partitionBy(*keys).orderBy(*tiebreak)
    return (
        df.join(offsets, keys, "left")
        .withColumn(out, (F.col("_offset") + F.row_number().over(in_day)).cast("bigint"))
        .drop("_offset")
    )


def number_whole_groups(df: DataFrame, group=S.TEAM_SEASON, order=("GAME_DATE", "GAME_ID", "SEASON_TYPE"), out="TEAM_GAME_NUMBER") -> DataFrame:
    """The positions of ``number_games``, for groups that a task can sort."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("bigint"))


def valid_rows(raw: DataFrame) -> DataFrame:
    """Parsed rows that have every required value."""
    return parse_raw(raw).dropna(subset=S.CLEAN_NOT_NULL)


def keep_first_valid(valid: DataFrame) -> DataFrame:
    """The first arrival of every parsed key."""
    return keep_first(valid, S.DEDUP_KEY, S.ARRIVAL_ORDER)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Parsed, filtered and first-arrival deduplicated rows, before numbering.

    The landing columns are kept so that callers can audit arrivals.
    """
    return keep_first_valid(valid_rows(raw))


def clean_rows_by_game(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """``clean_rows`` of the ingested lines, for games that a task can sort.

    Lines are parsed before they move, so text that a report only needs to be
    present stays behind.  A task then gets all lines of a game, and drops later
    arrivals of the landed key and of the parsed one.
    """
    lines = requested_lines(landed, catalog).withColumns({"GAME_ID": normalize_game_id("GAME_ID"), "_team": F.col("TEAM_ID")})
    filled = ~F.array_contains(F.array(*[F.col(c).isNull() for c in S.CLEAN_NOT_NULL]), True)
    games = parse_raw(lines).withColumn("_filled", filled).repartition(*S.GAME_KEY)
    first = keep_first(games, ["SEASON", "SEASON_TYPE", "GAME_ID", "_team"], S.ARRIVAL_ORDER)
    return keep_first_valid(first.where("_filled").drop("_filled", "_team"))


def clean_keyed_lines(lines: DataFrame, catalog: DataFrame, small: bool) -> DataFrame:
    """``clean_rows`` of the ingested lines.  ``small`` tells that all groups fit tasks.

    Both deduplications are within games, so a large team-season does not keep
    the lines from being parsed first and moved once.
    """
    if small or games_fit_tasks(lines):
        return clean_rows_by_game(lines, catalog)
    return clean_rows(ingest_game_logs(lines, catalog))


def finish_clean(rows: DataFrame, per_day: DataFrame | None = None, whole_groups: bool = False) -> DataFrame:
    """Number the rows of ``clean_rows`` and give them the clean log's columns and types."""
    numbered = number_whole_groups(rows) if whole_groups else number_games(rows, per_day=per_day)
    return numbered.select(*[F.col(c).cast(t).alias(c) for c, t in S.CLEAN_TYPES])


def clean_game_logs(raw: DataFrame) -> DataFrame:
    """Raw game log -> clean team-game log (typed, derived, filtered, deduplicated, numbered)."""
    require_columns(raw)
    return finish_clean(clean_rows(raw))


def quarantine_rejected_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, with all raw columns and the first reason.

    Reasons, in order: ``missing_<COLUMN>`` after parsing, ``bad_outcome`` when
    WIN is null, ``duplicate`` when an earlier-arriving kept row has the same
    (SEASON, SEASON_TYPE, GAME_ID, TEAM_ID).  Kept rows plus these equal the input.
    One pass: parsed values ride along under private names, and a single window
    over the dedup key (split by validity) finds the later arrivals.
    """
    parsed = {"GAME_DATE": parse_game_date("GAME_DATE"), "TEAM_ID": parse_integer_id("TEAM_ID"),
              "WIN": encode_outcome("WL")}
    p = raw.withColumns({f"_p_{c}": e for c, e in parsed.items()})

    def value(c):
        return F.col(f"_p_{c}") if c in parsed else F.col(c)

    reason = None
    for c in S.CLEAN_NOT_NULL:
        label = "bad_outcome" if c == "WIN" else f"missing_{c}"
        cond = value(c).isNull()
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    p = p.withColumn("_reason", reason)
    key = ["SEASON", "SEASON_TYPE", "GAME_ID", "_p_TEAM_ID", F.col("_reason").isNull()]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in S.ARRIVAL_ORDER])
    later = F.row_number().over(w) > 1
    out = p.withColumn("reason", F.coalesce(F.col("_reason"), F.when(later, F.lit("duplicate"))))
    return out.where(F.col("reason").isNotNull()).select(*S.RAW_COLUMNS, "reason")
