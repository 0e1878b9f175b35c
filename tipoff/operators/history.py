"""Each team-game's own pre-game history within its season.

No feature sees the result of its own game: every window ends one row before
the current one.  With ``n`` = TEAM_GAME_NUMBER (the row's 1-based place in its
team-season by date, then game id):

- PREV_WIN, PREV_PTS: the previous row's WIN and PTS (null in the opener).
- PREV_WINS: wins before this game; PREV_GAMES = n - 1.
- SEASON_WIN_PCT: PREV_WINS / PREV_GAMES, null in the opener.
- <X>_ROLL5: mean of the non-null values of X over the previous five rows; a
  null takes a slot but is not averaged.  WIN_PCT_ROLL5 does the same for WIN.
- REST_DAYS: days since the previous game (0 for two games in a day).
- WIN_STREAK: consecutive wins just before this game.

Scale: a team-season is cut into blocks of ``block_rows`` consecutive games.
The last five rows of each block are copied into the next block, so lags and
five-row means are computed by ordinary windows inside a block.  Running
totals (wins so far, last loss) come from a small per-block table prefix-summed
over blocks and joined on the same key the windows partition by, so the join
and the windows share one shuffle.  No task ever sorts more than one block,
however many games one team plays.  With ``block_rows=None`` every team-season is
one block, which needs neither copies nor the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff import schema as S

HISTORY_COLUMNS = [
    "PREV_WIN", "PREV_PTS", "PREV_WINS", "PREV_GAMES", "SEASON_WIN_PCT",
    *S.ROLLING_COLUMNS, "REST_DAYS", "WIN_STREAK",
]
DEFAULT_BLOCK_ROWS = 1 << 16


def _blocks(clean: DataFrame, window: int, block_rows: int, group: list[str], number: str) -> DataFrame:
    """Rows with their block, the copies in the next one (``_halo``), and the totals of the blocks before."""
    if block_rows < window:
        raise ValueError("block_rows must be at least the rolling window")
    n = F.col(number)
    blk = F.floor((n - 1) / block_rows)
    halo = ((n - 1) % block_rows) >= block_rows - window
    rows = clean.withColumn("_home_blk", blk).withColumn(
        "_blk", F.explode(F.when(halo, F.array(blk, blk + 1)).otherwise(F.array(blk)))
    ).withColumn("_halo", F.col("_blk") != F.col("_home_blk")).drop("_home_blk")

    # Per-block totals from the rows that live in the block, prefix-summed over earlier blocks.
    own = rows.where(~F.col("_halo"))
    per_block = own.groupBy(*group, "_blk").agg(
        F.sum("WIN").alias("_blk_wins"),
        F.max(F.when(F.col("WIN") == 0, n)).alias("_blk_last_loss"),
    )
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *group, "_blk",
        F.coalesce(F.sum("_blk_wins").over(earlier), F.lit(0)).alias("_wins_before_blk"),
        F.max("_blk_last_loss").over(earlier).alias("_loss_before_blk"),
    )
    return rows.join(offsets, [*group, "_blk"], "left")


def own_history(clean: DataFrame, window: int = S.ROLLING_WINDOW, block_rows: int | None = DEFAULT_BLOCK_ROWS,
                group=S.TEAM_SEASON, number="TEAM_GAME_NUMBER") -> DataFrame:
    """Add the pre-game history columns to clean game-log rows.

    ``number`` must be the 1..N position of each row within ``group`` (as
    written by the cleaning job).  Output has one row per input row.
    """
    n = F.col(number)
    if block_rows is None:
        rows = clean.withColumns({"_blk": F.lit(0), "_halo": F.lit(False), "_wins_before_blk": F.lit(0), "_loss_before_blk": F.lit(None).cast("bigint")})
    else:
        rows = _blocks(clean, window, block_rows, group, number)

    w = Window.partitionBy(*group, "_blk").orderBy(number)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    recent = w.rowsBetween(-window, -1)
    wins_in_blk = F.sum(F.when(~F.col("_halo"), F.col("WIN"))).over(prior)
    loss_in_blk = F.max(F.when(F.col("WIN") == 0, n)).over(prior)
    prev_wins = (F.col("_wins_before_blk") + F.coalesce(wins_in_blk, F.lit(0))).cast("bigint")
    last_loss = F.coalesce(F.greatest(F.col("_loss_before_blk"), loss_in_blk), F.lit(0))
    feats = {
        "PREV_WIN": F.lag("WIN").over(w).cast("bigint"),
        "PREV_PTS": F.lag("PTS").over(w).cast("double"),
        "PREV_WINS": prev_wins,
        "PREV_GAMES": (n - 1).cast("bigint"),
        **{f"{m}_ROLL5": F.avg(m).over(recent).cast("double") for m in S.ROLLING_MEASURES},
        "WIN_PCT_ROLL5": F.avg("WIN").over(recent).cast("double"),
        "REST_DAYS": F.datediff(F.col("GAME_DATE"), F.lag("GAME_DATE").over(w)).cast("int"),
        "WIN_STREAK": (n - 1 - last_loss).cast("int"),
    }
    out = rows.withColumns(feats).where(~F.col("_halo"))
    out = out.withColumn("SEASON_WIN_PCT", F.try_divide(F.col("PREV_WINS").cast("double"),
                                                      F.col("PREV_GAMES").cast("double")))
    return out.drop("_blk", "_halo", "_wins_before_blk", "_loss_before_blk")


def own_history_features(clean: DataFrame, **kw) -> DataFrame:
    """The per-row pre-game history with its identifying columns."""
    hist = own_history(clean, **kw)
    return hist.select("SEASON", "GAME_ID", "TEAM_ID", "GAME_DATE", "TEAM_GAME_NUMBER", *HISTORY_COLUMNS)
