"""Keep the clean game log and live standings up to date as extract files land.

Landed lines are read with Structured Streaming from a folder of Parquet files, in
the order in which they landed.  A line that arrived earlier always wins over a
later one with its key, so a batch only adds to what is stored:

1. Lines whose key was seen in an earlier batch are dropped.  Only the stored
   keys of the seasons and teams in the batch are read for that, not the rows.
2. The rest is parsed, filtered and deduplicated as in the batch jobs, and added
   to the clean rows.
3. New games are counted for each team and day.  Game numbers are sums of these
   counts, so a late line costs one row and one count, though it moves all later
   games of its team.  Standings are summed from the same counts.

Everything that a batch writes lies in partitions of its own, which a replay
writes again with the same content.  Progress lives in the stream's checkpoint,
so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tipoff import schema as S
from tipoff.functions.parse import parse_integer_id
from tipoff.functions.util import ratio
from tipoff.operators.cleaning import finish_clean, ingest_game_logs, keep_first_valid, missing_columns, valid_rows
from tipoff.session import materialize, path_exists

BUCKET, BATCH = "_bucket", "_batch"
PARTITIONS = ["SEASON", BUCKET, BATCH]
DEFAULT_BUCKETS = 16
KEYS = "SEASON_TYPE string, GAME_ID string, TEAM_ID string, SEASON string, _bucket int, _batch long"
ROWS = ", ".join(f"{c} {t}" for c, t in S.CLEAN_TYPES if c != "TEAM_GAME_NUMBER") + ", _bucket int, _batch long"
DAYS = "TEAM_ID bigint, GAME_DATE date, games long, wins long, losses long, SEASON string, _bucket int, _batch long"


def team_bucket(team_id: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(team_id), F.lit(buckets)).cast("int")


def _paths(state_dir: str) -> dict[str, str]:
    base = state_dir.rstrip("/")
    return {name: f"{base}/{name}" for name in ("keys", "rows", "days", "standings", "checkpoint")}


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What earlier batches have written; nothing before the first one."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def standings_from_days(days: DataFrame) -> DataFrame:
    """Win-loss standings per (SEASON, TEAM_ID) from the counts of each day."""
    return days.groupBy("SEASON", "TEAM_ID").agg(
        *[F.sum(c).alias(c) for c in ("games", "wins", "losses")], F.max("GAME_DATE").alias("last_game"),
    ).select("SEASON", "TEAM_ID", "games", "wins", "losses", ratio("wins", "games").alias("win_pct"),
             "last_game")


def _process_batch(catalog: DataFrame, state_dir: str, buckets: int):
    paths = _paths(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        absent = missing_columns(batch)
        if absent:
            raise ValueError(f"landed lines lack required columns: {', '.join(absent)}")
        spark = batch.sparkSession
        own = {BUCKET: team_bucket(parse_integer_id("TEAM_ID"), buckets), BATCH: F.lit(batch_id).cast("long")}
        # Lines without a team id never get into the clean log, so their keys need not be known.
        first = materialize(ingest_game_logs(batch, catalog).withColumns(own).where(F.col(BUCKET).isNotNull()))
        touched = first.select("SEASON", BUCKET).distinct().collect()
        if not touched:
            return
        here = reduce(lambda a, b: a | b, [(F.col("SEASON") == s) & (F.col(BUCKET) == b) for s, b in touched])
        before = here & (F.col(BATCH) < batch_id)

        new = first.join(_stored(spark, paths["keys"], KEYS).where(before), [*S.DEDUP_KEY], "left_anti")
        kept = keep_first_valid(valid_rows(new)).join(_stored(spark, paths["rows"], ROWS).where(before), [*S.DEDUP_KEY], "left_anti")
        rows = materialize(kept.select(*[F.col(c).cast(t).alias(c) for c, t in S.CLEAN_TYPES if c != "TEAM_GAME_NUMBER"], BUCKET, BATCH))
        days = rows.groupBy(*PARTITIONS, "TEAM_ID", "GAME_DATE").agg(
            F.count("*").alias("games"), F.count_if(F.col("WIN") == 1).alias("wins"), F.count_if(F.col("WIN") == 0).alias("losses"))
        _overwrite_partitions(new.select(*S.DEDUP_KEY, BUCKET, BATCH), paths["keys"], PARTITIONS)
        _overwrite_partitions(rows, paths["rows"], PARTITIONS)
        _overwrite_partitions(days, paths["days"], PARTITIONS)
        totals = standings_from_days(_stored(spark, paths["days"], DAYS).where(here))
        _overwrite_partitions(totals.withColumn(BUCKET, team_bucket(F.col("TEAM_ID"), buckets)), paths["standings"], ["SEASON", BUCKET])

    return handle


def start_clean_log_stream(spark: SparkSession, landing_dir: str, catalog: DataFrame, state_dir: str,
                           buckets: int = DEFAULT_BUCKETS, files_per_batch: int | None = None,
                           schema=None) -> StreamingQuery:
    """Process every file now in ``landing_dir`` (in landing order) and stop.

    Run it again after more files land; it resumes from the checkpoint under
    ``state_dir``.  ``catalog`` names the requested seasons.
    """
    paths = _paths(state_dir)
    reader = spark.readStream.schema(schema or spark.read.parquet(landing_dir).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing_dir)
    return (lines.writeStream.foreachBatch(_process_batch(catalog, state_dir, buckets))
            .option("checkpointLocation", paths["checkpoint"]).trigger(availableNow=True).start())


def clean_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained clean log; game numbers come from the stored counts of each day."""
    paths = _paths(state_dir)
    days = _stored(spark, paths["days"], DAYS).groupBy("SEASON", "TEAM_ID", "GAME_DATE").agg(F.sum("games").alias("games"))
    return finish_clean(_stored(spark, paths["rows"], ROWS), days)


def standings_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained standings."""
    return spark.read.parquet(_paths(state_dir)["standings"]).select(
        "SEASON", "TEAM_ID", "games", "wins", "losses", "win_pct", "last_game")
