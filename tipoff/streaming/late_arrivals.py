"""Count, per season and season type, how many landed lines arrive long after
their game, as extract files land.

A native streaming aggregation: the running counts live in the state store of
the stream's checkpoint, so a restart resumes from recorded progress, and no
watermark is set, so no line is ever dropped for lateness.  The few groups
(seasons x season types) bound the state.  Each batch writes the complete,
small result table over the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tipoff.functions.parse import parse_game_date

LATE_AFTER_DAYS = 7


def late_arrival_counts(lines: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per (SEASON, SEASON_TYPE) with a dated line: lines, late lines and the longest delay.

    Works on a batch or a streaming DataFrame; lines whose game date does not
    parse are skipped, repeats count every time.
    """
    delay = F.datediff(F.to_date(F.col("landed_at")), parse_game_date("GAME_DATE"))
    dated = lines.select("SEASON", "SEASON_TYPE", delay.alias("delay")).where(F.col("delay").isNotNull())
    return dated.groupBy("SEASON", "SEASON_TYPE").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("delay") > late_after).alias("late_lines"),
        F.max("delay").cast("int").alias("max_delay_days"))


def start_late_arrival_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                              files_per_batch: int | None = None, schema=None) -> StreamingQuery:
    """Fold every file now in ``landing_dir`` into the counts and stop; resumable."""
    base = state_dir.rstrip("/")
    reader = spark.readStream.schema(schema or spark.read.parquet(landing_dir).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = late_arrival_counts(reader.parquet(landing_dir))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/result")

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())


def late_arrivals_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir.rstrip('/')}/result")
