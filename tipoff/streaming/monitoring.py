"""Monitor each model's accuracy and ROC AUC as scores are logged and settled.

Score files are read with Structured Streaming.  Each micro-batch writes the
latest of its scores per (model, season, game, team) to a folder of its own, so
its work follows the scores that arrived, and a replayed batch changes nothing.
Readers take the latest score over all batches and compute the metrics from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tipoff.functions.util import ratio
from tipoff.operators import evaluation

LATEST = "model_name string, SEASON string, GAME_ID string, TEAM_ID long, score struct<scored_us: long, score_id: long, prob_win: double, label: int>"
UNSETTLED = -1


def latest_scores(scores: DataFrame, score) -> DataFrame:
    """The newest ``score`` of every key; a struct that begins with its time and id."""
    return scores.groupBy(*evaluation.SCORE_KEY).agg(F.max(score).alias("score"))


def start_model_monitoring_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                                  files_per_batch: int | None = None, schema=None) -> StreamingQuery:
    """Add every score file now in ``landing_dir`` to the latest scores and stop; resumable."""
    base = state_dir.rstrip("/")
    reader = spark.readStream.schema(schema or spark.read.parquet(landing_dir).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    settled = F.col("prob_win").isNotNull() & F.coalesce(F.col("outcome").isin("W", "L"), F.lit(False))
    scores = reader.parquet(landing_dir).select(
        *evaluation.SCORE_KEY, F.unix_micros(F.col("scored_at").cast("timestamp")).alias("scored_us"), "score_id",
        F.coalesce("prob_win", F.lit(0.0)).alias("prob_win"),
        F.when(settled, (F.col("outcome") == "W").cast("int")).otherwise(UNSETTLED).alias("label"))

    def write_latest(batch: DataFrame, batch_id: int) -> None:
        latest = latest_scores(batch, F.struct("scored_us", "score_id", "prob_win", "label"))
        latest.write.mode("overwrite").parquet(f"{base}/latest/batch={batch_id}")

    return (scores.writeStream.foreachBatch(write_latest)
            .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())


def monitoring_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per model: settled latest scores, accuracy and exact ROC AUC."""
    written = spark.read.schema(LATEST).parquet(f"{state_dir.rstrip('/')}/latest")
    settled = latest_scores(written, "score").select("model_name", "score.*").where(F.col("label") != UNSETTLED)
    counts = settled.groupBy("model_name", "prob_win").agg(F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg"))
    right = F.when(F.col("prob_win") > 0.5, F.col("_pos")).otherwise(F.col("_neg"))
    accuracy = counts.groupBy("model_name").agg(F.sum(F.col("_pos") + F.col("_neg")).alias("n"), F.sum(right).alias("_right"))
    return accuracy.join(evaluation.auc_from_counts(counts), "model_name").select(
        "model_name", "n", ratio("_right", "n").alias("accuracy"), "roc_auc")
