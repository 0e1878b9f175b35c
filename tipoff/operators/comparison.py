"""Whether two models differ by more than chance on the games that both scored."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEGLIGIBLE = 1e-12


def sign_test(fewer: int, total: int) -> float:
    """Probability that ``total`` tosses of a fair coin are split at least as unevenly as ``fewer`` to the rest."""
    if total == 0:
        return 1.0
    # Terms shrink quickly below the smaller count, so a few standard deviations hold the whole sum.
    below = np.arange(fewer, max(0, fewer - 6 * math.isqrt(total) - 50), -1, dtype=float)
    terms = 1 + np.cumprod(below / (total - below + 1)).sum()
    log_term = math.lgamma(total + 1) - math.lgamma(fewer + 1) - math.lgamma(total - fewer + 1) - total * math.log(2)
    p = min(1.0, 2 * math.exp(log_term) * terms)
    return p if p >= NEGLIGIBLE else 0.0


def model_difference_tests(predictions: DataFrame) -> DataFrame:
    """For each pair of models, the team-games that only one of them gets right, and how likely chance explains the difference.

    Team-games are first counted by which models got them right, so pairs are
    formed from a few patterns instead of from every team-game.
    """
    right = F.struct("model_name", (F.col("prediction") == F.col("label")).alias("right"))
    patterns = predictions.groupBy("SEASON", "GAME_ID", "TEAM_ID").agg(F.array_sort(F.collect_list(right)).alias("models")).groupBy("models").agg(F.count("*").alias("games"))
    pairs = patterns.select("games", "models", F.explode("models").alias("a")).select("games", "a", F.explode("models").alias("b")).where("a.model_name < b.model_name")
    counts = pairs.groupBy(F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")).agg(
        F.sum("games").alias("n"), *[F.sum(F.when(F.expr(where), F.col("games")).otherwise(0)).alias(name) for name, where in (
            ("only_a_right", "a.right and not b.right"), ("only_b_right", "b.right and not a.right"))])

    @F.pandas_udf("double")
    def p_value(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([sign_test(int(min(x, y)), int(x + y)) for x, y in zip(a, b)], dtype=float)

    return counts.select("*", ((F.col("only_a_right") - F.col("only_b_right")) / F.col("n")).alias("accuracy_gap"), p_value("only_a_right", "only_b_right").alias("p_value"))
