"""Pearson correlations, least-squares trends and variance inflation.

``r`` is computed over each pair's own complete rows as
covar_pop / (stddev_pop(x) * stddev_pop(y)).  Fewer than two rows or a constant
column give NULL; constants are told by their minimum and maximum, since merged
partial variances need not come out as exactly zero.

Per-season reports unpivot the measure pairs and aggregate by
(season, pair): partial aggregation keeps the shuffle to one row per pair and
task.  The model-feature reports use MLlib's distributed correlation, whose
result is a features x features matrix: the only thing brought to the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff import schema as S


def pearson(x: F.Column, y: F.Column) -> tuple[F.Column, F.Column]:
    """(n, r) aggregate expressions over the rows where both x and y are non-null."""
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    n = F.count_if(both)
    varies = (F.min(xx) < F.max(xx)) & (F.min(yy) < F.max(yy))
    r = F.when((n >= 2) & varies, F.try_divide(F.covar_pop(xx, yy), F.stddev_pop(xx) * F.stddev_pop(yy)))
    return n, r


def _pairs_long(df: DataFrame, group: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """One row per input row and pair: (group..., col_a, col_b, x, y)."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]))
    return df.select(*group, cells.alias("p")).select(*group, "p.*")


def grouped_correlations(df: DataFrame, group: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """(group..., col_a, col_b, n, r) for each listed pair within each group."""
    n, r = pearson(F.col("x"), F.col("y"))
    return _pairs_long(df, group, pairs).groupBy(*group, "col_a", "col_b").agg(
        n.cast("bigint").alias("n"), r.alias("r"))


def pair_correlation(current: DataFrame, target: str = "W_PCT", measures=S.WIN_PCT_PARTNERS) -> DataFrame:
    """Per season, r between ``target`` and each measure."""
    out = grouped_correlations(current, ["SEASON"], [(target, m) for m in measures])
    return out.select("SEASON", F.col("col_b").alias("measure"), "n", "r")


def correlation_matrix(current: DataFrame, measures=S.TOTAL_MEASURES) -> DataFrame:
    """Per season, every ordered pair of measures (diagonal included) with n and r.

    Each team-season gives its pairs from one array of values, and a season's
    moments of a pair merge from partial ones, so there is one pass and no join.
    Each unordered pair is aggregated once and mirrored, since r(a, b) = r(b, a).
    """
    ms = list(measures)
    values = current.select("SEASON", F.array(*[F.col(m).cast("double") for m in ms]).alias("v"))
    half = F.expr(f"flatten(transform(sequence(0, {len(ms) - 1}), i -> transform(sequence(i, {len(ms) - 1}), j -> struct(i, j, v[i] AS x, v[j] AS y))))")
    names = F.array(*[F.lit(m) for m in ms])
    pairs = values.select("SEASON", F.explode(half).alias("p")).select("SEASON", names[F.col("p.i")].alias("col_a"), names[F.col("p.j")].alias("col_b"), "p.x", "p.y")
    n, r = pearson(F.col("x"), F.col("y"))
    half = pairs.groupBy("SEASON", "col_a", "col_b").agg(n.cast("bigint").alias("n"), r.alias("r"))
    mirror = half.where(F.col("col_a") != F.col("col_b")).select(
        "SEASON", F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "r")
    return half.unionByName(mirror)


def target_correlations(current: DataFrame, target: str = "W_PCT",
                        columns=("TEAM_ID", *S.TOTAL_MEASURES)) -> DataFrame:
    """Per season, each numeric column ranked by signed r with ``target`` (null r last)."""
    corr = grouped_correlations(current, ["SEASON"], [(target, c) for c in columns])
    w = Window.partitionBy("SEASON").orderBy(F.col("r").desc_nulls_last(), F.col("col_b").asc())
    return corr.select("SEASON", F.row_number().over(w).cast("int").alias("position"),
                       F.col("col_b").alias("measure"), "r")


def trend_outliers(current: DataFrame, target: str = "W_PCT", measures=S.TREND_MEASURES, top: int = 5) -> DataFrame:
    """Per season and measure, the ``top`` teams farthest from the least-squares line of
    ``target`` on the measure.  Slope and intercept come from one grouped
    aggregation and are joined back on (season, measure); no rows when the
    measure has zero variance."""
    long = current.select("SEASON", "TEAM_ID", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures
    ])).alias("c"), F.col(target).cast("double").alias("y")).select("SEASON", "TEAM_ID", "c.*", "y") \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = long.groupBy("SEASON", "measure").agg(
        F.when(F.min("x") < F.max("x"), F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))).alias("_b"), F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    ).where(F.col("_b").isNotNull())
    resid = long.join(fit, ["SEASON", "measure"]).withColumn(
        "residual", F.col("y") - (F.col("_my") - F.col("_b") * F.col("_mx") + F.col("_b") * F.col("x")))
    w = Window.partitionBy("SEASON", "measure").orderBy(F.abs("residual").desc(), F.col("TEAM_ID").asc())
    ranked = resid.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= top).select("SEASON", "measure", "position", "TEAM_ID", "residual")


def feature_correlation_matrix(df: DataFrame, n_features: int, column: str = "features") -> np.ndarray:
    """Pearson correlation matrix of an array-of-doubles column; rows and columns of constant entries are NaN.

    MLlib aggregates the Gramian across tasks; only the d x d matrix returns.
    """
    ranges = df.agg(*[(F.min(F.col(column)[i]) < F.max(F.col(column)[i])) for i in range(n_features)]).first()
    live = [i for i, varies in enumerate(ranges) if varies]
    r = np.full((n_features, n_features), np.nan)
    if live:
        vec = df.select(array_to_vector(F.array(*[F.col(column)[i] for i in live])).alias("_v"))
        r[np.ix_(live, live)] = Correlation.corr(vec, "_v").first()[0].toArray()
    return r


def collinear_feature_pairs(train: DataFrame, features=S.FEATURES, threshold: float = 0.75) -> DataFrame:
    """Feature pairs (a before b) whose |r| on the training rows exceeds ``threshold``.

    ``train`` holds a ``features`` array in the order of ``features``.
    """
    feats = list(features)
    r = feature_correlation_matrix(train, len(feats))
    rows = [(feats[i], feats[j], float(r[i, j])) for i in range(len(feats)) for j in range(i + 1, len(feats))
            if not math.isnan(r[i, j]) and abs(r[i, j]) > threshold]
    return train.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, r double")


def variance_inflation(train: DataFrame, features=S.FEATURES, exact_tol: float = 1e-9) -> DataFrame:
    """VIF of each feature: 1 / (1 - R^2) of its least-squares fit on the others.

    R^2 follows from the correlation matrix (scale-free): with R_oo the others'
    correlations and r_o their correlations with the feature, R^2 = r_o' R_oo^+ r_o.
    Exact linear combinations (1 - R^2 < ``exact_tol``) get +inf; constant features null.
    """
    feats = list(features)
    r = feature_correlation_matrix(train, len(feats))
    live = [i for i in range(len(feats)) if not math.isnan(r[i, i])]
    rows = []
    for pos, name in enumerate(feats, start=1):
        j = pos - 1
        if j not in live:
            rows.append((pos, name, None))
            continue
        others = [k for k in live if k != j]
        r_oo = r[np.ix_(others, others)]
        r_o = r[others, j]
        r2 = float(r_o @ np.linalg.pinv(r_oo, rcond=1e-12, hermitian=True) @ r_o) if others else 0.0
        rest = 1.0 - r2
        rows.append((pos, name, math.inf if rest < exact_tol else 1.0 / rest))
    return train.sparkSession.createDataFrame(rows, "position int, feature string, vif double")
