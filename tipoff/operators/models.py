"""Win classifiers on the modelling table: feature matrix, training-only scaling,
MLlib learners, hold-out scoring, coefficients and importances.

Training is distributed by MLlib; the only values brought to the driver are the
scaling constants (two per feature) and the fitted models themselves.  The
training set is cached once and shared by every learner.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tipoff import schema as S
from tipoff.operators import evaluation
from tipoff.session import materialize, path_exists

ROW_KEY = ["SEASON", "GAME_ID", "TEAM_ID", "OPPONENT_TEAM_ID"]
SEED = 42
# Memory for split statistics per task and training pass (MLlib default); raise it on
# executors with room to spare for fewer passes over the data.
TREE_MEMORY_MB = 256


def feature_matrix(matchups: DataFrame, features=S.FEATURES, holdout: str = S.HOLDOUT_SEASON) -> DataFrame:
    """Complete rows of the modelling table as (key, split, features array, label).

    ``split`` is 'test' for the hold-out season and 'train' for every other
    season, later ones included.
    """
    feats = list(features)
    complete = matchups.dropna(subset=feats)
    return complete.select(
        *ROW_KEY,
        F.when(F.col("SEASON") == holdout, "test").otherwise("train").alias("split"),
        F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
        F.col(S.LABEL).cast("double").alias("label"),
    )


def scaling_constants(train: DataFrame, features=S.FEATURES) -> DataFrame:
    """Per feature: training mean, population std, and scale (std, or 1 when std is 0).

    Entries are grouped by their position: aggregates of their own for every
    feature would be more columns than Spark generates code for.
    """
    x = F.col("x")
    cells = train.select(F.posexplode("features").alias("i", "x")).groupBy("i").agg(
        F.avg(x).alias("mean"), F.when(F.min(x) == F.max(x), 0.0).otherwise(F.stddev_pop(x)).alias("std"))
    # A global aggregate has a row even without training rows, so that every feature is listed.
    found = cells.agg(F.map_from_entries(F.collect_list(F.struct("i", F.struct("mean", "std")))).alias("found"))
    names = F.posexplode(F.array(*[F.lit(f) for f in features])).alias("i", "feature")
    out = found.select("found", names).select((F.col("i") + 1).alias("position"), "feature", *[F.col("found")[F.col("i")][c].alias(c) for c in ("mean", "std")])
    return out.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def standardize(df: DataFrame, constants: list[tuple[float, float]]) -> DataFrame:
    """Replace ``features`` by (x - mean) / scale with the given constants (literals)."""
    z = F.array(*[(F.col("features")[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(constants)])
    return df.withColumn("features", z)


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _win_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prob_win", vector_to_array("probability")[1])


@dataclass
class Fitted:
    """A trained model and how it turns a feature-matrix row into a probability."""

    name: str
    model: object
    constants: list[tuple[float, float]] | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Rows with ``prob_win`` (class-1 probability) and ``prediction`` (prob > 0.5)."""
        x = standardize(rows, self.constants) if self.constants is not None else rows
        scored = _win_probability(self.model.transform(_vectors(x)).drop("prediction"))
        return scored.select(*ROW_KEY, "label", "prob_win",
                             F.when(F.col("prob_win") > 0.5, 1).otherwise(0).alias("prediction"))


def _without_summary(model):
    """``model`` without its training summary: that holds the session, which can't be sent to tasks once it has observed a table."""
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def fit_logistic_regression(train: DataFrame, c: float = 1.0, features=S.FEATURES) -> Fitted:
    """Standardise with training constants, then L2 logistic regression with penalty
    0.5 * |w|^2 / C added to the summed log loss (intercept not penalised).

    MLlib minimises the mean loss plus regParam / 2 * |w|^2, so regParam = 1 / (C n).
    """
    consts = [(r["mean"], r["scale"]) for r in scaling_constants(train, features).orderBy("position").collect()]
    n = train.count()
    lr = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                            maxIter=1000, tol=1e-10, fitIntercept=True)
    return Fitted("logistic_regression", _without_summary(lr.fit(_vectors(standardize(train, consts)))), consts)


def fit_decision_tree(train: DataFrame, max_depth: int = 5, name: str = "decision_tree_depth5") -> Fitted:
    """Gini classification tree on unscaled features."""
    dt = DecisionTreeClassifier(maxDepth=max_depth, impurity="gini", seed=SEED, maxMemoryInMB=TREE_MEMORY_MB,
                                cacheNodeIds=True)
    return Fitted(name, dt.fit(_vectors(train)))


def fit_random_forest(train: DataFrame, trees: int = 500, max_depth: int = 10, min_leaf: int = 5,
                      name: str = "random_forest_tuned") -> Fitted:
    """Bootstrap forest considering about sqrt(#features) features per split."""
    rf = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, minInstancesPerNode=min_leaf,
                                featureSubsetStrategy="sqrt", bootstrap=True, seed=SEED,
                                maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)
    return Fitted(name, _without_summary(rf.fit(_vectors(train))))


def fit_boosted_trees(train: DataFrame, rounds: int = 300, rate: float = 0.05, max_depth: int = 4,
                      row_fraction: float = 0.8, feature_fraction: float = 0.8) -> Fitted:
    """Gradient-boosted regression trees on log loss, with row and feature subsampling."""
    gbt = GBTClassifier(maxIter=rounds, stepSize=rate, maxDepth=max_depth, subsamplingRate=row_fraction,
                        featureSubsetStrategy=str(feature_fraction), lossType="logistic", seed=SEED,
                        checkpointInterval=10)
    return Fitted("boosted_trees", gbt.fit(_vectors(train)))


# The six classifiers compared on the hold-out season.  MLlib trees need a
# depth bound, so the two untuned baselines (unbounded depth) use its maximum.
UNBOUNDED_DEPTH = 30


CLASSIFIERS = [
    ("logistic_regression", fit_logistic_regression),
    ("decision_tree_unbounded", lambda t: fit_decision_tree(t, UNBOUNDED_DEPTH, "decision_tree_unbounded")),
    ("decision_tree_depth5", lambda t: fit_decision_tree(t, 5, "decision_tree_depth5")),
    ("random_forest_untuned", lambda t: fit_random_forest(t, trees=100, max_depth=UNBOUNDED_DEPTH, min_leaf=1,
                                                          name="random_forest_untuned")),
    ("random_forest_tuned", fit_random_forest),
    ("boosted_trees", fit_boosted_trees),
]


def fit_side_by_side(train: DataFrame, learners: list) -> list[Fitted]:
    """The model of each learner, fitted at the same time: most of a fit is short jobs that leave cores idle."""
    with ThreadPoolExecutor(max(1, len(learners))) as threads:
        return list(threads.map(inheritable_thread_target(train.sparkSession)(lambda fit: fit(train)), learners))


def fit_all(train: DataFrame) -> list[Fitted]:
    return fit_side_by_side(train, [fit for _, fit in CLASSIFIERS])


# How saved models are read back, by the class that each classifier fits.
READERS = {
    "logistic_regression": LogisticRegressionModel,
    "decision_tree_unbounded": DecisionTreeClassificationModel,
    "decision_tree_depth5": DecisionTreeClassificationModel,
    "random_forest_untuned": RandomForestClassificationModel,
    "random_forest_tuned": RandomForestClassificationModel,
    "boosted_trees": GBTClassificationModel,
}


def save_models(spark: SparkSession, fitted: list[Fitted], folder: str) -> None:
    """Write each model, with its scaling constants if it has any, to a folder of its own under ``folder``."""
    for f in fitted:
        f.model.write().overwrite().save(f"{folder}/{f.name}/model")
        rows = [(i, float(mean), float(scale)) for i, (mean, scale) in enumerate(f.constants or [])]
        spark.createDataFrame(rows, "position int, mean double, scale double").write.mode("overwrite").parquet(f"{folder}/{f.name}/constants")


def load_models(spark: SparkSession, folder: str) -> list[Fitted]:
    """The six saved classifiers; fails if one is missing."""
    absent = [name for name in READERS if not path_exists(spark, f"{folder}/{name}/model")]
    if absent:
        raise FileNotFoundError(f"no saved model under {folder}: {', '.join(absent)}")
    loaded = []
    for name, reader in READERS.items():
        rows = spark.read.parquet(f"{folder}/{name}/constants").orderBy("position").collect()
        loaded.append(Fitted(name, reader.load(f"{folder}/{name}/model"), [(r["mean"], r["scale"]) for r in rows] or None))
    return loaded


def score_all(models: list[Fitted], test: DataFrame) -> DataFrame:
    """One row per model and test row: key, prob_win, prediction, label."""
    out = None
    for m in models:
        s = m.predict(test).select(F.lit(m.name).alias("model_name"), *ROW_KEY, "prob_win",
                                   F.col("prediction").cast("int"), F.col("label").cast("bigint"))
        out = s if out is None else out.unionByName(s)
    return out


def compare(models: list[Fitted], train_rows: int, test: DataFrame) -> DataFrame:
    """Hold-out metrics per model, ordered by ROC AUC descending."""
    scored = materialize(score_all(models, test))
    metrics = evaluation.classification_metrics(scored).join(
        evaluation.roc_auc(scored).select("model_name", "roc_auc"), "model_name")
    return metrics.select(
        "model_name", F.lit(train_rows).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
        "accuracy", "precision", "recall", "f1", "roc_auc",
    ).orderBy(F.col("roc_auc").desc_nulls_last(), "model_name")


def validate_by_season(train: DataFrame, penalties=(0.0001, 0.01, 1.0)) -> DataFrame:
    """Choose the logistic regression's C: every season is predicted from earlier seasons only.

    One row per C and predicted season, with the log loss and AUC there, the
    mean loss of the C, and whether that C is chosen for the smallest mean.
    Seasons whose earlier games all have one label are left out.  Without any
    such season the result is empty.
    """
    spark = train.sparkSession
    scored = spark.createDataFrame([], "fold string, C double, SEASON string, n_train long, label double, prob_win double, loss double")
    away_from_label = F.when(F.col("label") == 1, -F.col("log_odds")).otherwise(F.col("log_odds"))
    for (season,) in train.select("SEASON").distinct().orderBy("SEASON").collect():
        earlier = train.where(F.col("SEASON") < season).cache()
        n_train, labels = earlier.agg(F.count("*"), F.count_distinct("label")).first()
        for c in penalties if labels == 2 else ():
            fitted = fit_logistic_regression(earlier, c)
            rows = fitted.model.transform(_vectors(standardize(train.where(F.col("SEASON") == season), fitted.constants)))
            scored = scored.unionByName(_win_probability(rows).withColumn("log_odds", vector_to_array("rawPrediction")[1]).select(
                F.lit(f"{c} {season}").alias("fold"), F.lit(c).alias("C"), "SEASON", F.lit(n_train).cast("long").alias("n_train"), "label", "prob_win",
                (F.greatest(away_from_label, F.lit(0.0)) + F.log1p(F.exp(-F.abs("log_odds")))).alias("loss")))
        earlier.unpersist()
    scored = materialize(scored)
    folds = materialize(scored.groupBy("fold", "C", "SEASON", "n_train").agg(F.count("*").alias("n_valid"), F.avg("loss").alias("log_loss")).join(
        evaluation.roc_auc(scored, "fold").select("fold", "roc_auc"), "fold"))
    means = folds.groupBy("C").agg(F.avg("log_loss").alias("mean_log_loss"))
    best = means.orderBy("mean_log_loss", "C").first()
    return folds.join(means, "C").select("C", "SEASON", "n_train", "n_valid", "log_loss", "roc_auc", "mean_log_loss",
                                         (F.col("C") == F.lit(best.C if best else None)).alias("chosen"))


def coefficients(fitted: Fitted, features=S.FEATURES) -> list[tuple]:
    """(feature, position, coefficient, order) rows: standardised-scale coefficients,
    ``order`` ranking them by signed value, ties by position."""
    w = fitted.model.coefficients.toArray().tolist()
    rows = [(f, i + 1, float(w[i])) for i, f in enumerate(features)]
    order = sorted(rows, key=lambda r: (-r[2], r[1]))
    rank = {r[0]: k for k, r in enumerate(order, start=1)}
    return [(f, p, c, rank[f]) for f, p, c in rows]


def explain(fitted: Fitted, rows: DataFrame) -> DataFrame:
    """What each feature adds to the log odds of a win, for every row of the feature matrix.

    ``baseline`` is the intercept, and baseline plus ``contributions`` (in feature
    order) are the log odds of ``prob_win``.  For a fitted logistic regression.
    """
    weights, baseline = fitted.model.coefficients.toArray().tolist(), float(fitted.model.intercept)
    scaled = standardize(rows, fitted.constants).select(
        *ROW_KEY, F.lit(baseline).alias("baseline"), F.array(*[F.col("features")[i] * F.lit(w) for i, w in enumerate(weights)]).alias("contributions"))
    log_odds = F.aggregate("contributions", F.col("baseline"), lambda total, c: total + c)
    return scaled.withColumn("prob_win", 1 / (1 + F.exp(-log_odds)))


def importances(fitted: Fitted, features=S.FEATURES, top: int = 15) -> list[tuple]:
    """(model, feature, position, importance, rank, listing) rows; ``listing`` orders the
    ``top`` largest importances ascending, as they are drawn in a bar chart."""
    imp = fitted.model.featureImportances.toArray().tolist()
    rows = [(f, i + 1, float(imp[i])) for i, f in enumerate(features)]
    by_size = sorted(rows, key=lambda r: (-r[2], r[1]))
    rank = {r[0]: k for k, r in enumerate(by_size, start=1)}
    shown = sorted(by_size[:top], key=lambda r: (r[2], -r[1]))
    listing = {r[0]: k for k, r in enumerate(shown, start=1)}
    return [(fitted.name, f, p, v, rank[f], listing.get(f)) for f, p, v in rows]
