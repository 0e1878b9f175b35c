import math

import numpy as np

from tests.conftest import data_dir
from tipoff.operators import models
from tipoff.plans import reports


def pooled(points):
    """Pool adjacent violators over (probability, label) points: the calibrated value of each probability."""
    blocks = []
    for p in sorted({p for p, _ in points}):
        labels = [y for q, y in points if q == p]
        blocks.append([[p], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            keys, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + keys, blocks[-1][1] + total, blocks[-1][2] + n]
    return {p: total / n for keys, total, n in blocks for p in keys}


def test_mean_calibrated_value_is_the_share_of_wins(spark):
    settled = {r.model_name: r.wins for r in reports.settled_scores(spark, data_dir("sf0.001")).groupBy("model_name").agg({"label": "avg"}).toDF("model_name", "wins").collect()}
    means = reports.calibrate_scores(spark, data_dir("sf0.001")).groupBy("model_name").avg("calibrated").collect()
    assert len(means) == len(settled) and all(math.isclose(m[1], settled[m[0]], abs_tol=1e-9) for m in means)


def test_contributions_add_up_to_the_log_odds(spark):
    rng = np.random.default_rng(5)
    features = ["x", "y", "constant"]
    points = [("s", str(i), i, 0, [float(a), float(b), 1.0], float(a + rng.normal() > 0)) for i, (a, b) in enumerate(rng.normal(size=(200, 2)))]
    rows = spark.createDataFrame(points, "SEASON string, GAME_ID string, TEAM_ID long, OPPONENT_TEAM_ID long, features array<double>, label double")
    fitted = models.fit_logistic_regression(rows, features=features)
    explained = {r.TEAM_ID: r for r in models.explain(fitted, rows).collect()}
    for r in fitted.predict(rows).collect():
        e = explained[r.TEAM_ID]
        assert math.isclose(e.prob_win, r.prob_win, abs_tol=1e-9)
        assert math.isclose(math.log(e.prob_win / (1 - e.prob_win)), e.baseline + sum(e.contributions), abs_tol=1e-6)
    assert all(abs(np.mean([e.contributions[i] for e in explained.values()])) < 1e-9 for i in range(3))
