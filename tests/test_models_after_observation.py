"""Models score in a session that has observed a table before."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tipoff.operators import models


def test_models_predict_after_an_observation(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = spark.range(40).selectExpr("'A' SEASON", "string(id) GAME_ID", "id TEAM_ID", "id + 1 OPPONENT_TEAM_ID",
                                      "array(double(id % 7), double(id % 3)) features", "double(id % 7 > 3 or id % 5 = 0) label")
    for fitted in (models.fit_logistic_regression(rows, features=["a", "b"]), models.fit_random_forest(rows, trees=3, max_depth=2)):
        assert fitted.predict(rows).where("prob_win between 0 and 1").count() == 40
        assert len(fitted.predict(rows).collect()) == 40
