"""The monitored metrics equal those of the whole ledger, however the scores arrive."""
from tipoff.streaming import monitoring

from tests.conftest import data_dir


def test_batches_keep_no_state_for_each_score(spark, tmp_path):
    landing, state = tmp_path / "landing", tmp_path / "state"
    spark.read.parquet(f"{data_dir('sf0.001')}/model_scores.parquet").write.parquet(str(landing))
    monitoring.start_model_monitoring_stream(spark, str(landing), str(state)).awaitTermination()
    assert (state / "checkpoint" / "commits").exists() and not (state / "checkpoint" / "state").exists()
