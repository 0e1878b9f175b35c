"""Stages of the corpus preparation."""

import corpus_pipeline
from tests.llm.odd_rows import documents


def test_kept_places_do_not_pass_through_the_driver(spark, tmp_path):
    path = str(tmp_path / "documents")
    documents(spark, ["a b c d", "a b c d", "f g h i j"]).write.parquet(path)
    kept = corpus_pipeline.one_of_each_group(spark, spark.read.parquet(path), "")
    assert sorted(r.text for r in kept.collect()) == ["a b c d", "f g h i j"]
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
