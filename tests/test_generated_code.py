"""Spark generates code for the aggregates over wide feature arrays."""

from tipoff import schema as S
from tipoff.operators import models


def test_scaling_constants_are_aggregated_by_generated_code(spark, capsys):
    rows = spark.range(50).selectExpr(f"transform(sequence(1, {len(S.FEATURES)}), i -> if(i = 3, 7D, double(id * i % 11))) features")
    found = models.scaling_constants(rows)
    third = {r.position: r for r in found.collect()}[3]
    assert (third.feature, third["mean"], third["std"], third.scale) == (S.FEATURES[2], 7, 0, 1)
    found.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0].splitlines()
    aggregates = [line for line in final if " HashAggregate" in line]
    assert aggregates and all("*(" in line for line in aggregates)  # the mark of generated code
    empty = models.scaling_constants(rows.limit(0)).collect()
    assert [r.feature for r in empty] == list(S.FEATURES) and {r["mean"] for r in empty} == {None}
