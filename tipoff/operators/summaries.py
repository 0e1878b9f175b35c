"""Summaries of single seasons that answer questions about any span of seasons.

A summary holds a sketch of a measure's values and one of the teams that have
any.  A span is answered from the sketches of its seasons, so the game log is
read once for each season, however many spans are asked for.

Quantile sketches merge with random choices.  Values at even steps of each
season's sketch are put together instead, so a span always has the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff import schema as S

QUANTILE_SIZE = 800  # ranks are off by about 0.4 % of the values
QUANTILE_STEPS = 400  # values taken from the sketch of a season; they add about 0.1 % to that error
TEAM_BITS = 14  # team counts are off by about 0.8 %


def summarize_seasons(clean: DataFrame, measures=S.MEASURES) -> DataFrame:
    """(SEASON, measure, count, teams, quantiles) for every season and measure of the clean log; the last two are sketches."""
    value = F.col("cell.value")
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    return clean.select("SEASON", "TEAM_ID", cells.alias("cell")).groupBy("SEASON", "cell.measure").agg(
        F.count(value).alias("count"), F.hll_sketch_agg(F.when(value.isNotNull(), F.col("TEAM_ID")), TEAM_BITS).alias("teams"),
        F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("quantiles"))


def span_quartiles(summaries: DataFrame) -> DataFrame:
    """Values, teams and quartiles of every measure for each span from one season to another, both included."""
    seasons = summaries.agg(F.sort_array(F.collect_set("SEASON")).alias("seasons"))
    spans = seasons.select("seasons", F.posexplode("seasons").alias("at", "first_season")).select(
        "first_season", F.explode(F.expr("transform(slice(seasons, at + 1, size(seasons)), (s, i) -> slice(seasons, at + 1, i + 1))")).alias("span"))
    members = spans.select("first_season", F.element_at("span", -1).alias("last_season"), F.explode("span").alias("SEASON"))
    steps = F.array(*[F.lit((i + 0.5) / QUANTILE_STEPS) for i in range(QUANTILE_STEPS)])
    values = F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("quantiles", steps))
    read = summaries.select("SEASON", "measure", "count", "teams", F.transform(values, lambda v: F.struct(v.alias("value"), F.col("count").alias("weight"))).alias("values"))
    merged = members.join(read, "SEASON").groupBy("measure", "first_season", "last_season").agg(
        F.sum("count").alias("count"), F.hll_union_agg("teams").alias("teams"), F.sort_array(F.flatten(F.collect_list("values"))).alias("values"))

    def quantile(quarters: int) -> F.Column:
        """The first value that has this many quarters of the weight up to it."""
        start = F.struct(F.lit(0).cast("long").alias("weight"), F.lit(None).cast("double").alias("value"))
        reached = lambda seen: 4 * seen["weight"] >= quarters * QUANTILE_STEPS * F.col("count")
        step = lambda seen, v: F.when(reached(seen), seen).otherwise(F.struct((seen["weight"] + v["weight"]).alias("weight"), v["value"].alias("value")))
        return F.aggregate("values", start, step, lambda seen: seen["value"])

    quartiles = [quantile(k).alias(f"q{25 * k}") for k in (1, 2, 3)]
    return merged.select("measure", "first_season", "last_season", "count", F.hll_sketch_estimate("teams").alias("approx_teams"), *quartiles)
