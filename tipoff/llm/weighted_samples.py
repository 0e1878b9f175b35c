"""Document fingerprints by consistent weighted sampling of word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Few samples a round: a pass over the terms with more of them is too much code for the JVM to compile.
ROUNDS = 8
BINS = 6
QUANTILE_BITS = 12


def gamma_quantiles(spark: SparkSession, change: str = "x") -> Column:
    """Values x of the Gamma(2, 1) distribution in the middle of 2 ** ``QUANTILE_BITS`` equal steps of probability, as ``change`` makes them.

    The array is worked out once by Newton's method, from above, for
    x - ln(1 + x) = -ln(1 - probability).  It comes from a subquery that reads a
    row, so that plans name it instead of repeating its values.
    """
    steps = 1 << QUANTILE_BITS
    return spark.range(1).selectExpr(f"""
        transform(transform(sequence(int(id), {steps - 1}), i -> -ln(1 - (i + 0.5D) / {steps})), goal ->
            aggregate(sequence(1, 40), 2 * goal + 2, (x, k) -> x - (x - ln(1 + x) - goal) * (1 + x) / x, x -> {change}))""").scalar()


def draw_samples(terms: DataFrame, *kept: str, rounds: int = ROUNDS, bins: int = BINS) -> DataFrame:
    """``signature`` of every group of ``terms`` (columns ``kept``, term, weight): ``bins`` samples from each round.

    For each sample a term draws r and c from Gamma(2, 1) and b between 0 and 1,
    which depend on the term and the sample only.  Its weight counts as the step
    t = floor(ln(weight) / r + b), and the term with the lowest
    ln c - r (t + 1 - b) is the sample, together with its step.  Two groups draw the
    same sample with a probability equal to the generalised Jaccard similarity of
    their weights: the sum of the minima over the sum of the maxima.  Weights may
    be fractions; a null term, or one without a positive weight, keeps its group
    without a sample.  The work grows with the number of terms, not with their
    weights.  One hash gives all three draws: r and c are looked up among
    quantiles, and b takes the remaining bits.
    """
    gamma, log_gamma = gamma_quantiles(terms.sparkSession), gamma_quantiles(terms.sparkSession, "ln(x)")
    mask, rest = (1 << QUANTILE_BITS) - 1, 64 - 2 * QUANTILE_BITS

    def lowest(i: int) -> Column:
        drawn = F.xxhash64("term", "round", F.lit(i))
        r = F.get(gamma, drawn.bitwiseAND(mask).cast("int"))
        log_c = F.get(log_gamma, F.shiftrightunsigned(drawn, QUANTILE_BITS).bitwiseAND(mask).cast("int"))
        b = F.shiftrightunsigned(drawn, 2 * QUANTILE_BITS) * 2.0 ** -rest
        return F.min(log_c - r * (F.floor(F.col("log_weight") / r + b) + 1 - b))

    weighed = terms.select(*kept, "term", F.when(F.col("term").isNotNull() & (F.col("weight") > 0), F.ln("weight")).alias("log_weight"))
    dealt = weighed.select("*", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    drawn = dealt.groupBy(*kept, "round").agg(*[lowest(i).alias(f"sample_{i}") for i in range(bins)])
    # The lowest value tells the term and its step apart from all others, so its hash stands for both.
    entries = [F.when(F.col(f"sample_{i}").isNotNull(), F.shiftleft((F.col("round") * bins + i).cast("long"), 32).bitwiseOR(
        F.xxhash64(f"sample_{i}").bitwiseAND(0xFFFFFFFF))) for i in range(bins)]
    passes = drawn.select(*kept, F.array_compact(F.array(*entries)).alias("entries"))
    return passes.groupBy(*kept).agg(F.array_sort(F.flatten(F.collect_list("entries"))).alias("signature"))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples among the bins that either signature fills; two empty signatures are equal."""
    bins = [F.transform(x, lambda s: F.shiftright(s, 32)) for x in (a, b)]
    filled = F.size(F.array_union(*bins))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def signature_text(signature: str) -> Column:
    """A signature as text: ten hex digits for every filled bin, two for the bin and eight for its sample."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s), 10, "0")), "")


def sign_texts(texts: DataFrame, text: str, *kept: str) -> DataFrame:
    """(``kept``, signature) of every row, where ``kept`` identifies the row and ``text`` isn't null.

    Terms are the words between white space, weighted by their number; a text
    without words has an empty signature.  If the rows are partitioned by one of
    ``kept``, no shuffle takes place.
    """
    words = texts.select(*kept, F.explode(F.split(text, r"[ \x09-\x0D]+")).alias("word"))
    counted = words.select(*kept, F.when(F.col("word") != "", F.xxhash64("word")).alias("term")).groupBy(*kept, "term").agg(F.count("*").alias("weight"))
    return draw_samples(counted, *kept)
