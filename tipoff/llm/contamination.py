"""Finding benchmark passages in documents by winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tipoff.session import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 4


def words_of(text: str) -> Column:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, with A-Z as a-z; null has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def fingerprints(texts: DataFrame, window: int, *kept: str) -> DataFrame:
    """``prints``: the lowest hash among the grams of each run of ``window`` words of column ``words``.

    Texts that share a run of ``window`` words share the lowest hash of its
    grams, so they have a fingerprint in common wherever the run stands.
    """
    # Each array is a column of its own before it is indexed, so it is built once per row.
    grams = texts.select(*kept, F.transform("words", lambda w, i: F.xxhash64(
        w, *[F.get("words", i + F.lit(n)) for n in range(1, GRAM_WORDS)])).alias("grams"))
    lowest = F.transform("grams", lambda g, i: F.array_min(F.slice("grams", i + F.lit(1), window - GRAM_WORDS + 1)))
    return grams.select(*kept, F.array_distinct(lowest).alias("prints"))


def passages(texts: DataFrame, length: int, *kept: str) -> DataFrame:
    """Every run of ``length`` words of column ``words``: its start ``at`` and a 128-bit hash ``low``, ``high``."""
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - length), lambda i: F.struct(
        i.alias("at"),
        F.xxhash64(F.slice("words", i + F.lit(1), length)).alias("low"),
        F.xxhash64(F.lit(length), F.slice("words", i + F.lit(1), length)).alias("high")))
    return texts.where(F.size("words") >= length).select(*kept, F.explode(runs).alias("run")).select(*kept, "run.*")


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(``key``, n_words, n_hit, items, contaminated) for every row of ``docs``.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item.  ``n_hit`` counts the document words inside any occurrence of a
    passage, ``items`` holds the keys of the items with occurring passages as
    sorted strings, and a document is contaminated if hits make up at least
    ``share`` of its words.  Documents and items without words (null, empty)
    have no hits.  Rows that share a key count as one document: the result
    repeats for each of them.

    Winnowed fingerprints pick the documents that can hold a passage; only
    those are compared passage by passage.  Shorter items have no guaranteed
    fingerprint, so their passages are sought in all documents, in one pass for
    each length that occurs.
    """
    words = docs.select(F.col(key).alias("id"), words_of(text).alias("words"))
    counted = materialize(fingerprints(words.withColumn("n_words", F.size("words")), window, "id", "n_words"))
    bench = materialize(items.select(F.col(item_key).cast("string").alias("item"), words_of(item_text).alias("words")))
    prints = fingerprints(bench, window).select(F.explode("prints").alias("print")).distinct()
    suspects = counted.select("id", F.explode("prints").alias("print")).join(prints, "print", "left_semi").select("id").distinct()

    lengths = bench.select(F.least(F.size("words"), F.lit(window)).alias("n")).where("n > 0").distinct()
    hits = None
    for length in sorted(row.n for row in lengths.collect()):
        where = words.join(suspects, "id", "left_semi") if length == window else words
        sought = passages(bench.where(F.size("words") >= window if length == window else F.size("words") == length), length, "item")
        found = passages(where, length, "id").join(sought.select("low", "high", "item").distinct(), ["low", "high"])
        found = found.select("id", "at", "item", F.lit(length).alias("length"))
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = words.select("id", F.lit(0).alias("at"), F.lit("").alias("item"), F.lit(0).alias("length")).limit(0)
    hits = materialize(hits)

    # Each occurrence counts the words that no earlier one has covered.
    spans = hits.groupBy("id", "at").agg((F.col("at") + F.max("length")).alias("end"))
    before = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("at", F.coalesce(F.max("end").over(before), F.lit(0))))
    covered = spans.select("id", fresh.alias("fresh")).groupBy("id").agg(F.sum("fresh").alias("n_hit"))
    named = hits.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.select("id", "n_words").join(covered.join(named, "id"), "id", "left").select(
        F.col("id").alias(key), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.lit(share) * F.col("n_words"))).alias("contaminated"))
