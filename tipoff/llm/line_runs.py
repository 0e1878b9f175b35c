"""Deleting repeated runs of lines, found in a suffix array over line ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tipoff.session import materialize

DOC = ["id", "digest"]


def count_words(line: str) -> Column:
    """Pieces of a line between white space; lines with single spaces only need no pattern."""
    trimmed = F.trim(line)
    single = F.octet_length(trimmed) - F.octet_length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1
    several = F.size(F.array_remove(F.split(trimmed, r"[ \x09-\x0D]+"), ""))
    uneven = reduce(Column.__or__, [F.contains(trimmed, F.lit(c)) for c in ("  ", "\t", "\v", "\f", "\r")])
    return F.when(trimmed == "", 0).when(uneven, several).otherwise(single)


def read_lines(docs: DataFrame) -> DataFrame:
    """The lines that have words, numbered within their document.

    ``at`` counts them, ``pos`` and ``end`` bound the raw lines they stand for:
    the line and the blank ones behind it.  ``before`` counts the words above.
    """
    raw = docs.select(*DOC, F.size(F.split("text", "\n")).alias("n_lines"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    filled = raw.select(*DOC, "n_lines", "pos", F.md5("line").alias("line"), count_words("line").alias("n_words")).where("n_words > 0")
    filled = filled.repartition(*DOC).dropDuplicates([*DOC, "pos"])
    order = Window.partitionBy(*DOC).orderBy("pos")
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    return filled.select(
        *DOC, "n_lines", "pos", "line", "n_words", (F.row_number().over(order) - 1).alias("at"),
        F.coalesce(F.lead("pos").over(order), "n_lines").alias("end"), F.coalesce(F.sum("n_words").over(above), F.lit(0)).alias("before"))


def rank_repeated(suffixes: DataFrame, *by: str) -> DataFrame:
    """Order suffixes by the columns ``by`` and replace these by one ``rank``; those that nothing equals drop out.

    Ranks need only rise with the order, so the row ids of a sorted table serve.
    """
    repeated = suffixes.groupBy(*by).count().where("count > 1").orderBy(*by)
    ranked = materialize(repeated.select(*by, F.monotonically_increasing_id().alias("new_rank")))
    return materialize(suffixes.join(ranked, list(by)).select(*DOC, "at", F.col("new_rank").alias("rank")))


def repeated_blocks(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of at least ``min_words`` words that begin or end at each line: ``at`` and ``length`` in lines.

    Every longer run is a union of such runs, so it repeats if they do.
    """
    after = F.col("before") + F.col("n_words")
    ordered = Window.partitionBy(*DOC)
    down = ordered.orderBy("before").rangeBetween(0, min_words - 1)
    up = ordered.orderBy(after).rangeBetween(1 - min_words, 0)
    measured = lines.select(*DOC, "at", F.count("*").over(down).alias("down"), F.sum("n_words").over(down).alias("down_words"),
                            F.count("*").over(up).alias("up"), F.sum("n_words").over(up).alias("up_words"))
    begin = measured.where(F.col("down_words") >= min_words).select(*DOC, "at", F.col("down").alias("length"))
    finish = measured.where(F.col("up_words") >= min_words).select(*DOC, (F.col("at") - F.col("up") + 1).alias("at"), F.col("up").alias("length"))
    return begin.union(finish).distinct()


def later_copies(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines (``at``, ``length``) with at least ``min_words`` words that stand earlier in the table, too.

    Prefix doubling sorts the suffixes of all documents by their first 1, 2, 4,
    ... lines and stops at the length of the longest shortest run, since the
    order beyond it decides nothing.  Suffixes whose first lines are unique
    leave the array at once.  Suffixes that agree on a run form one interval of
    the array; its earliest member stays and the others are copies.
    """
    blocks = materialize(repeated_blocks(lines, min_words))
    longest = blocks.agg(F.max("length")).first()[0] or 0
    suffixes = rank_repeated(lines.select(*DOC, "at", "line"), "line")
    copies, size = None, 1
    while size <= longest:
        whole = blocks.where((F.col("length") >= size) & (F.col("length") < 2 * size))
        tails = suffixes.select(*DOC, F.col("at").alias("tail"), F.col("rank").alias("tail_rank"))
        members = materialize(
            whole.join(suffixes, [*DOC, "at"]).withColumn("tail", F.col("at") + F.col("length") - size).join(tails, [*DOC, "tail"]))
        interval = ["length", "rank", "tail_rank"]
        first = members.groupBy(*interval).agg(F.min(F.struct(*DOC, "at")).alias("first"))
        found = materialize(members.join(first, interval).where(F.struct(*DOC, "at") != F.col("first")).select(*DOC, "at", "length"))
        copies = found if copies is None else copies.union(found)
        size *= 2
        if size <= longest:
            second = suffixes.select(*DOC, (F.col("at") - size // 2).alias("at"), F.col("rank").alias("next"))
            suffixes = rank_repeated(suffixes.join(second, [*DOC, "at"]), "rank", "next")
    return copies if copies is not None else blocks.limit(0)


def kept_parts(removed: str, n_lines: Column) -> Column:
    """The stretches (``start``, ``length``) between the ascending positions ``removed``."""
    starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda p: p + 1))
    ends = F.concat(removed, F.array(n_lines))
    return F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b - a).alias("length"))), lambda p: p["length"] > 0)


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``; all rows and columns stay.

    A run is any number of consecutive lines with at least ``min_words`` words
    together; blank lines neither break runs nor count.  The copy in the row
    with the lowest key stays, and within a row the first one.  A document of
    which nothing is left has an empty text.  Null texts and rows with a null
    key stay as they are, and so do texts without a repeated run.  Rows that
    repeat both key and text are one document, so each of them keeps what that keeps.
    """
    digest = F.md5(text)
    rows = docs.select(F.col(key).alias("id"), digest.alias("digest"), F.col(text).alias("text")).where("id is not null")
    lines = materialize(read_lines(rows))
    copies = later_copies(lines, min_words).select(*DOC, F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at")).distinct()
    raw = lines.join(copies, [*DOC, "at"]).select(*DOC, "n_lines", F.explode(F.sequence("pos", F.col("end") - 1)).alias("pos"))
    removed = raw.groupBy(*DOC, "n_lines").agg(F.array_sort(F.collect_list("pos")).alias("removed"))
    parts = removed.select(*DOC, kept_parts("removed", F.col("n_lines")).alias("parts"))
    row = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), digest.alias("digest"))
    found = row.join(parts, DOC, "left").withColumn("lines", F.when(F.col("parts").isNotNull(), F.split(F.col("row")[text], "\n")))
    kept = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice("lines", p["start"] + 1, p["length"]))), "\n")
    return found.select(*[
        (F.when(F.col("parts").isNull(), F.col("row")[c]).otherwise(kept) if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
