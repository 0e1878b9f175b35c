"""How alike fingerprints stay when documents are edited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tipoff.llm.weighted_samples import likeness, sign_texts, signature_text
from tipoff.session import materialize


def identified_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, text) of every row: the id is its key with a hash of its text, and a null text is empty.

    As a struct, the id is never null, so every join can read the same shuffled
    texts.  Its fields may be null, as in every table read from files: otherwise a
    join with such a table converts the id, and shuffles the texts once more.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    as_stored = T.StructType([T.StructField("key", texts.schema["key"].dataType), T.StructField("content", T.LongType())])
    return texts.select(F.struct("key", F.xxhash64("text").alias("content")).cast(as_stored).alias("id"), "text")


def next_keys(keys: DataFrame) -> DataFrame:
    """(id, next_id): the following key in ascending order; the first one follows the last.

    Keys are sorted in ranges, each range finds its neighbours by itself, and
    only the first key of every range is looked at across them.
    """
    ranges = materialize(keys.distinct().repartitionByRange("id").select("id", F.spark_partition_id().alias("range")))
    heads = ranges.groupBy("range").agg(F.min("id").alias("head"))
    everywhere = Window.orderBy("range")
    first = F.first("head").over(everywhere.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("range", F.coalesce(F.lead("head").over(everywhere), first).alias("following"))
    within = ranges.select("*", F.lead("id").over(Window.partitionBy("range").orderBy("id")).alias("after"))
    return within.join(heads, "range").select("id", F.coalesce("after", "following").alias("next_id"))


def edit_documents(rows: DataFrame, links: DataFrame) -> DataFrame:
    """(id, copies, text, edited): the last half of every text is replaced by as much of the start of the next one.

    The start of the next text is cut to what its receiver has room for before it moves there.
    """
    half = F.floor(F.char_length("text") / 2).cast("int")
    room = rows.select("id", half.alias("room")).join(links, "id").select(F.col("id").alias("receiver"), "room", F.col("next_id").alias("id"))
    openings = rows.join(room, "id").select(F.col("receiver").alias("id"), F.substring("text", F.lit(1), F.col("room")).alias("opening"))
    return rows.join(openings, "id", "left").select("id", "copies", "text", F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - half), F.coalesce("opening", F.lit(""))).alias("edited"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edit replaces the last half of a text's characters by as many from the
    start of the next document in ascending key order, or by all it has.
    Columns: ``key``, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  Null texts count as empty, and texts without
    words have an empty fingerprint.  A null key has no next document: its edit
    only removes the half, and near_next is null.  Rows that share a key follow
    each other in the order of a hash of their texts.  Rows equal in both count
    as one document in that order, and each gets its result.
    """
    texts = identified_texts(docs, key, text)
    rows = texts.groupBy("id").agg(F.min("text").alias("text"), F.count("*").cast("int").alias("copies"))
    # Every branch below needs the number of copies for this, so all of them read one shuffle of the texts.
    rows = rows.where("copies > 0")
    links = materialize(next_keys(texts.where(F.col("id.key").isNotNull()).select("id")))
    edited = edit_documents(rows, links)
    versions = edited.select("id", F.posexplode(F.array("text", "edited")).alias("version", "body"))
    pick = lambda version: F.first(F.when(F.col("version") == version, F.col("signature")), ignorenulls=True)
    signed = sign_texts(versions, "body", "id", "version").groupBy("id").agg(pick(0).alias("own"), pick(1).alias("changed"))
    facts = edited.select("id", "copies", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    made = materialize(facts.join(signed, "id"))
    after = links.join(made.select(F.col("id").alias("next_id"), F.col("own").alias("next_own")), "next_id").select("id", "next_own")
    every = made.join(after, "id", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return every.select(
        F.col("id.key").alias(key), "n_chars", "edited_sha256", signature_text("own").alias("fingerprint"), signature_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), F.when(F.col("next_own").isNotNull(), likeness("own", "next_own")).alias("near_next"))
