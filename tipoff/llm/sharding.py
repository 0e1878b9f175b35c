"""Dealing rows to shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tipoff.session import materialize

HASH_BITS = 128
# Bits that a directory has beyond those that equal shards would need.
SPARE_BITS = 4


def prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of a row's hash as text."""
    whole = F.concat(*[F.lpad(F.bin(h), 64, "0") for h in ("first_hash", "second_hash")])
    return F.substring(whole, 1, bits)


def total_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def directory_bits(n_bytes: int, limit: int) -> int:
    """Prefix length at which shards of ``limit`` bytes are expected to have parted."""
    return SPARE_BITS + max(0, math.ceil(math.log2(max(1, n_bytes) / limit)))


def split_buckets(rows: DataFrame, depth: int, bits: int, limit: int) -> DataFrame:
    """The directory between ``depth`` and ``bits`` bits: for every prefix of ``bits`` bits, the ``shard`` it points to.

    A shard is the shortest prefix whose rows fit the limit, so only buckets
    that are too large split on another bit.  Prefixes that are still too large
    at full length are missing.
    """
    cells = rows.groupBy(prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
    levels = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(bits))).alias("bits"))
    levels = levels.withColumn("shard", F.substring("cell", F.lit(1), F.col("bits")))
    fitting = levels.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows")).where(
        (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
    return levels.join(fitting, "shard").groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes"), "bits").alias("to")).select("cell", "to.*")


def place_rows(docs: DataFrame, limit: int, key: str, text: str, n_bytes: int) -> DataFrame:
    """(row, shard, n_bytes, shard_bytes) for every row of ``docs``, which ``row`` holds whole and whose texts have ``n_bytes``.

    The first directory is as deep as shards of the limit need, so it grows with
    their number.  It is written before rows are joined to it, so that Spark
    knows its size and sends it to the rows only if it is small.  Rows that a
    directory leaves out are copied, and get one that is at least twice as deep.
    """
    placed, result, depth = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(F.col(key).cast("string")).alias("first_hash"), F.xxhash64(text).alias("second_hash")), [], 0
    columns = placed.columns
    while depth < HASH_BITS:
        bits = min(HASH_BITS, max(2 * depth, depth + directory_bits(n_bytes, limit)))
        directory = materialize(split_buckets(placed, depth, bits, limit))
        dealt = placed.withColumn("cell", prefix(bits)).join(directory, "cell", "left")
        result.append(dealt.where("shard is not null").select("row", "shard", "n_bytes", "shard_bytes"))
        placed, depth = materialize(dealt.where("shard is null").select(columns)), bits
        n_bytes = placed.agg(F.sum("n_bytes")).first()[0]
        if n_bytes is None:
            break
    else:
        same = Window.partitionBy("first_hash", "second_hash", "part")
        pages = placed.withColumn("part", F.spark_partition_id()).withColumn("number", F.row_number().over(same.orderBy("n_bytes")) - 1)
        page = F.concat_ws("-", prefix(HASH_BITS), "part", F.floor(F.col("number") / F.greatest(F.lit(1), F.floor(limit / F.col("n_bytes")))))
        pages = materialize(pages.select("row", page.alias("shard"), "n_bytes"))
        result.append(pages.join(pages.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select("row", "shard", "n_bytes", "shard_bytes"))
    shards = result[0]
    for more in result[1:]:
        shards = shards.union(more)
    return shards


def assign_shards(docs: DataFrame, limit: int = 64 << 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, shard, n_bytes, shard_bytes) for every row of ``docs``.

    ``shard`` is a prefix of the row's hash bits, and the UTF-8 texts of a shard
    take at most ``limit`` bytes together; a single longer text has a shard of
    its own.  Null texts and empty ones take no bytes.  The hash covers the key,
    then the text, so repeated or null keys can part, too.  Rows equal in both
    whose copies exceed the limit fill numbered pages, which each input
    partition numbers by itself.
    """
    placed = place_rows(docs, limit, key, text, total_bytes(docs, text))
    return placed.select(F.col("row")[key].alias(key), "shard", "n_bytes", "shard_bytes")


def shard_column(columns: list[str]) -> str:
    """``shard``, with as many underscores behind it as it takes to differ from all ``columns``."""
    name, taken = "shard", {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20, key: str = "doc_id", text: str = "text") -> None:
    """Write all rows and columns of ``docs`` as one folder with one file for each shard of ``assign_shards``.

    The folders are named by ``shard_column``.  Two shards that could be one
    exceed the limit together, which bounds their number; there is a task for each.
    """
    n_bytes, name = total_bytes(docs, text), shard_column(docs.columns)
    rows = place_rows(docs, limit, key, text, n_bytes).select("row.*", F.col("shard").alias(name))
    rows.repartition(1 + 2 * n_bytes // limit, name).write.partitionBy(name).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``write_shards`` has written, whose columns are ``schema``, and last the name of their shard.

    Shard names stay text, leading zeros included.  If one shard holds
    everything, its name is empty, which a folder name can only state as null.
    """
    name = shard_column(schema.names)
    written = spark.read.schema(T.StructType([*schema.fields, T.StructField(name, T.StringType())])).parquet(path)
    return written.withColumn(name, F.coalesce(name, F.lit("")))


def list_shards(written: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, shard, n_bytes, shard_bytes) for every row that ``read_shards`` returns, measured on the texts themselves."""
    rows = written.select(key, F.col(written.columns[-1]).alias("shard"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    sizes = materialize(rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")))
    return rows.join(sizes, "shard").select(key, "shard", "n_bytes", "shard_bytes")
