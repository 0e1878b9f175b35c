"""Tables that change as a whole: complete versions, of which readers see the last one listed.

A table is a folder.  Rows are written to new folders inside it, and a version is
a line in the list ``published`` that names the folders it consists of.  The line
is written last and in one piece, so a job that dies earlier leaves the table as
it was, and readers of an older version are never disturbed.  A table has one
writer at a time.  Nothing is deleted; old versions stay readable.

Versions that differ in few rows may share their folders.  Such a version has a
key, and its rows carry the number of the version ``since`` which they count: of
all rows with one key, readers get the last that counts by then.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.operators.cleaning import keep_first
from tipoff.session import path_exists

LISTED = "version long, label string, columns string, folders array<string>, figures map<string, long>, key array<string>"


class Version(NamedTuple):
    """One version: its columns as JSON, the folders that hold its rows, figures that its writer keeps with it, and its key if it shares folders."""

    version: int
    label: str | None
    columns: str
    folders: list[str]
    figures: dict[str, int]
    key: list[str] | None = None


def new_part(table: str) -> str:
    """A folder of the table that no other call gets."""
    return f"{table.rstrip('/')}/rows-{uuid.uuid4().hex}"


def list_versions(spark: SparkSession, table: str) -> list[Version]:
    """Every published version, oldest first; a table that doesn't exist has none."""
    path = f"{table.rstrip('/')}/published"
    if not path_exists(spark, path):
        return []
    return [Version(*row) for row in spark.read.schema(LISTED).parquet(path).orderBy("version").collect()]


def publish(spark: SparkSession, table: str, versions: list[Version]) -> None:
    """List ``versions``, whose rows are already written; all of them appear at once."""
    lines = spark.createDataFrame(versions, LISTED).coalesce(1)
    lines.write.mode("append").parquet(f"{table.rstrip('/')}/published")


def read_version(spark: SparkSession, table: str, label: str | None = None) -> DataFrame:
    """The rows of the last version, or of the last one with ``label``."""
    found = [v for v in list_versions(spark, table) if label is None or v.label == label]
    if not found:
        raise FileNotFoundError(f"no published version {label or ''} of {table}")
    columns = T.StructType.fromJson(json.loads(found[-1].columns))
    if not found[-1].folders:
        return spark.createDataFrame([], columns)
    if found[-1].key:
        rows = spark.read.schema(T.StructType([*columns, T.StructField("since", T.LongType())])).parquet(*found[-1].folders)
        counted = rows.withColumn("since", F.coalesce("since", F.lit(0))).where(F.col("since") <= found[-1].version)
        return keep_first(counted, found[-1].key, [F.desc("since")]).select(columns.names)
    return spark.read.schema(columns).parquet(*found[-1].folders).select(columns.names)


def publish_part(spark: SparkSession, table: str, part: str, columns: T.StructType, keep: bool = False) -> DataFrame:
    """Make the folder ``part``, already written, the table's next version; with ``keep``, beside the rows of the last one."""
    before = list_versions(spark, table)
    folders = [*(before[-1].folders if keep and before else []), part]
    publish(spark, table, [Version(before[-1].version + 1 if before else 1, None, columns.json(), folders, {})])
    return spark.read.schema(columns).parquet(part).select(columns.names)


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Publish ``rows`` as the table's next version and return them as written."""
    part = new_part(table)
    rows.write.parquet(part)
    return publish_part(rows.sparkSession, table, part, rows.schema)


def append_rows(rows: DataFrame, table: str) -> DataFrame:
    """Publish a version that has the rows of the last one and ``rows``; only the latter are written, and returned."""
    part = new_part(table)
    rows.write.parquet(part)
    return publish_part(rows.sparkSession, table, part, rows.schema, keep=True)
