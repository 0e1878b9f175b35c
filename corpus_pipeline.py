"""Preparing a corpus for language-model training: clean, deduplicate, decontaminate, encode.

Each stage reads what the one before has written, so a run that stops can go on
from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import bpe, contamination, language, line_runs, simhash
from tipoff.llm.queries import tokenizer_json
from tipoff.session import new_folder
from tipoff.sources import versions
from tipoff.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and those without letters, labelled documents or not."""
    model = language.fit_languages(docs) or language.any_language()
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language.identify_languages(rows, model).where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete line runs that an earlier document holds, and documents of which nothing is left."""
    return line_runs.remove_repeated_runs(docs).where(F.trim("text") != "")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group.

    ``docs`` comes from Parquet files, and a row is known by its place there,
    since ids may be null or repeated.  The kept places are merged with the rows:
    a broadcast table of them would pass through the driver.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    rows = docs.select(F.struct("*").alias("document"), "text", place.alias("place"))
    groups = simhash.near_duplicate_groups(rows, key="place")
    return rows.join(groups.where("place = component_id").select("place").hint("merge"), "place", "left_semi").select("document.*")


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold too much benchmark text.

    A document is known by a hash of its id and text, since ids may be null or repeated.
    """
    rows = docs.select(F.struct("*").alias("document"), "text", F.xxhash64("doc_id", "text").alias("content"))
    found = contamination.find_contamination(rows, read_table(spark, folder, "benchmark"), key="content")
    return rows.join(found.where("contaminated").select("content"), "content", "left_anti").select("document.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_texts(docs.select("doc_id", "text"), tokenizer_json()).drop("decoded")


STAGES = [
    ("language", known_languages),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", uncontaminated),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the encoded corpus.

    Each stage publishes a table of its own under ``out`` (or a new folder), so a
    run that finds finished stages there goes on after them.
    """
    docs, base = read_table(spark, folder, "documents"), out or new_folder(spark, "corpus")
    for name, stage in STAGES:
        if not versions.list_versions(spark, f"{base}/{name}"):
            versions.replace_table(stage(spark, docs, folder), f"{base}/{name}")
        docs = versions.read_version(spark, f"{base}/{name}")
    return docs
