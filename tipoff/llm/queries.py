"""The operators applied to whole tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import bpe, contamination, language, line_runs, main_text, neighbours, packing, quality, sharding, simhash, token_counts, whitening
from tipoff.session import new_folder
from tipoff.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SHARD_BYTES = 32 << 20
SEQUENCE_TOKENS = 2048
GRID_STEPS, GRID_SHIFT = 64, 1_000_000


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def tokenizer_json() -> str:
    with open(tokenizer_path(), encoding="utf-8") as file:
        return file.read()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit; starts an empty cache."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path(), new_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_json())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether they are too many."""
    found = contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier one holds."""
    return line_runs.remove_repeated_runs(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, with their likeness and that of the next document."""
    return neighbours.compare_with_edits(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(pages, main_text.fit_nodes(pages))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~language.is_held_out()))
    return language.identify_languages(docs.select("doc_id", language.is_held_out().alias("held_out"), "text"), model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.fit_quality(docs))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents in shards to a new shared folder, and list the shard of every written document."""
    docs, path = read_table(spark, folder, "documents"), new_folder(spark, "shards")
    sharding.write_shards(docs, path, SHARD_BYTES)
    return sharding.list_shards(sharding.read_shards(spark, path, docs.schema))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 leading components of the distinct ones, on a grid of 64 steps a unit.

    ``deviation`` is null where it exceeds a long.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whitening.on_grid("embedding", GRID_STEPS, GRID_SHIFT).alias("vector"))
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, or of its pieces, in training sequences of 2,048 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_json(), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
