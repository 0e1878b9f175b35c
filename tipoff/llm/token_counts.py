"""Token counts through a cache of content digests, so that each distinct text is encoded once ever."""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tipoff.llm.bpe import BytePairCodec, byte_characters
from tipoff.llm.texts import map_texts
from tipoff.session import path_exists

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def ranked_encoding(spec: dict) -> tiktoken.Encoding | None:
    """The file's byte-level BPE as a rank table, or None if it isn't one.

    A rank table merges the pair whose result has the lowest id, so it equals
    the file's merge list only where ids rise with the merges.
    """
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    if (model["type"], before.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None) or before["add_prefix_space"]:
        return None
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in piece): n for piece, n in model["vocab"].items() if piece not in added}
    return tiktoken.Encoding("ranked", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)


def text_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray] | None:
    """A function from a text to its token ids as the ``tokenizers`` library gives them; None if the file isn't a rank table.

    The rank table's word pattern gives up on about a million blanks in a row;
    such a text is encoded by merge rounds instead.
    """
    ranked = ranked_encoding(json.loads(tokenizer_json))
    merge_rounds = functools.cache(lambda: BytePairCodec(tokenizer_json))

    def encode(text: str) -> np.ndarray:
        try:
            return ranked.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return merge_rounds().encode([text])[0]

    return encode if ranked else None


@functools.lru_cache(maxsize=4)
def token_counter(content: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts as the library for a tokenizer file gives them.

    Begin and end tokens are left out; special strings inside a text are handled
    as the library does by default; nothing is truncated or padded.
    """
    if kind == "model":
        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    if encode := text_encoder(content.decode()):
        return lambda texts: [len(encode(x)) for x in texts]
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(tokenizer.encode(x, add_special_tokens=False)) for x in texts]


def read_cache(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """Counts already known for one tokenizer version: one row per digest."""
    if not path_exists(spark, cache):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return stored.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_bytes, n_tokens) for every row of ``docs``.

    ``cache`` is a folder that all executors share.  Texts are looked up there
    by the SHA-256 of their content and of the tokenizer file; only distinct
    texts that it lacks are encoded, and their counts are appended in one write.
    A run that dies before that write leaves the cache as it was.  A null text
    counts as empty and has no tokens.  Repeated rows each keep their row, and a
    new tokenizer file starts with no known counts.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    kind = tokenizer_path.rpartition(".")[2]
    source = spark.sparkContext.broadcast(content)

    filled = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    distinct = filled.select(digest, "text").groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(read_cache(spark, cache, version), "digest", "left_anti")
    encoded = map_texts(misses, "text", lambda: (lambda texts: [token_counter(source.value, kind)(texts)]),
                        [T.StructField("n_tokens", T.LongType())])
    encoded.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    sizes = filled.select("key", digest, F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(read_cache(spark, cache, version), "digest").select(F.col("key").alias(key), "n_bytes", "n_tokens")
