"""Near-duplicate groups by 64-bit SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import itertools

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.llm.components import connected_components
from tipoff.llm.texts import map_texts, row_starts
from tipoff.session import materialize

BITS = 64


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """Seed-42 XXH64 of every run of ``size`` words, or of the whole shorter sequence.

    Words lie between ASCII white space; A-Z count as a-z.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    starts = row_starts(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    ends = (starts[min(size, len(words)):] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends)]


def fingerprints(texts: list, size: int) -> np.ndarray:
    """A bit is 1 if it is set in over half of the text's shingle hashes; no words give 0."""
    hashes = [shingle_hashes(t, size) for t in texts]
    counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
    flat = np.fromiter((h for row in hashes for h in row), np.uint64, counts.sum())
    filled = np.flatnonzero(counts)
    result = np.zeros(len(texts), dtype=np.uint64)
    if len(filled):
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, row_starts(counts)[filled], axis=0, dtype=np.int64)
        majority = 2 * ones > counts[filled, None]
        result[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return result.view(np.int64)


def fingerprint_texts(docs: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Replace ``text`` by its ``fingerprint``, 64 bits held in a long."""
    return map_texts(docs, text, lambda: (lambda texts: [fingerprints(texts, size)]),
                     [T.StructField("fingerprint", T.LongType())], limit=1 << 20)


def ball(width: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``width`` bits."""
    return [sum(1 << i for i in flips) for r in range(radius + 1) for flips in itertools.combinations(range(width), r)]


def segment_keys(fingerprint: str, max_distance: int, segments: int, probe: bool) -> Column:
    """Keys of a fingerprint's segments: as stored in the table, or every key that a probe looks up.

    If two fingerprints differ in at most ``max_distance`` bits, at least one
    segment differs in no more bits than its radius, since the radii add up to
    ``max_distance - segments + 1``.
    """
    spare = max_distance - segments + 1
    keys, low = [], 0
    for i in range(segments):
        width = BITS // segments + (i < BITS % segments)
        radius = spare // segments + (i < spare % segments)
        value = F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << width) - 1)
        masks = ball(width, radius) if probe else [0]
        keys += [F.struct(F.lit(i).cast("byte").alias("segment"), value.bitwiseXOR(F.lit(m).cast("long")).alias("value")) for m in masks]
        low += width
    return F.array(*keys)


def close_links(nodes: DataFrame) -> DataFrame:
    """Links that connect all fingerprints within two bits of each other, without forming their pairs.

    Two such fingerprints share a point that is at most one bit from both, so
    each links to the first fingerprint around every shared point.
    """
    around = F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(m - (1 << BITS) if m >> 63 else m).cast("long")) for m in ball(BITS, 1)])
    points = nodes.select(F.col("node").alias("a"), F.explode(around).alias("point"))
    shared = points.groupBy("point").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    return points.join(shared.hint("merge"), "point").select("a", "b")


def wide_links(nodes: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Links between groups that hold fingerprints within ``max_distance`` bits of each other."""
    probes = nodes.select("fingerprint", "group", F.explode(segment_keys("fingerprint", max_distance, segments, True)).alias("key"))
    table = nodes.select(F.col("fingerprint").alias("other"), F.col("group").alias("other_group"),
                         F.explode(segment_keys("fingerprint", max_distance, segments, False)).alias("key"))
    near = (F.col("group") < F.col("other_group")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance)
    found = probes.join(table.hint("merge"), (probes["key"] == table["key"]) & near)
    return found.select(F.col("group").alias("a"), F.col("other_group").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, segments: int = 3, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(``key``, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the lowest key reachable through links.  Texts
    without words (null, empty or blank) have fingerprint zero and link to each
    other.  Equal fingerprints are one node, so copies cost nothing after the
    first grouping.  Fewer ``segments`` give longer keys: more probes for each
    fingerprint, but fewer chance matches among billions.
    """
    printed = materialize(fingerprint_texts(docs.select(F.col(key).alias("id"), text), shingle_words, text))
    nodes = materialize(printed.groupBy("fingerprint").agg(F.min("id").alias("node")))
    close = connected_components(close_links(nodes)).withColumnRenamed("component", "group")
    nodes = materialize(nodes.join(close.hint("merge"), "node", "left").select("fingerprint", F.coalesce("group", "node").alias("group")))
    wide = connected_components(wide_links(nodes, max_distance, segments)).withColumnRenamed("node", "group")
    nodes = nodes.join(wide.hint("merge"), "group", "left").select("fingerprint", F.coalesce("component", "group").alias("component_id"))
    return printed.join(nodes.hint("merge"), "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
