"""Packing documents into training sequences of fixed length with little left over.

Best fit is planned on how many pieces have each length, not on the pieces: the
plan depends on the sequence length alone, however large the corpus is.  Pieces
then take the planned slots by their rank among those of their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.llm.bpe import BytePairCodec, rows_of_ids
from tipoff.llm.texts import row_positions, text_slices
from tipoff.llm.token_counts import text_encoder
from tipoff.session import materialize

END = np.zeros(1, dtype="<u4")  # the end id
SLOT_COLUMNS = "length long, first_rank long, last_rank long, first_sequence long, in_sequence long, first_offset long"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Slots for ``counts[length]`` pieces of each length: rows of ``SLOT_COLUMNS``.

    From the longest piece down, each goes where it leaves the least room.  All
    sequences with equal room are filled together: ``in_sequence`` pieces side by
    side in each.  Every filling at least halves the room, so a sequence is in few
    rows, and the plan has some tens of rows for each length at most.
    """
    slots, n_sequences = [], 0
    free = defaultdict(list)  # room left -> (first sequence, how many)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for room in [*sorted(r for r in free if r >= length), capacity]:
            fitting = room // length
            ranges = free.pop(room, [])
            if room == capacity:
                ranges = [(n_sequences, -(-left // fitting))]
                n_sequences += ranges[0][1]
            while ranges and left:
                first, many = ranges.pop()
                full = min(many, left // fitting)
                for sequences, pieces in ((full, fitting), (int(full < many), left - full * fitting)):
                    if sequences and pieces:
                        slots.append((length, rank, rank + sequences * pieces - 1, first, pieces, capacity - room))
                        if room > pieces * length:
                            free[room - pieces * length].append((first, sequences))
                        first, many, rank, left = first + sequences, many - sequences, rank + sequences * pieces, left - sequences * pieces
                if many:
                    ranges.append((first, many))
            if ranges:
                free[room] = ranges
            if not left:
                break
    return slots


def cut_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, piece, start, length) of every piece; all but a document's first are as long as a sequence."""
    pieces = -(-lengths // capacity)
    document = np.repeat(np.arange(len(lengths)), pieces)
    piece = row_positions(np.zeros(len(lengths), dtype=np.int64), pieces)
    first = (lengths - (pieces - 1) * capacity)[document]
    return document, piece, np.where(piece == 0, 0, first + (piece - 1) * capacity), np.where(piece == 0, first, capacity)


def encode_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, key: str, text: str) -> DataFrame:
    """(``key``, piece, start, length, token_ids, task, task_rank) for every piece of every document.

    ``task_rank`` numbers the pieces of one length within a task from 0.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = T.StructType([docs.schema[key], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("token_ids", T.BinaryType()), T.StructField("task", T.IntegerType()), T.StructField("task_rank", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = text_encoder(source.value), TaskContext.get().partitionId()
        if encode is None:
            codec = BytePairCodec(source.value)
            encode = lambda t: codec.encode([t])[0]
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for begin, stop in text_slices(batch.column(1), 4 << 20):
                part = batch.slice(begin, stop - begin)
                ids = [x for t in part.column(1).to_pylist() for x in (encode(t or ""), END)]
                document, piece, start, length = cut_pieces(np.array([len(x) + 1 for x in ids[::2]]), capacity)
                order, many = np.argsort(length, kind="stable"), np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(length), dtype=np.int64)
                rank[order] = row_positions(seen, many)
                seen += many
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(document)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                    pa.array(rows_of_ids(np.concatenate(ids), length), pa.binary()), pa.array(np.full(len(length), task, dtype=np.int32)), pa.array(rank)], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, piece, start, length, token_ids, sequence_id, offset) for every piece of every row of ``docs``.

    A document is its token ids and an end id.  Only documents longer than
    ``capacity`` are cut; their first piece may be shorter than the others.
    ``start`` is where a piece begins in its document, ``offset`` where it lies in
    its sequence; sequences have no gaps.  Ids are little-endian unsigned 32-bit
    integers.  A null or empty text is an end id alone; repeated rows and keys
    each have their own pieces.
    """
    pieces = materialize(encode_pieces(docs, tokenizer_json, capacity, key, text))
    shares = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(plan_slots(counts, capacity), SLOT_COLUMNS)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    ranked = pieces.join(shares, ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("task_rank"))
    placed = ranked.join(F.broadcast(slots), "length").where("rank BETWEEN first_rank AND last_rank")
    return placed.select(key, "piece", "start", "length", "token_ids", F.expr("first_sequence + (rank - first_rank) div in_sequence").alias("sequence_id"),
                         F.expr("first_offset + (rank - first_rank) % in_sequence * length").alias("offset"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, token_ids) for every sequence of ``pack_documents``: the rows to train on."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts"))
    return parts.select("sequence_id", F.reduce("parts.token_ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("token_ids"))
