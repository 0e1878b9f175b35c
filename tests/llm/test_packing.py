import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.odd_rows import ODD_TEXTS, documents
from tipoff.llm.packing import join_sequences, pack_documents, plan_slots
from tipoff.llm.queries import tokenizer_json, tokenizer_path


def best_fit(lengths, capacity):
    """Room left in each sequence when every piece is placed by itself."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = min((i for i, r in enumerate(rooms) if r >= length), key=lambda i: rooms[i], default=None)
        if at is None:
            rooms.append(capacity)
            at = -1
        rooms[at] -= length
    return rooms


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_slots_equal_best_fit_of_single_pieces(lengths):
    counts, used = Counter(lengths), {}
    ranks = {length: [] for length in counts}
    for length, first, last, sequence, each, offset in plan_slots(counts, 20):
        ranks[length] += range(first, last + 1)
        for rank in range(last - first + 1):
            used.setdefault(sequence + rank // each, []).append((offset + rank % each * length, length))
    assert all(sorted(r) == list(range(counts[n])) for n, r in ranks.items())
    for places in used.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [p for p, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 20
    assert sorted(20 - sum(n for _, n in p) for p in used.values()) == sorted(best_fit(lengths, 20))


def test_plans_stay_small_whatever_the_counts():
    rng = random.Random(1)
    counts = {n: rng.randrange(10 ** 9) for n in range(1, 2049)}
    assert len(plan_slots(counts, 2048)) < 40_000


def test_sequences_hold_every_document_once(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *[" ".join(rng.choices(["a", "bee", "cedar"], k=rng.randrange(60))) for _ in range(150)], "word <|endoftext|> " * 90]
    packed = pack_documents(documents(spark, texts), tokenizer_json(), 32).persist()
    sequences = {r.sequence_id: np.frombuffer(r.token_ids, "<u4") for r in join_sequences(packed).collect()}
    found = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert sequences[r.sequence_id][r.offset:r.offset + r.length].tolist() == ids and len(ids) == r.length
        assert r.start == len(found.setdefault(r.doc_id, [])) and (r.piece == 0 or r.length == 32)
        found[r.doc_id] += ids
    library = Tokenizer.from_file(tokenizer_path())
    assert found == {i + 1: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    total = sum(map(len, found.values()))
    assert max(map(len, sequences.values())) <= 32 and len(sequences) == -(-total // 32)
    assert packed.where(F.col("piece") > 0).count() > 0


def test_null_and_repeated_keys_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "one"), (1, "two"), (1, "two"), (1, None)], "doc_id long, text string")
    packed = pack_documents(rows, tokenizer_json())
    assert packed.count() == 4 and packed.select("sequence_id").distinct().count() == 1
    assert pack_documents(rows.limit(0), tokenizer_json()).count() == 0
