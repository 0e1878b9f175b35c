import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.odd_rows import ODD_TEXTS, documents
from tipoff.llm.neighbours import compare_with_edits, edit_documents, identified_texts, next_keys
from tipoff.llm.weighted_samples import draw_samples, likeness, sign_texts
from tipoff.session import materialize


def test_edits_follow_the_next_document(spark):
    texts = [*ODD_TEXTS, "the quick brown fox " * 20, "the quick brown fox " * 20]
    rows = {r.doc_id: r for r in compare_with_edits(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = rows[i + 1]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) or edited.split() != text.split()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert rows[4].fingerprint == rows[5].fingerprint != rows[6].fingerprint
    assert rows[len(texts) - 1].near_next == 1 and rows[1].fingerprint == ""


def test_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(1, "b b b"), (1, "a a a a"), (1, "a a a a"), (None, "c d"), (None, "e"), (2, None)], "doc_id long, text string")
    found = compare_with_edits(rows).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == [(0, 1), (0, 3), (1, 5), (1, 7), (1, 7), (2, 0)]
    assert all((r.near_next is None) == (r.doc_id is None) for r in found)
    assert compare_with_edits(rows.limit(0)).count() == 0


def test_joins_with_stored_links_take_ids_as_they_are(spark):
    texts = identified_texts(documents(spark, ODD_TEXTS), "doc_id", "text")
    links = materialize(next_keys(texts.select("id")))
    edited = edit_documents(texts.withColumn("copies", F.lit(1)), links)
    assert "cast(id" not in edited._jdf.queryExecution().optimizedPlan().toString().replace("#", " ")


def test_fractional_and_missing_weights(spark):
    terms = [(p, side, t, w * (1 + (side == "b") * (t % 2))) for p in range(40) for side in "ab" for t, w in enumerate([0.25, 0.5, 1.5, 7.25, 0.01], p * 5)]
    signed = draw_samples(spark.createDataFrame(terms + [(99, "a", 1, 0.0), (99, "b", None, 2.0)], "pair int, side string, term long, weight double"), "pair", "side")
    a, b = (signed.where(f"side = '{s}'").selectExpr("pair", f"signature AS {s}") for s in "ab")
    near = {r.pair: r.near for r in a.join(b, "pair").select("pair", likeness("a", "b").alias("near")).collect()}
    bags = [{s: {t: w for q, side, t, w in terms if q == p and side == s} for s in "ab"} for p in range(40)]
    expected = sum(sum(x["a"].values()) / sum(x["b"].values()) for x in bags) / 40
    assert near.pop(99) == 1 and abs(sum(near.values()) / 40 - expected) < 0.04


def test_collision_rate_is_the_generalised_jaccard_similarity(spark):
    rng, errors = random.Random(2), []
    pairs = []
    for shared in (0, 20, 60, 100):
        a, b = ({t: rng.randrange(1, 9) for t in range(start, start + 100)} for start in (0, 100 - shared))
        pairs.append((Counter(a), Counter(b)))
    terms = [(p, side, t, w) for p, pair in enumerate(pairs) for side, bag in zip("ab", pair) for t, w in bag.items()]
    signed = draw_samples(spark.createDataFrame(terms, "pair int, side string, term long, weight long"), "pair", "side", rounds=60, bins=24)
    a, b = (signed.where(f"side = '{s}'").selectExpr("pair", f"signature AS {s}") for s in "ab")
    for row in a.join(b, "pair").select("pair", likeness("a", "b").alias("near")).collect():
        x, y = pairs[row.pair]
        errors.append(abs(row.near - sum((x & y).values()) / sum((x | y).values())))
    assert max(errors) < 0.05


def test_frequent_words_count_as_often_as_they_occur(spark):
    rows, similarity = [], {"shared": 100 / 298, "own": 99 / 299}
    for pair in range(60):
        common = [f"c{pair}-{i}" for i in range(99)]
        for side in "ab":
            others = [f"{side}{pair}-{i}" for i in range(99)]
            rows += [("shared", pair, side, " ".join([f"s{pair}"] * 100 + others)), ("own", pair, side, " ".join([f"{side}{pair}"] * 100 + common))]
    signed = sign_texts(spark.createDataFrame(rows, "kind string, pair int, side string, text string"), "text", "kind", "pair", "side")
    a, b = (signed.where(f"side = '{s}'").selectExpr("kind", "pair", f"signature AS {s}") for s in "ab")
    near = a.join(b, ["kind", "pair"]).groupBy("kind").agg(F.avg(likeness("a", "b")).alias("near")).collect()
    assert {r.kind for r in near} == set(similarity) and all(abs(r.near - similarity[r.kind]) < 0.05 for r in near), near
