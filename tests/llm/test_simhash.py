import random

import xxhash

from tests.llm.odd_rows import ODD_TEXTS, documents
from tipoff.llm.simhash import near_duplicate_groups


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= most:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma", "delta", "épsilon", "zeta"]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(300)]
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "changed"
    prints = [plain_fingerprint(t) for t in texts]
    for most, segments in ((4, 3), (4, 5), (3, 2)):
        rows = near_duplicate_groups(documents(spark, texts), max_distance=most, segments=segments).collect()
        expected = plain_components(prints, most)
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
            i + 1: (f"{p:016x}", expected[i] + 1) for i, p in enumerate(prints)}
        assert len(rows) == len(texts)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, ["x"]).limit(0)).count() == 0


def test_no_table_passes_through_the_driver(spark):
    groups = near_duplicate_groups(documents(spark, ["a b c d", "a b c d e", "f"]))
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
