import random
import re

import pytest

from tests.llm.odd_rows import ODD_TEXTS, documents
from tipoff.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=13):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(window, len(item))
        passages = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(found) - n + 1):
            if tuple(found[i:i + n]) in passages:
                hit.update(range(i, i + n))
                names.add(name)
    return len(found), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(found)


@pytest.mark.parametrize("short_items", [False, True])
def test_hits_match_comparing_every_passage(spark, short_items):
    rng = random.Random(5)
    draw = lambda n: " ".join(rng.choice("the of AND Äß tion é7 x-y ing 12 ha").strip() + rng.choice("abc") * rng.randrange(2) for _ in range(n))
    items = [(f"i{n}", draw(n)) for n in (13, 14, 20, 45, 60)] + [("null", None), ("empty", " ."), (None, None)]
    items += [("i13", items[0][1])] + ([("w1", "tie"), ("w3", "Äß 12 the"), ("w9", draw(9))] if short_items else [])
    texts = list(ODD_TEXTS) + [draw(200) for _ in range(10)]
    for _ in range(40):
        item = rng.choice([t for _, t in items if t])
        start = rng.randrange(8)
        piece = " ".join(item.split(" ")[start:start + rng.choice((11, 12, 13, 14, 30))])
        texts.append(f"{draw(rng.randrange(60))} {piece.upper() if rng.random() < 0.3 else piece}, {draw(rng.randrange(500))} {piece}")
    table = spark.createDataFrame(items, "item_id string, text string")
    rows = find_contamination(documents(spark, texts), table).collect()
    assert len(rows) == len(texts)
    got = {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in rows}
    assert got == {i + 1: plain(t, items) for i, t in enumerate(texts)}
    assert sum(r.contaminated for r in rows) > 5


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id string, text string")
    docs = documents(spark, ["some words"])
    assert [tuple(r) for r in find_contamination(docs, items).collect()] == [(1, 2, 0, [], False)]
    assert find_contamination(docs.limit(0), items).count() == 0
