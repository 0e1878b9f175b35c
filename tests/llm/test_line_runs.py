import random
import re

from tests.llm.odd_rows import ODD_TEXTS, documents
from tipoff.llm.line_runs import remove_repeated_runs


def plain(texts, min_words):
    """Compare every run of lines with every earlier one."""
    rows, runs, kept = [], {}, []
    for text in texts:
        raw = (text or "").split("\n")
        rows.append((raw, [i for i, line in enumerate(raw) if line.strip(" \t\v\f\r")]))
    for d, (raw, filled) in enumerate(rows):
        for a in range(len(filled)):
            for b in range(a + 1, len(filled) + 1):
                runs.setdefault(tuple(raw[i] for i in filled[a:b]), (d, a))
    for d, (raw, filled) in enumerate(rows):
        gone = set()
        for a in range(len(filled)):
            for b in range(a + 1, len(filled) + 1):
                run = tuple(raw[i] for i in filled[a:b])
                if sum(len([w for w in re.split(r"[ \t\v\f\r]+", line) if w]) for line in run) >= min_words and runs[run] < (d, a):
                    gone.update(range(filled[a], filled[b] if b < len(filled) else len(raw)))
        kept.append("\n".join(line for i, line in enumerate(raw) if i not in gone) if gone else texts[d])
    return kept


def test_same_as_comparing_all_runs(spark):
    rng = random.Random(7)
    line = lambda: " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 5)))
    shared = [[line() for _ in range(n)] for n in (2, 3, 5, 9, 14)]
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 100]
    for _ in range(25):
        parts = [[line() for _ in range(rng.randrange(4))] + rng.choice(([], [""], ["", " "])) for _ in range(3)]
        texts.append("\n".join(x for p in parts for x in p + rng.choice(shared)))
    texts += [texts[-1], "\n".join(["same line here"] * 12)]
    for min_words in (2, 7, 20):
        rows = remove_repeated_runs(documents(spark, texts), min_words).collect()
        assert {r.doc_id: r.text for r in rows} == dict(enumerate(plain(texts, min_words), 1))
        assert all(r.n_tokens == "kept" and r["rank"] == r.doc_id - 1 for r in rows)


def test_words_between_any_white_space_count(spark):
    for gap in ("\t", "\r", " \t ", "\f", "\v"):
        passage = gap.join(["word"] * 60)
        rows = remove_repeated_runs(documents(spark, [passage, "own line\n" + passage])).collect()
        assert {r.doc_id: r.text for r in rows} == {1: passage, 2: "own line"}


def test_repeated_and_null_rows(spark):
    long = "word " * 60
    rows = spark.createDataFrame([(1, long), (1, long), (None, long), (2, long), (3, None)], "doc_id long, text string")
    assert sorted(map(tuple, remove_repeated_runs(rows).collect()), key=str) == sorted(
        [(1, long), (1, long), (None, long), (2, ""), (3, None)], key=str)
    assert remove_repeated_runs(rows.limit(0)).count() == 0
