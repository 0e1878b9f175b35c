"""Turn repair against a plain search over all edit sequences; the chat turns are made up."""

import functools
import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from tipoff.llm import turn_repair
from tipoff.llm.turn_repair import cheapest_edits, plan_repairs, summarize_repairs

LEGAL = re.compile("(s?(ua)+)?")
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def plain_repair(turns):
    """(cost, edits, repaired lines) by growing every sequence of edits; ``turns`` holds role, text and fault."""
    @functools.cache
    def rest(at, written):
        found = []
        if LEGAL.fullmatch(written) and at == len(turns):
            found.append((0, "", ()))
        choices = [(2, "I", r, "", at) for r in ("user", "assistant")] if len(written) < 2 * len(turns) + 2 else []
        if at < len(turns):
            role, text, fault = turns[at]
            late = fault == "truncated"
            choices.append((3, "D", None, "", at + 1))
            if fault not in ("blank", "duplicate"):
                choices += [(late, "K", role, text, at + 1)] + [(2 + late, "R", r, text, at + 1) for r in ("user", "assistant")]
        for cost, edit, role, text, after in choices:
            now = written if role is None else written + (role[:1] or " ")
            if re.fullmatch("s?(ua)*u?", now):
                more = rest(after, now)
                if more:
                    found.append((cost + more[0], edit + more[1], (() if role is None else (f"{role}:{text}",)) + more[2]))
        return min(found, default=None)
    return rest(0, "")


def test_search_finds_the_first_of_the_cheapest_repairs():
    faults = {"-": "blank"}
    for n in range(1, 5):
        for codes in map("".join, itertools.product("suaUx-", repeat=n)):
            turns = [(c.lower(), "", faults.get(c, "truncated" if c.isupper() else None)) for c in codes]
            assert cheapest_edits(codes) == plain_repair(turns)[:2], codes


def figures(rows):
    """The summary of one conversation, whose rows are in order."""
    seen, turns, count = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
        if fault:
            count[fault] += 1
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = plain_repair(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *count.values(), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations():
    rng, rows = random.Random(4), []
    for conversation in range(60):
        for turn in range(rng.randrange(1, 14)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            rows += [(conversation, 3 * turn + rng.randrange(3), role, rng.choice(["Yes.", "No!", "cut", " \t", "", f"Turn {turn}?", "é 😀."]))] * rng.choice([1, 1, 1, 2])
    return rows


def test_conversations_in_blocks_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "MERGED_BLOCKS", 2)
    rows = made_up_conversations()
    data = spark.createDataFrame([(*r, 0, "kept") for r in rows], "conv_id long, turn long, role string, text string, place int, edits string").repartition(3)
    expected = {c: figures([r[1:] for r in sorted(group, key=lambda r: r[1])]) for c, group in itertools.groupby(rows, key=lambda r: r[0])}
    for bits in (10, 1):
        found = summarize_repairs(plan_repairs(data, block_bits=bits)).collect()
        assert {r.conv_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_null_keys_turns_and_texts(spark):
    rows = [(None, 0, "user", "Hello."), (None, None, "system", "Be kind."), (1, None, None, None), (1, None, None, None), (2, 5, "user", "x" * 300_000 + "?")]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in summarize_repairs(plan_repairs(data)).collect()}
    assert found[None].audit == "KKI" and found[1].audit == "DD" and found[2].audit == "KI"
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].illegal) == (0, 2, 0, 1)
    empty = summarize_repairs(plan_repairs(data.where(F.lit(False))))
    assert empty.count() == 0
