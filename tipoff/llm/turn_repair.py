"""Repairing the role order of conversations with the cheapest edits.

A conversation should be empty or read: perhaps a system turn, then user and
assistant turns in pairs.  Every turn is kept, given another role or deleted, and
empty turns may be inserted.  The edits form a lattice whose nodes are (turns
read, last role written); its cheapest path is found by two Dijkstra searches
that start at both ends and meet.

Turns are ordered across tasks and searched in blocks, so that one conversation
may be larger than a task.  For a block whose neighbours belong to the same
conversation, the search covers every pair of roles at its borders, and the
blocks are then joined along the cheapest borders.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.llm.texts import text_slices
from tipoff.session import materialize

START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
WHITE_SPACE = " \t\n\x0b\f\r"
BLOCK_BITS = 10
MERGED_BLOCKS = 1024


def edits_at(codes: str, last: bool, row: int, state: int, back: bool) -> Iterator[tuple[int, str, tuple[int, int]]]:
    """(cost, edit, node) for every edit that leaves the node (row, state), or that leads ``back`` from it.

    ``codes`` holds a letter for each turn: s, u or a for its role, x for another
    one, a capital if its text is cut short, and - if it must go.  Edits after the
    last turn belong to the next block, if there is one.
    """
    taken, beyond = row - back, row + (-1 if back else 1)
    steps = [(role, a if back else b) for (a, role), b in STEPS.items() if (b if back else a) == state]
    if 0 <= taken < len(codes):
        code = codes[taken]
        yield COSTS["D"], "D", (beyond, state)
        if code != "-":
            for role, other in steps:
                if role == code.lower():
                    yield COSTS["K"] + code.isupper(), "K", (beyond, other)
                if role != "s":
                    yield COSTS["R"] + code.isupper(), "R", (beyond, other)
    if last or row < len(codes):
        for role, other in steps:
            if role != "s":
                yield COSTS["I"], "I", (row, other)


@functools.lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: str, begin: int = START, ends: tuple[int, ...] = COMPLETE, last: bool = True) -> tuple[float, str]:
    """(cost, edits) of the cheapest path from ``begin`` to one of ``ends``; of equal ones, the first in ASCII order.

    Both searches go on until no path as cheap as the best one can be missing.
    Nodes of equal cost are settled in the order in which free edits lead on.
    """
    labels = {(0, begin): (0, "")}, {(len(codes), end): (0, "") for end in ends}
    heaps = [[(0, 0, node) for node in side] for side in labels]
    settled, best = (set(), set()), 0 if labels[0].keys() & labels[1].keys() else math.inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, _, node = heapq.heappop(heaps[back])
        if node in settled[back]:
            continue
        settled[back].add(node)
        edits = labels[back][node][1]
        for extra, edit, other in edits_at(codes, last, *node, back):
            found = cost + extra, edit + edits if back else edits + edit
            if other not in labels[back] or found < labels[back][other]:
                labels[back][other] = found
                heapq.heappush(heaps[back], (found[0], len(codes) - other[0] if back else other[0], other))
                if other in labels[not back]:
                    best = min(best, found[0] + labels[not back][other][0])
    met = [(labels[0][n], labels[1][n]) for n in labels[0].keys() & labels[1].keys()]
    return min(((a[0] + b[0], a[1] + b[1]) for a, b in met if a[0] + b[0] == best), default=(math.inf, ""))


def split_edits(edits: str, n_turns: int) -> list[str]:
    """The edits of each turn: inserted turns before it, its own edit, and after the last turn those that follow."""
    parts, start = [], 0
    for at, edit in enumerate(edits):
        if edit != "I":
            parts.append(edits[start:at + 1])
            start = at + 1
    parts[n_turns - 1] += edits[start:]
    return parts


# A block's borders: for each pair of roles (before, after) the cost of its cheapest edits, then for each
# pair the place of these edits in ASCII order among those with the same role before.  No path costs -1.


def borders_of(paths: list[list[tuple[float, object]]]) -> list[int]:
    costs = [-1 if cost == math.inf else int(cost) for row in paths for cost, _ in row]
    return costs + [sorted(order for _, order in row).index(order) for row in paths for _, order in row]


def block_borders(codes: str, last: bool) -> list[int]:
    return borders_of([[cheapest_edits(codes, begin, (end,), last) for end in range(4)] for begin in range(4)])


def onward(block: list[int], begin: int, after: list[float]) -> tuple[float, int, int]:
    """(cost, order, role after the block) of the best way through ``block`` if going on costs ``after``."""
    ways = [(block[4 * begin + e] + after[e], block[16 + 4 * begin + e], e) for e in range(4) if block[4 * begin + e] >= 0]
    return min(ways, default=(math.inf, 0, START))


def only(end: int) -> list[float]:
    return [0 if e == end else math.inf for e in range(4)]


def joined_borders(blocks: list[list[int]]) -> list[int]:
    """The borders of consecutive blocks taken as one."""
    whole = blocks[0]
    for block in blocks[1:]:
        paths = []
        for begin in range(4):
            row = []
            for end in range(4):
                rest = [onward(block, middle, only(end)) for middle in range(4)]
                cost, order, middle = onward(whole, begin, [r[0] for r in rest])
                row.append((cost, (order, rest[middle][1])))
            paths.append(row)
        whole = borders_of(paths)
    return whole


def roles_between(blocks: list[list[int]], begin: int, end: int) -> list[tuple[int, int]]:
    """(role before, role after) of each of several consecutive blocks on the cheapest way from ``begin`` to ``end``."""
    after = [only(end)]
    for block in reversed(blocks[1:]):
        after.append([onward(block, b, after[-1])[0] for b in range(4)])
    found = []
    for block in blocks:
        state = found[-1][1] if found else begin
        found.append((state, onward(block, state, after.pop())[2]))
    return found


@F.pandas_udf(T.ArrayType(T.LongType()))
def borders_udf(codes: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([block_borders(c, z) for c, z in zip(codes, last)])


@F.pandas_udf(T.ArrayType(T.LongType()))
def joined_udf(blocks: pd.Series) -> pd.Series:
    return pd.Series([joined_borders([list(b) for b in group]) for group in blocks])


@F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def between_udf(blocks: pd.Series, begin: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([[list(p) for p in roles_between([list(b) for b in group], b0, e0)] for group, b0, e0 in zip(blocks, begin, end)])


@F.pandas_udf(T.IntegerType())
def complete_udf(borders: pd.Series) -> pd.Series:
    return pd.Series([onward(list(b), START, [0 if e in COMPLETE else math.inf for e in range(4)])[2] for b in borders])


@F.pandas_udf(T.ArrayType(T.StringType()))
def edits_udf(codes: pd.Series, begin: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    """The edits of every turn of a block; ``end`` is negative where any complete end will do."""
    return pd.Series([split_edits(cheapest_edits(c, b, COMPLETE if e < 0 else (e,), z)[1], len(c)) for c, b, e, z in zip(codes, begin, end, last)])


def settle_borders(blocks: DataFrame) -> DataFrame:
    """(conversation, number, begin, end) for the blocks of conversations that have several.

    Groups of neighbouring blocks are joined until each conversation is one
    block; then its begin and end are known and are passed down again.
    """
    levels = [materialize(blocks.select("conversation", "number", borders_udf("codes", "last").alias("borders")))]
    parent = F.expr(f"number div {MERGED_BLOCKS}").alias("parent")
    grouped = []
    while not levels[-1].where("number > 0").isEmpty():
        groups = levels[-1].groupBy("conversation", parent).agg(F.sort_array(F.collect_list(F.struct("number", "borders"))).alias("parts"))
        grouped.append(groups)
        levels.append(materialize(groups.select("conversation", F.col("parent").alias("number"), joined_udf("parts.borders").alias("borders"))))
    settled = levels[-1].select("conversation", "number", F.lit(START).alias("begin"), complete_udf("borders").alias("end"))
    for groups in reversed(grouped):
        inside = groups.join(settled.withColumnRenamed("number", "parent"), ["conversation", "parent"]).select(
            "conversation", F.explode(F.arrays_zip(F.col("parts.number").alias("number"), between_udf("parts.borders", "begin", "end").alias("roles"))).alias("part"))
        settled = materialize(inside.select("conversation", "part.number", F.col("part.roles")[0].alias("begin"), F.col("part.roles")[1].alias("end")))
    return settled


def fault_of(text: str) -> Column:
    """The fault that a text has by itself: ``blank``, ``truncated`` or null."""
    bare = F.rtrim(F.col(text), F.lit(WHITE_SPACE))
    return F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")


def plan_repairs(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 block_bits: int = BLOCK_BITS) -> DataFrame:
    """(``key``, place, turn, role, text, fault, edits) for every row of ``turns``.

    ``place`` orders the rows of a conversation: by turn, null ones first, then
    by role and a digest of the text.  ``fault`` is the first of: blank text, role
    and text seen earlier in the conversation, text without an end mark.
    ``edits`` has a letter for each edit: K keep, R other role, D delete, and I for
    an empty turn inserted before the row or, at the last row, after it.  They
    cost 0, 2, 3 and 2, and 1 more for a truncated row that stays; blank and
    duplicate rows must go.  Of equally cheap repairs, the one whose letters come
    first in ASCII order is taken.

    Null texts count as blank, and null or empty roles fit nowhere.  Rows without a
    key form one conversation.  Equal rows are repeats of the first.  Searches
    cover up to 2 ** ``block_bits`` rows; the size changes no result.
    """
    kept = materialize(turns.select(F.struct(F.col(key).alias("key")).alias("conversation"), F.col(turn).alias("turn"),
                                    F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
                                    F.monotonically_increasing_id().alias("id")))
    narrow = kept.select("conversation", "id", "turn", "role", F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).alias("content"),
                         fault_of("text").alias("fault"))
    placed = materialize(narrow.orderBy("conversation", F.asc_nulls_first("turn"), "role", "content", "id").select(
        "conversation", "id", F.left("role", F.lit(1)).alias("initial"), "content", "fault", F.monotonically_increasing_id().alias("place")))
    repeated = placed.groupBy("conversation", "content").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when((F.col("place") > F.col("first")) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    coded = placed.join(repeated, ["conversation", "content"], "left").withColumn("fault", fault).withColumn("code", code)
    order = Window.partitionBy("conversation").orderBy("block")
    blocks = coded.groupBy("conversation", F.shiftright("place", block_bits).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "fault", "code"))).alias("rows"))
    blocks = materialize(blocks.select("conversation", "rows", F.array_join("rows.code", "").alias("codes"), (F.row_number().over(order) - 1).cast("long").alias("number"),
                                       F.lead("block").over(order).isNull().alias("last")))
    whole = (F.col("number") == 0) & F.col("last")
    parts = blocks.where(~whole)
    solved = blocks.where(whole).select("rows", "codes", F.lit(START).alias("begin"), F.lit(-1).alias("end"), "last").union(
        parts.join(settle_borders(parts), ["conversation", "number"]).select("rows", "codes", "begin", "end", "last"))
    edits = solved.select(F.explode(F.arrays_zip("rows", edits_udf("codes", "begin", "end", "last").alias("edits"))).alias("row"))
    edits = edits.select("row.rows.id", "row.rows.place", "row.rows.fault", "row.edits")
    return kept.join(edits, "id").select(F.col("conversation.key").alias(key), "place", "turn", "role", "text", "fault", "edits")


def follow_edits(edits: str, role: str, text: str, state: int) -> tuple[list[tuple[str, str]], int]:
    """The repaired turns that a row's edits give after the role ``state``, and the role that the last one leaves."""
    made = []
    for edit in edits:
        if edit != "D":
            letter = role[0] if edit == "K" else "a" if state == USER else "u"
            state = STEPS[state, letter]
            name = role if edit == "K" else "assistant" if letter == "a" else "user"
            made.append((name, "" if edit == "I" else text))
    return made, state


class Conversation:
    """Running figures of one conversation, whose rows come in order."""

    def __init__(self, key):
        self.key, self.state, self.hash, self.started = key, START, hashlib.sha256(), False
        self.turns, self.before, self.audit, self.cost, self.illegal = [], None, [], 0, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = None
        self.distinct = 0

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.first is None else self.first
            self.last, self.distinct = row["turn"], self.distinct + 1
        initial = row["role"][:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if row["fault"]:
            self.faults[row["fault"]] += 1
        self.audit.append(row["edits"])
        self.cost += sum(COSTS[e] for e in row["edits"]) + (row["fault"] == "truncated" and "D" not in row["edits"])
        made, self.state = follow_edits(row["edits"], row["role"], row["text"], self.state)
        for role, text in made:
            self.hash.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True

    def figures(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def summarize_repairs(planned: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``plan_repairs``: gaps, counts of faults, cost, all edits and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last one,
    ``illegal`` the neighbouring roles out of order before the repair.  The digest
    is SHA-256 of the repaired ``role:text`` lines.  A digest of one text can only
    be taken in order, so a conversation's rows pass through one task, which
    reads them as a stream and holds none of them.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([planned.schema[key], *[T.StructField(n, T.LongType()) for n in names],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def table(done: list[Conversation], key_type: pa.DataType) -> pa.RecordBatch:
        types = [key_type, *[pa.int64()] * len(names), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*[d.figures() for d in done]), types)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for start, stop in text_slices(batch.column("text")):
                for row in batch.slice(start, stop - start).to_pylist():
                    if current is None or row[key] != current.key:
                        done += [current] if current else []
                        current = Conversation(row[key])
                    current.add(row)
            if done:
                yield table(done, batch.schema.field(key).type)
        if current:
            yield table([current], batch.schema.field(key).type)

    return planned.repartition(key).sortWithinPartitions(key, "place").mapInArrow(run, schema)
