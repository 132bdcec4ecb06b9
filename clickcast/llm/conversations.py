"""Repair of conversations: the cheapest edits that give a well-formed one.

A well-formed conversation is empty, or has turns of user and assistant in
alternation, from a user's to an assistant's, after at most one system turn.
Turns are graded first: blank (white space only), duplicate (role and text came
earlier in the conversation) and truncated (the last character that isn't white
space ends no sentence). Then each turn is kept, gets another role or is deleted,
and empty turns may be inserted. Blank and duplicate turns must go.

The costs are found from the last turn back, for the four states that a
well-formed conversation can be in. The edits that lie on a cheapest way form a
graph of (turn, state) nodes. Of the cheapest ways the one whose audit, the edits'
initials in order, comes first in ASCII is taken: nodes are ranked by the first
1, 2, 4, ... letters of their best audit, each time from the ranks of the nodes
themselves and of those that their pointers lead to, and the ranks choose among
the edits of a node. The doubled pointers also mark the nodes of the chosen way.

Texts never travel for this. Turns are ordered by a range partitioning that may
cut a long conversation; one byte and one id per turn then meet per conversation.

Defined results: a null or missing role is no role, so that turn can't be kept as
it is; a null text is empty; turns with the same number stay in the order of the
table; a null number comes first; repeated rows are duplicates; columns other than
the named ones are ignored, whatever their names; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.session import written

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Edits in the order of their initials; 0 ends an audit.
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
ROLES = ("system", "user", "assistant")
#: State after a turn of each role (row: state before; -1: not allowed). States: start, after system, user, assistant.
NEXT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
#: State after the one turn of user or assistant that is allowed.
FILLED = np.array([2, 2, 3, 2])
NEVER = 1 << 40
#: Turns whose nodes a task holds at once, if no single conversation has more.
BLOCK_TURNS = 100_000
SPACE = r"\x20\x09-\x0D"


def graded(turns: DataFrame) -> DataFrame:
    """``code`` for each turn (``conv``, ``turn``, ``row``, ``role``, ``text``): its
    role by first letter (0 to 3), plus 4 times its first fault (0: none, 1: blank,
    2: duplicate, 3: truncated)."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = turns.select("conv", "turn", "row", "role", role.alias("kind"), F.sha2("text", 256).alias("digest"),
                        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
                        (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("truncated"))
    rows = written(rows, "graded-turns")
    first = rows.groupBy("conv", "role", "digest").agg(F.min(F.struct("turn", "row")).alias("first"))
    known = rows.join(first.select(F.col("first.row").alias("row"), F.lit(True).alias("new")), "row", "left")
    fault = F.when(F.col("blank"), 1).when(F.col("new").isNull(), 2).when(F.col("truncated"), 3).otherwise(0)
    return known.select("conv", "turn", "row", (F.col("kind") + 4 * fault).cast("byte").alias("code"))


def gathered(codes: DataFrame) -> DataFrame:
    """One row per conversation with its ``rows`` and ``codes`` in order, as lists of
    the pieces into which the range partitioning cut it."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in batches:
            conv, row, code = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(conv):
                continue
            cuts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            ends = pa.array(np.append(cuts, len(conv)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(conv[cuts]), pa.array(at + np.arange(len(cuts))), pa.ListArray.from_arrays(ends, pa.array(row)),
                 pa.ListArray.from_arrays(ends, pa.array(code))], names=["conv", "piece", "rows", "codes"])
            at += len(cuts)

    order = ["conv", F.col("turn").asc_nulls_first(), "row"]
    ordered = codes.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "row", "code")
    cut = ordered.mapInArrow(pieces, "conv long, piece long, rows array<long>, codes array<byte>")
    cut = written(cut.withColumn("part", F.spark_partition_id()), "conversation-pieces")
    whole = F.array_sort(F.collect_list(F.struct("part", "piece", "rows", "codes")))
    return cut.groupBy("conv").agg(whole.alias("p")).select(
        "conv", F.flatten("p.rows").alias("rows"), F.flatten("p.codes").alias("codes"))


def costs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Least cost from each (place, state) to the end of its conversation. Places are
    the turns of all conversations, each followed by its end."""
    ends = np.cumsum(sizes + 1) - 1
    out = np.full((len(codes), 4), NEVER)
    by_size = np.argsort(-sizes, kind="stable")
    left = np.searchsorted(-sizes[by_size], -np.arange(sizes.max(initial=0) + 1), side="right")
    for back, n in enumerate(left):
        at = ends[by_size[:n]] - back
        if back:
            after, role, fault = out[at + 1], codes[at] % 4, codes[at] // 4
            best = after + DELETE
            more = np.where(fault == 3, TRUNCATED, 0)[:, None] + np.where((fault == 1) | (fault == 2), NEVER, 0)[:, None]
            best = np.minimum(best, after[:, FILLED] + REROLE + more)
            to = NEXT[:, role].T
            best = np.minimum(best, np.where(to >= 0, np.take_along_axis(after, np.maximum(to, 0), 1), NEVER) + more)
        else:
            best = np.tile([0, NEVER, NEVER, 0], (n, 1))
        for _ in range(2):  # more insertions in a row only come back to a state
            best = np.minimum(best, best[:, FILLED] + INSERT)
        out[at] = best
    return out


def edits(codes: np.ndarray, sizes: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Node that each edit (columns: by letter) of each node leads to, -1 where the
    edit isn't on a cheapest way. Node: 4 * place + state."""
    place, state = np.divmod(np.arange(cost.size), 4)
    role, fault = codes[place] % 4, codes[place] // 4
    last = np.zeros(len(codes), bool)
    last[np.cumsum(sizes + 1) - 1] = True
    stays = ~last[place] & (fault != 1) & (fault != 2)
    more = np.where(fault == 3, TRUNCATED, 0)
    after = 4 * (place + 1)
    flat = np.append(cost.ravel(), [NEVER] * 4)
    to = np.full((cost.size, 5), -1)
    for letter, price, target, allowed in (
            (1, DELETE, after + state, ~last[place]), (2, INSERT, 4 * place + FILLED[state], True),
            (3, more, after + NEXT[state, role], stays & (NEXT[state, role] >= 0)), (4, REROLE + more, after + FILLED[state], stays)):
        good = allowed & (flat[target] + price == flat[:-4]) & (flat[:-4] < NEVER)
        to[good, letter] = target[good]
    return to


def least_paths(to: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes on the way with the least audit from each start, their letters, and
    how many letters follow from there on."""
    nodes, width = np.arange(len(to)), len(to) + 1
    rank, chosen = np.zeros(len(to), np.int64), None
    while True:
        ways = np.where(to >= 0, np.arange(5) * width + rank[to], 5 * width)
        letter = ways.argmin(axis=1)
        letter[ways.min(axis=1) == 5 * width] = 0
        if chosen is not None and (letter == chosen).all():
            return np.flatnonzero(on & (letter > 0)), letter, length
        chosen = letter
        jump = np.where(letter > 0, to[nodes, letter], nodes)
        rank, length = letter.astype(np.int64), (letter > 0).astype(np.int64)
        on = np.zeros(len(to), bool)
        on[starts] = True
        while True:
            on[jump[on]] = True
            rank = np.unique(rank * width + rank[jump], return_inverse=True)[1]
            length = length + length[jump]
            further = jump[jump]
            if (further == jump).all():
                break
            jump = further


def repair(codes: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """For conversations of these ``sizes``, whose codes follow each other: the
    ``cost`` of each; and for the edits of all in order: the conversation (``of``),
    ``letter``, number of the turn in ``codes`` (-1: inserted) and ``role`` given (-1: none)."""
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    starts = np.cumsum(sizes + 1) - sizes - 1
    padded = np.insert(codes.astype(np.int64), np.cumsum(sizes), 0)
    cost = costs(padded, sizes)
    path, letter, length = least_paths(edits(padded, sizes, cost), 4 * starts)
    path = path[np.lexsort((-length[path], owner[path // 4]))]
    place, state, letter = path // 4, path % 4, letter[path]
    return {"cost": cost[starts, 0], "of": owner[place], "letter": letter,
            "turn": np.where(letter == 2, -1, place - owner[place]),
            "role": np.where((letter == 2) | (letter == 4), FILLED[state] - 1, -1)}


def repairs(turns: DataFrame) -> DataFrame:
    """Per conversation (``conv``): counts of faults and of ``illegal`` neighbours,
    ``cost``, ``audit``, and the turns that it has then, as lists: ``rows`` (null:
    inserted) and ``roles`` (null: as it was)."""
    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.append(0, np.cumsum(batch.column(2).value_lengths().to_numpy()))
            start = 0
            while start < batch.num_rows:
                stop = max(int(np.searchsorted(ends, ends[start] + BLOCK_TURNS, side="right")) - 1, start + 1)
                yield one(batch.slice(start, stop - start))
                start = stop

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        conv, rows, codes = batch.columns
        sizes = codes.value_lengths().to_numpy().astype(np.int64)
        code, row = codes.flatten().to_numpy(), rows.flatten().to_numpy()
        of = np.repeat(np.arange(len(sizes)), sizes)
        kind, fault = code % 4, code // 4
        legal = np.isin(kind[:-1] * 4 + kind[1:], (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))
        wrong = of[1:][(of[1:] == of[:-1]) & ~legal]
        found = repair(code, sizes)
        ends = pa.array(np.searchsorted(found["of"], np.arange(len(sizes) + 1)), pa.int32())
        audit = pa.StringArray.from_buffers(len(sizes), ends.buffers()[1], pa.py_buffer(LETTERS[found["letter"]].tobytes()))
        left = found["letter"] != 1
        left_ends = pa.array(np.searchsorted(found["of"][left], np.arange(len(sizes) + 1)), pa.int32())
        turn, role = found["turn"][left], found["role"][left]
        counts = [pa.array(np.bincount(x, minlength=len(sizes))) for x in (*(of[fault == k] for k in (1, 2, 3)), wrong)]
        lists = [pa.ListArray.from_arrays(left_ends, x) for x in (
            pa.array(row[np.maximum(turn, 0)], mask=turn < 0), pa.array(role.astype(np.int32), mask=role < 0))]
        return pa.RecordBatch.from_arrays([conv, *counts, pa.array(found["cost"]), audit, *lists], names=names)

    names = ["conv", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "rows", "roles"]
    return gathered(graded(turns)).mapInArrow(
        solved, "conv long, " + ", ".join(f"{n} long" for n in names[1:6]) + ", audit string, rows array<long>, roles array<int>")


def repaired_conversations(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation (its id, ``gaps`` in the turn numbers,
    counts of faults, ``illegal`` neighbours, ``cost`` and ``audit``), and the repaired
    turns (id, ``place`` from 0, ``role``, ``text``)."""
    turns = df.select(F.col(conv).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
                      F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    turns = written(turns.withColumn("row", F.monotonically_increasing_id()), "turns")
    found = written(repairs(turns), "repairs")
    numbers = turns.groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    report = numbers.join(found, "conv").select(F.col("conv").alias(conv), "gaps", "blank", "duplicate", "truncated",
                                                "illegal", "cost", "audit")
    steps = found.select("conv", F.posexplode(F.arrays_zip("rows", "roles")).alias("place", "e")).select(
        "conv", "place", F.col("e.rows").alias("row"), named(F.col("e.roles")).alias("given"))
    kept = steps.where("row IS NOT NULL").join(turns.select("row", "role", "text"), "row").select(
        "conv", "place", F.coalesce("given", "role").alias("role"), "text")
    new = steps.where("row IS NULL").select("conv", "place", F.col("given").alias("role"), F.lit("").alias("text"))
    return report, kept.union(new).withColumnRenamed("conv", conv)


def named(number: Column) -> Column:
    return F.get(F.array(*map(F.lit, ROLES)), number)
