"""Conversations brought back to alternating turns with the fewest costly edits.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn. Each turn is kept, given another role or deleted, and empty turns can
be inserted. A turn's role and fault make its symbol. What one turn does to the cost of
reaching each state of the pattern is a small matrix under minimum and plus; a run
of equal symbols is that matrix to a power, put together from cached squares. The
choices are then unrolled from the costs, run by run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtrace.llm.texts import stored

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: The pattern's states: nothing yet, after a system turn, after a user's, after an assistant's. It may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a user's or assistant's turn that may follow each state.
NEXT = (USER, USER, ASSISTANT, USER)

Matrix = tuple[tuple[float, ...], ...]
Costs = tuple[float, ...]


def kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn whose role has this initial, if the pattern allows it."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == {USER: "u", ASSISTANT: "a"}[NEXT[state]] else None


def choices(symbol: str, state: int) -> list[tuple[str, float, int]]:
    """Letter, cost and following state of all edits that use up a turn.

    A symbol is the role's initial, in upper case if the turn is truncated, or ``-`` for a turn that has to go.
    """
    found = [("D", DELETE, state)]
    if symbol != "-":
        extra = TRUNCATED * symbol.isupper()
        after = kept(state, symbol.lower())
        found += [("K", KEEP + extra, after)] * (after is not None) + [("R", REROLE + extra, NEXT[state])]
    return found


def after(a: Matrix, costs: Costs) -> Costs:
    return tuple(min(x + y for x, y in zip(row, costs)) for row in a)


def with_inserts(costs: Costs) -> Costs:
    """Costs from each state if turns may be inserted first; three bring every state that inserts reach."""
    for _ in range(3):
        costs = tuple(min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs))
    return costs


#: What ``power`` has worked out so far.
POWERS: dict[tuple[str, int], Matrix] = {}


def power(symbol: str, doublings: int) -> Matrix:
    """Least costs from state to state over 2 ** ``doublings`` turns of one symbol."""
    if (symbol, doublings) in POWERS:
        return POWERS[symbol, doublings]
    units = [tuple(0 if i == j else inf for j in range(4)) for i in range(4)]
    if doublings:
        half = power(symbol, doublings - 1)
        columns = [after(half, after(half, unit)) for unit in units]
    else:
        columns = [with_inserts(tuple(min(cost + unit[then] for _, cost, then in choices(symbol, state)) for state in range(4))) for unit in units]
    POWERS[symbol, doublings] = tuple(zip(*columns))
    return POWERS[symbol, doublings]


def before_run(symbol: str, n: int, costs: Costs) -> Costs:
    """Costs from each state before ``n`` turns of one symbol, given those after them."""
    for doublings in range(n.bit_length()):
        if n >> doublings & 1:
            costs = after(power(symbol, doublings), costs)
    return costs


def unroll(symbol: str, n: int, costs: Costs, state: int, audit: list[str]) -> int:
    """Append the edits for ``n`` turns of one symbol and give the state after them; ``costs`` are those that follow."""
    if n > 1:
        state = unroll(symbol, n // 2, before_run(symbol, n - n // 2, costs), state, audit)
        return unroll(symbol, n - n // 2, costs, state, audit)
    here = before_run(symbol, 1, costs)
    while True:
        options = [(letter, then) for letter, cost, then in choices(symbol, state) if cost + costs[then] == here[state]]
        if INSERT + here[NEXT[state]] == here[state]:
            options.append(("I", NEXT[state]))
        letter, state = min(options)
        audit.append(letter)
        if letter != "I":
            return state


def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """The least cost of repairing a conversation given as runs of equal symbols, and the edits' letters.

    Of equally cheap edits the first in ASCII order count.
    """
    end = with_inserts((0, inf, inf, 0))
    behind = [end]
    for symbol, n in reversed(runs):
        behind.append(before_run(symbol, n, behind[-1]))
    state, audit = START, []
    for (symbol, n), costs in zip(runs, behind[-2::-1]):
        state = unroll(symbol, n, costs, state, audit)
    while end[state]:
        state = NEXT[state]
        audit.append("I")
    return int(behind[-1][START]), "".join(audit)


FINDINGS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
LEGAL = {"su", "ua", "au"}


def diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and edits of each conversation, from its turns in order."""
    names = ["conv_id", *FINDINGS, "audit"]
    # many conversations have the same roles and faults
    edits = lru_cache(50_000)(cheapest_edits)

    def judge(conv_id: int, turns: Iterator[tuple]) -> tuple:
        seen, counts, runs, illegal, numbers, last_initial = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, [], 0, [], None
        for _, number, initial, key, last in turns:
            fault = "blank" if last == "" else "duplicate" if key in seen else "truncated" if last not in ".!?" else None
            seen.add(key)
            if fault:
                counts[fault] += 1
            known = initial if initial in ("s", "u", "a") else "x"
            symbol = known.upper() if fault == "truncated" else "-" if fault else known
            if runs and runs[-1][0] == symbol:
                runs[-1][1] += 1
            else:
                runs.append([symbol, 1])
            illegal += last_initial is not None and last_initial + initial not in LEGAL
            last_initial = initial
            if number is not None:
                numbers = [numbers[0] if numbers else number, number, numbers[2] + (number != numbers[1]) if numbers else 1]
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        cost, audit = edits(tuple(map(tuple, runs)))
        return conv_id, gaps, *counts.values(), illegal, cost, audit

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        found.append(judge(conv_id, turns))
        if len(found) == 10_000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names)


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of each conversation, whose edits come in a row before its turns."""
    for batch in batches:
        turns = []
        for conv_id, audit, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                # each row takes its own edit and the inserts that follow; this one only what is inserted first
                state, edits = START, re.finditer("(?:^|[KRD])I*", audit)
            for letter in next(edits).group():
                if letter == "D":
                    continue
                state = kept(state, role[:1]) if letter == "K" else NEXT[state]
                role, text = role if letter == "K" else ROLES[state], "" if letter == "I" else text
                turns.append((conv_id, role, text, letter))
        if turns:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*turns))), ["conv_id", "role", "text", "edit"])


def digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each conversation's ``role:text`` lines; its turns follow each other."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))))
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        digest, between = sha256(), ""
        for _, role, text in turns:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield pa.RecordBatch.from_arrays([pa.array([conv_id]), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def in_order(turns: DataFrame, *first: Column) -> DataFrame:
    """All turns of a conversation in one partition, in order; a task reads them as a stream."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text")


def plain_turns(turns: DataFrame) -> DataFrame:
    filled = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)


def find_edits(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` its faults, the least ``cost`` of a repair and the edits' letters, ``audit``.

    A turn is blank without any character but white space, else a duplicate if role and
    text came earlier, else truncated if it does not end in ``.``, ``!`` or ``?``. Blank turns
    and duplicates are deleted. ``illegal`` counts neighbours whose roles may not follow
    each other, ``gaps`` the turn numbers missing between the first and the last.
    Turns are taken by ``turn``, null first, those of equal number by role and text; a null
    role or text counts as empty. A task remembers a hash of each turn of one
    conversation, and no texts.
    """
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    short = in_order(plain_turns(turns)).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), F.xxhash64("role", "text").alias("key"), last.alias("last"))
    return short.mapInArrow(diagnose, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``role``, ``text``, ``edit``) that ``edits`` (from ``find_edits``) make of ``turns``, each conversation's together and in order."""
    rows = plain_turns(turns).unionByName(edits.select("conv_id", "audit"), allowMissingColumns=True)
    return in_order(rows, F.col("audit").isNull()).mapInArrow(apply_edits, "conv_id long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the digest of the repaired turns.

    ``conversations`` names ids (``conv_id``) to report even without turns: no faults, no
    edits, and the digest of nothing.
    """
    edits = stored(find_edits(turns), "edits")
    digests = repaired_turns(turns, edits).mapInArrow(digest_turns, "conv_id long, repaired_sha256 string")
    report = edits.join(digests, "conv_id", "left")
    if conversations is not None:
        report = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(report, "conv_id", "left")
    return report.fillna(0, FINDINGS).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
