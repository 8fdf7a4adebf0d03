"""Conversation operators against plain readings of what they promise, on small made-up chats."""

import hashlib
import heapq
import pickle
import random
import subprocess
import sys
from collections import defaultdict

import pytest
from pyspark import cloudpickle

from railtrace.llm import prefix_trie, repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string, ids long"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def chats():
    """Invented chats: shared beginnings, many equal ones, nulls, repeated rows and one very long text."""
    rng, rows = random.Random(5), []
    for conv_id in range(-3, 120):
        for turn in range(rng.randrange(7)):
            said = rng.choice(["Hello.", "Why?", "cut off", "", " \n", "Ça va!"]) if turn > 1 else "Hello."
            rows.append((conv_id, turn if rng.random() < 0.95 else None, rng.choice(["system", "user", "user", "assistant", "tool", None]), said if rng.random() < 0.95 else None))
    rows += [(conv_id, turn, "user", "the same.") for conv_id in range(5000, 5300) for turn in (0, 1)]
    return rows + [(900, 0, "user", "long. " * 100_000), (900, 0, "user", "long. " * 100_000), (None, 1, "user", "lost")] + rows[:5]


def by_conversation(rows, more=()):
    found = defaultdict(list, {conv_id: [] for conv_id in more})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: sorted(turns) for conv_id, turns in found.items()}


@pytest.mark.parametrize("tree_size", [1, 7, 10_000])
def test_prefix_nodes_equal_all_prefixes(spark, chats, tree_size):
    # turns of equal number have no order of their own, so each gets one here
    numbered = [(conv_id, place, role, text) for conv_id, turns in by_conversation(chats, [901]).items() for place, (_, _, role, text) in enumerate(turns)]
    whole = {conv_id: tuple(turn[2:] for turn in turns) for conv_id, turns in by_conversation(numbered, [901]).items()}
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        children[node[:-1]] += node != ()
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    want = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(whole[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        want.add((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    got = prefix_trie.prefix_nodes(table(spark, numbered), spark.createDataFrame([(901,), (None,)], "conv_id long"), tree_size).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_conversations_have_no_prefixes(spark):
    assert prefix_trie.prefix_nodes(table(spark, [])).count() == 0
    only = prefix_trie.prefix_nodes(table(spark, []), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(row)[:7] for row in only] == [(4, 0, None, 1, 0, 1, 0)]


ALLOWED = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Every edit tried in order of cost and letters; ``turns`` are role, text and fault."""
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, audit, out
        moves = [(2, "I", at, initial, NAMES[initial], "") for initial in "ua"]
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                moves += [(extra, "K", at + 1, role[:1], role, text)] + [(2 + extra, "R", at + 1, initial, NAMES[initial], text) for initial in "ua"]
        for price, letter, then, initial, role, text in moves:
            if (state, initial) in ALLOWED:
                heapq.heappush(heap, (cost + price, audit + letter, then, ALLOWED[state, initial], out + ((role, text),)))


def test_repairs_equal_trying_all_edits(spark, chats):
    want = {}
    for conv_id, turns in by_conversation(chats, [901]).items():
        seen, judged = set(), []
        for _, _, role, text in turns:
            bare = text.strip(repair.BLANKS)
            judged.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""))
            seen.add((role, text))
        faults = [sum(fault == kind for _, _, fault in judged) for kind in ("blank", "duplicate", "truncated")]
        numbers = {turn for known, turn, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, repaired = cheapest(judged)
        lines = "\n".join(f"{role}:{text}" for role, text in repaired)
        want[conv_id] = (gaps, *faults, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())
    ids = spark.createDataFrame([(conv_id,) for conv_id in want] + [(None,)], "conv_id long")
    got = repair.repair_report(table(spark, chats), ids).collect()
    assert len(got) == len(want) and {row[0]: tuple(row)[1:] for row in got} == want
    assert repair.repair_report(table(spark, [])).count() == 0


def test_long_runs_cost_what_single_turns_do():
    rng = random.Random(2)
    for _ in range(200):
        runs = tuple((symbol, rng.randrange(1, 9)) for symbol in rng.choices("suaxSUAX-", k=3))
        faults = {"-": "blank"}
        turns = [(symbol.lower(), "x", faults.get(symbol, "truncated" if symbol.isupper() else "")) for symbol, n in runs for _ in range(n)]
        assert repair.cheapest_edits(runs) == cheapest(turns)[:2]
    assert repair.cheapest_edits((("-", 10**5), ("u", 1), ("a", 1)))[0] == 3 * 10**5


def test_worker_code_needs_no_installed_package(tmp_path):
    (tmp_path / "sent").write_bytes(cloudpickle.dumps(repair.cheapest_edits))
    code = f"import pickle; print(pickle.load(open({str(tmp_path / 'sent')!r}, 'rb'))((('u', 1),)))"
    said = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PATH": ""} | {"PYTHONPATH": ":".join(p for p in sys.path if "site-packages" in p)}, capture_output=True, text=True)
    assert said.stdout.strip() == "(2, 'KI')", said.stderr[-500:]
