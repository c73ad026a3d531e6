"""The conversation trie and conversation repair against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from keyflow.llm import ordering
from keyflow.llm.ordering import ordered_digests
from keyflow.llm.repair import ordered_turns, repair_conversations, repaired_turns
from keyflow.llm.trie import ordered_paths, path_ends, trie_nodes

TURNS = "conv_id long, turn long, role string, text string, path string, at string"
NEXT = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


@pytest.fixture
def scattered(spark):
    """Many small partitions, so that conversations and trie nodes span several."""
    settings = {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def conversations(spark, rows):
    """Turns from (conversation, turn, role, text), with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS)


def odd_rows(seed):
    """Conversations with shared beginnings, copies, nulls, a hot one and a very long text."""
    rng = random.Random(seed)
    rows = [(c, t, ("user", "assistant")[t % 2], f"word{rng.randrange(2)} {'more ' * (t % 3)}{rng.choice('.!? ')}") for c in range(60) for t in range(rng.randrange(7))]
    rows += [(c, t, ("system", "user", "assistant")[t], "The same.") for c in range(100, 140) for t in range(3)]
    rows += [(200, t, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No", f"turn {t}.", "", " \n"])) for t in range(300)]
    rows += [(300, None, None, None), (300, 1, "user", None), (300, 4, None, "a."), (301, None, "user", "b."), (301, None, "assistant", "c"), (302, 5, "user", "long " * 100_000)]
    return rows + [(303, 0, "user", "Twice."), (303, 0, "user", "Twice."), (None, 0, "user", "No conversation.")]


def by_conversation(rows, null):
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            role, text = null if role is None else role, null if text is None else text
            found[conv_id].append((turn is not None, turn or 0, role, hashlib.sha256(text.encode()).hexdigest(), text))
    return {conv_id: sorted(turns) for conv_id, turns in found.items()}


def test_trie_matches_brute_force(spark, scattered):
    rows = odd_rows(1)
    paths = {c: [(t[2], t[4]) for t in turns] for c, turns in by_conversation(rows, "").items()} | {999: []}
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, path in paths.items():
        ends[tuple(path)].append(conv_id)
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
            if depth:
                children[tuple(path[:depth - 1])].add(tuple(path[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].split() if node else []) + sum(saved[child] for child in children[node])
    want = {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
             ",".join(map(str, sorted(ends[n])))) for n in members}

    found = ordered_paths(conversations(spark, rows), spark.createDataFrame([(999,), (5,), (None,)], "conv_id long"))
    assert found.selectExpr("count(distinct shiftright(at, 33))").first()[0] > 3
    texts = ordered_digests(path_ends(found).selectExpr("node_id", "piece", "at", "string(conv_id) as name"), "node_id", ["at"], "name", ",")
    digests = dict(texts.collect())
    got = trie_nodes(found).collect()
    digest = {hashlib.sha256(row[7].encode()).hexdigest(): row[7] for row in want}
    assert {(*r[1:], digest[digests[r.node_id]] if r.node_id in digests else "") for r in got} == want
    assert len(got) == len(want)


def test_trie_of_nothing(spark):
    assert trie_nodes(ordered_paths(conversations(spark, []))).count() == 0
    alone = trie_nodes(ordered_paths(conversations(spark, []), spark.createDataFrame([(7,)], "conv_id long"))).collect()
    assert [tuple(r[1:]) for r in alone] == [(7, 0, None, 1, 0, 1, 0)]


def cheapest_repair(turns):
    """The cheapest edits of (role, text, fault) turns by best-first search: cost, audit and the repaired turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(heap)
        if at == len(turns) and last in ("", "assistant"):
            return cost, audit, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        role = NEXT[last]
        heapq.heappush(heap, (cost + 2, audit + "I", at, role, (*kept, (role, ""))))
        if at == len(turns):
            continue
        own, text, fault = turns[at]
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, kept))
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, role, (*kept, (role, text))))
            if own == role or (own, last) == ("system", ""):
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, own, (*kept, (own, text))))


@pytest.mark.parametrize("bits", [2, 13])
def test_repair_matches_best_first_search(spark, scattered, monkeypatch, bits):
    monkeypatch.setattr(ordering, "PIECE_BITS", bits)
    rows, want = odd_rows(2), {}
    for conv_id, turns in by_conversation(rows, " ").items():
        seen, marked = set(), []
        for _, _, role, _, text in turns:
            signs = re.sub(r"[\x20\x09-\x0D]", "", text)
            marked.append((role, text, "blank" if not signs else "duplicate" if (role, text) in seen else "truncated" if signs[-1] not in ".!?" else ""))
            seen.add((role, text))
        numbers = {t[1] for t in turns if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [sum(m[2] == fault for m in marked) for fault in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        want[conv_id] = (gaps, *faults, illegal, *cheapest_repair(marked))
    turns = ordered_turns(conversations(spark, rows))
    repairs = repair_conversations(turns)
    left, remaining = defaultdict(list), repaired_turns(turns, repairs)
    for r in remaining.orderBy("at", "step").collect():
        left[r.conv_id].append((r.role, r.text))
    digests = ordered_digests(remaining, "conv_id", ["at", "step"], "text", "|").collect()
    assert dict(digests) == {c: hashlib.sha256("|".join(text for _, text in lines).encode()).hexdigest() for c, lines in left.items()}
    got = {r.conv_id: (*r[1:8], left[r.conv_id]) for r in repairs.collect()}
    assert got == want


def test_repair_of_nothing(spark):
    turns = ordered_turns(conversations(spark, []))
    repairs = repair_conversations(turns)
    assert repairs.count() == 0 and repaired_turns(turns, repairs).count() == 0
