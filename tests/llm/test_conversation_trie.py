"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerline.llm import conversation_trie
from ledgerline.llm.conversation_trie import ordered_turns, prefix_trie


def by_hand(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    rows, leaves, saved = [], {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(path[-1][1]) * (len(members[path]) - 1) if path else 0)
        ends = ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
        rows.append((members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(children[path]),
                     leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("digest_rows", [1 << 16, 3])
def test_equals_a_trie_built_by_hand(spark, monkeypatch, digest_rows):
    monkeypatch.setattr(conversation_trie, "DIGEST_ROWS", digest_rows)
    monkeypatch.setattr(conversation_trie, "BATCH_ROWS", 7)
    rng = random.Random(2)
    # made-up turns: few different ones, so that many conversations begin alike
    talks = {i: tuple((rng.choice("ua"), rng.choice(["", "hé", "yes", "no"])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17])))
             for i in range(150)}
    talks |= {i: talks[0] for i in range(200, 260)}
    talks[300] = tuple(("u", str(i % 5)) for i in range(90))
    talks[301] = talks[300][:40] + talks[300][:30]
    talks |= {400: (), 401: ()}
    rows = [(c, t * 3, r, x) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = ordered_turns(spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, "
                                                "position int, last string").repartition(6))
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(talks)


def test_odd_rows_have_a_defined_order(spark):
    rows = [(1, 2, "u", "b"), (1, None, "a", None), (1, 2, None, "z"), (1, 2, "u", "b"), (None, 1, "u", "x"), (2, 1, "a", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = conversation_trie.conversation_trie(turns)
    want = {1: (("a", ""), ("", "z"), ("u", "b"), ("u", "b")), 2: (("a", ""),)}
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(want)
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0
