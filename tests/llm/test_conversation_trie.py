"""The conversation trie against a dictionary of all beginnings. All turns are made up."""

import hashlib
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from quarry.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        found = [below[c] for c in children[node]]
        below[node] = (sum(leaves for leaves, _ in found) or 1, saved + sum(s for _, s in found))
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), *below[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, m in members.items()}


def _rebuilt(conversations: dict[int, list[tuple[str, str]]]) -> dict[int, list[tuple[str, str]]]:
    return {c: conversations.get(c - c % 100, [])[:crc32(str(c).encode()) % 6] + own[crc32(str(c).encode()) % 6:]
            for c, own in conversations.items()}


def _rows(conversations, choose):
    rows = [(c, i if i else None, role or None, text or None) for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    choose.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_turns", [1, 7, 1 << 18])
def test_nodes_equal_a_dictionary_of_beginnings(spark, block_turns):
    """Few different turns, so that many conversations share their beginnings or are equal, in
    blocks that cut through them."""
    choose = random.Random(block_turns)
    some = [("user", "hé"), ("user", ""), ("", "hello"), ("tool", "a" * 40)]
    conversations = {c: [choose.choice(some) for _ in range(choose.choice([1, 1, 2, 3, 9]))] for c in range(0, 900, 3)}
    conversations |= {c: [("user", "same"), ("tool", "again")] for c in range(1, 900, 3)}
    turns = spark.createDataFrame(_rows(conversations, choose), TURNS)
    got = conversation_trie.conversation_nodes(conversation_trie.order_turns(turns), block_turns).collect()
    want = _expected(conversations)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    shared = conversation_trie.with_shared_openings(conversation_trie.order_turns(turns))
    got = conversation_trie.conversation_nodes(shared, block_turns).collect()
    want = _expected(_rebuilt(conversations))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_odd_turns(spark):
    rows = [(None, 0, "user", "lost"), (5, 1, "user", "b"), (5, None, None, None), (5, 1, "user", "b"), (7, 0, "", "")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], TURNS + ", turns string")
    got = conversation_trie.conversation_nodes(conversation_trie.order_turns(turns)).collect()
    assert {tuple(r) for r in got} == _expected({5: [("", ""), ("user", "b"), ("user", "b")], 7: [("", "")]})
    assert conversation_trie.conversation_nodes(conversation_trie.order_turns(turns.limit(0))).collect() == []


def test_range_minimum_equals_plain_search():
    choose = np.random.default_rng(3)
    for size in (0, 1, 2, 9, 64):
        values = choose.integers(0, 5, size)
        search = conversation_trie.RangeMinimum(values)
        at, least = np.arange(size + 1), choose.integers(0, 5, size + 1)
        after = [next((k for k in range(size - a) if values[a + k] < x), size - a) for a, x in zip(at, least, strict=True)]
        before = [next((k for k in range(a) if values[a - 1 - k] < x), a) for a, x in zip(at, least, strict=True)]
        assert search.reach(at, least, 1).tolist() == after and search.reach(at, least, -1).tolist() == before
