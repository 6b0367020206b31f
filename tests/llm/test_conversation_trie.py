"""The conversation trie against a plain one, and list ranking on long lists.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from donorlake.llm import conversation_trie, sequences

SCHEMA = "conv_id long, turn long, role string, text string, place string, size int"


def plain_trie(rows: list[tuple]) -> set[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(r, t) for _, _, r, t in sorted(x)] for c, x in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        built = own.get(c - c % 100, [])[:h] + own[c][h:]
        for d in range(len(built) + 1):
            members[tuple(built[:d])].append(c)
        ends[tuple(built)].append(c)
    children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]) if n in children else 0, leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest()) for n, m in members.items()}


def made_up_rows() -> list[tuple]:
    draw = random.Random(5)
    rows = []
    for conv in [*range(0, 40), *range(100, 130), 250, 251, 7_000_000_001]:
        for turn in range(draw.choice([1, 2, 3, 5, 8, 12])):
            text = draw.choice(["hi", "how are you", "fine 🙂", "", None, "x" * draw.randint(1, 3)])
            rows.append((conv, None if draw.random() < 0.05 else turn, draw.choice(["user", "assistant", None]), text, "spare", 1))
    rows += [(9, t, "user", "again and again", None, None) for t in range(300)]
    return [*rows, *rows[:20], (None, 1, "user", "lost", None, None)]


@pytest.mark.parametrize("list_rows", [10, sequences.LIST_ROWS])
def test_trie_matches_plain_trie(spark, monkeypatch, list_rows):
    monkeypatch.setattr(sequences, "PART_ROWS", 7)
    rows = made_up_rows()
    turns = conversation_trie.ordered_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    trie = conversation_trie.build_trie(conversation_trie.rebuild_conversations(turns), list_rows)
    got = trie.collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {tuple(r)[:8] for r in got} == plain_trie(rows)
    assert len({r.tour_start for r in got}) == len(got)


def test_trie_of_no_conversation_is_empty(spark):
    turns = conversation_trie.ordered_turns(spark.createDataFrame([], SCHEMA))
    assert conversation_trie.build_trie(conversation_trie.rebuild_conversations(turns)).count() == 0


def test_list_ranking_follows_a_shuffled_list(spark):
    order = list(range(3000))
    random.Random(3).shuffle(order)
    links = [(a, b, a % 7) for a, b in zip(order, [*order[1:], -1])]
    ranked = sequences.rank_list(spark.createDataFrame(links, "id long, next long, weight long"), ["weight"], list_rows=300)
    expected, total = {}, 0
    for element in order:
        expected[element] = total
        total += element % 7
    assert {r.id: r.before_weight for r in ranked.collect()} == expected
