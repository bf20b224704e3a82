"""The prefix trie of conversations against a plain dictionary of beginnings. All chat turns are made up for the tests."""

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from marquee.llm import prefix_trie
from marquee.llm.queries import shared_prompts

TURNS = "conv_id bigint, turn bigint, role string, text string, note string"


def plain_nodes(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        own[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    own = {conv: [t[2:] for t in sorted(turns)] for conv, turns in own.items()}
    said = {}
    for conv, turns in own.items():
        taken = zlib.crc32(str(conv).encode()) % 9
        said[conv] = tuple(own.get(conv - conv % 5, [])[:taken] + turns[taken:])
    members, children, leaves, saved = (defaultdict(list), *(defaultdict(int) for _ in range(3)))
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += node not in children
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children.get(node, 0),
                   leaves[node], saved[node],
                   sha256(",".join(str(c) for c in sorted(convs) if said[c] == node).encode()).hexdigest())
                  for node, convs in members.items())


@pytest.mark.parametrize("shard", [1, 2, 5, 2048])
def test_trie_equals_a_dictionary_of_beginnings(spark, tmp_path, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    monkeypatch.setattr(prefix_trie, "EXCESS_BLOCK", 4)
    random = np.random.default_rng(shard)
    rows = [(conv, turn, "user" if turn % 2 else None, ["hi", "é" * 3, "", None][random.integers(0, 4)], "x")
            for conv in range(3, 90) for turn in range(random.integers(1, 11))]
    rows += [(200 + i, t, "user", "same", None) for i in range(12) for t in range(9)]  # copies
    rows += [(300, t, "user", f"long {t}", None) for t in range(700)]
    rows += [(7, None, "user", "first", None), (8, 0, "a", "tie", None), (8, 0, "a", "tie", None), (8, 0, "b", "tie", None)]
    spark.createDataFrame(rows, TURNS).repartition(3).write.parquet(f"{tmp_path}/conversations.parquet")
    found = [(r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in shared_prompts(spark, str(tmp_path)).collect()]
    assert sorted(found) == plain_nodes(rows)


def test_conversations_without_rows_or_ids(spark):
    rows = spark.createDataFrame([(None, 1, "user", "hi", None)], TURNS)
    assert prefix_trie.prefix_trie(prefix_trie.conversation_turns(rows)).count() == 0
