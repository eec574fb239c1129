import hashlib
import random
import re

import numpy as np
import pytest

from spotline.llm import prefix_trie


def made_conversations(seed, n=120):
    """Conversations that share beginnings, with odd ones among them (all made up for the test)."""
    draw, rows = random.Random(seed), []
    for conv in draw.sample(range(100_000), n):
        for turn in range(draw.choice([1, 2, 3, 5])):
            rows.append((conv, turn, draw.choice(["user", None]), draw.choice(["hello there", "one two  three", None, "a b"])))
    rows += [(7_000_000, None, "user", "first"), (7_000_000, 0, "user", "second"), (7_000_001, 0, "user", "second")]
    rows += [(7_000_002, t, "user", "again and again") for t in range(300)]
    return rows


def expected(rows):
    convs = {}
    for conv, turn, role, text in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [(role, text) for _, _, role, text in sorted(t, key=lambda t: t[:2])] for c, t in convs.items()}
    members, ends = {}, {}
    for conv, turns in convs.items():
        ends.setdefault(tuple(turns), []).append(conv)
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    words = {node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0 for node in members}
    out = []
    for node in members:
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children), len(leaves), sum((len(members[m]) - 1) * words[m] for m in below),
                    hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_nodes", [1, 40, 500_000])
def test_equals_brute_force_however_shards_are_cut(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(prefix_trie, "SHARD_NODES", shard_nodes)
    monkeypatch.setattr(prefix_trie, "LISTED_IDS", 1000)
    rows = made_conversations(shard_nodes)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = prefix_trie.prefix_trie(prefix_trie.conversation_paths(turns))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)


def test_no_conversations_and_none_with_turns(spark):
    paths = spark.createDataFrame([(5, bytearray(), []), (3, bytearray(), [])], "conv_id long, path binary, words array<int>")
    assert prefix_trie.prefix_trie(paths.limit(0)).count() == 0
    row = prefix_trie.prefix_trie(paths).collect()
    assert [tuple(r) for r in row] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]


def test_closing_parentheses_are_found():
    draw = random.Random(1)
    for pairs in (1, 30, 5000):
        steps, open_places, closes, left = [1], [0], {}, pairs - 1
        while open_places:
            if left and draw.random() < 0.52:
                open_places.append(len(steps))
                steps.append(1)
                left -= 1
            elif not left or len(open_places) > 1:
                closes[open_places.pop()] = len(steps)
                steps.append(-1)
        places = np.array(sorted(closes))
        assert prefix_trie.Parentheses(np.array(steps)).find_close(places).tolist() == [closes[p] for p in places]
