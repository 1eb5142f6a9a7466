"""The conversation trie against one built from rebuilt texts."""

from __future__ import annotations

import hashlib
import random

from sensorflow.llm.conversation_trie import conversation_trie

TURNS = "conv_id bigint, turn int, role string, text string"
FORKS = "conv_id bigint, base_id bigint, head_turns int"


def brute_force_trie(turns: list[tuple], forks: list[tuple]) -> list[tuple]:
    stored: dict[int, list] = {}
    for conv, turn, role, text in turns:
        stored.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(rows)] for c, rows in stored.items()}
    forked = {c: (b, n) for c, b, n in forks}
    rebuilt = {}
    for conv, own in stored.items():
        base, head = forked.get(conv, (None, 0))
        rebuilt[conv] = tuple(stored.get(base, [])[:head] + own[head:])
    nodes: dict[tuple, list[int]] = {}
    for conv, path in rebuilt.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(path[:depth], []).append(conv)
    rows = []
    for path, members in nodes.items():
        under = [p for p in nodes if p[:len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in members if rebuilt[c] == path)))
        rows.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                     sum(len(p) == len(path) + 1 for p in under), sum(not any(q[:-1] == p for q in nodes if q) for p in under),
                     sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in under if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_trie_matches_one_of_rebuilt_conversations(spark):
    # Made-up chat turns from a small stock, so that conversations share beginnings.
    rng = random.Random(5)
    texts = ["hello there", "how are you", "", None, "fine  thanks\n", "bye"]
    turns = [(c, rng.choice([None, t]) if rng.random() < 0.1 else t, rng.choice(["user", None]) if t % 2 else "user", rng.choice(texts[:3 + t]))
             for c in range(-5, 120) for t in range(rng.randrange(1, 6))]
    turns += turns[:20] + [(500, t, "user", "one two") for t in range(40)] + [(501, t, "user", "one two") for t in range(60)]
    forks = [(c, c - c % 20 if c % 7 else 999, rng.randrange(5)) for c in range(0, 110)] + [(501, 500, 50)]
    found = conversation_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(forks, FORKS)).collect()
    assert sorted(map(tuple, found)) == brute_force_trie(turns, forks)


def test_no_conversations_and_no_forks(spark):
    none = spark.createDataFrame([], FORKS)
    assert conversation_trie(spark.createDataFrame([], TURNS), none).count() == 0
    turns = [(1, 0, "user", "a b"), (2, 0, "user", "a b"), (2, 1, "assistant", "c")]
    found = conversation_trie(spark.createDataFrame(turns, TURNS), none).collect()
    assert sorted(map(tuple, found)) == brute_force_trie(turns, [])
