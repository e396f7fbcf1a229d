"""The trie of conversations compared with a plain dictionary of all prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from matchlake.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(rows: list[tuple]) -> Counter:
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv_id: tuple(turn[2:] for turn in sorted(found)) for conv_id, found in sorted(turns.items())}
    members = defaultdict(list)
    for conv_id, path in whole.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children, leaves, saved = Counter(path[:-1] for path in members if path), Counter(), Counter()
    for path, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * words
    found = Counter()
    for path, ids in members.items():
        ends = ",".join(str(conv_id) for conv_id in ids if len(whole[conv_id]) == len(path))
        parent = members[path[:-1]][0] if path else None
        sums = len(ids), children[path], leaves[path], saved[path]
        found[ids[0], len(path), parent, *sums, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return found


def trie(spark, rows: list[tuple]) -> Counter:
    found = prefix_trie.nodes(prefix_trie.sequences(spark.createDataFrame(rows, TURNS).repartition(4)))
    return Counter(map(tuple, found.collect()))


def test_equals_plain_trie(spark):
    rng, rows = random.Random(5), []
    for conv_id in range(-20, 400):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no no", "", None]), "x"))
    rows += [(None, 0, "user", "lost", ""), (7, None, None, "first é", ""), (8, 3, "user", "again", ""), (8, 3, "user", "again", "")]
    rows += [(900, turn, "user", f"turn {turn}", "") for turn in range(700)]
    assert trie(spark, rows) == plain_trie(rows)


def test_one_conversation_in_most_copies(spark):
    rows = [(conv_id, turn, "user", "the same words", "") for conv_id in range(3000) for turn in range(2)]
    rows += [(5000 + k, turn, "user", ["the same words", f"other {k}"][turn > 0], "") for k in range(20) for turn in range(2)]
    assert trie(spark, rows) == plain_trie(rows)


def test_without_conversations(spark):
    assert trie(spark, []) == Counter()


def test_extents_equal_a_plain_scan():
    rng = np.random.default_rng(3)
    common = np.concatenate([[-1], rng.integers(0, 5, 60), [-1]])
    at, depth = rng.integers(0, 61, 200), rng.integers(0, 5, 200)
    left, right = prefix_trie.RangeMinimum(common).extents(at, depth)
    for a, d, first, last in zip(at, depth, left, right, strict=True):
        low = next(k for k in range(a, -1, -1) if common[k] < d)
        high = next(k for k in range(a, 62) if common[k + 1] < d)
        assert (first, last) == (low, high)
