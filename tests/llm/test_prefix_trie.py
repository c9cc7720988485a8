"""The trie of conversations against a plain one, on small made-up turns."""

import hashlib
import random

import pytest

from lotflow.llm import prefix_trie


def plain_trie(turns, others=()):
    found = {c: [] for c in others}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            found.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", len(text or ""), text or ""))
    paths = {c: tuple((t[2], t[4]) for t in sorted(own)) for c, own in found.items()}
    nodes = {path[:d]: [] for path in paths.values() for d in range(len(path) + 1)}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            nodes[path[:d]].append(c)
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:len(n)] == n] for n in nodes}
    rows = set()
    for node, members in nodes.items():
        below = [m for m in nodes if m[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(members) if len(paths[c]) == len(node))
        rows.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children[node]),
                  sum(not children[m] for m in below), sum((len(nodes[m]) - 1) * len(m[-1][1]) for m in below if m),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("tree_bytes", [1 << 24, 100, 1])
def test_trie_equals_a_plain_one(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(prefix_trie, "TREE_BYTES", tree_bytes)
    draw, turns = random.Random(6), []  # made-up turns
    for c in range(-3, 150):
        length = draw.randrange(6)
        turns += [(c, i, draw.choice(["user", "assistant"]) if i > 2 else "user", draw.choice(["a", "é", "hello there", ""]) if i else "hi") for i in range(length)]
    turns += [(200, i, "user", "hi" if i == 0 else "deep") for i in range(40)] + [(201, i, "user", "hi" if i == 0 else "deep") for i in range(39)]
    turns += [(300 + i, 0, "user", f"own {i}") for i in range(300)]
    turns += [(700, None, None, None), (700, 1, None, "x"), (701, 1, "", "x"), (701, None, "", ""), (None, 1, "user", "lost"), (702, 3, "b", "z"), (702, 3, "a", "zz"), (702, 3, "a", "zz")]
    draw.shuffle(turns)
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, node string")
    others = [0, 200, 800, 801]
    found = prefix_trie.trie_report(rows, spark.createDataFrame([(c,) for c in others + [800]], "conv_id long")).collect()
    want = plain_trie(turns, others)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.trie_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
