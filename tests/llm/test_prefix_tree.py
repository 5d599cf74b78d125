"""The tree of conversation beginnings against one built from tuples of turns. All turns are made up for these tests."""

import hashlib
import random

import pytest

from tributary.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def expected(turns, ids):
    """Rows by the smallest member and depth, from all beginnings as tuples."""
    told = {c: [] for c in ids}
    for conv, turn, role, text in turns:
        told.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(rows)] for c, rows in told.items()}
    members = {}
    for conv, rows in told.items():
        for d in range(len(rows) + 1):
            members.setdefault(tuple(rows[:d]), []).append(conv)
    below = {node: [n for n in members if n[:len(node)] == node] for node in members}
    out = set()
    for node, convs in members.items():
        children = [n for n in below[node] if len(n) == len(node) + 1]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below[node] if n)
        leaves = sum(not any(len(m) == len(n) + 1 for m in below[n]) for n in below[node])
        ends = ",".join(str(c) for c in sorted(convs) if len(told[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def built(spark, turns, ids=()):
    frame = spark.createDataFrame(turns, TURNS)
    rows = prefix_tree.prefix_tree(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    return {tuple(r) for r in rows}


def random_turns(seed, conversations, longest):
    rng = random.Random(seed)
    return [(c, turn if turn else None, rng.choice(["user", None]), rng.choice(["", None, "yes", "tell me more"]))
            for c in range(conversations) for turn in range(rng.randrange(longest))]


def test_equals_tuples_of_turns(spark):
    turns = random_turns(1, 60, 7) + [(100 + c, t, "user", f"long shared turn {t}") for c in range(20) for t in range(5)]
    assert built(spark, turns, range(65)) == expected(turns, range(65))


def test_long_conversations_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "PART", 3)
    turns = random_turns(2, 40, 4) + [(100 + c, t, "user", "same words" if t < 9 else f"own {c % 3}") for c in range(8) for t in range(10 + c % 2)]
    assert built(spark, turns) == expected(turns, [])


def test_digests_that_agree_in_their_first_half():
    import numpy as np

    slot = prefix_tree._slots(np.array([5, 5, 7, 5]), np.array([1, 2, 1, 1]))
    assert slot[0] == slot[3] and len(set(slot)) == 3 and max(slot) == 2


@pytest.mark.parametrize("turns, ids, count", [([], [], 0), ([], [4], 1), ([(None, 1, "user", "hi")], [], 0)])
def test_few_or_no_conversations(spark, turns, ids, count):
    assert len(built(spark, turns, ids)) == count
