"""The tree of shared openings against one grown turn by turn, on made-up conversations."""

import random
from hashlib import sha256

from draftwise.llm import conversation_prefixes


def _brute_force(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[:-1] == x for y in below if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        yield (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
            sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )


def test_tree_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_prefixes, "PIECE_BYTES", 20)
    draw = random.Random(4)
    choices = [("user", "a"), ("user", "bcd"), ("assistant", "a"), ("", ""), ("a", "user")]
    conversations = {i: tuple(draw.choices(choices, [9, 3, 3, 1, 1], k=draw.randint(0, 5))) for i in range(250)}
    conversations |= {i: (("user", "a"), ("assistant", "a")) for i in range(1000, 1200)}
    numbers = [None, -3, 0, 7, 8]
    rows = [
        (i, numbers[at], role or None, text or draw.choice(["", None]), "x")
        for i, turns in conversations.items() for at, (role, text) in enumerate(turns)
    ]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    found = conversation_prefixes.prefix_report(turns, ids).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_brute_force(conversations), key=str)


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "u", "x"), (1, 0, "u", "y"), (2, 0, "u", "y"), (2, 0, "u", "x")], "conv_id bigint, turn int, role string, text string")
    found = conversation_prefixes.prefix_report(turns)
    assert [(r.depth, r.n_convs) for r in found.orderBy("depth").collect()] == [(0, 2), (1, 2), (2, 2)]
    assert conversation_prefixes.prefix_report(turns.limit(0)).count() == 0
