"""Alignment of two tokenizers against a plain version that compares all tokens of a text."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from draftwise.llm import token_alignment


def _brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    pair = token_alignment.TokenizerPair(f"{folder}/{token_alignment.BYTE_FILE}", f"{folder}/{token_alignment.PIECE_FILE}")
    links, groups = {}, {}
    for i, text in texts.items():
        links[i], groups[i] = [], []
        if not text:
            continue
        spans = []
        for ids, table in (
            (pair.a.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes),
            (pair.b.encode(text), pair.b_bytes),
        ):
            at, found = 0, []
            for token in ids:
                found.append((at, at + len(table[token]), token))
                at = found[-1][1]
            spans.append(found)
            if b"".join(table[token] for token in ids) != (" " + text).encode():
                spans = None
                break
        if not spans:
            continue
        a, b = spans
        links[i] = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        start = 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups[i].append([[t for s, e, t in side if start <= s and e <= end] for side in spans])
            start = end
    count = Counter(pair for found in links.values() for pair in set(found))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(highest.get(a, 0), n)
    for i in texts:
        printed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[i])
        yield (
            i, *(sum(len(g[side]) for g in groups[i]) for side in (0, 1)), len(groups[i]), len(links[i]),
            sum(count[x] == highest[x[0]] for x in links[i]), sum(count[x] for x in links[i]),
            sha256(printed.encode()).hexdigest() if printed else "",
        )


@pytest.mark.parametrize("block_bytes", [200, 4 << 20])
def test_alignment_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    draw = random.Random(5)
    parts = ["a", "the", "tion", " ", "  ", "\n", "\t", "é", "中文", "😀", "12", "'s", "<|endoftext|>", "<s>", "_", " ", "　", "\x00", "don't", ". "]
    texts = [None, "", " ", "   a", "a▁b", "a ▁ b", "\n", "the same text", "the same text", "x" * 3000]
    texts = dict(enumerate(texts + ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(400)]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").selectExpr("*", "'x' as block", "1 as n_a")
    found = {tuple(r) for r in token_alignment.align(docs).collect()}
    assert found == set(_brute_force(texts))
    assert token_alignment.align(docs.limit(0)).count() == 0


def test_groups_end_where_both_sides_end():
    draw = random.Random(2)
    for _ in range(300):
        a, b = (sorted(draw.sample(range(1, 60), draw.randint(0, 50))) + [60] for _ in range(2))
        in_a, in_b = token_alignment.group_ends(a, b)
        assert [a[i - 1] for i in in_a] == [b[i - 1] for i in in_b] == sorted(set(a) & set(b))
    assert not len(token_alignment.group_ends([], [])[0])
