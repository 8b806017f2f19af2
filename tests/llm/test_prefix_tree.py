"""Tree of shared beginnings against a plain version. All conversations are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(rows, conversations=()):
    turns = {c: [] for c in conversations}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, said in turns.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n] for n in members}

    def below(n):
        return [n] + [x for m in children[n] for x in below(m)]

    found = set()
    for n, convs in members.items():
        tree = below(n)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in tree if m)
        ends = ",".join(map(str, sorted(c for c in convs if len(turns[c]) == len(n))))
        found.add((
            min(convs), len(n), min(members[n[:-1]]) if n else None, len(convs), len(children[n]),
            sum(not children[m] for m in tree), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def nodes(spark, rows, conversations=None, **how):
    ids = conversations and spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA), ids, **how).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("block", [1, 3, 4])
def test_random_conversations_equal_a_plain_tree(spark, block):
    draw = random.Random(block)
    rows = [
        (c, t, draw.choice(["user", None]) if t == 5 else "user", draw.choice(["ja", "né"]) if draw.random() < 0.15 else f"turn {t}")
        for c in range(60) for t in range(draw.randrange(1, 14))
    ]
    assert nodes(spark, rows, block=block) == plain_tree(rows)


def test_odd_conversations(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 0, "user", "a"), (2, 1, "", ""), (3, 7, "use", "ra"), (3, 8, "x", "y")]
    rows += [(5, 0, "u", "same"), (5, 0, "u", "same")]
    assert nodes(spark, rows, [1, 9, 9, 10]) == plain_tree(rows, [9, 10])
    assert nodes(spark, [], [4, 2]) == plain_tree([], [4, 2])
    assert nodes(spark, []) == set()
    assert nodes(spark, [(None, 0, "u", "x"), (3, 0, "u", "x")]) == plain_tree([(3, 0, "u", "x")])


def test_extra_columns_with_the_names_of_results(spark):
    rows = [(1, 0, "u", "a"), (2, 0, "u", "b")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("depth", "p", "first", "size", "last", "block")})
    assert {tuple(r) for r in prefix_tree(turns).collect()} == plain_tree(rows)
