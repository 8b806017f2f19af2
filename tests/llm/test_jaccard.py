"""Groups of overlapping documents against a comparison of all pairs. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import jaccard

SCHEMA = "doc_id long, text string"


def plain_groups(rows, n=3, percent=90):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((row[0], len(x), smallest[g]) for row, x, g in zip(rows, sets, group))


def groups(spark, rows):
    return sorted(tuple(r) for r in jaccard.near_copies(spark.createDataFrame(rows, SCHEMA)).collect())


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("leaders, cell", [(16, 2048), (1, 8)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, leaders, cell):
    monkeypatch.setattr(jaccard, "LEADERS", leaders)
    monkeypatch.setattr(jaccard, "CELL", cell)
    draw = random.Random(leaders)
    common = [f"w{i}" for i in range(60)]
    rows = []
    for _ in range(12):  # families of copies that lie on both sides of the limit, all around one common passage
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([3, 12, 60, 150]))] + common
        rows += [edited(draw, base, draw.randrange(6)) for _ in range(draw.choice([2, 5, 40]))]
    rows += ["", None, "one", "ONE", "one two", "one two\tthree", " one  two\nthree ", " \t ", "é É", "É É", " ".join(common * 90)]
    rows = list(enumerate(rows, start=5)) + [(5, "one"), (6, "")]
    assert groups(spark, rows) == plain_groups(rows)


def test_empty_table_and_clashing_columns(spark):
    assert groups(spark, []) == []
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (None, "a b c d")], SCHEMA)
    docs = docs.withColumns({c: F.lit("x") for c in ("key", "print", "size", "gram", "set", "component_id")})
    assert sorted((tuple(r) for r in jaccard.near_copies(docs).collect()), key=str) == [(1, 2, 1), (2, 2, 1), (None, 2, 1)]
