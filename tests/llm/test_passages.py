"""Suffix arrays and removal of repeated passages against plain Python."""

import random

import numpy as np

from quarry.llm import mixing, passages
from quarry.llm.suffixes import common_prefixes, suffix_array


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choices(range(97, 97 + rng.choice([1, 2, 3, 26])), k=rng.randint(0, 50))) * rng.choice([1, 1, 3])
        order = suffix_array(np.r_[np.frombuffer(text, np.uint8).astype(np.uint16) + 1, [0]].astype(np.uint16))
        assert order.tolist() == sorted(range(len(text) + 1), key=lambda i: text[i:])
        content = np.frombuffer(text + b"\0", np.uint8)
        common = common_prefixes(content, order, len(text) - np.arange(len(text) + 1))
        for a, b in zip(order.tolist(), order.tolist()[1:]):
            x, y = text[a:], text[b:]
            assert common[b] == next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))


def plain(texts, length):
    """(kept bytes, merged spans) of each text, from all strings of `length` bytes."""
    data = [(t or "").encode() for t in texts]
    count = {}
    for d in data:
        for i in range(len(d) - length + 1):
            count[d[i : i + length]] = count.get(d[i : i + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = [i for i in range(len(d) + 1) if (i < len(d) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((bytes(c for c, g in zip(d, gone) if not g), list(zip(spans[::2], spans[1::2]))))
    return out


def test_removal_of_repeats(spark, monkeypatch):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdé \0", k=300))
    texts = [None, "", "short", "ab" * 90, "x" * 130, passage, passage]
    for _ in range(60):
        a, b = sorted(rng.sample(range(300), 2))
        texts.append("".join(rng.choices("abcdé \n", k=rng.randint(0, 80))) + passage[a:b] + "".join(rng.choices("abc", k=rng.randint(0, 150))))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, kept int").repartition(3).sortWithinPartitions("doc_id").checkpoint()
    for together in (16_384, 5):
        monkeypatch.setattr(passages, "TOGETHER", together)
        for length in (40, 64):
            got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in passages.remove_repeats(docs, length).collect()}
            assert [got[i] for i in range(len(texts))] == plain(texts, length)


def test_file_splits_that_change_between_steps(spark, tmp_path):
    passage = "".join(random.Random(6).choices("abcdefgh ", k=80))
    rows = [(i, f"{i:04}" * (i % 7) + chr(256 + i) + (passage if i % 5 == 0 else ""), "ab"[i % 2]) for i in range(64)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(16).write.parquet(f"{tmp_path}/docs")
    docs, splits = spark.read.parquet(f"{tmp_path}/docs"), "spark.sql.files.maxPartitionBytes"
    try:
        spark.conf.set(splits, "1k")
        cut, mixed = passages.remove_repeats(docs, 60), mixing.mixed_documents(docs, block=4, share=1.0, weights=lambda s: dict.fromkeys(s, 1))
        spark.conf.set(splits, "128m")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        got, copies = cut.collect(), mixed.collect()
    finally:
        for name in (splits, "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum"):
            spark.conf.unset(name)
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == {i: t.removesuffix(passage) for i, t, _ in rows}
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in "ab"}
    taken = {s: sum(len(r.text.split()) for r in copies if r.source == s) for s in "ab"}
    assert abs(taken["a"] - taken["b"]) <= 1 and sum(taken.values()) == sum(sizes.values())


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
