"""Tokenizer alignment against a plain version that encodes whole texts."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.alignment import link_counts, token_groups

TEXTS = [
    "Plain words, and more words.", "", None, " a", "  two  spaces  ", "a\n\n b\t c \r\n", "漢字 and 🙂🙂 é é ﬁ", "<|endoftext|> <s> </s>",
    "a ▁ sign that a tokenizer takes for a space", "https://a.example/b?c=d " * 40, "x" * 4000, "\x00 \x1c a \x1f b", "Plain words, and more words.",
]


@pytest.fixture(scope="module")
def models():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def plain(models):
    a, b = Tokenizer.from_file(models[0]), sentencepiece.SentencePieceProcessor(model_file=models[1])
    a.encode_special_tokens = True
    # ids 0 to 255 are the single bytes: printable ones first, then the others
    order = [*range(33, 127), *range(161, 173), *range(174, 256)]
    order += [x for x in range(256) if x not in order]
    byte_of = {a.id_to_token(i): x for i, x in enumerate(order)}

    def groups(text):
        if not text:
            return []
        ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        parts = (
            [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        )
        if not b"".join(parts[0]) == b"".join(parts[1]) == f" {text}".encode():
            return []
        ends = [list(accumulate(map(len, x))) for x in parts]
        found, at = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = tuple(x.index(end) + 1 for x in ends)
            found.append((end, ids[0][at[0] : to[0]], ids[1][at[1] : to[1]]))
            at = to
        return found

    return groups


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("row", F.lit("x"))


def test_groups_equal_those_of_whole_texts(docs, models, plain):
    for row in token_groups(docs, *models).collect():
        assert [tuple(g) for g in row.groups] == plain(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def test_counts_equal_a_plain_version(docs, models, plain):
    links = [Counter((x, y) for _, a, b in plain(text) for x in a for y in b) for text in TEXTS]
    counts = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    rows = link_counts(docs, *models).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        groups, found = plain(TEXTS[row.doc_id]), links[row.doc_id]
        told = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for _, a, b in groups)
        assert row[1:] == (
            sum(len(a) for _, a, _ in groups), sum(len(b) for _, _, b in groups), len(groups), sum(found.values()),
            sum(n for p, n in found.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in found.items()),
            hashlib.sha256(told.encode()).hexdigest() if groups else "",
        ), TEXTS[row.doc_id]


def test_empty_table(docs, models):
    assert link_counts(docs.limit(0), *models).collect() == [] == token_groups(docs.limit(0), *models).collect()
