"""Training texts that hold passages of test items, exact or edited."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import letter_codes, pieces, words

#: Everything but ASCII letters, digits and non-ASCII bytes parts words.
WORDS = letter_codes(bytes(i for i in range(128) if not chr(i).isalnum()))
GRAM = 2
#: An item of fewer words is too short to tell, and no passage counts with a lower score.
SHORTEST = 3
#: Items that one pass over the texts looks for.
ITEMS = 20_000
FILTER = 20


class Items(NamedTuple):
    """Test items as word hashes, and their n-grams: distinct hashes in order, with item and place of each occurrence."""

    ids: list
    words: list[np.ndarray]
    grams: np.ndarray
    gram: np.ndarray
    item: np.ndarray
    place: np.ndarray


def gram_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of GRAM words."""
    out = np.zeros(max(0, len(hashes) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(out)]
    return out ^ (out >> np.uint64(31))


def _items(rows: list) -> Items:
    hashed = [words(*piece, WORDS)[2] for text in rows for piece in pieces(pa.array([text[1]], pa.string()))]
    grams = [gram_hashes(h) if len(h) >= SHORTEST else h[:0] for h in hashed]
    every = np.concatenate([np.zeros(0, np.uint64), *grams])
    distinct, gram = np.unique(every, return_inverse=True)
    sizes = [len(g) for g in grams]
    item = np.repeat(np.arange(len(grams)), sizes)
    place = np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return Items([r[0] for r in rows], hashed, distinct, gram, item, place)


class Lookup:
    """Finds known hashes among many."""

    def __init__(self, known: np.ndarray):
        self.known = known
        self.maybe = np.zeros(1 << FILTER, bool)
        self.maybe[(known >> np.uint64(64 - FILTER)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in `hashes`, their numbers among the known)."""
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(64 - FILTER)).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        same = self.known[number] == hashes[at]
        return at[same], number[same]


def _hits(piece: tuple[np.ndarray, np.ndarray], lookup: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, word number, n-gram number) of known n-grams in a piece, its word hashes, and each row's first word and the end."""
    starts, _, hashes = words(*piece, WORDS)
    first = np.searchsorted(starts, piece[1])
    at, number = lookup.find(gram_hashes(hashes))
    row = np.searchsorted(first, at, side="right") - 1
    whole = at + GRAM <= first[row + 1]
    return row[whole], at[whole], number[whole], hashes, first


def _frequencies(texts: DataFrame, items: Items) -> np.ndarray:
    """Number of texts that hold each n-gram of the items."""
    lookup = Lookup(items.grams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(items.grams), np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                row, _, number, _, _ = _hits(piece, lookup)
                held += np.bincount(np.unique(row * len(held) + number) % len(held), minlength=len(held))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["gram", "texts"])

    out = np.zeros(len(items.grams), np.int64)
    for gram, texts_with in texts.mapInArrow(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts")).collect():
        out[gram] = texts_with
    return out


def least_score(words: int, least: float) -> int:
    """Alignment score from which a passage counts for an item of so many words."""
    return max(math.ceil(least * words - 1e-9), min(words, SHORTEST))


def rare_seeds(items: Items, texts: np.ndarray, least: float) -> np.ndarray:
    """Numbers of the n-gram occurrences to look for: the rarest of each item, and as many as can't all be missing.

    With m matches and e edits, a passage scores m - e, and its matches lie in at most e + 1 unedited runs. So it
    keeps at least m - (e + 1) of the item's pairs of words: its score less one. Of the item's pairs that
    any text holds, all but that many, and one more, are therefore enough.
    """
    held = np.flatnonzero(texts[items.gram] > 0)
    held = held[np.lexsort((held, texts[items.gram[held]], items.item[held]))]
    item = items.item[held]
    rank = np.arange(len(held)) - np.searchsorted(item, item)
    kept = np.array([least_score(len(w), least) - 1 for w in items.words])
    return held[rank <= np.bincount(item, minlength=len(kept))[item] - kept[item]]


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(score, end) of the best local alignment of each passage with its item (Smith-Waterman).

    Both are word hashes, one pair per row, filled up with values that match nothing. A match
    scores 1; a replaced, added or missing word costs 1. `end` is the passage's word after the last aligned one.
    """
    steps = np.arange(passages.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(passages), len(steps)), np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for i in range(items.shape[1]):
        step = np.maximum(row - 1, 0)
        step[:, 1:] = np.maximum(step[:, 1:], row[:, :-1] + np.where(passages == items[:, i : i + 1], 1, -1).astype(np.int32))
        row = np.maximum.accumulate(step + steps, axis=1) - steps
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        best, end = np.maximum(best, top), np.where(top > best, at, end)
    return best, end


def _stacked(rows: list[np.ndarray], fill: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows))), fill, np.uint64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, score, start_word, stop_word) for every text that holds a passage of a test item.

    The score is that of the best local alignment divided by the item's number of words: 1 for an
    exact copy; rows of at least `least` are given, the best passage for each document and item.
    An item also needs a score of SHORTEST words, and shorter ones are never found. Case and
    punctuation don't count. Alignments start from the rarest pairs of words of each item (see
    `rare_seeds`), which miss no passage that scores enough. Null texts hold nothing. Documents that
    repeat a key give their rows each. Item ids are whole numbers. The benchmark is read in blocks
    of ITEMS, with two passes over the texts for each: one counts the pairs of words, one aligns.
    """
    found = docs.sparkSession.createDataFrame([], f"{key} long, {item} long, score double, start_word int, stop_word int")
    source = benchmark.select(F.col(item).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull()).distinct()
    for rows in batched(source.toLocalIterator(), ITEMS):
        items = _items(list(rows))
        if len(items.grams):
            found = found.union(_passages(docs.select(F.col(key), F.col(text).alias("_text")), items, least))
    return found


def _passages(docs: DataFrame, items: Items, least: float) -> DataFrame:
    seeds = rare_seeds(items, _frequencies(docs.select("_text"), items), least)
    seeds = seeds[np.argsort(items.gram[seeds], kind="stable")]
    known, first_seed = np.unique(items.gram[seeds], return_index=True)
    first_seed = np.r_[first_seed, len(seeds)]
    if not len(seeds):
        return docs.select(docs.columns[0], *(F.lit(0).cast(t) for t in ("long", "double", "int", "int"))).where("false")
    lookup, seed_item, seed_place = Lookup(items.grams[known]), items.item[seeds], items.place[seeds]
    item_words, ids = items.words, items.ids

    def candidates(piece: tuple[np.ndarray, np.ndarray]) -> tuple[list[tuple[int, int, int, int]], np.ndarray, np.ndarray]:
        """(row, item, first word, word after the last) of passages to align, overlapping ones of an item merged;
        then word hashes, and each row's first word."""
        row, at, number, hashes, first = _hits(piece, lookup)
        many = first_seed[number + 1] - first_seed[number]
        which = np.repeat(first_seed[number], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        row, at, who = np.repeat(row, many), np.repeat(at, many), seed_item[which]
        begin = at - seed_place[which]
        out: list[tuple[int, int, int, int]] = []
        for i in np.lexsort((begin, who, row)):
            size = len(item_words[who[i]])
            slack = size - least_score(size, least)  # words that a passage can have more than the item
            a, b = max(first[row[i]], begin[i] - slack), min(first[row[i] + 1], begin[i] + size + slack)
            if out and out[-1][:2] == (row[i], who[i]) and a - out[-1][2] <= slack and b - out[-1][2] <= 2 * (size + slack):
                out[-1] = (*out[-1][:3], max(b, out[-1][3]))
            else:
                out.append((int(row[i]), int(who[i]), int(a), int(b)))
        return out, hashes, first

    def of_rows(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for piece in pieces(texts):
            best: list[dict[int, dict]] = [{} for _ in range(len(piece[1]) - 1)]
            pairs, hashes, first = candidates(piece)
            pairs = [p for p in pairs if np.isin(item_words[p[1]], hashes[p[2] : p[3]]).mean() >= least]  # others can't score enough
            pairs.sort(key=lambda p: len(item_words[p[1]]))
            for some in batched(pairs, 256):
                sought = [item_words[p[1]] for p in some]
                passages = [hashes[p[2] : p[3]] for p in some]
                score, end = align(_stacked(passages, 0), _stacked(sought, 1))
                _, back = align(_stacked([x[::-1] for x in passages], 0), _stacked([x[::-1] for x in sought], 1))
                for (row, who, a, b), s, stop, start in zip(some, score, end, back):
                    share = float(s) / len(item_words[who])
                    if s >= least_score(len(item_words[who]), least) and share > best[row].get(who, {"score": 0})["score"]:
                        best[row][who] = {"item": ids[who], "score": share, "start": b - int(start) - int(first[row]), "stop": a + int(stop) - int(first[row])}
            out += [list(x.values()) for x in best]
        return pa.array(out, pa.list_(pa.struct([("item", pa.int64()), ("score", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())])))

    of_rows.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    held = F.arrow_udf(of_rows, "array<struct<item long, score double, start int, stop int>>")(F.col("_text"))
    key = docs.columns[0]
    rows = docs.select(key, F.explode(held).alias("p"))
    return rows.select(key, "p.item", "p.score", "p.start", "p.stop")
