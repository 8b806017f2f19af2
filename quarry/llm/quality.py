"""Document quality from a conditional random field that labels every line good or bad."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sequence import Adam, marginals
from quarry.llm.texts import letter_codes, pieces, words

#: Bytes of which a line's share is a feature: capitals, digits, stops, signs rare in prose, and table bars.
GROUPS = [
    bytes(range(65, 91)), b"0123456789", b".,;:?'\"()-", b"#$%&*+/<=>@[\\]^_`{}~", b"!", b"|",
]
SPACE = letter_codes(b" \t\n\x0b\x0c\r")
FEATURES = len(GROUPS) + 5


def line_features(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bytes, first line of each row and the end) for the lines of a piece of texts.

    A line ends with its line feed. An empty text is one empty line. Features are the line's
    shares of GROUPS, its length, its word length, and its shares of words that repeat the word
    before, that repeat the second last one, and that follow the same word as earlier in the text.
    """
    breaks = np.flatnonzero(content == 10) + 1
    breaks = breaks[~np.isin(breaks, offsets)]
    starts = np.sort(np.r_[offsets[:-1], breaks])
    bounds = np.r_[starts, len(content)]
    size = np.diff(bounds)
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    out = np.zeros((len(starts), FEATURES))
    sums = np.zeros(len(content) + 1, np.int64)
    for i, group in enumerate(GROUPS):
        member = np.zeros(256, np.int8)
        member[list(group)] = 1
        np.cumsum(member[content], out=sums[1:])
        out[:, i] = np.diff(sums[bounds]) / np.maximum(size, 1)
    begins, ends, hashes = words(content, offsets, SPACE)
    at = np.searchsorted(begins, bounds)
    count = np.maximum(np.diff(at), 1)
    row = np.searchsorted(offsets, begins, side="right")
    again = np.zeros((3, len(begins) + 1), np.int64)
    for lag in (1, 2):
        again[lag - 1, 1 + lag :] = (hashes[lag:] == hashes[:-lag]) & (row[lag:] == row[:-lag])
    pairs = hashes * np.uint64(3) + np.r_[np.uint64(0), hashes[:-1]] + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again[2, 1:] = 1
    again[2, 1 + np.unique(pairs, return_index=True)[1]] = 0
    out[:, -5] = np.log1p(size) / 8
    out[:, -4] = np.add.reduceat(np.r_[ends - begins, 0], np.minimum(at[:-1], len(begins))) * (np.diff(at) > 0) / count / 16
    out[:, -3:] = (np.diff(np.cumsum(again, axis=1)[:, at], axis=1) / count).T
    return out, size, first


class LineModel:
    """A two-tag chain over the lines of a document; a line's score also reads the lines beside it."""

    def __init__(self) -> None:
        self.weights = {"line": np.zeros((3 * FEATURES + 1, 2)), "moves": np.zeros((2, 2))}

    def _inputs(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
        before[first[:-1]] = features[first[:-1]]
        after[first[1:] - 1] = features[first[1:] - 1]
        return np.concatenate([features, before, after, np.ones((len(features), 1))], axis=1)

    def _padded(self, inputs: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(line numbers, mask) of some rows, as wide as the longest."""
        lines = np.diff(first)[rows]
        mask = np.arange(lines.max()) < lines[:, None]
        return np.where(mask, first[:-1][rows][:, None] + np.arange(lines.max()), 0), mask

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 128) -> LineModel:
        """Maximum likelihood, with every line of a document labelled as the document is."""
        inputs, rng = self._inputs(features, first), np.random.default_rng(0)
        adam = Adam(self.weights, 0.05)
        for step in range(steps):
            rows = rng.integers(0, len(labels), batch)
            lines, mask = self._padded(inputs, first, rows)
            x = inputs[lines]
            _, likely, moved = marginals(x @ self.weights["line"], self.weights["moves"], mask)
            gold = np.eye(2)[labels[rows]][:, None, :] * mask[:, :, None]
            stays = np.bincount(labels[rows], mask[:, 1:].sum(axis=1), 2)
            weight = 1 / mask.sum()
            adam.rate = 0.05 * (1 - step / steps)
            adam.step({
                "line": np.einsum("rli,rlt->it", x, likely - gold) * weight + 1e-4 * self.weights["line"],
                "moves": (moved - np.diag(stays)) * weight + 1e-2 * self.weights["moves"],
            })
        return self

    def score(self, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of good lines in each document, weighted by their length."""
        scores = self._inputs(features, first) @ self.weights["line"]
        good, order = np.zeros(len(scores)), np.argsort(np.diff(first), kind="stable")
        for at in range(0, len(order), 64):
            lines, mask = self._padded(scores, first, order[at : at + 64])
            good[lines[mask]] = marginals(scores[lines], self.weights["moves"], mask)[1][:, :, 1][mask]
        weight = size + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 4000, lines: int = 300) -> LineModel:
    """A model fitted on the driver from the documents of at most `sample` labels.

    All lines of a text are used up to `lines`. Of a longer one, runs of RUN lines spread
    evenly over the whole text are used, about `lines` in all.
    The sample goes by a hash of the key, so that reruns fit the same model. Labels other than 0
    and 1 are left out. Without any labelled document, every score is 0.5.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key IS NOT NULL AND label IN (0, 1)")
    some = known.distinct().orderBy(F.xxhash64("key"), "label").limit(sample)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(some), "key").select("key", "label", _sampled(F.col("text"), lines).alias("f")).collect()
    if not rows:
        return LineModel()
    rows.sort(key=lambda r: (r.key, r.label, r.f))
    found = [np.frombuffer(r.f, np.float32).reshape(-1, FEATURES) for r in rows]
    first = np.cumsum([0, *map(len, found)])
    return LineModel().fit(np.concatenate(found).astype(float), first, np.array([r.label for r in rows]))


#: Neighbouring lines of a long text that are used together.
RUN = 20


def _drawn(first: int, end: int, lines: int) -> np.ndarray:
    """Numbers of the lines to learn from, in order."""
    every = np.arange(first, end)
    if len(every) <= lines:
        return every
    runs = np.linspace(0, (len(every) - 1) // RUN, max(1, lines // RUN)).astype(int)
    return every[np.isin(np.arange(len(every)) // RUN, runs)]


def _sampled(text: Column, lines: int) -> Column:
    def of_rows(texts: pa.Array) -> pa.Array:
        out = []
        for content, offsets in pieces(texts):
            features, _, first = line_features(content, offsets)
            out += [features[_drawn(a, b, lines)].astype(np.float32).tobytes() for a, b in zip(first, first[1:])]
        return pa.array(out, pa.binary())

    of_rows.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "binary")(text)


def quality_score(text: Column, model: LineModel) -> Column:
    """Quality of each whole text from 0 to 1; a null text counts as empty."""

    def of_rows(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(*line_features(*piece)) for piece in pieces(texts))]))

    of_rows.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "double")(text)


#: From this score on, a document is good.
GOOD = 0.7


def held_out(key: Column) -> Column:
    """A fixed quarter of the keys, whose labels no model learns."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """`docs` with a column `score` (an existing one is replaced); all rows stay.

    The model learns from labelled documents outside the held-out quarter. Labels that name no
    document, and null keys, teach nothing.
    """
    model = train(docs, labels.where(~held_out(F.col(key))), key, text, label)
    return docs.withColumn("score", quality_score(F.col(text), model))
