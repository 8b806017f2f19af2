"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.texts import rows_as_text
from quarry.session import run_folder

SPACE = "▁"
#: Words that a task remembers with their tokens; beyond that it starts anew, which bounds its memory.
KNOWN = 600_000
#: Texts that a task handles at a time.
LOT = 64
#: A space that starts a word. No token of either kind reaches over the place before it.
WORD_START = re.compile(r"(?<=\S) (?=.)", re.DOTALL)


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer, the other way round.

    Printable Latin-1 characters stand for themselves, and the rest for the characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Spellings:
    """Bytes that stand for each id, and for any number of ids at once."""

    def __init__(self, known: list[bytes]):
        self.content = np.frombuffer(b"".join(known), np.uint8)
        self.lengths = np.array([len(x) for x in known])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.lengths[ids]
        return self.content[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def byte_ends(spans: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The byte at which each token ends.

    `spans` (start, stop) are character offsets and cut the text coarsely. Where a character is shared by
    several tokens, or a token has no span of its own, the lengths of the decoded bytes say where it
    ends. `at` gives the first byte of every character, and the text's length at its end.
    """
    start, stop = spans.T
    own = start < stop
    own[1:] &= stop[:-1] <= start[1:]
    own[:-1] &= stop[:-1] <= start[1:]
    decoded = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(own, np.arange(len(own)), -1))
    return decoded + np.where(last < 0, 0, at[stop[last]] - decoded[last])


@dataclass
class Groups:
    """Groups of tokens that cover the same bytes: their end, their numbers of tokens, and all tokens in order."""

    stop: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    a: np.ndarray
    b: np.ndarray

    def links(self) -> np.ndarray:
        """Every pair of tokens in a group, as A's id in the upper and B's id in the lower 32 bits."""
        partners = np.repeat(self.n_b, self.n_a)
        first = np.repeat(np.cumsum(self.n_b) - self.n_b, self.n_a)
        own = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        return np.repeat(self.a, partners) << 32 | self.b[np.repeat(first, partners) + own]


class Aligner:
    """Tokens of a byte-level tokenizer (A) and of a sentencepiece model (B), grouped by common byte offsets.

    Texts are encoded without special tokens, whose names inside a text are plain text, and with a space in front.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet, vocabulary = byte_level_alphabet(), self.a.get_vocab(with_added_tokens=False)
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            a_bytes[number] = bytes(alphabet.get(c, 32) for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(names)]
        self.a_bytes, self.b_bytes = Spellings(a_bytes), Spellings(b_bytes)
        #: Words can be encoded one by one if no piece holds a space behind another character.
        self.by_word = not any(SPACE in x.lstrip(SPACE) for x in names)

    def words(self, text: str) -> list[str]:
        """`text` without the space in front of each word; a single part if pieces may reach over words."""
        if not text:
            return []
        return WORD_START.split(text) if self.by_word else [text]

    def groups(self, words: list[str]) -> tuple[np.ndarray, Groups]:
        """Groups of all `words`, each with a space in front, as one text; and which words take part.

        A word that either tokenizer changes takes no part.
        """
        a = self.a.encode_batch([f" {x}" for x in words], add_special_tokens=False)
        b = self.b.encode(words, return_type="offset_mapping", num_threads=1)
        a, b = [(x.ids, x.offsets) for x in a], [(x["ids"], x["offsets"]) for x in b]
        kept = np.ones(len(words), bool)
        (a_ids, a_spans), (b_ids, b_spans) = _flat(words, a, 0), _flat(words, b, 1)
        if not self._keeps(words, a_ids, b_ids):
            kept = np.array([self._keeps([w], np.array(x[0], int), np.array(y[0], int)) for w, x, y in zip(words, a, b)])
            words, a, b = ([x for x, ok in zip(y, kept) if ok] for y in (words, a, b))
            (a_ids, a_spans), (b_ids, b_spans) = _flat(words, a, 0), _flat(words, b, 1)
        letters = np.frombuffer("".join([f" {x}" for x in words]).encode("utf-32-le"), np.uint32)
        at = np.zeros(len(letters) + 1, np.int64)
        np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF), out=at[1:])
        a_ends = byte_ends(a_spans, self.a_bytes.lengths[a_ids], at)
        b_ends = byte_ends(b_spans, self.b_bytes.lengths[b_ids], at)
        stop = np.intersect1d(a_ends, b_ends, assume_unique=True)
        n_a, n_b = (np.diff(np.searchsorted(x, stop, side="right"), prepend=0) for x in (a_ends, b_ends))
        return kept, Groups(stop, n_a, n_b, a_ids, b_ids)

    def _keeps(self, words: list[str], a: np.ndarray, b: np.ndarray) -> bool:
        """Whether both tokenizers' bytes are those of the words."""
        text = np.frombuffer("".join([f" {x}" for x in words]).encode(), np.uint8)
        return np.array_equal(self.a_bytes.spell(a), text) and np.array_equal(self.b_bytes.spell(b), text)


def _flat(words: list[str], encoded: list[tuple[list[int], list[tuple[int, int]]]], shift: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and their spans in all words as one text with a space before each word."""
    starts = np.cumsum([0, *(len(x) + 1 for x in words)])[:-1] + shift
    spans = np.fromiter(chain.from_iterable(chain.from_iterable(x for _, x in encoded)), np.int64).reshape(-1, 2)
    return np.fromiter(chain.from_iterable(x for x, _ in encoded), np.int64), spans + np.repeat(starts, [len(x) for x, _ in encoded])[:, None]


def token_groups(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, groups) per row of `docs`: an array of (stop, a, b) in text order.

    Each group holds the tokens of both tokenizers that lie between two byte offsets at which tokens
    of both end. `stop` is its end in the UTF-8 bytes of the text with a space in front. `byte_level`
    and `pieces` are files of a byte-level `tokenizers` vocabulary and of a sentencepiece model. Null and empty
    texts, and texts that a tokenizer doesn't keep byte for byte, have no groups. Repeated rows are kept.
    """
    picked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {picked.schema['key'].dataType.simpleString()}, groups array<struct<stop: long, a: array<int>, b: array<int>>>"
    return picked.mapInArrow(partial(_groups_of_rows, models=_files(byte_level, pieces)), schema).withColumnRenamed("key", key)


def _files(*paths: str) -> tuple[bytes, ...]:
    """Contents of model files, which go to the tasks, as other machines need not have the files."""
    return tuple(Path(x).read_bytes() for x in paths)


def _loaded(byte_level: bytes, pieces: bytes) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    return Aligner(byte_level, pieces)


def _groups_of_rows(batches: Iterable[pa.RecordBatch], models: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    aligner = _loaded(*models)
    kind = pa.list_(pa.struct({"stop": pa.int64(), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())}))

    def of_text(text: str) -> list[dict]:
        kept, found = aligner.groups(aligner.words(text)) if text else (np.zeros(1, bool), None)
        if not kept.all():
            return []
        a, b = (np.split(x, np.cumsum(n)[:-1]) for x, n in ((found.a, found.n_a), (found.b, found.n_b)))
        return [{"stop": end, "a": x, "b": y} for end, x, y in zip(found.stop.tolist(), a, b)]

    for batch in batches:
        for at in range(0, len(batch), LOT):
            part = batch.slice(at, LOT)
            yield pa.RecordBatch.from_arrays([part["key"], pa.array(map(of_text, rows_as_text(part["text"])), kind)], ["key", "groups"])


def link_counts(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What the alignment of each text says, and how usual it is among all texts.

    Every token of A is linked to every token of B in its group. The count of a pair of token ids is the
    number of rows of `docs` that link it. Per row: key, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose count is the highest of their A id), count_sum (over links), groups_sha256 (digest of
    `a1,a2|b1;a3|b2,b3`). Rows without groups (see `token_groups`) have zeros and an empty digest.

    Texts are tokenized once, and each task encodes a word once. What each row links is written to a new folder below
    `spark.checkpoint.dir`, as two later steps read it. Counts join by pair; Spark broadcasts them if they are small.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token-links")
    picked = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    kept = f"row long, key {picked.schema['key'].dataType.simpleString()}"
    schema = f"{kept}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    picked.mapInArrow(partial(_links_of_rows, models=_files(byte_level, pieces)), schema).write.parquet(f"{folder}/rows", compression="zstd")
    rows = spark.read.schema(schema).parquet(f"{folder}/rows")

    rows.select(F.explode("pairs").alias("pair")).groupBy("pair").count().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs").withColumn("a", F.shiftright("pair", 32))
    highest = pairs.groupBy("a").agg(F.max("count").alias("highest"))
    counts = pairs.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.times")
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    return rows.join(sums, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


class _KnownWords:
    """Words that a task has met, with their groups as text, their counts and their links."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self.a_size, self.b_size = len(aligner.a_bytes.lengths), len(aligner.b_bytes.lengths)
        #: Ids with the sign behind them, inside a side of a group and at its end, first for A and then for B.
        self.signed = Spellings([f"{i}{x}".encode() for size, signs in ((self.a_size, ",|"), (self.b_size, ",;")) for x in signs for i in range(size)])
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.told: list[bytes | None] = []
        #: Of each word: tokens of A, tokens of B, groups, links, and where its links start.
        self.counts, self.links = array("q"), array("q")

    def learn(self, words: list[str]) -> None:
        """Tokenize those words that are new."""
        if len(self.places) > KNOWN:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if not new:
            return
        kept, groups = self.aligner.groups(new)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        ends = np.cumsum([len(w.encode()) + 1 for w, ok in zip(new, kept) if ok])
        last = np.searchsorted(groups.stop, ends, side="right")

        def per_word(sizes: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(sizes)][last], prepend=0)

        n_links = per_word(groups.n_a * groups.n_b)
        counts = np.zeros((len(new), 5), np.int64)
        counts[kept] = np.stack([
            per_word(groups.n_a), per_word(groups.n_b), np.diff(last, prepend=0), n_links, np.cumsum(n_links) - n_links + len(self.links)
        ], axis=1)
        self.counts.frombytes(counts.tobytes())
        self.links.frombytes(groups.links().tobytes())

        a, b = groups.a.copy(), groups.b + 2 * self.a_size
        a[np.cumsum(groups.n_a) - 1] += self.a_size
        b[np.cumsum(groups.n_b) - 1] += self.b_size
        sides = [np.repeat(np.arange(side, 2 * len(sizes), 2), sizes) for side, sizes in enumerate((groups.n_a, groups.n_b))]
        codes = np.r_[a, b][np.argsort(np.concatenate(sides), kind="stable")]
        told = self.signed.spell(codes).tobytes()
        letters = np.r_[0, np.cumsum(self.signed.lengths[codes])][np.cumsum(counts[:, 0] + counts[:, 1])].tolist()
        self.told.extend(told[i:j] if ok else None for i, j, ok in zip([0, *letters], letters, kept.tolist()))

    def row(self, words: list[str]) -> tuple:
        """n_a, n_b, n_groups, n_links, digest, pairs and times of a text."""
        places = [self.places[w] for w in words]
        told = [self.told[i] for i in places]
        if not told or None in told:
            return 0, 0, 0, 0, "", [], []
        counts = np.frombuffer(self.counts, np.int64).reshape(-1, 5)[places]
        sizes = counts[:, 3]
        spots = np.repeat(counts[:, 4] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs, times = np.unique(np.frombuffer(self.links, np.int64)[spots], return_counts=True)
        digest = hashlib.sha256(b"".join(told)[:-1]).hexdigest()
        return *counts[:, :4].sum(axis=0).tolist(), digest, pairs, times.astype(np.int32)


def _links_of_rows(batches: Iterable[pa.RecordBatch], models: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    known = _KnownWords(_loaded(*models))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    for batch in batches:
        for at in range(0, len(batch), LOT):
            part = batch.slice(at, LOT)
            texts = [known.aligner.words(x) for x in rows_as_text(part["text"])]
            known.learn([w for text in texts for w in text])
            arrays = [pa.array(x, kind) for x, kind in zip(zip(*map(known.row, texts)), kinds)]
            yield pa.RecordBatch.from_arrays([part["row"], part["key"], *arrays], ["row", "key", *names])
