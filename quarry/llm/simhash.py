"""Near-duplicate groups of documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.texts import rows_as_bytes
from quarry.session import shared_dir

BITS = 64
FULL = np.uint64(2**64 - 1)
#: Fingerprints that one task compares with each other at most; larger buckets are dealt to several.
CELL = 16_384
#: Bit planes that are added up between two looks at which blocks can be abandoned.
LOOK = 8


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text as a signed 64-bit integer.

    Words are what white space (space, tab to carriage return) parts, with A-Z in lower case.
    Each run of `shingle` words, repeats included, votes with its XXH64 (seed 42). A bit is 1
    if it is set in over half the hashes. Fewer words make one shingle of them all. A text
    without words, or a null one, has fingerprint 0.
    """

    def of_rows(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((_simhash(x, shingle) for x in rows_as_bytes(texts)), np.uint64).view(np.int64))

    of_rows.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "long")(text)


def _simhash(text: bytes, shingle: int) -> int:
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    hashed = xxhash.xxh64_intdigest
    votes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(votes), 4096):
        part = votes[at : at + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(votes), bitorder="little").view(np.uint64)[0])


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) per row of `docs`.

    Two documents are linked if their fingerprints differ in at most `radius` bits, and
    `component_id` is the smallest key reachable over links, the document's own included.
    Equal fingerprints are compared once, whatever their number, and every other link is found
    (see `links`). Rows that repeat a key are kept. A null key gets the smallest key
    of its group, or null if the group has none. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("key").alias("first_key"))
    groups = connected_components(links(nodes.select("print"), radius)).withColumnRenamed("node", "print")
    linked = nodes.join(groups, "print")
    smallest = linked.groupBy("component").agg(F.min("first_key").alias("group_key"))
    named = linked.join(smallest, "component").select("print", "group_key")
    classes = nodes.join(named, "print", "left").select("print", F.coalesce("group_key", "first_key").alias("component_id"))
    return prints.join(classes, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")


def links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that join distinct fingerprints (column `print`) as all links within `radius` bits do.

    The 64 bits are cut into `radius + 2` blocks, so that two fingerprints within the radius
    agree on at least two whole blocks. Each pair of blocks keys a bucket. Inside a bucket,
    distances are counted bit-sliced, and a spanning forest of its links comes out instead of
    all pairs. A bucket with over CELL fingerprints is dealt into parts, and every pair of parts
    is compared in a task of its own.
    """
    edges = np.linspace(0, BITS, radius + 3).round().astype(int).tolist()
    blocks = [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]

    def bucket(number: int, picked: tuple) -> Column:
        parts = [F.shiftrightunsigned("print", at).bitwiseAND(F.lit(mask)) for at, mask in picked]
        return F.struct(F.lit(number).alias("table"), parts[0].alias("x"), parts[1].alias("y"))

    keyed = prints.select("print", F.explode(F.array(*(bucket(i, x) for i, x in enumerate(combinations(blocks, 2))))).alias("k"))
    keyed = keyed.select("print", F.xxhash64("k.table", "k.x", "k.y").alias("bucket"))
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / CELL).cast("int")
    own = F.pmod(F.xxhash64("print"), "parts").cast("int")
    dealt = (
        keyed.join(sizes, "bucket")
        .select("bucket", "print", parts.alias("parts"))
        .select("bucket", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "print")
    )
    cells = dealt.repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(partial(_links_of_cells, radius=radius), "a long, b long").distinct()


def _links_of_cells(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each run of rows with one cell; a run may go on in the next batch."""
    rest_cells, rest_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def of_runs(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        sizes = np.diff(np.r_[starts, len(cells)])
        found = [_links_of_short_runs(prints, starts[few], sizes[few], radius) for few in _by_size(sizes)]
        found += [_links_of_long_run(prints[a : a + n], radius) for a, n in zip(starts, sizes) if n > BITS]
        a, b = np.concatenate([np.zeros((2, 0), np.uint64), *found], axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        cells = np.r_[rest_cells, batch.column(0).to_numpy()]
        prints = np.r_[rest_prints, batch.column(1).to_numpy().view(np.uint64)]
        whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if whole:
            yield of_runs(cells[:whole], prints[:whole])
        rest_cells, rest_prints = cells[whole:], prints[whole:]
    if len(rest_cells):
        yield of_runs(rest_cells, rest_prints)


def _by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Runs of 2 to 64 rows in lots of similar size."""
    order = np.argsort(sizes, kind="stable")
    order = order[(sizes[order] > 1) & (sizes[order] <= BITS)]
    for at in range(0, len(order), 4096):
        yield order[at : at + 4096]


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """(blocks, 64) words from (blocks, up to 64) fingerprints: bit i of word b is bit b of fingerprint i."""
    planes = np.zeros((len(prints), BITS), np.uint64)
    places = np.arange(BITS, dtype=np.uint64)
    for i in range(prints.shape[1]):
        planes |= ((prints[:, i : i + 1] >> places) & np.uint64(1)) << np.uint64(i)
    return planes


def within(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For each block, a word whose bit i tells that fingerprint i is within `radius` bits of the block's query.

    Counters lie in bit slices, one word for each binary digit, and start so high that more
    than `radius` differing bits carry out of the top digit. A full adder takes two planes at
    a time. Blocks of which every counter has overflowed are abandoned.
    """
    near, alive = np.zeros(len(planes), np.uint64), np.arange(len(planes))
    digits = max(1, radius.bit_length())
    start = 2**digits - 1 - radius
    count = [np.full(len(planes), FULL if start >> k & 1 else 0, np.uint64) for k in range(digits)]
    over = np.zeros(len(planes), np.uint64)
    for bit in range(0, BITS, 2):
        if bit and bit % LOOK == 0:
            left = over != FULL
            if not left.all():
                alive, over, planes, queries = alive[left], over[left], planes[left], queries[left]
                count = [c[left] for c in count]
            if not len(alive):
                return near
        x, y = (planes[:, b] ^ (np.uint64(0) - ((queries >> np.uint64(b)) & np.uint64(1))) for b in (bit, bit + 1))
        half = count[0] ^ x
        carry = (count[0] & x) | (half & y)
        count[0] = half ^ y
        for k in range(1, digits):
            count[k], carry = count[k] ^ carry, count[k] & carry
        over |= carry
    near[alive] = ~over
    return near


def _links_of_short_runs(prints: np.ndarray, starts: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """Each member of a run linked to the first member of its component in the run."""
    width = int(sizes.max())
    members = prints[np.minimum(starts[:, None] + np.arange(width), len(prints) - 1)]
    there = (np.uint64(2) << (sizes - 1).astype(np.uint64)) - np.uint64(1)
    planes = bit_planes(members)
    near = np.stack([within(planes, members[:, j], radius) & there for j in range(width)], axis=1)
    near[np.arange(width) >= sizes[:, None]] = 0
    for j in range(width):  # what reaches j reaches all that j reaches
        near |= near[:, j : j + 1] * ((near >> np.uint64(j)) & np.uint64(1))
    lowest = near & (np.uint64(0) - near)
    first = np.bitwise_count(lowest - np.uint64(1)).astype(int)
    run, member = np.nonzero((first < np.arange(width)) & (np.arange(width) < sizes[:, None]))
    return np.stack([members[run, member], members[run, first[run, member]]])


def _links_of_long_run(prints: np.ndarray, radius: int) -> np.ndarray:
    """The same for one run of any size: from a first member outwards, against those not yet reached."""
    prints = np.unique(prints)
    ends: list[np.ndarray] = []
    rest, frontier, root = prints, prints[:0], prints[0]
    planes = alive = None
    while len(rest):
        if planes is None or BITS < len(alive) > 2 * len(rest):
            padded = np.r_[rest, np.repeat(rest[:1], -len(rest) % BITS)]
            blocks, alive = padded.reshape(-1, BITS), np.arange(len(padded)) < len(rest)
            planes = bit_planes(blocks)
        many = max(1, 8192 // len(planes))
        queries = frontier[:many] if len(frontier) else rest[:many]
        words = within(np.tile(planes, (len(queries), 1)), np.repeat(queries, len(planes)), radius)
        near = np.unpackbits(words.view(np.uint8), bitorder="little").reshape(len(queries), -1).astype(bool) & alive
        if len(frontier):
            frontier = frontier[many:]
            reached = near.any(axis=0)
        else:  # new members: those near none but themselves are done, and one of the others starts the next component
            lonely = near.sum(axis=1) == 1
            reached = near[lonely].any(axis=0)
            alive &= ~reached
            reached = np.zeros_like(alive)
            if not lonely.all():
                pick = int(np.flatnonzero(~lonely)[0])
                root, reached = queries[pick], near[pick]
        if reached.any():
            fresh = blocks.reshape(-1)[reached]
            alive &= ~reached
            fresh = fresh[fresh != root]
            ends.append(np.stack([fresh, np.full(len(fresh), root)]))
            frontier = np.r_[frontier, fresh]
        rest = blocks.reshape(-1)[alive]
    return np.concatenate([np.zeros((2, 0), np.uint64), *ends], axis=1)
