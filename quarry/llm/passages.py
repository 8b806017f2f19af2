"""Removal of long passages that occur more than once, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.suffixes import common_prefixes, suffix_array
from quarry.llm.texts import pieces, roll, rows_as_bytes
from quarry.session import numbered_rows

#: Share of a passage's bytes in the string that marks it.
MARKED = 0.64
#: Bytes that one suffix array sorts, about; and contexts of one mark that are sorted together at most.
SORTED, TOGETHER = 1 << 19, 16_384


def marks(content: np.ndarray, offsets: np.ndarray, length: int, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of marks in a piece of texts.

    Every string of `length` bytes inside a row has at least one mark: the leftmost of its
    `mark`-byte strings with the lowest hash. So equal strings have equal marks at equal places.
    """
    span = length - mark + 1
    count = len(content) - mark + 1
    if count < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = roll(content, mark)
    low, later = np.uint64(2047), np.uint64(1024)
    padded = np.full(-(-count // span) * span, np.uint64(2**64 - 1))
    np.bitwise_and(hashes, ~low, out=padded[:count])
    blocks = padded.reshape(-1, span)
    blocks |= np.arange(span, dtype=np.uint64)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    back = np.minimum.accumulate(blocks, axis=1).ravel()
    lowest = np.minimum(ahead[: count - span + 1], back[span - 1 : count] | later)  # an equal hash in the next block loses
    news = np.r_[True, lowest[1:] != lowest[:-1]]
    rows = offsets[:-1]
    news[rows[rows < len(news)]] = True
    start = np.flatnonzero(news)
    start = start[start + length <= offsets[np.searchsorted(offsets, start, side="right")]]
    found = lowest[start]
    block = np.where(found & later > 0, start + span - 1, start) // span
    place = block * span + (found & np.uint64(1023)).astype(np.int64)
    place = place[np.r_[True, place[1:] != place[:-1]]] if len(place) else place
    return place, hashes[place]


def _marked(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """For each mark in (row, text): its hash, a hash of all bytes of the strings that it may stand for, and where these lie.

    `copies` is 2 where a batch has the same surroundings more than once. Only the first of them
    keeps its mark: the others are already known to be repeated, and are dealt out evenly.
    """
    mark = int(length * MARKED) or 1
    for batch in batches:
        at, found = 0, [np.zeros((5, 0), np.int64)]
        for content, offsets in pieces(batch.column(1)):
            rows = batch.column(0).to_numpy()[at : at + len(offsets) - 1]
            at += len(rows)
            place, hashes = marks(content, offsets, length, mark)
            row = np.searchsorted(offsets, place, side="right") - 1
            start = np.maximum(offsets[row], place - (length - mark))
            stop = np.minimum(offsets[row + 1], place + length)
            view = memoryview(content)
            around = [xxhash.xxh3_64_intdigest(view[a:b], i) for a, b, i in zip(start.tolist(), stop.tolist(), (place - start).tolist())]
            found.append(np.stack([hashes.view(np.int64), np.array(around, np.uint64).view(np.int64), rows[row], start - offsets[row], stop - offsets[row]]))
        hashes, around, rows, start, stop = np.concatenate(found, axis=1)
        order = np.lexsort((around, hashes))
        same = (hashes[order][1:] == hashes[order][:-1]) & (around[order][1:] == around[order][:-1])
        copies = np.ones(len(order), np.int32)
        copies[order[1:][same]] = copies[order[:-1][same]] = 2
        later = order[1:][same]
        spread = (rows[later].astype(np.uint64) << np.uint64(32)) + start[later].astype(np.uint64)
        hashes[later] = (spread * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes), pa.array(around), pa.array(rows), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(copies)],
            ["mark", "around", "row", "start", "stop", "copies"],
        )


def _whole_groups(batches: Iterator[pa.RecordBatch], many: int = 0) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut so that rows with one first column stay together; at least `many` rows at a time."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rest = columns if rest is None else [np.concatenate(x) for x in zip(rest, columns)]
        cut = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
        if cut > many:
            yield [c[:cut] for c in rest]
            rest = [c[cut:] for c in rest]
    if rest is not None and len(rest[0]):
        yield rest


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks in order of hash and surroundings to (cell, row, start, stop).

    Where all that lies around a mark occurs again, it is repeated as a whole: cell is null. Where
    equal marks have different surroundings, one of each kind goes on to be sorted with the others of its cell.
    """
    for mark, around, row, start, stop, known in _whole_groups(batches):
        head = np.r_[True, (mark[1:] != mark[:-1]) | (around[1:] != around[:-1])]
        kind = np.cumsum(head) - 1
        firsts = np.flatnonzero(head)
        copies = np.bincount(kind, known)
        group = np.cumsum(np.r_[True, mark[firsts][1:] != mark[firsts][:-1]]) - 1
        kinds, alone = np.bincount(group), np.bincount(group, copies == 1)
        again = np.flatnonzero(copies[kind] > 1)
        mixed = np.flatnonzero((kinds[group] > 1) & (alone[group] > 0))
        parts = -(-kinds[group[mixed]] // TOGETHER)
        one = firsts[mixed]
        own = (around[one].view(np.uint64) % parts.astype(np.uint64)).astype(np.int64)
        each = np.repeat(np.arange(len(one)), parts)
        other = np.arange(len(each)) - np.repeat(np.cumsum(parts) - parts, parts)
        low, high = np.minimum(own[each], other), np.maximum(own[each], other)
        cell = mark[one][each] ^ (low * 0x10001 + high * 0x100000001)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.nulls(len(again), pa.int64()), pa.array(cell)])]
            + [pa.array(np.r_[x[again], x[one][each]]) for x in (row, start, stop)],
            ["cell", "row", "start", "stop"],
        )


def repeated(strings: list[bytes], places: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(string, start, stop) of the bytes covered by a run of `length` bytes that also starts at another place.

    `places[i]` is the place of the first byte of string i. Strings may overlap: a run at one place is never its own repetition.
    """
    sizes = np.array([len(s) for s in strings])
    content = np.frombuffer(b"\0".join(strings) + b"\0\0", np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = content.astype(np.uint16) + 2
    text[starts + sizes] = 1
    text[-1] = 0
    which = np.repeat(np.arange(len(sizes)), sizes + 1)
    inside = np.arange(len(which)) - starts[which]
    left = np.r_[sizes[which] - inside, 0]
    order = suffix_array(text)
    common = common_prefixes(content, order, left)
    long = order[left[order] >= length]  # none of the shorter suffixes stands between two that agree for `length` bytes
    if not len(long):
        return []
    group = np.cumsum(np.r_[True, common[long[1:]] < length]) - 1
    place = places[which[long]] + inside[long]
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    again = long[(np.minimum.reduceat(place, heads) != np.maximum.reduceat(place, heads))[group]]
    covered = np.zeros(len(text) + 1, np.int32)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + length, -1)
    edge = np.diff(np.r_[0, np.cumsum(covered) > 0])
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return list(zip(which[begin].tolist(), inside[begin].tolist(), (end - starts[which[begin]]).tolist()))


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(row, start, stop) of what is repeated among the strings of each cell; several cells share a suffix array."""
    for cell, row, start, string in _whole_groups(batches):
        sizes = np.cumsum([len(s) for s in string])
        ends = np.flatnonzero(np.r_[cell[1:] != cell[:-1], True]) + 1
        first = 0
        while first < len(cell):
            limit = (sizes[first - 1] if first else 0) + SORTED
            fitting = ends[(ends > first) & (sizes[ends - 1] <= limit)]
            last = int(fitting[-1] if len(fitting) else ends[ends > first][0])
            rows, firsts = row[first:last], start[first:last]
            found = repeated(list(string[first:last]), np.unique(rows, return_inverse=True)[1] * (1 << 40) + firsts, length)
            which, a, b = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[which]), pa.array((firsts[which] + a).astype(np.int32)), pa.array((firsts[which] + b).astype(np.int32))], ["row", "start", "stop"]
            )
            first = last


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """`docs` with columns `kept` (the bytes that remain) and `removed` (array of start and stop, in bytes).

    Texts are judged as UTF-8 bytes. Every byte covered by a string of `length` bytes that also
    starts anywhere else in the table, in the same text or another, is removed, at all its places.
    Strings never cross texts. All rows stay; a null text is empty, and existing columns of these names are replaced.

    A mark, chosen from its content alone, lies in every such string, so equal strings have equal
    marks. Where all that lies around a mark occurs again, everything around it is repeated.
    The other surroundings of shared marks are sorted in suffix arrays, mark by mark, and common
    prefixes tell what is repeated. Marks with very many different surroundings are dealt into
    parts, and every pair of parts is sorted. `docs` is read once and kept, with numbered rows, under `spark.checkpoint.dir`.
    """
    rows = numbered_rows(docs, "passages")
    texts = rows.select("_row", F.col(text).alias("text"))
    marked = texts.mapInArrow(partial(_marked, length=length), "mark long, around long, row long, start int, stop int, copies int")
    sorted_marks = marked.repartition("mark").sortWithinPartitions("mark", "around")
    found = sorted_marks.mapInArrow(_sorted_out, "cell long, row long, start int, stop int").checkpoint()
    asked = found.where("cell IS NOT NULL").withColumnRenamed("row", "_row")
    string = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("stop") - F.col("start"))
    strings = texts.join(asked, "_row").select("cell", "_row", "start", string.alias("string"))
    again = strings.repartition("cell").sortWithinPartitions("cell").mapInArrow(partial(_repeats, length=length), "row long, start int, stop int")
    spans = found.where("cell IS NULL").select("row", "start", "stop").union(again)
    per_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("_spans")).withColumnRenamed("row", "_row")
    cut = rows.join(per_row, "_row", "left").withColumn("_cut", _without(F.col(text), F.col("_spans")))
    return cut.withColumn("kept", F.col("_cut.kept")).withColumn("removed", F.col("_cut.removed")).drop("_row", "_spans", "_cut")


def _without(text, spans):
    """The text's bytes without some spans, and these spans merged."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def of_rows(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed = [], []
        for content, some in zip(rows_as_bytes(texts), spans):
            merged: list[list[int]] = []
            if some.is_valid:
                pairs = np.stack([x.to_numpy() for x in some.values.flatten()], axis=1)
                for a, b in np.unique(pairs, axis=0).tolist():
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
            edges = [0, *(x for pair in merged for x in pair), len(content)]
            kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "stop": b} for a, b in merged])
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, span)], ["kept", "removed"])

    of_rows.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "kept binary, removed array<struct<start int, stop int>>")(text, spans)
