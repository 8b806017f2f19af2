"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

import re
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import rows_as_text
from quarry.session import numbered_rows, shared_dir

#: Golden ratio: its multiples, modulo 1, fall evenly at every length of the schedule.
GOLDEN = 0.6180339887498949
#: Rows that one window sorts, about.
SHARD = 4_000


class Mix(NamedTuple):
    """`documents`: row, every key column, source, size, source_size, target, taken.
    `pieces`: slot, row, epoch, start, words; a slot's pieces make up one block."""

    documents: DataFrame
    pieces: DataFrame


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: list, weights: tuple[float, ...] = (3, 1, 2)) -> dict:
    """Weights in turn for the sources in code point order, null last."""
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: weights[i % len(weights)] for i, s in enumerate(order)}


def targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Shares of `total` by weight; what goes beyond `most` times a source's size is shared by the others."""
    out, free, left = {}, set(sizes), total
    while free:
        unit = left / (sum(weights[s] for s in free) or 1)
        full = {s for s in free if unit * weights[s] > most * sizes[s]}
        for s in full or free:
            out[s] = float(most * sizes[s]) if full else unit * weights[s]
        left -= sum(out[s] for s in full)
        free = free - full if full else set()
    return out


def _before(rows: DataFrame, group: str, shard: str, order: list[str], value: str) -> DataFrame:
    """`rows` with `before`, the sum of `value` over earlier rows of the group.

    A group is summed shard by shard, so that no task sorts more than a shard of a large one.
    """
    ahead = Window.partitionBy(group).orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, shard).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, shard).agg(F.sum(value).alias("_sum"))
    offsets = sums.select(group, shard, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_offset"))
    own = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return own.join(offsets, [group, shard]).withColumn("before", F.col("_offset") + F.col("_inside")).drop("_offset", "_inside")


def mix_sources(
    docs: DataFrame, weights=cyclic_weights, share: float = 1.5, most: float = 2.0, block: int = 4096, seed: int = 42,
    key: str = "doc_id", text: str = "text", source: str = "source", row: str | None = None,
) -> Mix:
    """Mix `docs` to `share` times its words, with each source's words in proportion to its weight.

    `weights` gives {source: weight} for the list of sources. No source is taken more than
    `most` times over. Each source's documents are shuffled into a row of words, and the row is
    cut into blocks of `block` words. Multiples of the golden ratio, mapped through the cumulative
    targets, name the source of each slot of the schedule; a source's n-th slot takes its n-th
    block, from the start again after the last. Discrepancy leaves a source a few slots short or
    over: slots beyond its target are dropped, and missing ones follow at the end. So every
    source gives its target to the word.

    Documents of all keys take part, also repeated and null ones; a null source is a source of
    its own. Texts without words are taken 0 times. The order is a hash of key and seed, so reruns
    agree. One row per source passes through the driver. Column `row` holds a number for each
    row of `docs`; without it, rows are numbered here.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"), F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")
    ).checkpoint()
    known = {r.source: (r.n, r.rows) for r in sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()}
    sizes = {s: n for s, (n, _) in known.items()}
    aims = targets(sizes, weights(list(sizes)), share * sum(sizes.values()), most)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    table = [(i, s, sizes[s], aims[s], round(aims[s])) for i, s in enumerate(order)]
    spark = docs.sparkSession
    sources = spark.createDataFrame(table, "number int, source string, source_size long, target double, quota long")
    rows = sized.join(F.broadcast(sources), sized.source.eqNullSafe(sources.source)).drop(sources.source)

    shards = 1 + max((n for _, n in known.values()), default=0) // SHARD
    drawn = F.xxhash64(F.lit(seed), "key", "size")
    tape = _before(
        rows.where("size > 0").withColumn("drawn", drawn).withColumn("shard", F.pmod("drawn", F.lit(shards))), "number", "shard", ["drawn", "key", "row"], "size"
    )
    epochs = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("quota") / F.col("source_size")).cast("int") - 1))
    turns = tape.select("row", "number", "size", "quota", "source_size", "before", F.explode(epochs).alias("epoch"))
    turns = turns.withColumn("at", F.col("before") + F.col("epoch") * F.col("source_size")).where("at < quota")
    turns = turns.withColumn("stop", F.least(F.col("at") + F.col("size"), "quota"))
    parts = turns.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("stop") - 1) / block))))

    pieces = parts.join(schedule(spark, table, block), ["number", "block"]).select(
        "slot", "row", "epoch",
        F.greatest(F.lit(0), F.col("block") * block - F.col("at")).alias("start"),
        (F.least("stop", (F.col("block") + 1) * block) - F.greatest("at", F.col("block") * block)).alias("words"),
    )
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = rows.join(taken, "row", "left").select(
        "row", F.col("key").alias(key), "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return Mix(documents, pieces)


def schedule(spark, sources: list[tuple], block: int) -> DataFrame:
    """(number, block, slot): which block of which source each slot takes.

    `sources` holds (number, name, size, target, quota of words).
    """
    needs = [(number, -(-quota // block)) for number, _, _, _, quota in sources]
    slots, total = sum(n for _, n in needs), sum(s[3] for s in sources) or 1
    edges, at = [], 0.0
    for s in sources[:-1]:
        at += s[3] / total
        edges.append(at)
    point = F.col("slot") * F.lit(GOLDEN) % 1.0
    number = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("point"))) if edges else F.lit(0)
    named = spark.range(slots).select(F.col("id").alias("slot"), F.lit(1).alias("one")).withColumn("point", point)
    named = named.withColumn("number", number).withColumn("shard", F.floor(F.col("slot") / SHARD))
    ranked = _before(named, "number", "shard", ["slot"], "one").select("number", F.col("before").alias("block"), "slot")
    need = F.broadcast(spark.createDataFrame(needs or [(0, 0)], "number int, blocks long"))
    reached = ranked.groupBy("number").agg(F.count("*").alias("have"))
    short = need.join(reached, "number", "left").withColumn("have", F.coalesce("have", F.lit(0))).where("have < blocks")
    late = short.select("number", F.explode(F.sequence("have", F.col("blocks") - 1)).alias("block"))
    late = late.withColumn("slot", F.lit(slots) + F.col("block") * len(sources) + F.col("number"))
    return ranked.join(need, "number").where("block < blocks").select("number", "block", "slot").union(late.select("number", "block", "slot"))


def _cut(text: Column, start: Column, words: Column) -> Column:
    """Some words of a text with what lies between them."""

    def of_rows(texts: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for text, start, count in zip(rows_as_text(texts), starts.to_pylist(), counts.to_pylist()):
            ends = [m.span() for m in islice(re.finditer(r"[^\x20\x09-\x0D]+", text), start, start + count)]
            out.append(text[ends[0][0] : ends[-1][1]] if ends else "")
        return pa.array(out, pa.string())

    of_rows.__annotations__ = {"texts": pa.Array, "starts": pa.Array, "counts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "string")(text, start, words)


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix as documents: every row of `docs` as many times as it is taken, with its columns and `slot`.

    `slot` is the place in the schedule where the copy starts (an existing column is replaced). The
    last document that a source gives is cut to the words that are taken of it. `options` are those of `mix_sources`.
    `docs` is read once and kept, with numbered rows, under `spark.checkpoint.dir`.
    """
    numbered = numbered_rows(docs, "mix")
    pieces = mix_sources(numbered, text=text, row="_row", **options).pieces
    copies = pieces.groupBy(F.col("row").alias("_row"), "epoch").agg(
        F.min("slot").alias("_slot"), F.min("start").alias("_start"), F.sum("words").alias("_words")
    )
    rows = numbered.join(copies.drop("epoch"), "_row")
    size = word_count(F.col(text))
    whole = rows.where(F.col("_words") == size)
    part = rows.where(F.col("_words") < size).withColumn(text, _cut(F.col(text), F.col("_start"), F.col("_words")))
    return whole.union(part).withColumn("slot", F.col("_slot")).drop("_row", "_slot", "_start", "_words")
