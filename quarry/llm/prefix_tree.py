"""Conversations as a tree of shared beginnings, found by digests of whole blocks of turns first."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.session import run_folder

#: A node is a sequence of turns: their number and two 64-bit digests of them.
NODE = ["depth", "p", "q"]


def turn_digests(turns: DataFrame, block: int) -> DataFrame:
    """(conv_id, depth, p, q, sizes, last) per turn: digests of the conversation up to it.

    `sizes` holds the bytes of this turn's text and of those before it in its block. Turns are numbered from 1 by
    `turn`, nulls first. Turns that tie are put in the order of their digests. The digest
    of a sequence is the exclusive or of digests of each turn with its number, so a window adds it up row by row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.xxhash64(F.lit(seed), role, text).alias(c) for seed, c in enumerate("pq")),
        F.octet_length(text).cast("long").alias("size"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "p", "q")
    told = told.withColumn("depth", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return told.select(
        "conv_id", "depth", *(F.bit_xor(F.xxhash64(c, "depth")).over(so_far).alias(c) for c in "pq"),
        F.slice(F.collect_list("size").over(order.rowsBetween(1 - block, 0)), -_in_block(block), _in_block(block)).alias("sizes"),
        F.lead("depth").over(order).isNull().alias("last"),
    )


def _in_block(block: int) -> Column:
    """A turn's number within its block, from 1."""
    return (F.col("depth") - 1) % block + 1


def _members(rows: DataFrame) -> DataFrame:
    """Per node: its conversations, the smallest of them, and how many end there."""
    return rows.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), F.sum(F.col("last").cast("long")).alias("ended")
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """The tree of all beginnings that the conversations in `turns` (conv_id, turn, role, text) have.

    A node stands for a distinct sequence of first turns, down from the empty one at depth 0. Its members are the
    conversations that start with it. Per node: conv_id (smallest member), depth, parent_conv_id (the parent's
    conv_id, null for the root), n_convs (members), n_children, n_leaves (childless nodes in its subtree, itself
    included), saved_tokens (bytes of text that needn't be stored or computed again if each node of the subtree is kept once),
    ends_sha256 (digest of the members that end here, as ascending decimal numbers with commas between).

    `conversations` (conv_id) also names those without turns. Null roles and texts count as empty,
    and repeated rows are turns of their own. Rows without a conv_id are left out. No conversations give no rows.

    Conversations are grouped by digests at the end of every `block` turns. Where all members of a
    node share the next block, nothing branches off inside it, and its nodes follow from its end. Only the
    other blocks are grouped turn by turn. Every figure of a node is a sum over its members, which
    Spark adds up before it shuffles, so a beginning that most conversations share is no burden.
    """
    folder = run_folder(turns.sparkSession, "prefix-tree")
    digests = turn_digests(turns, block)
    starts = digests.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        others = conversations.where("conv_id is not null").select("conv_id").distinct().join(starts, "conv_id", "left_anti")
        starts = starts.union(others.withColumn("last", F.lit(True)))
    nothing = F.lit(0).cast("long")
    roots = starts.select("conv_id", F.lit(0).alias("depth"), nothing.alias("p"), nothing.alias("q"), F.array(nothing).alias("sizes"), "last")
    digests = stored(digests.union(roots).withColumn("block", F.ceil(F.col("depth") / block)), f"{folder}/turns")

    path = Window.partitionBy("conv_id").orderBy("depth")
    full = F.col("depth") % block == 0
    ends = digests.where(full | F.col("last"))
    ends = ends.join(stored(_members(ends), f"{folder}/blocks"), NODE)
    whole = F.coalesce(F.col("n_convs") == F.lag("n_convs").over(path), F.lit(False))
    ends = stored(ends.withColumn("whole", whole), f"{folder}/ends")
    split = ends.where("not whole").select("conv_id", "block")
    inside = stored(digests.where(~full).join(split, ["conv_id", "block"]), f"{folder}/inside")
    inside = inside.join(stored(_members(inside), f"{folder}/branches"), NODE).withColumn("whole", F.lit(False))

    own = F.col("first") == F.col("conv_id")
    size = F.element_at("sizes", -1)
    covered = F.when(F.col("whole"), _total(F.col("sizes"))).otherwise(size)
    rows = ends.where(full | F.col("whole")).unionByName(inside).select(
        *NODE, "first", "n_convs", "whole", "sizes", own.alias("own"), F.lag("first").over(path).alias("above"),
        F.coalesce(F.lead(own).over(path), F.lit(False)).cast("long").alias("child"),
        F.max(own & F.col("last") & (F.col("ended") == F.col("n_convs"))).over(Window.partitionBy("conv_id")).cast("long").alias("leaf"),
        F.when(own, (F.col("n_convs") - 1) * size).otherwise(0).alias("saved"),
        F.sum(F.when(own, (F.col("n_convs") - 1) * covered)).over(path.rowsBetween(1, Window.unboundedFollowing)).alias("saved_below"),
    )
    nodes = rows.groupBy(*NODE).agg(
        F.min("first").alias("conv_id"), F.min("n_convs").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.first(F.when(F.col("own"), F.struct("above", "whole", "sizes")), ignorenulls=True).alias("block"),
    )
    nodes = nodes.join(_ends(digests.where("last")), NODE, "left")
    return nodes.select(F.explode(_nodes_of_block()).alias("node")).select("node.*")


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda n, x: n + x)


def _nodes_of_block() -> Column:
    """A node and, if all members of the node above share its block, those that lead to it inside the block."""
    length = F.when(F.col("block.whole"), F.size("block.sizes")).otherwise(1)

    def node(place: Column) -> Column:
        end = place == length
        return F.struct(
            "conv_id", (F.col("depth") - length + place).cast("long").alias("depth"),
            F.when(place == 1, F.col("block.above")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
            F.when(end, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
            F.when(end, F.col("saved_tokens"))
            .otherwise(F.col("saved_tokens") + (F.col("n_convs") - 1) * _total(F.slice("block.sizes", place, length - place)))
            .alias("saved_tokens"),
            F.coalesce(F.when(end, F.col("ends_sha256")), F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )

    return F.transform(F.sequence(F.lit(1), length), node)


def _ends(last: DataFrame) -> DataFrame:
    """(depth, p, q, ends_sha256) for each node at which conversations end.

    SHA-256 reads one id after the other, so a task gets all ids of a node, but holds one batch of them at a time.
    """
    rows = last.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return rows.mapInArrow(_digests_of_runs, "depth int, p long, q long, ends_sha256 string")


def _digests_of_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest, done = None, None, []

    def taken() -> pa.RecordBatch:
        arrays = [pa.array(x, kind) for x, kind in zip(zip(*done), (pa.int32(), pa.int64(), pa.int64(), pa.string()))]
        done.clear()
        return pa.RecordBatch.from_arrays(arrays, [*NODE, "ends_sha256"])

    for batch in batches:
        for *at, conversation in zip(*(c.to_pylist() for c in batch.columns)):
            if at != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(b"%d" % conversation)
            else:
                digest.update(b",%d" % conversation)
        if done:
            yield taken()
    if node:
        done.append((*node, digest.hexdigest()))
        yield taken()
