"""Documents whose word n-grams overlap nearly whole, joined by prefixes of their rarest n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.stored import stored
from quarry.llm.texts import letter_codes, pieces, words
from quarry.session import run_folder

#: White space that parts words: space, and tab to carriage return.
CODES = letter_codes(b" \t\n\v\f\r")
#: One in so many n-grams is counted at first, and stands before all others in every document's order.
COUNTED = 4
#: How many n-grams two documents may be asked to share.
MATCHES = (1, 2, 4, 8, 16)
#: Work of comparing two whole sets, as a multiple of that of meeting in a list.
COMPARE = 64
#: Members of a list that all its members are compared with first.
LEADERS = 16
#: Sets whose 64-bit prints are sent to every task at most, which takes 32 MB; more are joined by a shuffle.
BROADCAST = 4_000_000
#: Members of a list that meet in one task at most; longer lists are dealt to several.
CELL = 2048


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(sizes, prints, hashes) of the sets of n-grams of consecutive rows, some at a time.

    Words have A-Z in lower case. A row with fewer than `n` words has one n-gram of them all, and one without
    words has none. The hashes of a row are distinct and ascending, and its print is a hash of its set.
    """
    for content, offsets in pieces(texts):
        starts, _, hashes = words(content, offsets, CODES)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        counts = np.bincount(rows, minlength=len(offsets) - 1)
        first = np.cumsum(counts) - counts
        grams = np.zeros(len(hashes), np.uint64)
        left = counts[rows] - (np.arange(len(rows)) - first[rows])
        for k in range(n):
            there = np.flatnonzero(left > k)
            grams[there] = _mixed(grams[there] + hashes[there + k] + np.uint64(k + 1))
        kept = (left >= n) | ((left == counts[rows]) & (counts[rows] < n))
        rows, grams = rows[kept], grams[kept]
        order = np.lexsort((grams, rows))
        rows, grams = rows[order], grams[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
        rows, grams = rows[new], grams[new]
        sizes = np.bincount(rows, minlength=len(offsets) - 1)
        sums = np.r_[np.zeros(1, np.uint64), np.cumsum(_mixed(grams + np.uint64(1)))]
        ends = np.cumsum(sizes)
        yield sizes, _mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), grams


def ngram_set(text: Column, n: int = 3) -> Column:
    """(size, print) of a text's set of n-grams; equal sets have equal prints."""

    def of_rows(texts: pa.Array) -> pa.Array:
        found = [(sizes, prints) for sizes, prints, _ in ngram_sets(texts, n)]
        sizes, prints = (np.concatenate([x[k] for x in found]) if found else np.zeros(0, int) for k in (0, 1))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(prints.astype(np.uint64).view(np.int64))], ["size", "print"])

    of_rows.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "size long, print long")(text)


def _short(size: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set of `size` can lack in another that is similar enough, plus one."""
    return size - -(-percent * size // 100) + 1


def _candidates(batches: Iterable[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(gram, print, size, counted, place) of those n-grams that a prefix may take. A task gives equal sets once.

    A document's order has counted n-grams first, and then the others by their hash. Counted ones come whole, with
    place 0, and of the others only as many as a prefix may need.
    """
    seen: set[int] = set()
    for batch in batches:
        for sizes, prints, grams in ngram_sets(batch.column(0), n):
            new = []
            for size, mark in zip(sizes.tolist(), prints.tolist()):
                new.append(size > 0 and mark not in seen)
                seen.add(mark)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            counted = grams % np.uint64(COUNTED) == 0
            n_counted = np.bincount(rows[counted], minlength=len(sizes))
            others = np.cumsum(~counted)
            before = np.r_[0, others][np.cumsum(sizes) - sizes]
            place = np.where(counted, 0, n_counted[rows] + others - before[rows])
            kept = np.array(new, bool)[rows] & (place < (_short(sizes, percent) + MATCHES[-1])[rows])
            arrays = grams.view(np.int64), prints.view(np.int64)[rows], sizes[rows], n_counted[rows], place
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in arrays], ["gram", "print", "size", "counted", "place"])


def _sets(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """(print, grams) per distinct set that a task meets."""
    seen: set[int] = set()
    for batch in batches:
        for sizes, prints, grams in ngram_sets(batch.column(0), n):
            ends = np.cumsum(sizes)
            for size, end, mark in zip(sizes.tolist(), ends.tolist(), prints.tolist()):
                if size and mark not in seen:
                    seen.add(mark)
                    values = pa.array([grams[end - size : end].view(np.int64)], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(np.array([mark], np.uint64).view(np.int64)), values], ["print", "grams"])


def _prefixes(found: DataFrame, percent: int) -> DataFrame:
    """(gram, print, size, alone, matches) for each n-gram in the prefix of each set, if other sets have it too.

    Two sets x and y that overlap in `percent` of their union share at least m n-grams among the first
    |x| - ceil(percent * |x|) + m of x and as many of y, in any order common to all. Rare n-grams come first here, so
    that most sets meet no other. `matches` is m. It is chosen for each set: a longer prefix meets more
    other sets, but fewer of them m times, and only these are compared. `alone` n-grams of a set are in no other.
    `found` is as `_candidates` gives it.
    """
    uses = found.groupBy("gram").agg(F.count("*").alias("uses"), F.min("print").alias("low"), F.max("print").alias("high"))
    uses = uses.where("low < high").select("gram", "uses")
    shared = found.join(uses, "gram").groupBy("gram", "print").agg(*(F.min(c).alias(c) for c in ("size", "counted", "place", "uses")))
    own = Window.partitionBy("print")
    order = own.orderBy(F.col("place") > 0, F.when(F.col("place") == 0, F.col("uses")), "place", "gram")
    shared = shared.withColumn("alone", F.col("counted") - F.count_if(F.col("place") == 0).over(own))
    shared = shared.withColumn("place", F.when(F.col("place") == 0, F.col("alone") + F.row_number().over(order)).otherwise(F.col("place")))
    needed = F.ceil(F.col("size") * percent / F.lit(100.0))
    short = F.col("size") - needed + 1

    def work(matches: int) -> Column:
        met = F.sum(F.when(F.col("place") < short + matches, F.col("uses") - 1).otherwise(0)).over(own)
        return F.when(F.lit(matches) <= needed, F.struct((met * (1 + COMPARE / matches)).alias("work"), F.lit(matches).alias("matches")))

    shared = shared.withColumn("matches", F.array_min(F.array_compact(F.array(*(work(m) for m in MATCHES)))).matches)
    return shared.where(F.col("place") < short + F.col("matches")).select("gram", "print", "size", "alone", "matches")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose sets overlap enough."""
    one, other = (sets.select(F.col("print").alias(c), F.col("grams").alias(f"{c}_grams")) for c in "ab")
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    union = F.size("a_grams") + F.size("b_grams") - both
    return pairs.join(one, "a").join(other, "b").where(100 * both >= percent * union).select("a", "b")


def similar_sets(docs: DataFrame, n: int = 3, percent: int = 90, text: str = "text") -> DataFrame:
    """(node, component) of the prints of distinct n-gram sets that are linked to others, directly or over several links.

    Two sets are linked if they share `percent` of their union. Prefixes are taken twice. The first time, one in
    `COUNTED` n-grams is counted, which leaves out most sets for a fraction of the work. The sets that are left
    are then ordered by all their n-grams. Every link counts, but not every pair is compared: first the members of a list of sets with a common n-gram are compared with a few of them. What
    is linked by then needs no more comparison, so a large group of near copies costs about its size, not its square.
    """
    folder = run_folder(docs.sparkSession, "ngram-join")
    columns = "gram long, print long, size long, counted long, place long"
    first = docs.select(text).mapInArrow(partial(_candidates, n=n, percent=percent), columns)
    first = stored(_prefixes(first, percent), f"{folder}/first")
    needed = first.join(first.groupBy("gram").count().where("count > 1"), "gram", "left_semi").select("print").distinct()
    needed = stored(needed, f"{folder}/needed")
    needed = F.broadcast(needed) if needed.count() <= BROADCAST else needed
    sets = docs.select(text).mapInArrow(partial(_sets, n=n), "print long, grams array<long>")
    sets = stored(sets.join(needed, "print", "left_semi").dropDuplicates(["print"]), f"{folder}/sets")

    size = F.size("grams").cast("long")
    grams = sets.select(F.explode("grams").alias("gram"), "print", size.alias("size"), size.alias("counted"), F.lit(0).cast("long").alias("place"))
    lists = stored(_prefixes(grams, percent), f"{folder}/lists")
    rank = F.row_number().over(Window.partitionBy("gram").orderBy(F.xxhash64("print")))
    ranked = lists.withColumn("rank", rank)
    tried = stored(_met(ranked, ranked.where(F.col("rank") <= LEADERS), "x.rank > y.rank", ["gram"], percent, whole=False), f"{folder}/tried")
    links = stored(_similar(tried, sets, percent), f"{folder}/links")
    groups = stored(connected_components(links), f"{folder}/groups")

    marked = lists.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    open_lists = marked.groupBy("gram").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_lists = open_lists.where("low < high").select("gram", F.ceil(F.col("members") / CELL).cast("int").alias("parts"))
    dealt = marked.join(open_lists, "gram").withColumn("own", F.pmod(F.xxhash64("print"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    apart = "x.print < y.print and x.component != y.component and (x.own != y.own or x.low = x.high)"
    rest = _met(dealt, dealt, apart, ["gram", "low", "high"], percent).join(tried, ["a", "b"], "left_anti")
    return connected_components(links.union(_similar(stored(rest, f"{folder}/rest"), sets, percent)))


def _met(members: DataFrame, others: DataFrame, condition: str, together: list[str], percent: int, whole: bool = True) -> DataFrame:
    """Pairs (a, b) of sets that share as many n-grams of their prefixes as both ask for.

    If `members` or `others` aren't `whole` lists, not all that two sets share is seen, and one n-gram is enough.
    Sets that can't overlap enough, as too many n-grams of either are in no other set, don't meet.
    """
    x, y = members.alias("x"), others.alias("y")
    meet = F.expr(" and ".join(f"x.{c} = y.{c}" for c in together)) & F.expr(condition)
    most = F.least(F.col("x.size") - F.col("x.alone"), F.col("y.size") - F.col("y.alone"))
    alike = most * 100 >= (F.col("x.size") + F.col("y.size") - most) * percent
    pairs = x.join(y, meet & alike).groupBy(F.least("x.print", "y.print").alias("a"), F.greatest("x.print", "y.print").alias("b"))
    return pairs.agg(F.count("*").alias("met"), F.min(F.least("x.matches", "y.matches")).alias("asked")).where("met >= asked" if whole else "met > 0").select("a", "b")


def near_copies(docs: DataFrame, n: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) per row of `docs`.

    A row's set holds its distinct n-grams of words, and all its words as one if they are fewer. Two rows are linked if the
    intersection of their sets is at least `percent` of the union, and `component_id` is the smallest key reachable
    over links, the row's own included. Rows without words, and null texts, have empty sets and no links. Rows
    that repeat a key are kept, and a null key gets the smallest key of its group. No rows give no rows.
    N-grams are compared by 64-bit hashes.
    """
    folder = run_folder(docs.sparkSession, "near-copies")
    rows = docs.select(F.col(key).alias("key"), ngram_set(F.col(text), n).alias("set")).select("key", "set.size", "set.print")
    rows = stored(rows.withColumn("print", F.when(F.col("size") > 0, F.col("print"))), f"{folder}/rows")
    classes = rows.where("print is not null").groupBy("print").agg(F.min("key").alias("first"))
    grouped = classes.join(similar_sets(docs, n, percent, text).withColumnRenamed("node", "print"), "print", "left")
    grouped = stored(grouped.withColumn("component", F.coalesce("component", "print")), f"{folder}/classes")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("print", "component_id"), f"{folder}/named")
    return rows.join(named, "print", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )
