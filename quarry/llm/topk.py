"""Exact top-k search by inner product: three phases with one uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir

#: Queries whose vectors are sent to every task at a time.
QUERIES = 4096
#: Cells of partial scores that a task holds at a time.
CELLS = 2_000_000
EXACT = 2.0**53


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column, cut or filled with zeros to `width`."""
    flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lists), width), np.int64)
    starts = np.cumsum(sizes) - sizes
    for row, (at, size) in enumerate(zip(starts, np.minimum(sizes, width))):
        out[row, :size] = flat[at : at + size]
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right.T, exact: in floats while they hold every sum, else in integers."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < EXACT:
        return left.astype(float) @ right.astype(float).T
    return left @ right.T


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """(first_id, ids, vector): each distinct vector with the `most` smallest ids that hold it."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = vectors.select("id", "vector").withColumn("place", place).where(F.col("place") <= most)
    return few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).select(F.col("ids")[0].alias("first_id"), "ids", "vector")


def top_k(queries: DataFrame, vectors: DataFrame, k: int, slices: int = 2, listed: int = 16) -> DataFrame:
    """(query_id, rank, id, score): the `k` rows of `vectors` with the highest inner product for each query.

    Both tables have columns id (64-bit) and vector (integers). A query's own id is left out,
    ties go to the smaller id, and a query with fewer candidates gets them all. Shorter vectors
    count as filled with zeros. Rows with a null id or vector, or a null inside, take no part, and
    rows that repeat an id and its vector count once.

    Every vector is cut into `slices`, so that a score is the sum of one partial score from each
    slice. First, each slice gives its `listed` best partial scores of a query; scored in
    full, these candidates name a cutoff that the k-th result can't fall below. Then each slice
    gives all partial scores of at least the cutoff divided by the number of slices: a vector
    below that in every slice is out. Last, only those candidates are scored in full that could
    still reach the best cutoff known by then. Equal vectors are searched once.

    All vectors are read in blocks for at most QUERIES distinct queries at a time, which bounds
    what a task gets; no step keeps the pairs.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    clean = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    as_long = F.col("vector").cast("array<long>").alias("vector")
    vectors = vectors.where(clean).select("id", as_long).distinct()
    queries = queries.where(clean).select("id", as_long).distinct()
    classes = distinct_vectors(vectors, k + 1).checkpoint()
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 0
    asked = distinct_vectors(queries, 1).select(F.col("first_id").alias("query"), "vector").checkpoint()
    edges = np.linspace(0, width, slices + 1).round().astype(int).tolist()
    count = asked.count()
    blocks = -(-count // QUERIES)
    numbered = asked.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(max(1, blocks))))
    found = None
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).select("query", "vector").toArrow().combine_chunks()
        names = rows.column("query").to_numpy()
        wanted = matrix(rows.column("vector").combine_chunks(), width)
        best = _best_classes(classes, names, wanted, edges, k + 1, listed)
        found = best if found is None else found.union(best)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")

    items = found.join(classes.select("first_id", "ids"), "first_id").select("query", F.explode("ids").alias("id"), "score")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    items = items.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    lists = items.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("items"))
    same = queries.withColumnRenamed("id", "query_id").join(asked, "vector").select("query_id", "query")
    own = same.join(lists, "query").select(
        "query_id", F.posexplode(F.slice(F.filter("items", lambda x: x.id != F.col("query_id")), 1, k)).alias("at", "item")
    )
    return own.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("item.id").alias("id"), F.col("item.score").alias("score"))


def _best_classes(classes: DataFrame, names: np.ndarray, wanted: np.ndarray, edges: list[int], k: int, listed: int) -> DataFrame:
    """(query, first_id, score): the k best distinct vectors for each of some queries."""
    slices = len(edges) - 1

    def partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(slice, ids, partial scores by query) of some vectors at a time."""
        for batch in batches:
            rows = max(1, CELLS // max(1, len(names)))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                content, ids = matrix(part.column(1), wanted.shape[1]), part.column(0).to_numpy()
                for s, (a, b) in enumerate(zip(edges, edges[1:])):
                    yield s, ids, _products(wanted[:, a:b], content[:, a:b])

    def entries(s: int, ids: np.ndarray, scores: np.ndarray, rows: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(rows.astype(np.int32)), pa.array(np.full(len(rows), s, np.int32)), pa.array(ids[places]), pa.array(scores[rows, places].astype(np.int64))],
            ["q", "slice", "first_id", "part"],
        )

    def local_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for s, ids, scores in partial_scores(batches):
            all_ids = np.broadcast_to(ids, scores.shape)
            if s in best:
                all_ids, scores = np.concatenate([best[s][0], all_ids], axis=1), np.concatenate([best[s][1], scores], axis=1)
            if scores.shape[1] > listed:
                top = np.argpartition(scores, -listed, axis=1)[:, -listed:]
                all_ids, scores = np.take_along_axis(all_ids, top, axis=1), np.take_along_axis(scores, top, axis=1)
            best[s] = all_ids, scores
        for s, (ids, scores) in best.items():
            rows = np.repeat(np.arange(len(names)), scores.shape[1]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.full(len(rows), s, np.int32)), pa.array(ids.ravel()), pa.array(scores.ravel().astype(np.int64))],
                ["q", "slice", "first_id", "part"],
            )

    def in_full(q: Column, vector: Column) -> Column:
        def of_rows(numbers: pa.Array, vectors: pa.Array) -> pa.Array:
            return pa.array(np.einsum("ij,ij->i", wanted[numbers.to_numpy()], matrix(vectors, wanted.shape[1])))

        of_rows.__annotations__ = {"numbers": pa.Array, "vectors": pa.Array, "return": pa.Array}
        return F.arrow_udf(of_rows, "long")(q, vector)

    def resolved(pairs: DataFrame) -> DataFrame:
        return pairs.join(classes.select("first_id", "vector"), "first_id").select("q", "first_id", in_full(F.col("q"), F.col("vector")).alias("score"))

    schema, vectors = "q int, slice int, first_id long, part long", classes.select("first_id", "vector")
    place = F.row_number().over(Window.partitionBy("q", "slice").orderBy(F.desc("part"), "first_id"))
    lists = vectors.mapInArrow(local_lists, schema).withColumn("place", place).where(F.col("place") <= listed)
    first = resolved(lists.select("q", "first_id").distinct())
    cutoff = _kth(first, k, len(names))

    least = cutoff / slices

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s, ids, scores in partial_scores(batches):
            yield entries(s, ids, scores, *np.nonzero(scores >= least[:, None]))

    seen = vectors.mapInArrow(sufficient, schema).groupBy("q", "first_id").agg(F.sum("part").alias("sum"), F.count("*").alias("parts")).checkpoint()
    better = np.maximum(cutoff, _kth(seen.where(F.col("parts") == slices).select("q", "first_id", F.col("sum").alias("score")), k, len(names)))

    def reachable(q: Column, known: Column, parts: Column) -> Column:
        def of_rows(numbers: pa.Array, sums: pa.Array, counts: pa.Array) -> pa.Array:
            at = numbers.to_numpy()
            unseen = slices - counts.to_numpy()
            return pa.array(sums.to_numpy() + np.where(unseen > 0, unseen * np.where(unseen > 0, least[at], 0), 0) >= better[at])

        of_rows.__annotations__ = {"numbers": pa.Array, "sums": pa.Array, "counts": pa.Array, "return": pa.Array}
        return F.arrow_udf(of_rows, "boolean")(q, known, parts)

    rest = seen.where(reachable(F.col("q"), F.col("sum"), F.col("parts")))
    whole = rest.where(F.col("parts") == slices).select("q", "first_id", F.col("sum").alias("score"))
    scored = whole.union(resolved(rest.where(F.col("parts") < slices).select("q", "first_id")))
    order = Window.partitionBy("q").orderBy(F.desc("score"), "first_id")
    best = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    name = F.broadcast(classes.sparkSession.createDataFrame(list(enumerate(names.tolist())), "q int, query long"))
    return best.join(name, "q").select("query", "first_id", "score").checkpoint()


def _kth(scores: DataFrame, k: int, queries: int) -> np.ndarray:
    """Each query's k-th highest score, or minus infinity if it has fewer."""
    place = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score")))
    rows = scores.withColumn("place", place).where(F.col("place") == k).select("q", "score").collect()
    out = np.full(queries, -np.inf)
    for q, score in rows:
        out[q] = score
    return out
