"""Sparse matrix and vector algebra over long-form tables.

A matrix is a DataFrame (i, j, v); absent cells are zero. A set of sparse vectors
is (id, dim, w). Products are equi-joins on the shared index followed by a grouped
sum, so Catalyst plans them as a shuffle (or broadcast) join with a partial
aggregate on the map side; nothing is densified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def summed_cells(m: DataFrame, i: str = "i", j: str = "j", v: str = "v") -> DataFrame:
    """One row per coordinate: repeated coordinates add up, null values are dropped."""
    return m.where(F.col(v).isNotNull()).groupBy(i, j).agg(F.sum(v).alias(v))


def transpose(m: DataFrame) -> DataFrame:
    """Swap rows and columns of a matrix (i, j, v)."""
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def matmul(a: DataFrame, b: DataFrame, broadcast_right: bool = False) -> DataFrame:
    """C = A·B for matrices (i, j, v), coordinates already summed.

    Only inner indices present on both sides contribute; a cell whose sum is zero is
    kept. Integer overflow raises under ANSI mode rather than wrapping. Adaptive
    execution turns the join into a broadcast when B's measured size is small, and
    splits a hot inner index otherwise; `broadcast_right` forces the broadcast when
    the caller knows B is bounded.
    """
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("av"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("bv"))
    if broadcast_right:
        right = F.broadcast(right)
    return left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("v"))


def gram(m: DataFrame) -> DataFrame:
    """G = MᵀM as (p, q, v): both orders of every column pair sharing a row."""
    left = m.select("i", F.col("j").alias("p"), F.col("v").alias("x"))
    right = m.select("i", F.col("j").alias("q"), F.col("v").alias("y"))
    return left.join(right, "i").groupBy("p", "q").agg(F.sum(F.col("x") * F.col("y")).alias("v"))


# ---- sparse vectors (id, dim, w) -----------------------------------------------------


def vector_sum(vectors: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """Sum the vectors of each group; `groups` maps id -> by. Exact zero sums are dropped."""
    return (
        vectors.join(groups.select("id", by), "id")
        .groupBy(by, "dim")
        .agg(F.sum("w").alias("w"))
        .where(F.col("w") != 0)
    )


def vector_divide(vectors: DataFrame, divisors: DataFrame, by: str, n: str = "n") -> DataFrame:
    """Divide each vector keyed by `by` by its own scalar `n`."""
    return vectors.join(divisors.select(by, n), by).withColumn("w", F.col("w") / F.col(n)).drop(n)


def l2_normalize(vectors: DataFrame, key: str = "id") -> DataFrame:
    """Scale each vector to unit length; zero entries are dropped and zero vectors vanish."""
    nz = vectors.where(F.col("w") != 0)
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
    return nz.withColumn("w", F.col("w") / norm)


def norms(vectors: DataFrame, key: str = "id") -> DataFrame:
    """Euclidean norm of each vector as (key, norm)."""
    return vectors.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))


def dot_products(x: DataFrame, y: DataFrame, x_key: str = "a", y_key: str = "b") -> DataFrame:
    """Dot product of every x and y vector sharing at least one dimension."""
    left = x.select(F.col("id").alias(x_key), "dim", F.col("w").alias("xw"))
    right = y.select(F.col("id").alias(y_key), "dim", F.col("w").alias("yw"))
    return left.join(right, "dim").groupBy(x_key, y_key).agg(F.sum(F.col("xw") * F.col("yw")).alias("dot"))


def cosine_similarity(x: DataFrame, y: DataFrame) -> DataFrame:
    """Cosine (a, b, score) of every pair of x and y vectors that share a dimension."""
    dots = dot_products(x, y)
    nx = norms(x).select(F.col("id").alias("a"), F.col("norm").alias("na"))
    ny = norms(y).select(F.col("id").alias("b"), F.col("norm").alias("nb"))
    return dots.join(nx, "a").join(ny, "b").select(
        "a", "b", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("score")
    )


def euclidean_distance(x: DataFrame, y: DataFrame, key: str = "id") -> DataFrame:
    """Distance between the x and y vectors that share a key; a missing entry is 0."""
    joined = x.select(key, "dim", F.col("w").alias("xw")).join(
        y.select(key, "dim", F.col("w").alias("yw")), [key, "dim"], "full"
    )
    diff = F.coalesce(F.col("xw"), F.lit(0.0)) - F.coalesce(F.col("yw"), F.lit(0.0))
    return joined.groupBy(key).agg(F.sqrt(F.sum(diff * diff)).alias("distance"))


def row_pairs(cells: DataFrame, row: str, col: str, val: str, block_size: int = 4000) -> DataFrame:
    """(a, b, x, y) for every two entries (a, x), (b, y) of one row with a < b.

    This is the inner join of RᵀR without its hot-row problem. A row with n entries
    is cut into B = ceil(n / block_size) hash blocks. Entries of block i meet those
    of block j (i <= j) in cell (row, i, j): the left side is block i copied to
    cells (i, j >= i), the right side block j copied to cells (i <= j, j). No task
    sees more than block_size² entry pairs, however many entries one row holds. Only rows
    above one block are looked up by size; there are few, so adaptive execution broadcasts them.
    """
    sizes = cells.groupBy(row).agg(F.ceil(F.count("*") / F.lit(block_size)).cast("int").alias("_many")).where("_many > 1")
    counted = cells.select(row, col, val).join(sizes, row, "left")
    tagged = counted.withColumn("_nb", F.coalesce("_many", F.lit(1))).drop("_many").withColumn(
        "_blk", F.pmod(F.xxhash64(col), F.col("_nb")).cast("int")
    )
    left = tagged.select(
        F.col(row).alias("_r"), F.col("_blk").alias("_lo"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_hi"),
        F.col(col).alias("_a"), F.col(val).alias("_x"),
    )
    right = tagged.select(
        F.col(row).alias("_r"), F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_lo"),
        F.col("_blk").alias("_hi"), F.col(col).alias("_b"), F.col(val).alias("_y"),
    )
    joined = left.join(right, ["_r", "_lo", "_hi"]).where(
        (F.col("_lo") != F.col("_hi")) | (F.col("_a") < F.col("_b"))
    ).where(F.col("_a") != F.col("_b"))
    swap = F.col("_a") > F.col("_b")
    return joined.select(
        F.when(swap, F.col("_b")).otherwise(F.col("_a")).alias("a"),
        F.when(swap, F.col("_a")).otherwise(F.col("_b")).alias("b"),
        F.when(swap, F.col("_y")).otherwise(F.col("_x")).alias("x"),
        F.when(swap, F.col("_x")).otherwise(F.col("_y")).alias("y"),
    )
