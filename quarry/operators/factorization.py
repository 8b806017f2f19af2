"""Matrix factorisation of a sparse rating matrix (r, c, v): UV decomposition and ALS.

Factors are (id, f array<double>) tables, one for rows (P) and one for columns (Q);
a prediction is P[r]·Q[c]. Neither method densifies the matrix.

UV decomposition (cyclic coordinate descent over rated cells only): with Q fixed,
the rows of P are independent. Per row r the sweep needs only G = Σ q qᵀ and
b = Σ v q over the row's rated cells, so one grouped aggregate replaces the
per-cell loop; the f coordinates are then updated in order, each using the ones
already updated: p[s] = (b[s] - Σ_{t≠s} G[s,t] p[t]) / G[s,s]. A zero denominator
keeps the old value.

ALS with gaps as zeros: every row solves (QᵀQ + λ·n·I) x = Qᵀ R[r,:], n being the
number of columns. QᵀQ is one f×f aggregate shared by all rows, inverted on the
driver; Qᵀ R[r,:] sums over rated cells only since gaps add nothing. The dense
squared error is Σ_rated (v² − 2·v·pred) + Σ_{s,t} (PᵀP ∘ QᵀQ)[s,t].

Each iteration's factors are checkpointed, or written under `state_dir` so a
restarted run resumes after the last finished iteration.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import shared_dir
from quarry.sources.state import finished_steps, mark_finished, read_marker


def ones_factors(ids: DataFrame, rank: int) -> DataFrame:
    """All-ones start: (id, f)."""
    return ids.select("id", F.array_repeat(F.lit(1.0), rank).alias("f"))


def _dot(a: Column, b: Column, rank: int) -> Column:
    expr = a[0] * b[0]
    for s in range(1, rank):
        expr = expr + a[s] * b[s]
    return expr


def _sweep_stats(cells: DataFrame, fixed: DataFrame, own: str, other: str, rank: int) -> DataFrame:
    """Per own id: G[s][t] (s <= t) and b[s] over its rated cells."""
    joined = cells.select(F.col(own).alias("id"), F.col(other).alias("_o"), "v").join(
        fixed.select(F.col("id").alias("_o"), F.col("f").alias("q")), "_o"
    )
    aggs = []
    for s in range(rank):
        for t in range(s, rank):
            aggs.append(F.sum(F.col("q")[s] * F.col("q")[t]).alias(f"g{s}{t}"))
        aggs.append(F.sum(F.col("v") * F.col("q")[s]).alias(f"b{s}"))
    return joined.groupBy("id").agg(*aggs)


def uv_update(cells: DataFrame, own_old: DataFrame, fixed: DataFrame, own: str, other: str, rank: int) -> DataFrame:
    """One sweep of one side; ids without rated cells keep their old factors."""
    stats = _sweep_stats(cells, fixed, own, other, rank)
    j = own_old.join(stats, "id", "left")
    p: list[Column] = [F.col("f")[s] for s in range(rank)]

    def g(s: int, t: int) -> Column:
        return F.col(f"g{min(s, t)}{max(s, t)}")

    for s in range(rank):
        num = F.col(f"b{s}")
        for t in range(rank):
            if t != s:
                num = num - g(s, t) * p[t]
        den = g(s, s)
        p[s] = F.when(den.isNotNull() & (den != 0), num / F.when(den != 0, den)).otherwise(p[s])
    return j.select("id", F.array(*p).alias("f"))


def rmse_observed(cells: DataFrame, rows: DataFrame, cols: DataFrame, rank: int, r: str = "r", c: str = "c") -> float:
    """Root mean squared error over the rated cells."""
    pred = predict(cells, rows, cols, rank, r, c)
    return float(pred.agg(F.sqrt(F.avg(F.pow(F.col("v") - F.col("pred"), 2)))).collect()[0][0])


def predict(cells: DataFrame, rows: DataFrame, cols: DataFrame, rank: int, r: str = "r", c: str = "c") -> DataFrame:
    """Cells with pred = P[r]·Q[c]; cells whose row or column lacks factors are dropped."""
    return (
        cells.join(rows.select(F.col("id").alias(r), F.col("f").alias("_p")), r)
        .join(cols.select(F.col("id").alias(c), F.col("f").alias("_q")), c)
        .withColumn("pred", _dot(F.col("_p"), F.col("_q"), rank))
        .drop("_p", "_q")
    )


@dataclass
class Factorization:
    rows: DataFrame
    cols: DataFrame
    trace: list[float] = field(default_factory=list)


def _persist(df: DataFrame, state_dir: str | None, name: str) -> DataFrame:
    if state_dir:
        df.write.parquet(f"{state_dir}/{name}")
        return df.sparkSession.read.parquet(f"{state_dir}/{name}")
    return df.checkpoint()


def _resume(spark, state_dir: str | None, rows: DataFrame, cols: DataFrame) -> tuple[int, DataFrame, DataFrame, list[float]]:
    if not state_dir:
        return 0, rows, cols, []
    done = finished_steps(spark, state_dir, "iter")
    if not done:
        return 0, rows, cols, []
    last = done[-1]
    marks = [read_marker(spark, f"{state_dir}/iter={i}").split() for i in done]
    rows, cols = (spark.read.parquet(f"{state_dir}/iter={last}/{side}-{marks[-1][1]}") for side in ("rows", "cols"))
    return last, rows, cols, [float(err) for err, _ in marks]


def uv_decompose(cells: DataFrame, rank: int = 2, iterations: int = 10, state_dir: str | None = None) -> Factorization:
    """UV decomposition of cells (r, c, v) from all ones; trace holds the RMSE per iteration."""
    spark = cells.sparkSession
    shared_dir(spark)
    cells = cells.select("r", "c", F.col("v").cast("double").alias("v"))
    rows = ones_factors(cells.select(F.col("r").alias("id")).distinct(), rank)
    cols = ones_factors(cells.select(F.col("c").alias("id")).distinct(), rank)
    start, rows, cols, trace = _resume(spark, state_dir, rows, cols)
    run = uuid.uuid4().hex  # what an earlier run left unfinished is never overwritten
    if not state_dir:
        rows, cols = rows.checkpoint(), cols.checkpoint()
    for it in range(start + 1, iterations + 1):
        rows = _persist(uv_update(cells, rows, cols, "r", "c", rank), state_dir, f"iter={it}/rows-{run}")
        cols = _persist(uv_update(cells, cols, rows, "c", "r", rank), state_dir, f"iter={it}/cols-{run}")
        err = rmse_observed(cells, rows, cols, rank)
        trace.append(err)
        if state_dir:
            mark_finished(spark, f"{state_dir}/iter={it}", f"{err!r} {run}")
    return Factorization(rows, cols, trace)


# ---- ALS with gaps as zeros ---------------------------------------------------------


def gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """XᵀX as an f×f array (one aggregate; the result is f×f whatever the data size)."""
    aggs = [F.sum(F.col("f")[s] * F.col("f")[t]).alias(f"g{s}_{t}") for s in range(rank) for t in range(s, rank)]
    row = factors.agg(*aggs).collect()[0]
    g = np.zeros((rank, rank))
    for s in range(rank):
        for t in range(s, rank):
            g[s, t] = g[t, s] = row[f"g{s}_{t}"] or 0.0
    return g


def als_update(cells: DataFrame, ids: DataFrame, fixed: DataFrame, own: str, other: str, rank: int, reg: float, n_other: int) -> DataFrame:
    """Solve (XᵀX + reg·n·I) x = Xᵀ r for every id of `ids` (gaps are zeros)."""
    a = gram_matrix(fixed, rank) + reg * n_other * np.eye(rank)
    inv = np.linalg.inv(a)
    b = cells.select(F.col(own).alias("id"), F.col(other).alias("_o"), "v").join(
        fixed.select(F.col("id").alias("_o"), F.col("f").alias("q")), "_o"
    ).groupBy("id").agg(*[F.sum(F.col("v") * F.col("q")[s]).alias(f"b{s}") for s in range(rank)])
    j = ids.select("id").join(b, "id", "left")
    bs = [F.coalesce(F.col(f"b{s}"), F.lit(0.0)) for s in range(rank)]
    out = []
    for s in range(rank):
        expr = bs[0] * float(inv[s, 0])
        for t in range(1, rank):
            expr = expr + bs[t] * float(inv[s, t])
        out.append(expr)
    return j.select("id", F.array(*out).alias("f"))


def rmse_dense(cells: DataFrame, rows: DataFrame, cols: DataFrame, rank: int, n_rows: int, n_cols: int) -> float:
    """RMSE over all n_rows × n_cols cells with gaps as zeros, without forming the grid."""
    pred = predict(cells, rows, cols, rank)
    rated = pred.agg(F.sum(F.col("v") * F.col("v") - 2 * F.col("v") * F.col("pred"))).collect()[0][0] or 0.0
    cross = float(np.sum(gram_matrix(rows, rank) * gram_matrix(cols, rank)))
    return float(np.sqrt(max(rated + cross, 0.0) / (n_rows * n_cols)))


def als(
    cells: DataFrame, row_ids: DataFrame, col_ids: DataFrame, rank: int = 4, iterations: int = 10,
    reg: float = 0.01, init: str = "ones", seed: int = 0, state_dir: str | None = None,
) -> Factorization:
    """ALS over cells (r, c, v) inside the shape given by the id tables; trace is the dense RMSE."""
    spark = cells.sparkSession
    shared_dir(spark)
    cells = cells.select("r", "c", F.col("v").cast("double").alias("v"))
    n_rows, n_cols = row_ids.count(), col_ids.count()
    if init == "ones":
        cols = ones_factors(col_ids, rank)
    else:
        cols = col_ids.select(
            "id",
            F.array(*[
                (F.abs(F.xxhash64(F.lit(seed), F.col("id"), F.lit(s))) % 1000003) / 1000003.0 for s in range(rank)
            ]).alias("f"),
        )
    rows = ones_factors(row_ids, rank)
    start, rows, cols, trace = _resume(spark, state_dir, rows, cols)
    run = uuid.uuid4().hex  # what an earlier run left unfinished is never overwritten
    if not state_dir:
        cols = cols.checkpoint()
    for it in range(start + 1, iterations + 1):
        rows = _persist(als_update(cells, row_ids, cols, "r", "c", rank, reg, n_cols), state_dir, f"iter={it}/rows-{run}")
        cols = _persist(als_update(cells, col_ids, rows, "c", "r", rank, reg, n_rows), state_dir, f"iter={it}/cols-{run}")
        err = rmse_dense(cells, rows, cols, rank, n_rows, n_cols)
        trace.append(err)
        if state_dir:
            mark_finished(spark, f"{state_dir}/iter={it}", f"{err!r} {run}")
    return Factorization(rows, cols, trace)


# ---- recommendation --------------------------------------------------------------------


def top_unrated(rows: DataFrame, cols: DataFrame, rated: DataFrame, k: int = 10, block: int = 2000, digits: int | None = None) -> DataFrame:
    """For each row id, the k columns it has not rated with the highest P[r]·Q[c].

    Rows and columns are hashed into blocks of about `block` ids. Each (row block,
    column block) cell is one group: every row is copied to all column blocks and
    every column to all row blocks, then the cell scores its rows against its
    columns with one dense matrix product. A row keeps its best k + (number of its
    rated cells) columns of the cell, which must contain its best k unrated ones;
    an anti-join with the rated cells and a ranked window then give the answer.
    No task holds more than one block of each side. Ties go to the smaller column id;
    with `digits`, scores are rounded first.
    """
    counts = rated.groupBy(F.col("r").alias("id")).agg(F.count("*").alias("n_rated"))
    users = rows.join(counts, "id", "left").select("id", "f", F.coalesce("n_rated", F.lit(0)).alias("n_rated"))
    n_rb = max(1, -(-users.count() // block))
    n_cb = max(1, -(-cols.count() // block))
    user_side = users.select(
        F.pmod(F.xxhash64("id"), F.lit(n_rb)).alias("rb"), F.explode(F.sequence(F.lit(0), F.lit(n_cb - 1))).alias("cb"),
        "id", "f", "n_rated", F.lit(True).alias("is_row"),
    )
    col_side = cols.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_rb - 1))).alias("rb"), F.pmod(F.xxhash64("id"), F.lit(n_cb)).alias("cb"),
        "id", "f", F.lit(0).cast("long").alias("n_rated"), F.lit(False).alias("is_row"),
    )

    def cell(pdf):
        import pandas as pd

        r, c = pdf[pdf["is_row"]], pdf[~pdf["is_row"]]
        if len(r) == 0 or len(c) == 0:
            return pd.DataFrame({"id": [], "col": [], "score": []})
        col_ids = c["id"].to_numpy(dtype=np.int64)
        q = np.stack([np.asarray(f, dtype=np.float64) for f in c["f"]])
        p = np.stack([np.asarray(f, dtype=np.float64) for f in r["f"]])
        scores = p @ q.T if digits is None else np.round(p @ q.T, digits)
        out_id, out_col, out_score = [], [], []
        for i, (uid, n_rated) in enumerate(zip(r["id"].to_numpy(), r["n_rated"].to_numpy())):
            keep = min(len(col_ids), k + int(n_rated))
            top = np.lexsort((col_ids, -scores[i]))[:keep]
            out_id.append(np.full(keep, uid, dtype=np.int64))
            out_col.append(col_ids[top])
            out_score.append(scores[i, top])
        return pd.DataFrame({
            "id": np.concatenate(out_id), "col": np.concatenate(out_col), "score": np.concatenate(out_score)
        })

    cand = user_side.unionByName(col_side).groupBy("rb", "cb").applyInPandas(cell, "id long, col long, score double")
    cand = cand.join(rated.select(F.col("r").alias("id"), F.col("c").alias("col")), ["id", "col"], "left_anti")
    w = Window.partitionBy("id").orderBy(F.desc("score"), F.asc("col"))
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
