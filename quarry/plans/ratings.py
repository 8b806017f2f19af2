"""Recommendation jobs over the current ratings: UV decomposition, ALS and top-k recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import factorization as mf
from quarry.plans.cleaning import current_ratings
from quarry.session import run_folder, state_folder
from quarry.sources.text import write_metrics
from quarry.tables import table

TRAIN_CUTOFF = "2025-07-01 00:00:00+00:00"


def rating_cells(spark: SparkSession, folder: str) -> DataFrame:
    """(r, c, v): user, product, stars of each current rating."""
    return current_ratings(spark, folder).select(
        F.col("user_id").alias("r"), F.col("product_id").alias("c"), F.col("stars").cast("double").alias("v")
    )


def _trace_df(spark: SparkSession, trace: list[float]) -> DataFrame:
    return spark.createDataFrame([(i + 1, float(x)) for i, x in enumerate(trace)], "iteration int, rmse double")


def _uv(spark: SparkSession, folder: str, state_dir: str | None = None) -> mf.Factorization:
    return mf.uv_decompose(rating_cells(spark, folder).checkpoint(), 2, 10, state_dir)


def uv_rmse_trace(spark: SparkSession, folder: str, state_dir: str | None = None, out: str | None = None) -> DataFrame:
    """RMSE over rated cells after each of 10 UV iterations (rank 2, from all ones).

    Finished iterations are kept in `state_dir`, by default a folder that belongs to these ratings. A run that was
    stopped goes on from there when it is called again.
    """
    cells = rating_cells(spark, folder).checkpoint()
    trace = _trace_df(spark, mf.uv_decompose(cells, 2, 10, state_dir or state_folder("uv", cells)).trace)
    write_metrics(trace, "iteration", "rmse", out or run_folder(spark, "uv-rmse"))
    return trace


def _sides(model: mf.Factorization) -> DataFrame:
    return model.rows.select(F.lit("user").alias("side"), "id", F.col("f").alias("factors")).unionByName(
        model.cols.select(F.lit("product").alias("side"), "id", F.col("f").alias("factors"))
    )


def uv_factors(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return _sides(_uv(spark, folder, state_dir))


def uv_predicted_ratings(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    model = _uv(spark, folder, state_dir)
    pred = mf.predict(rating_cells(spark, folder), model.rows, model.cols, 2)
    return pred.select(
        F.col("r").alias("user_id"), F.col("c").alias("product_id"), F.col("v").cast("int").alias("stars"),
        F.col("pred").alias("predicted"),
    )


def _before_and_after(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Cells (r, c, v) rated before TRAIN_CUTOFF, and the later ones."""
    cells = current_ratings(spark, folder).select(
        F.col("user_id").alias("r"), F.col("product_id").alias("c"), F.col("stars").cast("double").alias("v"), "rated_at"
    )
    cutoff = F.to_timestamp(F.lit(TRAIN_CUTOFF))
    return cells.where(F.col("rated_at") < cutoff).drop("rated_at").checkpoint(), cells.where(F.col("rated_at") >= cutoff).drop("rated_at")


def heldout_uv_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Train UV on ratings before mid-2025; score later ratings of known users and products."""
    train, test = _before_and_after(spark, folder)
    model = mf.uv_decompose(train, 2, 10)
    scored = mf.predict(test, model.rows, model.cols, 2)
    stats = scored.agg(F.count("*").alias("n"), F.sqrt(F.avg(F.pow(F.col("v") - F.col("pred"), 2))).alias("e")).collect()[0]
    row = (train.count(), int(stats["n"]), float(model.trace[-1]), None if stats["e"] is None else float(stats["e"]))
    return spark.createDataFrame([row], "train_cells long, test_cells long, train_rmse double, test_rmse double")


def recommendation_backtest(spark: SparkSession, folder: str, k: int = 10, liked: int = 4) -> DataFrame:
    """(method, users, targets, hits, precision, recall): do recommendations find what users like later?

    Learns from ratings before mid-2025. Targets are the products that a known user rates with at least `liked` stars after
    that, if they were rated before by anyone. `uv` recommends by the factors' dot product, and `popular` by the number of ratings;
    both leave out what the user had rated already.
    """
    train, later = _before_and_after(spark, folder)
    model = mf.uv_decompose(train, 2, 10)
    liked_later = later.where(F.col("v") >= liked).select(F.col("r").alias("id"), F.col("c").alias("col"))
    products = train.groupBy(F.col("c").alias("id")).agg(F.array(F.count("*").cast("double")).alias("f"))
    targets = liked_later.join(model.rows, "id", "left_semi").join(products.select(F.col("id").alias("col")), "col", "left_semi").checkpoint()
    users = model.rows.join(targets, "id", "left_semi").checkpoint()
    known = train.join(users.select(F.col("id").alias("r")), "r", "left_semi")
    alike = users.select("id", F.array(F.lit(1.0)).alias("f"))
    lists = {"uv": mf.top_unrated(users, model.cols, known, k, digits=9), "popular": mf.top_unrated(alike, products, known, k)}
    totals = users.agg(F.count("*").alias("users")).join(targets.agg(F.count("*").alias("targets")))
    found = None
    for method, recommended in lists.items():
        hit = recommended.select("id", "col").join(targets.withColumn("hit", F.lit(1)), ["id", "col"], "left")
        row = hit.agg(F.count("hit").alias("hits"), F.count("*").alias("given")).join(totals).select(
            F.lit(method).alias("method"), "users", "targets", "hits",
            F.try_divide("hits", "given").alias("precision"), F.try_divide("hits", "targets").alias("recall"),
        )
        found = row if found is None else found.union(row)
    return found


def recommend_products_uv(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten unrated, rated-by-someone products per user with the highest UV score."""
    model = _uv(spark, folder)
    cells = rating_cells(spark, folder)
    top = mf.top_unrated(model.rows, model.cols, cells, k)
    return top.select(
        F.col("id").alias("user_id"), F.col("rank").cast("int").alias("rank"), F.col("col").alias("product_id"), "score"
    )


def customer_brand_uv_trace(spark: SparkSession, folder: str) -> DataFrame:
    """UV trace of the customer x brand average-quantity matrix of the order tables."""
    li = table(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_quantity").where(
        F.col("l_quantity").isNotNull()
    )
    orders = table(spark, folder, "orders").select("o_orderkey", "o_custkey").where(F.col("o_custkey").isNotNull())
    part = table(spark, folder, "part").select("p_partkey", "p_brand").where(F.col("p_brand").isNotNull())
    cells = (
        li.join(orders, li["l_orderkey"] == orders["o_orderkey"])
        .join(part, li["l_partkey"] == part["p_partkey"])
        .groupBy(F.col("o_custkey").alias("r"), F.col("p_brand").alias("c"))
        .agg(F.avg("l_quantity").alias("v"))
        .checkpoint()
    )
    return _trace_df(spark, mf.uv_decompose(cells, 2, 10).trace)


# ---- ALS -------------------------------------------------------------------------------


def _als(spark: SparkSession, folder: str, iterations: int) -> tuple[mf.Factorization, int, int]:
    cells = rating_cells(spark, folder).checkpoint()
    users = cells.select(F.col("r").alias("id")).distinct()
    products = table(spark, folder, "products").select(F.col("product_id").alias("id")).distinct()
    model = mf.als(cells, users, products, rank=4, iterations=iterations, reg=0.01, init="ones")
    return model, users.count(), products.count()


def als_first_sweep_factors(spark: SparkSession, folder: str) -> DataFrame:
    model, _, _ = _als(spark, folder, 1)
    return _sides(model)


def als_first_sweep_rmse(spark: SparkSession, folder: str) -> DataFrame:
    model, n_u, n_p = _als(spark, folder, 1)
    return spark.createDataFrame([(n_u, n_p, model.trace[0])], "users long, products long, rmse double")


def als_rmse_trace(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Dense RMSE (gaps as zeros) after each ALS iteration from all ones, rank 4."""
    model, _, _ = _als(spark, folder, iterations)
    return _trace_df(spark, model.trace)
