"""Cleaning of the shop's raw tables into the canonical inputs of the mining jobs.

Every function here is a pure DataFrame plan: one aggregation keyed on the entity
id, so each needs a single shuffle and combines partially on the map side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.arrays import canonical_items
from quarry.tables import table


#: Term counts that one task cleans. They compress so well that tasks of equal bytes would hold many times more.
COUNTS_IN_ONE_TASK = 250_000
BASKET = ("received_at", "user_id", "store", "placed_at", "items")


def latest_deliveries(baskets: DataFrame) -> DataFrame:
    """One row per basket_id, as delivered: the one with the latest received_at.

    Amended baskets are redelivered with a later received_at. Rows tied on it should
    be identical; if they are not, the maximum of the whole row (non-null values
    before nulls) decides, so the result never depends on row order.
    """
    return baskets.groupBy("basket_id").agg(F.max(F.struct(*BASKET)).alias("b")).select("basket_id", "b.*")


def latest_baskets(baskets: DataFrame) -> DataFrame:
    """The latest delivery of each basket_id, with distinct items in order."""
    return canonical_baskets(latest_deliveries(baskets))


def canonical_baskets(deliveries: DataFrame) -> DataFrame:
    items = canonical_items(F.col("items"))
    return deliveries.select(
        "basket_id", "user_id", "store", "placed_at", items.alias("items"),
        F.when(items.isNull(), F.lit(None).cast("int")).otherwise(F.size(items)).alias("n_items"),
    )


def clean_review_counts_df(review_terms: DataFrame, reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Valid (review_id, term_id, cnt) rows: broken rows out, repeats once, splits summed."""
    tasks = max(1, math.ceil(review_terms.count() / COUNTS_IN_ONE_TASK))
    valid = (
        review_terms.where(F.col("cnt").isNotNull() & (F.col("cnt") > 0))
        .repartition(tasks, "review_id")
        .distinct()
        .join(terms.select("term_id").distinct(), "term_id", "left_semi")
        .join(reviews.select("review_id").distinct(), "review_id", "left_semi")
    )
    return valid.groupBy("review_id", "term_id").agg(F.sum("cnt").alias("cnt"))


def merged_wishlists(wishlists: DataFrame) -> DataFrame:
    """One set of distinct products per user over all of the user's wishlist rows.

    (user, item) pairs are de-duplicated before grouping, so a user's array is
    bounded by the distinct products saved, not by how many rows repeat them.
    """
    pairs = wishlists.select("user_id", F.explode(canonical_items(F.col("items"))).alias("item")).distinct()
    merged = pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return merged.where(F.size("items") > 0).select(
        "user_id", "items", F.size("items").alias("n_items")
    )


def _rating_checks(ratings: DataFrame, products: DataFrame) -> DataFrame:
    known = products.select(F.col("product_id").alias("_pid")).distinct()
    flagged = ratings.join(known, ratings["product_id"] == known["_pid"], "left")
    reason = (
        F.when(F.col("stars").isNull(), F.lit("null_stars"))
        .when(~F.col("stars").between(1, 5), F.lit("stars_out_of_range"))
        .when(F.col("rated_at").isNull(), F.lit("null_rated_at"))
        .when(F.col("_pid").isNull(), F.lit("unknown_product"))
    )
    return flagged.withColumn("reason", reason).drop("_pid")


def rating_rejects_df(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Every rating row failing validation, with the first failing check."""
    return (
        _rating_checks(ratings, products)
        .where(F.col("reason").isNotNull())
        .select("user_id", "product_id", "stars", "rated_at", "loaded_at", "reason")
    )


def valid_ratings(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Rating rows with stars 1-5, a rated_at and a catalogue product."""
    known = products.select("product_id").distinct()
    return ratings.where(
        F.col("stars").between(1, 5) & F.col("rated_at").isNotNull()
    ).join(known, "product_id", "left_semi")


def latest_ratings(rows: DataFrame) -> DataFrame:
    """Per (user, product), with `loaded_at`: latest rated_at, then latest loaded_at, then highest stars.

    The winner is the maximum of a struct, so the choice does not depend on row
    order and repeated rows need no separate pass.
    """
    best = rows.groupBy("user_id", "product_id").agg(
        F.max(F.struct("rated_at", "loaded_at", "stars")).alias("b")
    )
    return best.select("user_id", "product_id", "b.*")


def current_ratings_df(ratings: DataFrame, products: DataFrame) -> DataFrame:
    return latest_ratings(valid_ratings(ratings, products)).select("user_id", "product_id", "stars", "rated_at")


# ---- jobs over a folder of tables -------------------------------------------------


def clean_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return latest_baskets(table(spark, folder, "baskets"))


def clean_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clean_review_counts_df(
        table(spark, folder, "review_terms"), table(spark, folder, "reviews"), table(spark, folder, "terms")
    )


def clean_wishlists(spark: SparkSession, folder: str) -> DataFrame:
    return merged_wishlists(table(spark, folder, "wishlists"))


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return current_ratings_df(table(spark, folder, "ratings"), table(spark, folder, "products"))


def rating_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rejects_df(table(spark, folder, "ratings"), table(spark, folder, "products"))


# ---- reference SQL, used by the tests as an independent statement of each job -----

CLEAN_BASKETS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY basket_id ORDER BY received_at DESC, user_id DESC NULLS LAST,
    store DESC NULLS LAST, placed_at DESC NULLS LAST, items DESC NULLS LAST) AS rn
  FROM baskets
), canon AS (
  SELECT basket_id, user_id, store, placed_at,
         CASE WHEN items IS NULL THEN NULL
              ELSE list_sort(list_distinct(list_filter(items, lambda x: x IS NOT NULL))) END AS items
  FROM ranked WHERE rn = 1
)
SELECT basket_id, user_id, store, placed_at, items,
       CAST(CASE WHEN items IS NULL THEN NULL ELSE len(items) END AS INTEGER) AS n_items
FROM canon
"""

CLEAN_REVIEW_COUNTS_SQL = """
SELECT review_id, term_id, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT DISTINCT review_id, term_id, cnt FROM review_terms
      WHERE cnt IS NOT NULL AND cnt > 0
        AND term_id IN (SELECT term_id FROM terms)
        AND review_id IN (SELECT review_id FROM reviews))
GROUP BY review_id, term_id
"""

CLEAN_WISHLISTS_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, x AS item
  FROM (SELECT user_id, unnest(items) AS x FROM wishlists WHERE items IS NOT NULL)
  WHERE x IS NOT NULL
)
SELECT user_id, list_sort(list(item)) AS items, CAST(count(*) AS INTEGER) AS n_items
FROM e GROUP BY user_id
"""

CURRENT_RATINGS_SQL = """
WITH v AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.stars BETWEEN 1 AND 5 AND r.rated_at IS NOT NULL
    AND r.product_id IN (SELECT product_id FROM products)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id
                               ORDER BY rated_at DESC, loaded_at DESC, stars DESC) AS rn
  FROM v
)
SELECT user_id, product_id, stars, rated_at FROM ranked WHERE rn = 1
"""

RATING_REJECTS_SQL = """
SELECT user_id, product_id, stars, rated_at, loaded_at,
  CASE WHEN stars IS NULL THEN 'null_stars'
       WHEN stars NOT BETWEEN 1 AND 5 THEN 'stars_out_of_range'
       WHEN rated_at IS NULL THEN 'null_rated_at'
       ELSE 'unknown_product' END AS reason
FROM ratings
WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5 OR rated_at IS NULL
   OR product_id NOT IN (SELECT product_id FROM products)
"""
