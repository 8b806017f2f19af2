"""What the reviews tell about the catalogue: missing categories, and profiles of review clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.plans.reviews import REVIEW_VECTOR_SUM_BY_PRODUCT_SQL, clustered_reviews, review_products, review_vector_sum_by_product
from quarry.session import run_folder
from quarry.sources.versions import write_version
from quarry.tables import table


def _length(vectors: DataFrame, key: str, name: str) -> DataFrame:
    return vectors.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias(name))


def fill_missing_categories(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """(product_id, category, cosine) of every product without a category: the one whose reviews read most like its own.

    A category's vector adds up the review vectors of its products. Products without reviews, or
    with no term in common with any category, stay without one. The whole catalogue, with the gaps filled and
    known categories as they were, becomes the next version of the table `target` (by default one in a new run folder).
    """
    products = table(spark, folder, "products")
    known = products.where("category IS NOT NULL").select("product_id", "category").distinct()
    missing = products.where("category IS NULL").select("product_id").distinct()
    folder_ = run_folder(spark, "catalogue")
    vectors = write_version(review_vector_sum_by_product(spark, folder), f"{folder_}/vectors")
    groups = vectors.join(known, "product_id").groupBy("category", "term_id").agg(F.sum("w").alias("w"))
    groups = write_version(groups, f"{folder_}/categories")
    own = vectors.join(missing, "product_id", "left_semi")
    dots = own.join(groups.withColumnRenamed("w", "v"), "term_id").groupBy("product_id", "category").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    cosine = F.round(F.col("dot") / (F.col("own") * F.col("whole")), 9)
    alike = dots.join(_length(own, "product_id", "own"), "product_id").join(_length(groups, "category", "whole"), "category")
    alike = alike.select("product_id", "category", cosine.alias("cosine")).where("cosine > 0")
    best = alike.groupBy("product_id").agg(F.min(F.struct((-F.col("cosine")).alias("less"), "category")).alias("best"))
    found = missing.join(best, "product_id", "left").select("product_id", "best.category", (-F.col("best.less")).alias("cosine"))
    found = write_version(found, f"{folder_}/found")
    filled = products.join(found.select("product_id", F.col("category").alias("likely")), "product_id", "left")
    filled = filled.withColumn("category", F.coalesce("category", "likely")).select(products.columns)
    write_version(filled, target or f"{folder_}/products")
    return found


def review_cluster_profiles(spark: SparkSession, folder: str, k: int = 10, terms: int = 10) -> DataFrame:
    """(cluster, members, terms, category, share) of every k-means cluster of reviews, so that people can name it.

    Terms are those with the highest weights in the final centre, and the category is the commonest among
    the members' products, with its share of all members.
    """
    found = clustered_reviews(spark, folder, k)
    order = Window.partitionBy("cluster").orderBy(F.desc(F.round("w", 9)), "term_id")
    top = found.centres.where("w != 0").select("cluster", F.col("dim").alias("term_id"), "w").withColumn("rank", F.row_number().over(order))
    named = top.where(F.col("rank") <= terms).join(table(spark, folder, "terms").select("term_id", "term").dropDuplicates(["term_id"]), "term_id")
    named = named.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).term.alias("terms"))

    members = found.assignment.select("id", "cluster")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("members"))
    categories = table(spark, folder, "products").where("category IS NOT NULL").select("product_id", "category").distinct()
    counts = members.join(review_products(spark, folder), "id").join(categories, "product_id").groupBy("cluster", "category").agg(F.count("*").alias("n"))
    common = counts.groupBy("cluster").agg(F.min(F.struct((-F.col("n")).alias("less"), "category")).alias("common"))

    clusters = found.centres.select("cluster").union(sizes.select("cluster")).union(spark.range(k).select(F.col("id").cast("int"))).distinct()
    rows = clusters.join(sizes, "cluster", "left").join(named, "cluster", "left").join(common, "cluster", "left")
    return rows.select(
        "cluster", F.coalesce("members", F.lit(0).cast("long")).alias("members"), F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        "common.category", (-F.col("common.less") / F.col("members")).alias("share"),
    )


FILL_MISSING_CATEGORIES_SQL = f"""
WITH v AS ({REVIEW_VECTOR_SUM_BY_PRODUCT_SQL}),
p AS (SELECT DISTINCT product_id, category FROM products),
g AS (SELECT category, term_id, sum(w) AS w FROM v JOIN p USING (product_id) WHERE category IS NOT NULL GROUP BY ALL),
gn AS (SELECT category, sqrt(sum(w * w)) AS n FROM g GROUP BY 1),
o AS (SELECT v.* FROM v JOIN p USING (product_id) WHERE category IS NULL),
n AS (SELECT product_id, sqrt(sum(w * w)) AS n FROM o GROUP BY 1),
d AS (SELECT o.product_id, g.category, sum(o.w * g.w) AS d FROM o JOIN g USING (term_id) GROUP BY ALL),
c AS (SELECT d.product_id, d.category, round(d.d / (n.n * gn.n), 9) AS cosine FROM d JOIN n USING (product_id) JOIN gn USING (category)),
b AS (SELECT * FROM c WHERE cosine > 0 QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY cosine DESC, category) = 1)
SELECT p.product_id, b.category, b.cosine FROM p LEFT JOIN b USING (product_id) WHERE p.category IS NULL
"""
