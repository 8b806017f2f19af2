"""Review text jobs: tf-idf vectors, product centroids, top terms and cosine k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.times import utc_day
from quarry.operators import clustering as km
from quarry.operators import pairs
from quarry.operators.linalg import euclidean_distance
from quarry.operators.linkage import centroid_merges
from quarry.operators.text import document_frequency, idf_column, letter_run_counts, term_vectors, tfidf
from quarry.plans.cleaning import CLEAN_REVIEW_COUNTS_SQL, clean_review_counts
from quarry.session import run_folder, shared_dir, state_folder
from quarry.sources.text import write_metrics
from quarry.tables import table


def review_count(spark: SparkSession, folder: str) -> int:
    """N: distinct review ids in reviews."""
    return table(spark, folder, "reviews").select("review_id").distinct().count()


def review_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unit tf-idf vectors (id, dim, w) of the reviews."""
    counts = clean_review_counts(spark, folder).select(
        F.col("review_id").alias("id"), F.col("term_id").alias("term"), F.col("cnt").alias("tf")
    )
    return tfidf(counts, review_count(spark, folder))


def review_products(spark: SparkSession, folder: str) -> DataFrame:
    """(id, product_id, written_at) per distinct review; repeated review rows are copies."""
    return table(spark, folder, "reviews").select(
        F.col("review_id").alias("id"), "product_id", "written_at"
    ).dropDuplicates(["id"])


def review_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return term_vectors(clean_review_counts(spark, folder), "review_id", "term_id", "cnt")


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return document_frequency(clean_review_counts(spark, folder), "review_id", "term_id")


def term_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Every vocabulary term with its review frequency (0 if absent) and base-2 idf."""
    n = review_count(spark, folder)
    dfreq = term_document_frequency(spark, folder)
    terms = table(spark, folder, "terms").select("term_id").distinct()
    joined = terms.join(dfreq, "term_id", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    return joined.select("term_id", "df", idf_column(n, F.col("df")).alias("idf"))


def review_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return review_vectors(spark, folder).select(
        F.col("id").alias("review_id"), F.col("dim").alias("term_id"), "w"
    )


def review_vector_sum_by_product(spark: SparkSession, folder: str) -> DataFrame:
    vecs = review_vectors(spark, folder)
    sums = vecs.join(review_products(spark, folder).select("id", "product_id"), "id").groupBy(
        "product_id", F.col("dim").alias("term_id")
    ).agg(F.sum("w").alias("w"))
    return sums.where(F.col("w") != 0)


def _centroids(vecs: DataFrame, owners: DataFrame, key: list[str]) -> DataFrame:
    """Mean vector per owner key, zero vectors counted: (key..., term_id, w, n)."""
    sizes = owners.groupBy(*key).agg(F.count("*").alias("n"))
    sums = vecs.join(owners.select("id", *key), "id").groupBy(*key, F.col("dim").alias("term_id")).agg(
        F.sum("w").alias("s")
    )
    return sums.join(sizes, key).select(*key, "term_id", (F.col("s") / F.col("n")).alias("w"), "n").where(
        F.col("w") != 0
    )


def review_centroid_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return _centroids(review_vectors(spark, folder), review_products(spark, folder), ["product_id"])


def top_terms_per_product(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    sums = review_vector_sum_by_product(spark, folder)
    w = Window.partitionBy("product_id").orderBy(F.desc("w"), F.asc("term_id"))
    top = sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    terms = table(spark, folder, "terms").select("term_id", "term")
    return top.join(terms, "term_id", "left").select(
        "product_id", F.col("rank").cast("int").alias("rank"), "term_id", "term", F.col("w").alias("weight")
    )


def product_vector_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between each product's 2024 and 2025 review centroids."""
    owners = review_products(spark, folder).withColumn("year", F.year(utc_day(F.col("written_at")))).where(
        F.col("year").isin(2024, 2025)
    )
    cents = _centroids(review_vectors(spark, folder), owners, ["product_id", "year"])
    counts = owners.groupBy("product_id").agg(
        F.count(F.when(F.col("year") == 2024, 1)).alias("n_2024"),
        F.count(F.when(F.col("year") == 2025, 1)).alias("n_2025"),
    ).where((F.col("n_2024") > 0) & (F.col("n_2025") > 0))
    a = cents.where(F.col("year") == 2024).select(F.col("product_id").alias("id"), F.col("term_id").alias("dim"), "w")
    b = cents.where(F.col("year") == 2025).select(F.col("product_id").alias("id"), F.col("term_id").alias("dim"), "w")
    dist = euclidean_distance(a, b).withColumnRenamed("id", "product_id")
    return counts.join(dist, "product_id", "left").select(
        "product_id", "n_2024", "n_2025", F.coalesce("distance", F.lit(0.0)).alias("distance")
    )


def product_centroid_cosine(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five most cosine-similar products by review centroid; pairs sharing no term score 0.

    All pairs of products with a non-zero centroid are scored by blocked dense
    products, so pairs without a shared term need no separate fill and a term
    common to almost every product does not blow up a join on terms.
    """
    cents = review_centroid_by_product(spark, folder).select(
        F.col("product_id").alias("id"), F.col("term_id").alias("dim"), "w"
    ).where(F.col("w") != 0)
    ids = cents.select("id").distinct()
    packed = pairs.packed_vectors(cents, ids).withColumn("g", F.lit(0).cast("long"))
    top = pairs.nearest_k(packed, "g", k)
    return top.select(
        F.col("id").alias("product_id"), F.col("rank").cast("int").alias("rank"),
        F.col("nn").alias("other_id"), "cosine",
    )


# ---- k-means over reviews --------------------------------------------------------------


def review_ids(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "reviews").select(F.col("review_id").alias("id")).distinct()


def packed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The vector of every distinct review as one row (id, dims, ws), computed once and kept for later steps."""
    shared_dir(spark)
    return pairs.packed_vectors(review_vectors(spark, folder), review_ids(spark, folder)).checkpoint()


def smallest_id_centres(packed: DataFrame, k: int) -> DataFrame:
    """Start centres 0..k-1: the vectors of the k smallest ids, in order (a top-k, not a sort)."""
    numbered = packed.orderBy("id").limit(k).withColumn("cluster", (F.row_number().over(Window.orderBy("id")) - 1).cast("int"))
    return numbered.select("cluster", F.explode(F.arrays_zip("dims", "ws")).alias("e")).select("cluster", F.col("e.dims").alias("dim"), F.col("e.ws").alias("w"))


def sample_start_centres(spark: SparkSession, folder: str, k: int = 10, seed: int = 1) -> DataFrame:
    """k reviews drawn without replacement by a seeded hash order: (cluster, review_id, term_id, w)."""
    ids = review_ids(spark, folder)
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")))
    chosen = ids.withColumn("_h", order).orderBy("_h", "id").limit(k)
    numbered = chosen.withColumn("cluster", (F.row_number().over(Window.orderBy("_h", "id")) - 1).cast("int"))
    vecs = review_vectors(spark, folder)
    return numbered.join(vecs, "id", "left").select(
        "cluster", F.col("id").alias("review_id"), F.col("dim").alias("term_id"), "w"
    )


def assign_reviews_to_start_centres(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    packed = packed_reviews(spark, folder)
    return km.assign_to_centres(packed, smallest_id_centres(packed, k)).withColumnRenamed("id", "review_id")


def kmeans_first_round_centroids(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    packed = packed_reviews(spark, folder)
    moved = km.packed_kmeans(packed, smallest_id_centres(packed, k), max_rounds=1).centres
    return moved.select("cluster", F.col("dim").alias("term_id"), "w")


def clustered_reviews(spark: SparkSession, folder: str, k: int = 10, state_dir: str | None = None) -> km.KMeansResult:
    """Cosine k-means of all reviews, from those with the k smallest ids.

    Finished rounds are kept in `state_dir`, by default a folder that belongs to these reviews and this k. A
    run that was stopped goes on from there when it is called again.
    """
    packed = packed_reviews(spark, folder)
    rounded = packed.withColumn("ws", F.transform("ws", lambda w: F.round(w, 6)))
    state_dir = state_dir or state_folder(f"review-kmeans-{k}", rounded)
    return km.packed_kmeans(packed, smallest_id_centres(packed, k), 1e-5, 100, state_dir)


def review_kmeans(spark: SparkSession, folder: str, k: int = 10, state_dir: str | None = None, out: str | None = None) -> DataFrame:
    """Final centres' non-zero counts and sizes, also written as one count per line by cluster to `out` (by default a new run folder)."""
    res = clustered_reviews(spark, folder, k, state_dir)
    clusters = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    nnz = res.centres.groupBy("cluster").agg(F.count(F.when(F.col("w") != 0, 1)).alias("nnz"))
    members = res.assignment.groupBy("cluster").agg(F.count("*").alias("members"))
    table_ = clusters.join(nnz, "cluster", "left").join(members, "cluster", "left").select(
        "cluster", F.coalesce("nnz", F.lit(0)).alias("nnz"), F.coalesce("members", F.lit(0)).alias("members")
    ).checkpoint()
    write_metrics(table_, "cluster", "nnz", out or run_folder(spark, "review-kmeans"), "%d")
    return table_


def review_kmeans_members(spark: SparkSession, folder: str, k: int = 10, state_dir: str | None = None) -> DataFrame:
    """Each review's final cluster and its cosine to that cluster's final centre."""
    return clustered_reviews(spark, folder, k, state_dir).members.withColumnRenamed("id", "review_id")


# ---- pairwise distances and agglomerative clustering -------------------------------------


def review_distances_within_product(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine distance of every two reviews of one product, pairs sharing no term included."""
    owners = review_products(spark, folder).select("id", "product_id")
    packed = pairs.packed_vectors(review_vectors(spark, folder), owners).join(owners, "id")
    d = pairs.pair_distances(packed, "product_id")
    return d.select("product_id", F.col("a").alias("review_a"), F.col("b").alias("review_b"), "distance")


def review_agglomerative_clusters_small(spark: SparkSession, folder: str) -> DataFrame:
    """Every merge of exact centroid-linkage clustering, of each product's reviews by themselves.

    The first n - k merges of a product leave its k clusters.
    """
    shared_dir(spark)
    owners = review_products(spark, folder).select("id", "product_id")
    packed = pairs.packed_vectors(review_vectors(spark, folder), owners).join(owners, "id").checkpoint()
    return centroid_merges(packed, "product_id")


def closest_review_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest two reviews by cosine distance, ties to the smallest (review_a, review_b)."""
    best = pairs.closest_pair(packed_reviews(spark, folder))
    return best.select(F.col("a").alias("review_a"), F.col("b").alias("review_b"), "distance")


def approx_review_agglomerative(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Agglomerative clustering of all reviews in rounds of nearest-neighbour merges.

    Each round finds every cluster's nearest cluster by centroid cosine distance.
    Every mutual nearest pair merges, and so does every cluster whose nearest
    neighbour is a member of such a pair: it joins that pair in the same round. The
    closest joins go first and the round stops at k clusters. Exact centroid
    linkage merges one pair per step, N - k sequential steps; here one large
    centroid that is nearest to many clusters absorbs them together, so the number
    of rounds stays small, at the price of differing from the exact merge order.
    A cluster is kept as the sum of its members' vectors (the centroid's direction).
    Returns (review_id, cluster) with cluster = the smallest member review_id.
    """
    ids = review_ids(spark, folder)
    members = ids.select(F.col("id").alias("review_id"), F.col("id").alias("cluster")).checkpoint()
    sums = review_vectors(spark, folder).checkpoint()
    n = members.select("cluster").distinct().count()
    while n > k:
        clusters = members.select(F.col("cluster").alias("id")).distinct()
        packed = pairs.packed_vectors(sums, clusters).withColumn("g", F.lit(0).cast("long"))
        nn = pairs.nearest_neighbours(packed, "g").select("id", "nn", "distance").checkpoint()
        back = nn.select(F.col("id").alias("nn"), F.col("nn").alias("id"))
        mutual = nn.join(back, ["id", "nn"], "left_semi")
        roots = mutual.select("id", F.least("id", "nn").alias("root"))
        partners = mutual.where(F.col("id") > F.col("nn")).select(
            F.col("id").alias("cluster"), F.col("nn").alias("into"), "distance"
        )
        followers = nn.join(roots.select(F.col("id").alias("_m")), F.col("id") == F.col("_m"), "left_anti").join(
            roots.select(F.col("id").alias("nn"), "root"), "nn"
        ).select(F.col("id").alias("cluster"), F.col("root").alias("into"), "distance")
        joins = partners.unionByName(followers)
        remap = joins.orderBy("distance", "cluster").limit(n - k).select("cluster", "into").checkpoint()
        members = members.join(remap, "cluster", "left").select(
            "review_id", F.coalesce("into", "cluster").alias("cluster")
        ).checkpoint()
        relabel = sums.join(remap.withColumnRenamed("cluster", "id"), "id", "left").select(
            F.coalesce("into", "id").alias("id"), "dim", "w"
        )
        sums = relabel.groupBy("id", "dim").agg(F.sum("w").alias("w")).checkpoint()
        merged = remap.count()
        if not merged:
            raise RuntimeError(f"no two of the {n} clusters left are each other's nearest")
        n -= merged
    labels = members.groupBy("cluster").agg(F.min("review_id").alias("label"))
    return members.join(labels, "cluster").select("review_id", F.col("label").alias("cluster"))


# ---- shared tables ---------------------------------------------------------------------


def document_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return letter_run_counts(table(spark, folder, "documents").select("doc_id", "text"))


def embedding_kmeans(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Cosine k-means over the 64-value embeddings: (cluster, members)."""
    emb = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    ok = emb.where(
        F.col("embedding").isNotNull()
        & (F.size("embedding") == 64)
        & F.forall("embedding", lambda x: x.isNotNull())
    ).select("id", F.transform("embedding", lambda x: x.cast("double")).alias("vec"))
    start = [r["vec"] for r in ok.orderBy("id").limit(k).collect()]
    _, assignment, _ = km.dense_kmeans_cosine(ok, start)
    members = assignment.groupBy("cluster").agg(F.count("*").alias("members"))
    return spark.range(k).select(F.col("id").cast("int").alias("cluster")).join(members, "cluster", "left").select(
        "cluster", F.coalesce("members", F.lit(0)).alias("members")
    )


# ---- reference SQL ---------------------------------------------------------------------

REVIEW_TFIDF_SQL = f"""
WITH c AS ({CLEAN_REVIEW_COUNTS_SQL}),
n AS (SELECT count(DISTINCT review_id) AS n FROM reviews),
d AS (SELECT term_id, count(*) AS df FROM c GROUP BY term_id),
r AS (SELECT c.review_id, c.term_id, c.cnt * log2((n.n + 1) / (d.df + 1)) AS w FROM c JOIN d USING (term_id), n),
s AS (SELECT review_id, sqrt(sum(w * w)) AS norm FROM r GROUP BY review_id)
SELECT r.review_id, r.term_id, r.w / s.norm AS w FROM r JOIN s USING (review_id) WHERE r.w <> 0
"""

REVIEW_TERM_VECTORS_SQL = f"""
SELECT review_id, list(term_id ORDER BY term_id) AS terms, list(cnt ORDER BY term_id) AS counts
FROM ({CLEAN_REVIEW_COUNTS_SQL}) GROUP BY review_id
"""

TERM_DOCUMENT_FREQUENCY_SQL = f"SELECT term_id, count(*) AS df FROM ({CLEAN_REVIEW_COUNTS_SQL}) GROUP BY term_id"

TERM_IDF_SQL = f"""
WITH d AS ({TERM_DOCUMENT_FREQUENCY_SQL}), n AS (SELECT count(DISTINCT review_id) AS n FROM reviews)
SELECT t.term_id, coalesce(d.df, 0) AS df, log2((n.n + 1) / (coalesce(d.df, 0) + 1)) AS idf
FROM (SELECT DISTINCT term_id FROM terms) t LEFT JOIN d USING (term_id), n
"""

REVIEW_PRODUCTS_SQL = "SELECT DISTINCT review_id, product_id, written_at FROM reviews"

REVIEW_VECTOR_SUM_BY_PRODUCT_SQL = f"""
SELECT p.product_id, v.term_id, sum(v.w) AS w FROM ({REVIEW_TFIDF_SQL}) v
JOIN ({REVIEW_PRODUCTS_SQL}) p USING (review_id) GROUP BY 1, 2 HAVING sum(v.w) <> 0
"""

REVIEW_CENTROID_BY_PRODUCT_SQL = f"""
WITH n AS (SELECT product_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY product_id),
s AS (SELECT p.product_id, v.term_id, sum(v.w) AS s FROM ({REVIEW_TFIDF_SQL}) v
      JOIN ({REVIEW_PRODUCTS_SQL}) p USING (review_id) GROUP BY 1, 2)
SELECT s.product_id, s.term_id, s.s / n.n AS w, n.n FROM s JOIN n USING (product_id) WHERE s.s / n.n <> 0
"""

TOP_TERMS_PER_PRODUCT_SQL = f"""
SELECT product_id, CAST(rank AS INTEGER) AS rank, term_id, t.term, w AS weight FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY w DESC, term_id) AS rank
  FROM ({REVIEW_VECTOR_SUM_BY_PRODUCT_SQL})) x LEFT JOIN terms t USING (term_id)
WHERE rank <= 10
"""

PRODUCT_VECTOR_DRIFT_SQL = f"""
WITH o AS (SELECT review_id, product_id, year(written_at AT TIME ZONE 'UTC') AS y FROM ({REVIEW_PRODUCTS_SQL})
           WHERE year(written_at AT TIME ZONE 'UTC') IN (2024, 2025)),
n AS (SELECT product_id, count(*) FILTER (WHERE y = 2024) AS n_2024, count(*) FILTER (WHERE y = 2025) AS n_2025
      FROM o GROUP BY product_id),
c AS (SELECT o.product_id, o.y, v.term_id, sum(v.w) AS s FROM ({REVIEW_TFIDF_SQL}) v JOIN o USING (review_id) GROUP BY 1, 2, 3),
m AS (SELECT c.product_id, c.y, c.term_id, c.s / CASE WHEN c.y = 2024 THEN n.n_2024 ELSE n.n_2025 END AS w
      FROM c JOIN n USING (product_id)),
a AS (SELECT * FROM m WHERE y = 2024), b AS (SELECT * FROM m WHERE y = 2025),
d AS (SELECT coalesce(a.product_id, b.product_id) AS product_id,
             sqrt(sum(pow(coalesce(a.w, 0) - coalesce(b.w, 0), 2))) AS distance
      FROM a FULL JOIN b ON a.product_id = b.product_id AND a.term_id = b.term_id GROUP BY 1)
SELECT n.product_id, n.n_2024, n.n_2025, coalesce(d.distance, 0.0) AS distance
FROM n LEFT JOIN d USING (product_id) WHERE n.n_2024 > 0 AND n.n_2025 > 0
"""

PRODUCT_CENTROID_COSINE_SQL = f"""
WITH c AS ({REVIEW_CENTROID_BY_PRODUCT_SQL}),
nr AS (SELECT product_id, sqrt(sum(w * w)) AS norm FROM c GROUP BY product_id),
u AS (SELECT c.product_id, c.term_id, c.w / nr.norm AS u FROM c JOIN nr USING (product_id)),
dots AS (SELECT x.product_id AS a, y.product_id AS b, sum(x.u * y.u) AS cosine
         FROM u x JOIN u y ON x.term_id = y.term_id AND x.product_id <> y.product_id GROUP BY 1, 2),
allp AS (SELECT x.product_id AS a, y.product_id AS b, coalesce(d.cosine, 0.0) AS cosine
         FROM nr x JOIN nr y ON x.product_id <> y.product_id LEFT JOIN dots d ON d.a = x.product_id AND d.b = y.product_id)
SELECT a AS product_id, CAST(rank AS INTEGER) AS rank, b AS other_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY cosine DESC, b) AS rank FROM allp) WHERE rank <= 5
"""

ASSIGN_REVIEWS_TO_START_CENTRES_SQL = f"""
WITH v AS ({REVIEW_TFIDF_SQL}),
ids AS (SELECT DISTINCT review_id FROM reviews),
st AS (SELECT review_id, CAST(row_number() OVER (ORDER BY review_id) - 1 AS INTEGER) AS cluster
       FROM (SELECT review_id FROM ids ORDER BY review_id LIMIT 10)),
c AS (SELECT st.cluster, v.term_id, v.w FROM st JOIN v USING (review_id)),
cn AS (SELECT cluster, sqrt(sum(w * w)) AS cn FROM c GROUP BY cluster),
vn AS (SELECT review_id, sqrt(sum(w * w)) AS vn FROM v GROUP BY review_id),
d AS (SELECT v.review_id, c.cluster, sum(v.w * c.w) / (vn.vn * cn.cn) AS cosine
      FROM v JOIN c USING (term_id) JOIN vn USING (review_id) JOIN cn USING (cluster) GROUP BY v.review_id, c.cluster, vn.vn, cn.cn),
b AS (SELECT review_id, first(cluster ORDER BY cosine DESC, cluster) AS cluster, max(cosine) AS cosine FROM d GROUP BY review_id)
SELECT ids.review_id, CAST(CASE WHEN b.cosine > 0 THEN b.cluster ELSE 0 END AS INTEGER) AS cluster,
       CASE WHEN b.cosine > 0 THEN b.cosine ELSE 0.0 END AS cosine
FROM ids LEFT JOIN b USING (review_id)
"""

KMEANS_FIRST_ROUND_CENTROIDS_SQL = f"""
WITH a AS ({ASSIGN_REVIEWS_TO_START_CENTRES_SQL}),
v AS ({REVIEW_TFIDF_SQL}),
st AS (SELECT review_id, CAST(row_number() OVER (ORDER BY review_id) - 1 AS INTEGER) AS cluster
       FROM (SELECT DISTINCT review_id FROM reviews ORDER BY review_id LIMIT 10)),
n AS (SELECT cluster, count(*) AS n FROM a GROUP BY cluster),
moved AS (SELECT a.cluster, v.term_id, sum(v.w) / n.n AS w FROM a JOIN v USING (review_id) JOIN n USING (cluster)
          GROUP BY a.cluster, v.term_id, n.n),
kept AS (SELECT st.cluster, v.term_id, v.w FROM st JOIN v USING (review_id) WHERE st.cluster NOT IN (SELECT cluster FROM n))
SELECT cluster, term_id, w FROM moved WHERE w <> 0 UNION ALL SELECT cluster, term_id, w FROM kept
"""

_REVIEW_PAIR_PARTS = f"""
v AS ({REVIEW_TFIDF_SQL}),
r AS (SELECT DISTINCT review_id, product_id FROM reviews),
nv AS (SELECT review_id, sqrt(sum(w * w)) AS nrm FROM v GROUP BY review_id)
"""

REVIEW_DISTANCES_WITHIN_PRODUCT_SQL = f"""
WITH {_REVIEW_PAIR_PARTS},
vp AS (SELECT v.*, r.product_id FROM v JOIN r USING (review_id)),
pr AS (SELECT x.product_id, x.review_id AS a, y.review_id AS b
       FROM r x JOIN r y ON x.product_id = y.product_id AND x.review_id < y.review_id),
d AS (SELECT x.review_id AS a, y.review_id AS b, sum(x.w * y.w) AS dot
      FROM vp x JOIN vp y ON x.product_id = y.product_id AND x.term_id = y.term_id AND x.review_id < y.review_id
      GROUP BY 1, 2)
SELECT pr.product_id, pr.a AS review_a, pr.b AS review_b,
       CASE WHEN na.nrm IS NULL OR nb.nrm IS NULL THEN 0.0
            ELSE 1 - greatest(least(coalesce(d.dot, 0) / (na.nrm * nb.nrm), 1.0), -1.0) END AS distance
FROM pr LEFT JOIN d USING (a, b)
LEFT JOIN nv na ON na.review_id = pr.a LEFT JOIN nv nb ON nb.review_id = pr.b
"""

CLOSEST_REVIEW_PAIR_SQL = f"""
WITH {_REVIEW_PAIR_PARTS},
ids AS (SELECT DISTINCT review_id FROM r),
shared AS (SELECT x.review_id AS a, y.review_id AS b,
                  1 - greatest(least(sum(x.w * y.w) / (any_value(na.nrm) * any_value(nb.nrm)), 1.0), -1.0) AS distance
           FROM v x JOIN v y ON x.term_id = y.term_id AND x.review_id < y.review_id
           JOIN nv na ON na.review_id = x.review_id JOIN nv nb ON nb.review_id = y.review_id
           GROUP BY 1, 2),
zero AS (SELECT review_id AS z FROM ids WHERE review_id NOT IN (SELECT review_id FROM nv)),
zero_pairs AS (SELECT least(z, m) AS a, greatest(z, m) AS b, 0.0 AS distance
               FROM zero, LATERAL (SELECT min(review_id) AS m FROM ids WHERE review_id <> z)),
far AS (SELECT min(review_id) AS a, (SELECT min(review_id) FROM ids WHERE review_id > (SELECT min(review_id) FROM ids)) AS b,
               1.0 AS distance FROM ids)
SELECT a AS review_a, b AS review_b, distance
FROM (SELECT * FROM shared UNION ALL SELECT * FROM zero_pairs UNION ALL SELECT * FROM far)
WHERE b IS NOT NULL
ORDER BY round(distance, 12), a, b LIMIT 1
"""
