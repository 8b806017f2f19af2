"""Frequent-itemset jobs over the shop's baskets and the shared order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import utc_month
from quarry.operators import itemsets as fi
from quarry.plans.cleaning import CLEAN_BASKETS_SQL, latest_baskets
from quarry.session import run_folder, shared_dir
from quarry.sources.text import write_itemsets
from quarry.tables import table


def counted_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical baskets with a non-null item list (empty lists count in totals)."""
    return latest_baskets(table(spark, folder, "baskets")).where(F.col("items").isNotNull())


def frequent_items(spark: SparkSession, folder: str, ratio: float = 0.02) -> DataFrame:
    return fi.frequent_items(counted_baskets(spark, folder), ratio)


def frequent_basket_itemsets(spark: SparkSession, folder: str, ratio: float = 0.02, out: str | None = None) -> DataFrame:
    """All frequent itemsets of the baskets, also written as one text line each to `out` (by default a new run folder)."""
    found = fi.frequent_itemsets(counted_baskets(spark, folder), ratio).checkpoint()
    write_itemsets(found, out or run_folder(spark, "frequent-itemsets"))
    return found


def basket_association_rules(spark: SparkSession, folder: str, ratio: float = 0.01) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift): which products make another one likely in the same basket.

    Every frequent itemset of two or more products gives one rule per product in it. All parts of a frequent
    itemset are frequent, so their supports are looked up in the table of itemsets.
    """
    shared_dir(spark)
    counted = counted_baskets(spark, folder)
    found = fi.frequent_itemsets(counted, ratio).select("items", "support").checkpoint()
    rules = found.where(F.size("items") > 1).select("items", "support", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    before = found.select(F.col("items").alias("antecedent"), F.col("support").alias("before"))
    alone = found.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("alone"))
    confidence = F.col("support") / F.col("before")
    return rules.join(before, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "support", confidence.alias("confidence"), (confidence / (F.col("alone") / F.lit(counted.count()))).alias("lift")
    )


def apriori_itemsets_max3(spark: SparkSession, folder: str, ratio: float = 0.02) -> DataFrame:
    return fi.apriori(counted_baskets(spark, folder), ratio, max_size=3)


def candidate_triples(spark: SparkSession, folder: str, ratio: float = 0.02) -> DataFrame:
    """Size-3 sets whose three pairs are all frequent, their own support unknown."""
    pairs = fi.apriori(counted_baskets(spark, folder), ratio, max_size=2).where(F.col("size") == 2)
    return fi.candidate_itemsets(pairs.select("items"), 3)


def son_month_candidates(spark: SparkSession, folder: str, ratio: float = 0.02) -> DataFrame:
    """First pass of two-pass mining with calendar months (UTC) as the chunks."""
    chunked = counted_baskets(spark, folder).withColumn("month", utc_month(F.col("placed_at")))
    return fi.son_candidates(chunked, ratio, "month").select("items", F.col("chunks").alias("months"))


def frequent_pair_support(spark: SparkSession, folder: str, ratio: float = 0.02) -> DataFrame:
    """Exact support of every pair of frequent single items, zero included."""
    shared_dir(spark)
    b = counted_baskets(spark, folder).select(F.lit(0).alias("_g"), "items")
    b = b.withColumn("_bid", F.monotonically_increasing_id()).checkpoint()
    singles = fi.frequent_items(b, ratio, ["_g"]).checkpoint()
    pairs = fi.candidate_itemsets(singles.select("_g", F.array("item").alias("items")), 2, ["_g"])
    pruned = fi.prune_baskets(b, singles, ["_g"])
    counted = fi.itemset_support(pairs, pruned, singles, ["_g"])
    return counted.select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "support"
    )


def frequent_itemsets_per_store(spark: SparkSession, folder: str, ratio: float = 0.02) -> DataFrame:
    stores = counted_baskets(spark, folder).where(F.col("store").isNotNull())
    return fi.apriori(stores, ratio, by=["store"]).select("store", "items", "size", "support")


def order_brand_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket per order: the distinct brands of its parts (possibly empty)."""
    li = table(spark, folder, "lineitem").select("l_orderkey", "l_partkey").where(F.col("l_orderkey").isNotNull())
    part = table(spark, folder, "part").select("p_partkey", "p_brand")
    joined = li.join(part, li["l_partkey"] == part["p_partkey"], "left")
    return joined.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_set("p_brand")).alias("items")
    )


def brand_itemsets(spark: SparkSession, folder: str, ratio: float = 0.02) -> DataFrame:
    """Brand sets bought together in at least `ratio` of the orders."""
    return fi.frequent_itemsets(order_brand_baskets(spark, folder), ratio)


# ---- reference SQL ---------------------------------------------------------------


def levelwise_sql(baskets_sql: str, ratio: float, max_size: int | None = None, group: str | None = None) -> str:
    """Plain level-wise SQL as a recursive query: extend each frequent set by a larger
    frequent item and count containment directly. Output: [group,] items, size, support."""
    g = f"{group}, " if group else ""

    def on(a: str, b: str) -> str:
        return f" AND {a}.{group} = {b}.{group}" if group else ""

    def sel(a: str) -> str:
        return f"{a}.{group}, " if group else ""

    gb = f"GROUP BY {group}" if group else ""
    cap = f" AND len(l.items) < {max_size}" if max_size else ""
    thr = f"CAST({ratio!r} AS DOUBLE) * t.n"
    return f"""WITH RECURSIVE bk AS ({baskets_sql}),
tot AS (SELECT {g}count(*) AS n FROM bk {gb}),
f1 AS (SELECT {sel('c')}[c.x] AS items, c.support FROM
         (SELECT {g}x, count(*) AS support FROM (SELECT {g}unnest(items) AS x FROM bk) GROUP BY {g}x) c
       JOIN tot t ON TRUE{on('c', 't')} WHERE c.support >= {thr}),
lv AS (
  SELECT {g}items, support FROM f1
  UNION ALL
  SELECT {sel('c')}c.items, c.support FROM (
    SELECT {sel('n')}n.items, count(*) AS support FROM (
      SELECT DISTINCT {sel('l')}list_append(l.items, s.items[1]) AS items
      FROM lv l JOIN f1 s ON s.items[1] > l.items[len(l.items)]{on('l', 's')}{cap}) n
    JOIN bk ON list_has_all(bk.items, n.items){on('n', 'bk')} GROUP BY {sel('n')}n.items) c
  JOIN tot t ON TRUE{on('c', 't')} WHERE c.support >= {thr}
)
SELECT {g}items, CAST(len(items) AS INTEGER) AS size, CAST(support AS BIGINT) AS support FROM lv
"""


COUNTED_BASKETS_SQL = f"SELECT * FROM ({CLEAN_BASKETS_SQL}) WHERE items IS NOT NULL"

FREQUENT_BASKET_ITEMSETS_SQL = levelwise_sql(f"SELECT items FROM ({COUNTED_BASKETS_SQL})", 0.02)

BASKET_ASSOCIATION_RULES_SQL = f"""
WITH f AS (SELECT items, support FROM ({levelwise_sql(f"SELECT items FROM ({COUNTED_BASKETS_SQL})", 0.01)})),
n AS (SELECT count(*) AS n FROM ({COUNTED_BASKETS_SQL})),
r AS (SELECT items, support, unnest(items) AS consequent FROM f WHERE len(items) > 1),
p AS (SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, support FROM r)
SELECT p.antecedent, p.consequent, p.support, p.support / a.support AS confidence, p.support / a.support / (c.support / n.n) AS lift
FROM p JOIN f a ON a.items = p.antecedent JOIN f c ON c.items = [p.consequent], n
"""

APRIORI_ITEMSETS_MAX3_SQL = levelwise_sql(f"SELECT items FROM ({COUNTED_BASKETS_SQL})", 0.02, 3)

FREQUENT_ITEMS_SQL = f"""
SELECT items[1] AS item, support FROM ({levelwise_sql(f"SELECT items FROM ({COUNTED_BASKETS_SQL})", 0.02, 1)})
"""

CANDIDATE_TRIPLES_SQL = f"""
WITH p AS (SELECT items FROM ({levelwise_sql(f"SELECT items FROM ({COUNTED_BASKETS_SQL})", 0.02, 2)}) WHERE size = 2)
SELECT DISTINCT [x.items[1], x.items[2], y.items[2]] AS items
FROM p x JOIN p y ON x.items[1] = y.items[1] AND x.items[2] < y.items[2]
JOIN p z ON z.items[1] = x.items[2] AND z.items[2] = y.items[2]
"""

FREQUENT_PAIR_SUPPORT_SQL = f"""
WITH bk AS ({COUNTED_BASKETS_SQL}),
f AS (SELECT items[1] AS item FROM ({levelwise_sql(f"SELECT items FROM ({COUNTED_BASKETS_SQL})", 0.02, 1)}))
SELECT a.item AS item_a, b.item AS item_b,
       CAST((SELECT count(*) FROM bk WHERE list_contains(bk.items, a.item) AND list_contains(bk.items, b.item)) AS BIGINT) AS support
FROM f a JOIN f b ON a.item < b.item
"""

FREQUENT_ITEMSETS_PER_STORE_SQL = levelwise_sql(
    f"SELECT store, items FROM ({COUNTED_BASKETS_SQL}) WHERE store IS NOT NULL", 0.02, group="store"
)

SON_MONTH_CANDIDATES_SQL = f"""
SELECT items, CAST(count(DISTINCT month) AS INTEGER) AS months FROM ({levelwise_sql(
    f"SELECT strftime(placed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, items FROM ({COUNTED_BASKETS_SQL})", 0.02, group="month")})
GROUP BY items
"""

BRAND_ITEMSETS_SQL = levelwise_sql(
    """SELECT o.l_orderkey, coalesce(list_sort(list(DISTINCT p.p_brand) FILTER (WHERE p.p_brand IS NOT NULL)), []) AS items
       FROM lineitem o LEFT JOIN part p ON p.p_partkey = o.l_partkey
       WHERE o.l_orderkey IS NOT NULL GROUP BY o.l_orderkey""",
    0.02,
)
