"""Frequent itemsets over baskets (items array, distinct and ascending).

Two exact miners are offered:

* `frequent_itemsets` runs MLlib's parallel FP-growth, which never materialises
  candidates and is the fast path for itemsets of any size.
* `apriori` mines level by level with DataFrame joins and takes grouping columns,
  so one plan mines every store, month or other chunk at once, each against its
  own threshold. Candidates come from a prefix self-join of the previous level and
  are pruned by a semi-join on their subsets; support is counted by joining each
  candidate to the baskets holding its rarest item, which keeps a hot item from
  multiplying the join, then checking containment in the basket's frequent items.

Support is inclusive and compared in double precision: support >= ratio * T.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir

_G = "_group"


def _groups(baskets: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return baskets, list(by)
    return baskets.withColumn(_G, F.lit(0)), [_G]


def _drop_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.drop(_G)


def basket_totals(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Number of baskets per group (T), empty baskets included."""
    return baskets.groupBy(*by).agg(F.count("*").alias("_t"))


def frequent_items(baskets: DataFrame, ratio: float, by: Sequence[str] = ()) -> DataFrame:
    """Single items with support >= ratio * T, as (by..., item, support)."""
    b, keys = _groups(baskets, by)
    counts = b.select(*keys, F.explode("items").alias("item")).groupBy(*keys, "item").agg(
        F.count("*").alias("support")
    )
    out = counts.join(basket_totals(b, keys), keys).where(
        F.col("support") >= F.lit(float(ratio)) * F.col("_t")
    ).drop("_t")
    return _drop_group(out, by)


def candidate_itemsets(level: DataFrame, size: int, by: Sequence[str] = ()) -> DataFrame:
    """Itemsets of `size` items all of whose (size-1)-subsets are in `level`.

    `level` holds (by..., items) of size-1 sorted itemsets. Two of them sharing all
    but their last item join into one candidate; a semi-join on the remaining
    subsets prunes the rest.
    """
    lv, keys = _groups(level, by)
    k = size - 1
    base = lv.select(*keys, "items").withColumn("_prefix", F.slice("items", 1, k - 1))
    a = base.select(*keys, "_prefix", F.col("items").alias("_ia"))
    b = base.select(*keys, "_prefix", F.element_at("items", k).alias("_last"))
    joined = a.join(b, [*keys, "_prefix"]).where(F.element_at("_ia", k) < F.col("_last"))
    cands = joined.select(*keys, F.concat("_ia", F.array("_last")).alias("items"))
    if size >= 3:
        subsets = cands.select(
            *keys, "items",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.lit(size - 1)),
                    lambda drop: F.filter("items", lambda x, pos: pos != drop),
                )
            ).alias("_sub"),
        )
        present = lv.select(*keys, F.col("items").alias("_sub")).distinct()
        hits = subsets.join(present, [*keys, "_sub"], "left_semi").groupBy(*keys, "items").count()
        cands = hits.where(F.col("count") == size).drop("count")
    return _drop_group(cands, by)


def prune_baskets(baskets: DataFrame, singles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each basket cut down to its frequent items, one row per (basket, frequent item).

    Rows carry the cut basket (`_fitems`) so containment can be checked after a join
    on any one item. Baskets with fewer than two frequent items cannot hold a
    larger itemset and are dropped.
    """
    exploded = baskets.select(*by, "_bid", F.explode("items").alias("item"))
    kept = exploded.join(singles.select(*by, "item"), [*by, "item"], "left_semi")
    cut = kept.groupBy(*by, "_bid").agg(F.array_sort(F.collect_list("item")).alias("_fitems"))
    cut = cut.where(F.size("_fitems") >= 2)
    return cut.select(*by, "_bid", "_fitems", F.explode("_fitems").alias("item"))


def itemset_support(cands: DataFrame, pruned: DataFrame, singles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact support of each candidate (by..., items), zero included."""
    anchors = (
        cands.select(*by, "items", F.explode("items").alias("item"))
        .join(singles.select(*by, "item", "support"), [*by, "item"])
        .groupBy(*by, "items")
        .agg(F.min(F.struct("support", "item"))["item"].alias("item"))
    )
    contained = anchors.join(pruned, [*by, "item"]).where(
        F.size(F.array_except("items", "_fitems")) == 0
    )
    counts = contained.groupBy(*by, "items").agg(F.count("*").alias("support"))
    return cands.join(counts, [*by, "items"], "left").select(
        *by, "items", F.coalesce("support", F.lit(0)).cast("long").alias("support")
    )


def apriori(
    baskets: DataFrame, ratio: float, max_size: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Every itemset (up to `max_size` items) with support >= ratio * T of its group.

    Returns (by..., items, size, support). Each level is checkpointed to the shared
    folder so the lineage stays one level deep. Mining stops when a level has fewer
    than size + 1 itemsets in every group, since no larger itemset can then have all
    its subsets frequent.
    """
    spark = baskets.sparkSession
    shared_dir(spark)
    b, keys = _groups(baskets.where(F.col("items").isNotNull()), by)
    b = b.select(*keys, "items").withColumn("_bid", F.monotonically_increasing_id()).checkpoint()
    totals = basket_totals(b, keys)
    singles = frequent_items(b, ratio, keys).checkpoint()
    out = singles.select(*keys, F.array("item").alias("items"), F.lit(1).alias("size"), "support")
    levels = [out]
    level = out.select(*keys, "items")
    size = 1
    pruned = None
    while max_size is None or size < max_size:
        widest = level.groupBy(*keys).count().agg(F.max("count")).collect()[0][0]
        if widest is None or widest < size + 1:
            break
        if pruned is None:
            pruned = prune_baskets(b, singles, keys).checkpoint()
        size += 1
        cands = candidate_itemsets(level, size, keys)
        counted = itemset_support(cands, pruned, singles, keys)
        freq = (
            counted.join(totals, keys)
            .where(F.col("support") >= F.lit(float(ratio)) * F.col("_t"))
            .select(*keys, "items", F.lit(size).alias("size"), "support")
            .checkpoint()
        )
        levels.append(freq)
        level = freq.select(*keys, "items")
    result = levels[0]
    for lv in levels[1:]:
        result = result.unionByName(lv)
    return _drop_group(result, by)


def frequent_itemsets(baskets: DataFrame, ratio: float) -> DataFrame:
    """Every frequent itemset of any size by parallel FP-growth: (items, size, support).

    Baskets with a null list do not count; empty baskets count in the total.
    """
    from pyspark.ml.fpm import FPGrowth

    data = baskets.where(F.col("items").isNotNull()).select("items")
    model = FPGrowth(itemsCol="items", minSupport=float(ratio), minConfidence=1.0).fit(data)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("long").alias("support"),
    )


def son_candidates(baskets: DataFrame, ratio: float, chunk: str) -> DataFrame:
    """Itemsets frequent within at least one chunk: (items, chunks)."""
    local = apriori(baskets, ratio, by=[chunk])
    return local.groupBy("items").agg(F.countDistinct(chunk).cast("int").alias("chunks"))


def canonical_itemsets(df: DataFrame, col: str = "items") -> DataFrame:
    """Sort the items inside each itemset numerically; rows keep their order."""
    return df.withColumn(col, F.array_sort(col))
