"""Continuous basket counts with amended and late baskets corrected.

A basket may be delivered again with new content. The state store keeps each
basket's deliveries with the time of their batch. The latest received_at wins; ties go to
the greater row, as in the batch cleaning. When the winner of all deliveries is not that of
the earlier batches, the basket emits a retraction of its old content (sign -1) and its new
content (sign +1). Counts are sums of signs, pre-aggregated per batch, so they stay exact
however late a row is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from quarry.functions.times import utc_day
from quarry.functions.arrays import canonical_items
from quarry.plans.cleaning import BASKET
from quarry.streaming.log import read_log, write_batch


def basket_changes(stream: DataFrame) -> DataFrame:
    """Signed content changes (basket_id, day, items, sign) of a basket delivery stream."""
    delivered = stream.select("basket_id", F.struct(F.struct(*BASKET).alias("row"), F.current_timestamp().alias("batch")).alias("d"))
    known = delivered.groupBy("basket_id").agg(F.collect_list("d").alias("known")).withColumn("batch", F.current_timestamp())
    earlier = F.filter("known", lambda d: d["batch"] != F.col("batch"))
    sides = known.select("basket_id", F.array_max(earlier["row"]).alias("old"), F.array_max("known.row").alias("new"))
    signed = F.array(F.struct(F.col("old").alias("row"), F.lit(-1).alias("sign")), F.struct(F.col("new").alias("row"), F.lit(1).alias("sign")))
    changes = sides.where(~F.col("old").eqNullSafe(F.col("new"))).select("basket_id", F.explode(signed).alias("side"))
    return changes.select(
        "basket_id", utc_day(F.col("side.row.placed_at")).alias("day"), canonical_items(F.col("side.row.items")).alias("items"), "side.sign"
    ).where("day is not null and items is not null")


def _start(rows: DataFrame, keys: list[str], root: str, name: str, available_now: bool) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy(*keys).agg(F.sum("sign").cast("int").alias("sign")).where(F.col("sign") != 0)
        write_batch(summed, root, name, batch_id)

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint_{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(sink).start()


def start_daily_item_counts(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Per batch: signed (day, item) basket counts of the changed baskets."""
    changes = basket_changes(stream)
    per_item = changes.select("day", F.explode("items").alias("item"), "sign")
    return _start(per_item, ["day", "item"], root, "daily_item_deltas", available_now)


def start_item_pair_counts(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Per batch: signed pair counts of the changed baskets (pairs a < b of its items)."""
    changes = basket_changes(stream)
    a = changes.select("basket_id", "items", "sign", F.posexplode("items").alias("pa", "item_a"))
    pairs = a.select(
        "item_a", "sign", F.explode(F.slice("items", F.col("pa") + 2, F.size("items"))).alias("item_b")
    ).where(F.col("item_b").isNotNull())
    return _start(pairs.select("item_a", "item_b", "sign"), ["item_a", "item_b"], root, "pair_deltas", available_now)


DAILY_SCHEMA = StructType([
    StructField("day", DateType()), StructField("item", LongType()), StructField("sign", IntegerType()),
])
PAIR_SCHEMA = StructType([
    StructField("item_a", LongType()), StructField("item_b", LongType()), StructField("sign", IntegerType()),
])


def daily_item_counts(spark: SparkSession, root: str) -> DataFrame:
    deltas = read_log(spark, root, "daily_item_deltas", DAILY_SCHEMA)
    counts = deltas.groupBy("day", "item").agg(F.sum("sign").cast("long").alias("baskets"))
    return counts.where(F.col("baskets") > 0)


def item_pair_counts(spark: SparkSession, root: str, min_support: int = 2) -> DataFrame:
    deltas = read_log(spark, root, "pair_deltas", PAIR_SCHEMA)
    counts = deltas.groupBy("item_a", "item_b").agg(F.sum("sign").cast("long").alias("support"))
    return counts.where(F.col("support") >= min_support)
