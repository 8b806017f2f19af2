"""Continuous current-ratings table fed by the arriving rating rows.

The state store keeps, per (user_id, product_id), the maximum of
(rated_at, loaded_at, stars) over all valid rows seen, so a late row with an older
rated_at never replaces the kept one and arrival order does not matter. In update
mode every batch emits only the keys it changed; these are merged into the table
log, and the current table is the latest emitted value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from quarry.plans.cleaning import valid_ratings
from quarry.streaming.log import latest_by_batch, read_log, write_batch

CURRENT_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("product_id", LongType()),
    StructField("stars", IntegerType()),
    StructField("rated_at", TimestampType()),
    StructField("loaded_at", TimestampType()),
])


def start_current_ratings(stream: DataFrame, products: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; state and checkpoint live under `root`."""
    best = (
        valid_ratings(stream, products)
        .groupBy("user_id", "product_id")
        .agg(F.max(F.struct("rated_at", "loaded_at", "stars")).alias("b"))
        .select("user_id", "product_id", "b.stars", "b.rated_at", "b.loaded_at")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, "current", batch_id)

    writer = best.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(merge).start()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current rating per (user_id, product_id) after all finished batches."""
    log = read_log(spark, root, "current", CURRENT_SCHEMA)
    return latest_by_batch(log, ["user_id", "product_id"]).select("user_id", "product_id", "stars", "rated_at")
