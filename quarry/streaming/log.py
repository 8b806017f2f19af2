"""Batch-keyed output logs for streaming jobs.

A log is a parquet folder partitioned by `batch_id`. Writing batch n replaces the
folder `batch_id=n` and nothing else, which makes a foreachBatch sink idempotent
under Spark's replay of an unfinished batch after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")


def read_log(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """All batches of a log, with `batch_id`; empty (with the schema) before the first batch."""
    path = f"{root}/{name}"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return spark.createDataFrame([], schema.add("batch_id", "long"))
    return spark.read.option("basePath", path).parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))


def latest_by_batch(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (one aggregation, no window)."""
    rest = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])
