"""Continuous ingest of landed text lines into typed per-feed tables and quarantine.

The state store keeps the latest landing of every (file_name, line_no); in update
mode a batch emits only lines that are new or landed again. The batch is written
once (so the stateful step runs once per batch) and read back; each line is then
parsed by its feed's rule and written, tagged with the batch, to the feed's table,
to quarantine if rejected, and to a line log. A line landed again supersedes its
earlier version: readers keep, per line, only rows of the latest batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from quarry.sources import landing as ld
from quarry.streaming.log import read_log, write_batch

_KEY = ["file_name", "line_no"]

FEED_TABLES = {
    "matrix": (ld.parse_matrix, ["matrix", "i", "j", "v"]),
    "baskets": (ld.parse_baskets, ["items"]),
    "usersets": (ld.parse_usersets, ["user_id", "items"]),
    "docword": (ld.parse_docword, ["doc", "word", "cnt"]),
    "ratings": (ld.parse_ratings, ["row", "col", "stars"]),
}

_LONG, _STR = LongType(), StringType()
FEED_SCHEMAS = {
    "matrix": [("matrix", _STR), ("i", _LONG), ("j", _LONG), ("v", _LONG)],
    "baskets": [("items", ArrayType(_LONG))],
    "usersets": [("user_id", _LONG), ("items", ArrayType(_LONG))],
    "docword": [("doc", _LONG), ("word", _LONG), ("cnt", _LONG)],
    "ratings": [("row", _LONG), ("col", _LONG), ("stars", IntegerType())],
}
LINE_SCHEMA = StructType([
    StructField("file_name", _STR), StructField("line_no", _LONG), StructField("feed", _STR),
    StructField("line", _STR), StructField("valid", BooleanType()),
])


def _schema(fields: list[tuple]) -> StructType:
    return StructType([StructField("file_name", _STR), StructField("line_no", _LONG)]
                      + [StructField(n, t) for n, t in fields])


def start_landing_ingest(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    latest = stream.groupBy(*_KEY).agg(F.max(F.struct("landed_at", "feed", "line")).alias("b")).select(
        *_KEY, F.col("b.feed").alias("feed"), F.col("b.line").alias("line")
    )

    typed_types = {n: t for fields in FEED_SCHEMAS.values() for n, t in fields}

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, root, "landed", batch_id)
        batch = spark.read.parquet(f"{root}/landed/batch_id={batch_id}")
        typed, lines = None, batch.where((F.col("feed") == "docword") & (F.col("line_no") <= 3)).select(
            *_KEY, "feed", "line", F.lit(None).cast("boolean").alias("valid")
        )
        for feed, (parse, cols) in FEED_TABLES.items():
            parsed = parse(batch.where(F.col("feed") == feed))
            row = parsed.where("valid").select(
                *_KEY, "feed",
                *[F.col(n) if n in cols else F.lit(None).cast(t).alias(n) for n, t in typed_types.items()],
            )
            typed = row if typed is None else typed.unionByName(row)
            lines = lines.unionByName(parsed.select(*_KEY, "feed", "line", "valid"))
        typed.write.mode("overwrite").partitionBy("feed").parquet(f"{root}/typed/batch_id={batch_id}")
        write_batch(lines, root, "lines", batch_id)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(sink).start()


def _current_batches(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, line_no, batch_id) of the latest version of every line."""
    log = read_log(spark, root, "lines", LINE_SCHEMA)
    return log.groupBy(*_KEY).agg(F.max("batch_id").alias("batch_id"))


def _current(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    log = read_log(spark, root, name, schema)
    current = log.join(_current_batches(spark, root), [*_KEY, "batch_id"], "left_semi")
    return current.select(*schema.fieldNames())


def feed_table(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Typed valid rows of one feed; for ratings, the highest line_no of each cell and file."""
    fields = FEED_SCHEMAS[feed]
    path = f"{root}/typed"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        log = spark.read.option("basePath", path).parquet(path).where(F.col("feed") == feed)
        log = log.select(*_KEY, *[n for n, _ in fields], F.col("batch_id").cast("long").alias("batch_id"))
        rows = log.join(_current_batches(spark, root), [*_KEY, "batch_id"], "left_semi").select(
            *_KEY, *[n for n, _ in fields]
        )
    else:
        rows = spark.createDataFrame([], _schema(fields))
    if feed != "ratings":
        return rows
    best = rows.groupBy("file_name", "row", "col").agg(F.max(F.struct("line_no", "stars")).alias("b"))
    return best.select("file_name", "row", "col", F.col("b.stars").alias("stars"), F.col("b.line_no").alias("line_no"))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with their text exactly as landed (latest landing of each line)."""
    lines = _current(spark, root, "lines", LINE_SCHEMA)
    return lines.where(F.col("valid") == F.lit(False)).select("feed", *_KEY, "line")


def line_tallies(spark: SparkSession, root: str) -> DataFrame:
    """Per file: feed, distinct lines, header lines, good and rejected lines."""
    lines = _current(spark, root, "lines", LINE_SCHEMA)
    return lines.groupBy("file_name").agg(
        F.max("feed").alias("feed"),
        F.count("*").alias("lines"),
        F.count(F.when(F.col("valid").isNull(), 1)).alias("header"),
        F.count(F.when(F.col("valid"), 1)).alias("good"),
        F.count(F.when(~F.col("valid"), 1)).alias("bad"),
    ).select("feed", "file_name", "lines", "header", "good", "bad")
