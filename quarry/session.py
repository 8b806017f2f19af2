"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "quarry", **conf: str) -> SparkSession:
    """A session with adaptive execution on and UTC time; extra settings override."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Iterative jobs checkpoint there and streaming jobs keep their state and tables
    there, so it must be on storage every executor sees.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/quarry-runs/{job}-{uuid.uuid4().hex[:12]}"


def state_folder(job: str, *inputs: DataFrame) -> str:
    """A folder under the shared one for the finished steps of a job over these rows; the same for equal rows in any order."""
    marks = []
    for rows in inputs:
        row = F.xxhash64(*rows.columns)
        found = rows.agg(F.count("*").alias("n"), F.sum(F.shiftright(row, 32)).alias("high"), F.sum(row.bitwiseAND(0xFFFFFFFF)).alias("low")).first()
        marks.append(f"{found.n}-{found.high}-{found.low}")
    return f"{shared_dir(inputs[0].sparkSession)}/quarry-state/{job}-{uuid.uuid5(uuid.NAMESPACE_OID, ' '.join(marks)).hex}"


def numbered_rows(rows: DataFrame, job: str, number: str = "_row") -> DataFrame:
    """`rows` with a column `number` that differs in each row, written once to a new folder under the shared one.

    Numbers that are computed again on each read change with the file splits, which go by the
    cluster's current cores. These stay, so that several steps can refer to a row.
    """
    folder = run_folder(rows.sparkSession, job)
    numbered = rows.withColumn(number, F.monotonically_increasing_id())
    numbered.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(numbered.schema).parquet(folder)
