"""A corpus for training: raw documents to a clean, mixed set, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables, and gives documents with the same columns; the last adds their place in the mix. `run` writes every stage
as Parquet below `spark.checkpoint.dir` and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import quality
from quarry.llm.decontaminate import contaminated
from quarry.llm.mixing import mixed_documents
from quarry.llm.secrets import mask_secrets
from quarry.llm.simhash import near_duplicate_groups
from quarry.session import run_folder
from quarry.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model finds good. Null texts count as empty."""
    return quality.score_quality(docs.withColumnRenamed("score", "_score"), table(spark, sf_dir, "labels")).where(
        F.col("score") >= quality.GOOD
    ).select(*(F.col("_score").alias(c) if c == "score" else c for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id. Those without a doc_id stay."""
    return docs.join(near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item. Those without a doc_id stay."""
    return docs.join(contaminated(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and `n_chars` brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, with `slot`, their place in it."""
    return mixed_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("secrets", remove_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of `sf_dir` after all stages."""
    folder, docs = run_folder(spark, "corpus"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
