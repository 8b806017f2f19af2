import pytest
from pyspark.sql import functions as F

from quarry.plans import cleaning


def test_review_counts_are_cleaned_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "COUNTS_IN_ONE_TASK", 500)
    counts = spark.range(5000).selectExpr("id % 1000 as review_id", "id div 1000 as term_id", "1L as cnt")
    reviews, terms = spark.range(1000).toDF("review_id"), spark.range(5).toDF("term_id")
    cleaned = cleaning.clean_review_counts_df(counts, reviews, terms)
    per_task = cleaned.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 5000
    assert len(per_task) == 10
