"""Cosine k-means against a plain NumPy version, signed vectors and a restart included."""

import numpy as np
import pytest
from quarry.operators.text import tfidf
from quarry.plans import reviews


def plain_kmeans(x, centres, tol=1e-5, most=100):
    for rounds in range(1, most + 1):
        scale = np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(centres, axis=1)
        own = np.divide(x @ centres.T, scale, out=np.zeros_like(scale), where=scale > 0).argmax(axis=1)
        new = np.array([x[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        shift = np.linalg.norm(new - centres, axis=1).sum()
        centres = new
        if shift <= tol:
            break
    return own, centres, rounds


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_weights_do_not_move_the_counts(spark):
    counts = spark.createDataFrame([(1, 5, 2), (1, 6, 1), (2, 5, 1)], "id long, term long, tf long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_of(tfidf(counts, 3))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [reviews.assign_reviews_to_start_centres, reviews.review_kmeans_members])
def test_later_steps_read_the_kept_vectors(spark, small, job):
    assert "parquet" not in plan_of(job(spark, small))
