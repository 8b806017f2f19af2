import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import reviews
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distances_within_product(spark, request, which):
    folder = request.getfixturevalue(which)
    got = reviews.review_distances_within_product(spark, folder)
    assert_same(got, folder, reviews.REVIEW_DISTANCES_WITHIN_PRODUCT_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_closest_review_pair(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(reviews.closest_review_pair(spark, folder), folder, reviews.CLOSEST_REVIEW_PAIR_SQL)


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, dim long, w double")


def test_approx_agglomerative_reaches_k(spark, small):
    got = reviews.approx_review_agglomerative(spark, small, k=5)
    n = got.count()
    assert n == reviews.review_ids(spark, small).count()
    clusters = got.groupBy("cluster").agg(F.min("review_id").alias("m")).collect()
    assert len(clusters) == 5
    assert all(r["cluster"] == r["m"] for r in clusters)


def test_row_pairs_split_a_hot_row(spark):
    from itertools import combinations

    from quarry.operators.linalg import row_pairs

    # One row with 23 entries (cut into 5 blocks of at most 5) and two small rows.
    cells = [(1, c, c % 4 + 1) for c in range(23)] + [(2, 3, 2), (2, 9, 5), (3, 4, 1)]
    df = spark.createDataFrame(cells, "r long, c long, v long")
    got = sorted(tuple(r) for r in row_pairs(df, "r", "c", "v", block_size=5).collect())
    by_row = {}
    for r, c, v in cells:
        by_row.setdefault(r, []).append((c, v))
    want = sorted(
        (a, b, x, y) for es in by_row.values() for (a, x), (b, y) in combinations(sorted(es), 2)
    )
    assert got == want
