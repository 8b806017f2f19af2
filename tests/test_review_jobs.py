import pytest

from quarry.plans import reviews
from tests.oracle import assert_same

CASES = [
    (reviews.review_term_vectors, reviews.REVIEW_TERM_VECTORS_SQL),
    (reviews.term_document_frequency, reviews.TERM_DOCUMENT_FREQUENCY_SQL),
    (reviews.term_idf, reviews.TERM_IDF_SQL),
    (reviews.review_tfidf, reviews.REVIEW_TFIDF_SQL),
    (reviews.review_vector_sum_by_product, reviews.REVIEW_VECTOR_SUM_BY_PRODUCT_SQL),
    (reviews.review_centroid_by_product, reviews.REVIEW_CENTROID_BY_PRODUCT_SQL),
    (reviews.top_terms_per_product, reviews.TOP_TERMS_PER_PRODUCT_SQL),
    (reviews.product_vector_drift, reviews.PRODUCT_VECTOR_DRIFT_SQL),
    (reviews.product_centroid_cosine, reviews.PRODUCT_CENTROID_COSINE_SQL),
    (reviews.assign_reviews_to_start_centres, reviews.ASSIGN_REVIEWS_TO_START_CENTRES_SQL),
    (reviews.kmeans_first_round_centroids, reviews.KMEANS_FIRST_ROUND_CENTROIDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, digits=9)
