"""Missing categories, cluster profiles and the test of recommendations against plain versions, and jobs that go on after a stop."""

from collections import Counter

import numpy as np
import pytest

from quarry.operators import factorization
from quarry.plans import catalogue, ratings, reviews
from quarry.tables import table


def test_cluster_profiles(spark, odd):
    found = reviews.clustered_reviews(spark, odd)
    terms = {r.term_id: r.term for r in table(spark, odd, "terms").collect()}
    category = {r.product_id: r.category for r in table(spark, odd, "products").collect()}
    product = {r.id: r.product_id for r in reviews.review_products(spark, odd).collect()}
    cluster = {r.id: r.cluster for r in found.assignment.collect()}
    weights = [(r.cluster, -round(r.w, 9), r.dim) for r in found.centres.collect() if r.w]
    got = catalogue.review_cluster_profiles(spark, odd).collect()
    assert sorted(r.cluster for r in got) == list(range(10))
    for r in got:
        members = [i for i, c in cluster.items() if c == r.cluster]
        counts = Counter(category.get(product[i]) for i in members)
        counts.pop(None, None)
        best = min(counts, key=lambda c: (-counts[c], c), default=None)
        assert (r.members, r.category) == (len(members), best)
        assert r.share == (pytest.approx(counts[best] / len(members)) if best else None)
        assert r.terms == [terms[d] for c, _, d in sorted(weights) if c == r.cluster][:10]


def test_backtest_of_recommendations(spark, small):
    train, later = (x.collect() for x in ratings._before_and_after(spark, small))
    model = factorization.uv_decompose(spark.createDataFrame(train), 2, 10)
    users, products = ({r.id: np.array(r.f) for r in side.collect()} for side in (model.rows, model.cols))
    count, rated = Counter(r.c for r in train), {(r.r, r.c) for r in train}
    targets = {(r.r, r.c) for r in later if r.v >= 4 and r.r in users and r.c in products}
    scores = {"uv": lambda u, p: round(float(users[u] @ products[p]), 9), "popular": lambda u, p: count[p]}
    got = {r.method: r for r in ratings.recommendation_backtest(spark, small).collect()}
    assert set(got) == set(scores) and targets
    for method, score in scores.items():
        hits = given = 0
        for u in {u for u, _ in targets}:
            best = sorted((-score(u, p), p) for p in products if (u, p) not in rated)[:10]
            hits, given = hits + sum((u, p) in targets for _, p in best), given + len(best)
        r = got[method]
        assert (r.users, r.targets, r.hits) == (len({u for u, _ in targets}), len(targets), hits)
        assert (r.precision, r.recall) == (pytest.approx(hits / given), pytest.approx(hits / len(targets)))


def test_stopped_factorization_goes_on_when_called_again(spark, odd, monkeypatch):
    updates, whole = [], factorization.uv_update

    def stopping(*args):
        updates.append(1)
        if len(updates) == 6:  # in the third iteration, after its first half
            raise RuntimeError("stopped for the test")
        return whole(*args)

    monkeypatch.setattr(factorization, "uv_update", stopping)
    with pytest.raises(RuntimeError):
        ratings.uv_rmse_trace(spark, odd)
    got = [r.rmse for r in ratings.uv_rmse_trace(spark, odd).orderBy("iteration").collect()]
    assert len(updates) == 6 + 2 * 8
    assert got == pytest.approx(factorization.uv_decompose(ratings.rating_cells(spark, odd), 2, 10).trace)
