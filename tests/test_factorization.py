import numpy as np
import pytest

from quarry.operators import factorization as mf

# 5 x 5 star matrix with cells (3,2) and (5,5) unrated, 1-based (row, col, stars)
SMALL = [
    (1, 1, 5), (1, 2, 2), (1, 3, 4), (1, 4, 4), (1, 5, 3), (2, 1, 3), (2, 2, 1), (2, 3, 2), (2, 4, 4),
    (2, 5, 1), (3, 1, 2), (3, 3, 3), (3, 4, 1), (3, 5, 4), (4, 1, 2), (4, 2, 5), (4, 3, 4), (4, 4, 3),
    (4, 5, 5), (5, 1, 4), (5, 2, 3), (5, 3, 5), (5, 4, 4),
]
UV_TRACE = [1.0019, 0.9794, 0.8464, 0.5140, 0.3956, 0.3728, 0.3654, 0.3627, 0.3617, 0.3614]
ALS_FIRST = [1.2471, 1.2428, 1.2428]


def cells(spark, rows=SMALL):
    return spark.createDataFrame(rows, "r long, c long, v long")


def coordinate_trace(rows, rank, iterations):
    """RMSE after each iteration when every factor entry in turn is the one unknown of a least-squares problem."""
    values = np.array([v for _, _, v in rows], float)
    sides = [np.unique([row[i] for row in rows], return_inverse=True)[1] for i in (0, 1)]
    factors = [np.ones((side.max() + 1, rank)) for side in sides]
    error = lambda: (factors[0][sides[0]] * factors[1][sides[1]]).sum(axis=1) - values
    trace = []
    for _ in range(iterations):
        for this, other in ((0, 1), (1, 0)):
            for owner, entry in np.ndindex(factors[this].shape):
                own = sides[this] == owner
                slope = factors[other][sides[other][own], entry]
                if slope.any():
                    step, *_ = np.linalg.lstsq(slope[:, None], -error()[own], rcond=None)
                    factors[this][owner, entry] += step[0]
        trace.append(float(np.sqrt(np.mean(error() ** 2))))
    return trace


def test_uv_trace_matches_published_values(spark):
    got = mf.uv_decompose(cells(spark), 2, 10).trace
    assert got == pytest.approx(UV_TRACE, abs=1e-4)


def test_uv_matches_least_squares_on_random_cells(spark):
    rnd = np.random.default_rng(5)
    rows = sorted({(int(r), int(c), int(rnd.integers(1, 6))) for r, c in rnd.integers(1, 9, size=(40, 2))})
    seen, uniq = set(), []
    for r, c, v in rows:
        if (r, c) not in seen:
            seen.add((r, c))
            uniq.append((r, c, v))
    want = coordinate_trace(uniq, 3, 5)
    got = mf.uv_decompose(cells(spark, uniq), 3, 5).trace
    assert got == pytest.approx(want, rel=1e-9)
    assert all(b <= a + 1e-12 for a, b in zip(got, got[1:]))


def test_als_first_iterations_match_published_values(spark):
    c = cells(spark)
    ids = spark.range(1, 6).select("id")
    model = mf.als(c, ids, ids, rank=4, iterations=3, reg=0.01, init="ones")
    assert model.trace == pytest.approx(ALS_FIRST, abs=1e-4)


def test_als_dense_rmse_equals_grid_sum(spark):
    c = cells(spark)
    ids = spark.range(1, 7).select("id")
    model = mf.als(c, ids, ids, rank=2, iterations=2, reg=0.05, init="random", seed=3)
    P = {r["id"]: np.array(r["f"]) for r in model.rows.collect()}
    Q = {r["id"]: np.array(r["f"]) for r in model.cols.collect()}
    R = np.zeros((6, 6))
    for r, col, v in SMALL:
        R[r - 1, col - 1] = v
    pred = np.array([[P[i] @ Q[j] for j in range(1, 7)] for i in range(1, 7)])
    assert model.trace[-1] == pytest.approx(float(np.sqrt(((R - pred) ** 2).mean())), rel=1e-9)


def test_top_unrated_against_brute_force(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.0, 0.0]), (3, [-1.0, 2.0])], "id long, f array<double>")
    cols = spark.createDataFrame([(i, [float(i % 3), float(i % 5) - 2]) for i in range(10, 30)], "id long, f array<double>")
    rated = spark.createDataFrame([(1, 12), (1, 13), (3, 29)], "r long, c long")
    got = mf.top_unrated(rows, cols, rated, k=4, block=2).collect()
    cf = {r["id"]: np.array(r["f"]) for r in cols.collect()}
    seen = {(1, 12), (1, 13), (3, 29)}
    for u, f in [(1, [1.0, 0.5]), (2, [0.0, 0.0]), (3, [-1.0, 2.0])]:
        cand = sorted((-(np.array(f) @ q), c) for c, q in cf.items() if (u, c) not in seen)[:4]
        mine = sorted((r["rank"], r["col"]) for r in got if r["id"] == u)
        assert [c for _, c in mine] == [c for _, c in cand]


def test_recommendations_against_brute_force(spark, small):
    from quarry.plans import ratings

    got = ratings.recommend_products_uv(spark, small).collect()
    model = ratings._uv(spark, small)
    P = {r["id"]: np.array(r["f"]) for r in model.rows.collect()}
    Q = {r["id"]: np.array(r["f"]) for r in model.cols.collect()}
    rated = {(r["r"], r["c"]) for r in ratings.rating_cells(spark, small).collect()}
    mine = {}
    for r in got:
        mine.setdefault(r["user_id"], []).append((r["rank"], r["product_id"], r["score"]))
    assert set(mine) == set(P)
    for u, p in P.items():
        want = sorted((-(p @ q), c) for c, q in Q.items() if (u, c) not in rated)[:10]
        have = sorted(mine[u])
        assert [c for _, c, _ in have] == [c for _, c in want]
        assert [s for _, _, s in have] == pytest.approx([-s for s, _ in want], rel=1e-9)
