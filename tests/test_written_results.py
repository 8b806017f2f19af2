"""Jobs that write text leave what they return; times and line patterns don't depend on the session."""

from quarry.plans import baskets, ratings, reviews


def lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_results_do_not_depend_on_the_session_time_zone(spark, small):
    def results():
        found = [baskets.son_month_candidates(spark, small), reviews.product_vector_drift(spark, small).drop("distance")]
        cells = ratings.heldout_uv_rmse(spark, small).select("train_cells", "test_cells")
        return [sorted(map(str, x.collect())) for x in [*found, cells]]

    want = results()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert results() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
