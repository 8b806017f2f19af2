import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from quarry.functions.times import utc_day
from quarry.streaming import baskets as sb
from tests.oracle import rows_of

SCHEMA = "basket_id long, user_id long, store string, placed_at timestamp, received_at timestamp, items array<long>"


def _t(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


# Made-up deliveries for the test. Basket 1 is amended (its later delivery drops
# item 30), then a stale copy of its first content arrives late and must not win.
# Basket 2 has a repeated item and a null item; basket 3 has no item list.
FIRST = [
    (1, 7, "S1", _t(1, 23), _t(2), [10, 20, 30]),
    (2, 8, "S1", _t(1, 5), _t(2), [20, 10, 10, None]),
    (3, 9, "S2", _t(2), _t(3), None),
]
SECOND = [
    (1, 7, "S1", _t(1, 23), _t(4), [20, 10]),
    (4, 9, "S2", _t(2, 1), _t(4), [10, 30]),
]
LATE = [
    (1, 7, "S1", _t(1, 23), _t(3), [10, 20, 30]),
]


def _run(spark, root, feed, start, batches):
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
        query = start(stream, root)
        query.awaitTermination()
        assert query.exception() is None


def test_daily_counts_follow_amendments_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run(spark, root, os.path.join(root, "in"), sb.start_daily_item_counts, [FIRST, SECOND, LATE])
    got = rows_of(sb.daily_item_counts(spark, root))
    assert got == sorted(
        [(dt.date(2025, 3, 1), 10, 2), (dt.date(2025, 3, 1), 20, 2),
         (dt.date(2025, 3, 2), 10, 1), (dt.date(2025, 3, 2), 30, 1)],
        key=repr,
    )


def test_pair_counts_follow_amendments_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run(spark, root, os.path.join(root, "in"), sb.start_item_pair_counts, [FIRST, SECOND, LATE])
    got = rows_of(sb.item_pair_counts(spark, root, min_support=1))
    assert got == sorted([(10, 20, 2), (10, 30, 1)], key=repr)
    assert rows_of(sb.item_pair_counts(spark, root)) == [(10, 20, 2)]


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 23, 30),)], "t timestamp")
    assert df.select(utc_day(F.col("t"))).first()[0] == dt.date(2025, 3, 1)


def test_changes_need_no_python_call_per_basket(spark, tmp_path):
    changes = sb.basket_changes(spark.readStream.schema(SCHEMA).parquet(str(tmp_path)))
    assert "Python" not in changes._jdf.queryExecution().analyzed().toString()
    assert "InPandas" not in changes._jdf.queryExecution().analyzed().toString()
