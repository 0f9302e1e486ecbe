from shelfcast.operators.prepare import prepare_sales
from shelfcast.plans import oracle_sql


def test_prepare_is_idempotent(spark):
    df = spark.createDataFrame([("2024-01-01", " 2.7 "), ("bad", "x")], "date string, onpromotion string")
    once = prepare_sales(df)
    twice = prepare_sales(once)
    assert [tuple(r) for r in once.collect()] == [tuple(r) for r in twice.collect()]
    assert [(r.dow, r.onpromotion) for r in once.collect()] == [(0, 2), (None, 0)]
