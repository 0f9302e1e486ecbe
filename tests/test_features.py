import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from shelfcast.operators.prepare import calendar_features, holiday_flag
from shelfcast.operators.profile import approx_profile_table, profile_table
from shelfcast.plans import features


def test_medians_fill_only_missing_requests(spark, sf001):
    exact = {r.id: r.onpromotion for r in features.impute_median_job(spark, sf001).collect()}
    approx = {r.id: r.onpromotion for r in features.approx_median_impute_job(spark, sf001).collect()}
    train = pd.read_parquet(f"{sf001}/sales_history.parquet").onpromotion.str.strip()
    vals = pd.to_numeric(train, errors="coerce").dropna()
    n = len(vals)
    req = pd.read_parquet(f"{sf001}/sales_requests.parquet")
    given = pd.to_numeric(req.onpromotion.str.strip(), errors="coerce")
    for i, v in zip(req.id, given):
        if pd.notna(v):
            assert exact[i] == v and approx[i] == v
        else:
            assert exact[i] == vals.median()
    fills = {approx[i] for i, v in zip(req.id, given) if pd.isna(v)}
    assert len(fills) <= 1
    for m in fills:
        assert m in set(vals)
        assert (vals < m).sum() <= n / 2 + 0.01 * n and (vals > m).sum() <= n / 2 + 0.01 * n


def test_calendar_features(spark):
    df = spark.createDataFrame([(1, " 2021-01-03 "), (2, "bad")], "id long, date string")
    rows = {r.id: r for r in calendar_features(df).collect()}
    r = rows[1]
    assert (r.year, r.month, r.day, r.week, r.day_of_week, r.is_weekend) == (2021, 1, 3, 53, 6, 1)
    assert rows[2].year is None and rows[2].is_weekend is None


def test_holiday_flag_keeps_rows(spark):
    facts = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02"), (3, None)], "id long, date string")
    hol = spark.createDataFrame(
        [("2024-01-01", "Holiday", False), ("2024-01-01", "Event", False), ("2024-01-02", "Holiday", True)],
        "date string, type string, transferred boolean",
    )
    got = dict((r.id, r.is_holiday) for r in holiday_flag(facts, hol).collect())
    assert got == {1: 1, 2: 0, 3: 0}


def test_forward_fill_matches_pandas(spark, sf001):
    oil = pd.read_parquet(f"{sf001}/oil_prices.parquet")
    oil["d"] = pd.to_datetime(oil.date.str.strip(), format="%Y-%m-%d", errors="coerce")
    want = oil.dropna(subset=["d"]).sort_values("d").dcoilwtico.ffill().tolist()
    got = [r.dcoilwtico for r in features.forward_fill_job(spark, sf001).orderBy("date").collect()]
    assert [None if pd.isna(x) else x for x in want] == got


def test_profile_matches_pandas(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/sales_history.parquet")
    got = {r.column_name: r for r in profile_table(spark.read.parquet(f"{sf001}/sales_history.parquet")).collect()}
    for c in pdf.columns:
        assert got[c].row_count == len(pdf)
        assert got[c].null_count == pdf[c].isna().sum()
    assert got["sales"].data_type == "double" and got["loaded_at"].data_type == "timestamp"


def test_approx_profile_within_bounds(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/sales_history.parquet")
    got = {r.column_name: r for r in approx_profile_table(spark.read.parquet(f"{sf001}/sales_history.parquet")).collect()}
    for c in pdf.columns:
        exact = pdf[c].dropna().nunique()
        est = got[c].distinct_estimate
        if exact < 100:
            assert est == exact
        else:
            assert abs(est - exact) / exact <= 0.05


def test_date_parsing_rules(spark):
    df = spark.createDataFrame([(" 2015-06-01\t",), ("2015-6-1",), ("31/12/2015",), ("2015-02-30",), ("",)], "date string")
    got = [r.date for r in calendar_features(df.withColumn("id", F.lit(1))).collect()]
    assert got == [dt.date(2015, 6, 1), None, None, None, None]
