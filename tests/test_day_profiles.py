import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.day_profiles import profile_periods, store_days
from shelfcast.plans.features import sales_profile_by_month


def expected(df, columns):
    """Exact counts of each column, and the bounds of an allowed median."""
    out = {}
    for c in columns:
        known = df[c].dropna()
        out[c] = len(df), len(df) - len(known), known.nunique(), known
    return out


def check(row, want, numeric):
    n, nulls, distinct, known = want
    assert (row.row_count, row.null_count) == (n, nulls)
    assert row.distinct_estimate == (distinct if distinct < 100 else pytest.approx(distinct, rel=0.05))
    if not numeric or not len(known):
        assert row.median_estimate is None
    else:
        m = row.median_estimate
        assert (known == m).any() and max((known < m).sum(), (known > m).sum()) <= 0.51 * len(known)


def test_months_match_exact_counts(spark, sf001, out_dir):
    rows = sales_profile_by_month(spark, sf001, out_dir).collect()
    history = pd.read_parquet(os.path.join(sf001, "sales_history.parquet"))
    months = history.loaded_at.dt.strftime("%Y-%m-01")
    assert {str(r.month) for r in rows} == {*months, "None"} and len(rows) == len(history.columns) * (months.nunique() + 1)
    for month, part in [("None", history), *list(history.groupby(months))[::9]]:
        want = expected(part, history.columns)
        for r in (r for r in rows if str(r.month) == month):
            check(r, want[r.column_name], r.column_name in ("id", "store_nbr", "sales"))


def test_days_are_added_and_replaced_alone(spark, tmp_path):
    day = lambda d, n: [(dt.datetime(2024, 5, d, 23, 59, i % 60), float(i) if i % 4 else None) for i in range(n)]
    save = lambda rows: store_days(spark.createDataFrame(rows, "at timestamp, v double"), "at", f"{tmp_path}/days")
    total = lambda: {r.period: (r.row_count, r.null_count, r.distinct_estimate) for r in profile_periods(
        spark, f"{tmp_path}/days", F.trunc("day", "month")).where("column_name = 'v'").collect()}
    save(day(1, 40))
    save(day(2, 80) + day(3, 10))
    whole = total()
    assert whole == {None: (130, 33, 60.0), dt.date(2024, 5, 1): (130, 33, 60.0)}
    save(day(2, 80))
    assert total() == whole
    save([(dt.datetime(2024, 6, 1), None)])
    assert total()[dt.date(2024, 6, 1)] == (1, 1, 0.0) and total()[None][0] == 131
