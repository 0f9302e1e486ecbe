import math

import numpy as np
import pandas as pd
import pytest


def test_blocked_windows_match_single_window(spark):
    import datetime as dt

    from shelfcast.operators.series import lag_features, rolling_features, value_days_before

    rng = np.random.default_rng(1)
    days = sorted(rng.choice(900, 400, replace=False))
    rows = [(1, "A", dt.date(2020, 1, 1) + dt.timedelta(days=int(d)), float(rng.integers(0, 50))) for d in days]
    rows += [(2, "B", dt.date(2021, 3, 1) + dt.timedelta(days=i), float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "store_nbr long, family string, date date, sales double")
    pdf = pd.DataFrame(rows, columns=["store_nbr", "family", "date", "sales"]).sort_values(["store_nbr", "date"])
    g = pdf.groupby("store_nbr").sales
    small = lag_features(df, ["store_nbr", "family"], "date", "sales", (1, 7), block_rows=16).toPandas()
    m = pdf.assign(l7=g.shift(7)).merge(small, on=["store_nbr", "family", "date"])
    assert len(m) == len(pdf) and np.allclose(m.l7.fillna(-1), m.sales_lag_7.fillna(-1))
    roll = rolling_features(df, ["store_nbr", "family"], "date", "sales", 7, block_rows=16).toPandas()
    want = g.shift(1).groupby(pdf.store_nbr).rolling(7, min_periods=1).max().reset_index(level=0, drop=True)
    m = pdf.assign(hi=want).merge(roll, on=["store_nbr", "family", "date"])
    assert np.allclose(m.hi.fillna(-1), m.roll_max.fillna(-1))
    week = value_days_before(df, ["store_nbr", "family"], "date", "sales", 7, "p", block_days=30).toPandas()
    prev = pdf.assign(date=pdf.date + dt.timedelta(days=7))
    m = pdf.merge(prev, on=["store_nbr", "family", "date"], how="left", suffixes=("", "_p")).merge(
        week, on=["store_nbr", "family", "date"])
    assert np.allclose(m.sales_p.fillna(-1), m.p.fillna(-1))
