import math

import pandas as pd
from table_checks import duck, same_rows
from shelfcast.plans import oracle_sql, submissions

INF = float("inf")
SUB = "run_id long, id long, sales double"


def test_validation_matches_sql(spark, sf001, out_dir):
    got = submissions.submission_validation(spark, sf001, out_dir).collect()
    assert same_rows(got, duck(oracle_sql.SUBMISSION_ISSUES_SQL, sf001))
    valid = {r.run_id: r.valid for r in spark.read.json(f"{out_dir}/validity").collect()}
    flagged = {r.run_id for r in got}
    assert all(valid[r] == (r not in flagged) for r in valid)


def test_finalize_writes_one_csv_per_run_in_request_order(spark, sf001, out_dir):
    import glob

    got = submissions.finalize_run_submissions(spark, sf001, out_dir)
    runs = {r.run_id for r in got.select("run_id").distinct().collect()}
    assert {int(p.split("=")[-1]) for p in glob.glob(f"{out_dir}/submissions/run_id=*")} == runs
    order = {i: k for k, i in enumerate(pd.read_parquet(f"{sf001}/sales_requests.parquet").id)}
    for path in glob.glob(f"{out_dir}/submissions/run_id=*"):
        ids = []
        for f in sorted(glob.glob(f"{path}/part-*.csv")):
            ids += list(pd.read_csv(f).id)
        assert [order[i] for i in ids] == sorted(order[i] for i in ids)


def test_exact_median_matches_numpy(spark):
    import numpy as np

    from shelfcast.operators.quantiles import exact_median

    rng = np.random.default_rng(3)
    rows = []
    for g, n in enumerate([1, 2, 5, 1000, 20001]):
        vals = rng.integers(0, 50, n).astype(float) if g == 3 else rng.normal(0, 1, n)
        rows += [(g, float(v)) for v in vals]
    rows += [(9, INF), (9, INF), (9, 1.0), (10, -INF), (10, INF), (11, None)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: r.median for r in exact_median(df, "g", "v", accuracy=100).collect()}
    for g in range(5):
        want = float(np.median([v for k, v in rows if k == g]))
        assert got[g] == want
    assert got[9] == INF and math.isnan(got[10]) and 11 not in got
