"""Compare Spark results with DuckDB SQL over the same tables."""

import math
import os

TABLES = [
    "sales_history", "sales_requests", "store_master", "store_traffic", "oil_prices",
    "holiday_events", "submissions", "knowledge_docs", "competitions", "agent_runs",
    "run_steps", "dataset_files",
]


def duck(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall()


def _norm(v):
    import datetime as dt

    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(spark_rows, duck_rows):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    return a == b
