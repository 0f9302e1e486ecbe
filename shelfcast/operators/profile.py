"""Table profiles: types, row counts, missing values and distinct estimates per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Estimates below this are recounted exactly on the few columns concerned.
EXACT_BELOW = 1000


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long_table(df: DataFrame, stats: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Turn one wide row of ``<stat>__<i>`` columns into one row per column."""
    structs = []
    for i, name in enumerate(df.columns):
        parts = [F.lit(name).alias("column_name")]
        for stat, dtype in fields.items():
            parts.append(F.col(f"{stat}__{i}").cast(dtype).alias(stat))
        structs.append(F.struct(*parts))
    return stats.select(F.inline(F.array(*structs)))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type, rows, null count (NaN counts in floats) and null rate.

    All columns are profiled in one aggregate, so the table is scanned once and
    each task sends one partial row to the final aggregate.
    """
    aggs = [F.count("*").alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(_missing(df, name)).alias(f"null_count__{i}"))
    stats = df.agg(*aggs)
    for i, f in enumerate(df.schema.fields):
        stats = stats.withColumn(f"data_type__{i}", F.lit(f.dataType.simpleString()))
        stats = stats.withColumn(f"row_count__{i}", F.col("_rows"))
    long = _long_table(df, stats, {"data_type": "string", "row_count": "bigint", "null_count": "bigint"})
    return long.withColumn(
        "null_rate", F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double"))
    )


def approx_profile_table(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows, exact null counts and a HyperLogLog++ estimate of distinct non-null values per column.

    One pass computes counts and sketches for every column; ``rsd`` 0.02 gives a
    standard error near 1.6%, so estimates fall within 5% about 99.7% of the
    time, at a quarter of the sketch size of 0.01. Sketches of columns
    whose estimate is small are unreliable in relative terms, so those columns
    (and only those) are recounted exactly in a second pass that reads just them;
    a low-cardinality exact distinct holds little state per task.
    """
    aggs = [F.count("*").alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(_missing(df, name)).alias(f"null_count__{i}"))
        aggs.append(F.approx_count_distinct(F.col(f"`{name}`"), rsd).alias(f"distinct_estimate__{i}"))
    stats_row = df.agg(*aggs).first()
    small = [
        (i, name) for i, name in enumerate(df.columns)
        if stats_row[f"distinct_estimate__{i}"] < EXACT_BELOW
    ]
    exact = {}
    if small:
        ex = df.agg(*[F.count_distinct(F.col(f"`{n}`")).alias(f"e{i}") for i, n in small]).first()
        exact = {i: ex[f"e{i}"] for i, _ in small}
    rows = []
    for i, name in enumerate(df.columns):
        est = exact.get(i, stats_row[f"distinct_estimate__{i}"])
        rows.append((name, stats_row["_rows"], stats_row[f"null_count__{i}"], float(est)))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, row_count bigint, null_count bigint, distinct_estimate double"
    )
