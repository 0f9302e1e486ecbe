"""Profiles of any period from stored summaries of single days, without reading the rows again."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

HLL_BITS = 14  # standard error of a distinct count: about 0.8 %
KLL_SIZE = 1000  # rank error of a median: about 0.3 %

SUMMARY_SCHEMA = ("column_name string, row_count bigint, null_count bigint, distinct_sketch binary, "
                  "value_sketch binary, day date, version bigint")


def day_of(moment: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def summarise_days(rows: DataFrame, time_col: str) -> DataFrame:
    """One row per day and column: exact counts, a sketch of the distinct values and one of the numbers' order.

    Null, and NaN in floating columns, counts as null. Rows without a time belong to no day.
    Sketches are combined within each task, so a day may hold any number of rows.
    """
    columns = []
    for field in rows.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c + F.lit(0.0))  # adding 0 makes -0.0 and 0.0 one value
        numbers = F.kll_sketch_agg_double(c.cast("double"), KLL_SIZE) if isinstance(field.dataType, NumericType) else F.lit(None).cast("binary")
        columns.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"), F.count_if(c.isNull()).alias("null_count"),
            F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), HLL_BITS).alias("distinct_sketch"), numbers.alias("value_sketch")))
    days = rows.where(F.col(time_col).isNotNull()).groupBy(day_of(F.col(time_col)).alias("day")).agg(F.array(*columns).alias("columns"))
    return days.select(F.inline("columns"), "day")


def store_days(rows: DataFrame, time_col: str, path: str, anew: bool = False) -> None:
    """Add the summaries of the days in ``rows``, which must be complete, to the table at ``path``.

    A day stored before counts by its newest summary from now on. ``anew`` starts the table over.
    """
    summarise_days(rows, time_col).withColumn("version", F.lit(time.time_ns())).write.mode(
        "overwrite" if anew else "append").parquet(path)


def profile_periods(spark: SparkSession, path: str, period: Column) -> DataFrame:
    """One row per ``period`` (an expression of ``day``) and column, and per column with a null period over all days."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    days = stored.join(stored.groupBy("day").agg(F.max("version").alias("version")), ["day", "version"], "left_semi")
    merged = days.select("*", F.explode(F.array(period, F.lit(None))).alias("period")).groupBy("period", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_sketch").alias("distinct"), F.kll_merge_agg_double("value_sketch").alias("values"),
        F.count("value_sketch").alias("numeric"))
    known = (F.col("numeric") > 0) & (F.col("row_count") > F.col("null_count"))
    return merged.select(
        "period", "column_name", "row_count", "null_count", F.hll_sketch_estimate("distinct").cast("double").alias("distinct_estimate"),
        F.when(known, F.kll_sketch_get_quantile_double("values", F.lit(0.5))).alias("median_estimate"))
