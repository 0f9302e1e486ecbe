"""Row-wise preparation of sales facts: dates, weekdays, promotions, calendar parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import as_date, parse_date, promo_count


def prepare_sales(df: DataFrame, date_col: str = "date", promo_col: str = "onpromotion") -> DataFrame:
    """Parse ``date`` (bad text is null), add ``dow`` (Monday 0) and read promotions as whole numbers.

    Each step is skipped when its column is absent. Applying the step to its own
    output changes nothing, because already-typed columns pass through.
    """
    out = df
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    if date_col in types:
        out = out.withColumn(date_col, as_date(date_col, types[date_col]))
        out = out.withColumn("dow", F.weekday(F.col(date_col)))
    if promo_col in types:
        out = out.withColumn(promo_col, promo_count(promo_col, types[promo_col]))
    return out


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Year, month, day, ISO week, weekday (Monday 0) and weekend flag of a date column."""
    dtype = df.schema[date_col].dataType
    d = as_date(date_col, dtype)
    dow = F.weekday(d)
    return (
        df.withColumn(date_col, d)
        .withColumn("year", F.year(date_col))
        .withColumn("month", F.month(date_col))
        .withColumn("day", F.dayofmonth(date_col))
        .withColumn("week", F.weekofyear(date_col))
        .withColumn("day_of_week", dow)
        .withColumn("is_weekend", F.when(dow.isNotNull(), (dow >= 5).cast("int")))
    )


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct dates having at least one event that was not transferred away."""
    return (
        holidays.select(parse_date("date").alias("date"), "transferred")
        .where(F.col("date").isNotNull() & (F.col("transferred") == F.lit(False)))
        .select("date")
        .distinct()
    )


def holiday_flag(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday`` (1 or 0) without changing the row count.

    The right side is reduced to distinct dates first, so several events on one
    date cannot multiply facts; its size is bounded by the calendar.
    """
    dtype = df.schema[date_col].dataType
    facts = df.withColumn(date_col, as_date(date_col, dtype))
    flagged = holiday_dates(holidays).withColumn("_hol", F.lit(1))
    joined = facts.join(F.broadcast(flagged), facts[date_col] == flagged["date"], "left")
    return joined.select(
        *[facts[c] for c in facts.columns],
        F.coalesce(F.col("_hol"), F.lit(0)).alias("is_holiday"),
    )
