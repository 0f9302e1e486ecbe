"""Per-series window features: lags and trailing statistics that never look ahead.

A series may be long (or one series may hold a large share of all rows), so
no window spans a whole series. Rows get their exact position in the series
(numbered per year in parallel, then offset by the counts of earlier years);
the series is cut into blocks of ``block_rows`` positions, and each block also
receives a halo: the last rows of the previous block that its first rows look
back to; blocks hold at least twice the look-back. Every window then runs per (series, block), and halo rows are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.operators.ranking import bucketed_row_number

BLOCK_ROWS = 1024
BLOCK_DAYS = 371


def _blocks_by_rows(df: DataFrame, keys: list[str], time_col: str, halo: int, block_rows: int) -> DataFrame:
    """Add ``_pos``, ``_blk`` and halo copies (``_halo``) of the last ``halo`` rows of each block."""
    block_rows = max(block_rows, 2 * halo)
    ranked = bucketed_row_number(df, keys, [F.col(time_col).asc()], F.year(time_col), "_pos")
    base = ranked.withColumn("_blk", F.floor((F.col("_pos") - 1) / block_rows)).withColumn("_halo", F.lit(False))
    copies = base.where(F.pmod(F.col("_pos") - 1, F.lit(block_rows)) >= block_rows - halo).withColumn(
        "_blk", F.col("_blk") + 1
    ).withColumn("_halo", F.lit(True))
    return base.unionByName(copies)


def lag_features(df: DataFrame, keys: list[str], time_col: str, value_col: str,
                 lags: tuple[int, ...] = (1, 7), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``<value>_lag_<n>``: the value n rows earlier in the same series; gaps are not filled."""
    blocked = _blocks_by_rows(df, keys, time_col, max(lags), block_rows)
    w = Window.partitionBy(*keys, "_blk").orderBy("_pos")
    out = blocked
    for n in lags:
        out = out.withColumn(f"{value_col}_lag_{n}", F.lag(value_col, n).over(w))
    return out.where(~F.col("_halo")).drop("_pos", "_blk", "_halo")


def rolling_features(df: DataFrame, keys: list[str], time_col: str, value_col: str, n: int = 7,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Mean, sample deviation, min and max over the up to n rows before each row, excluding it."""
    blocked = _blocks_by_rows(df, keys, time_col, n, block_rows)
    w = Window.partitionBy(*keys, "_blk").orderBy("_pos").rowsBetween(-n, -1)
    v = F.col(value_col)
    out = (
        blocked.withColumn("roll_mean", F.avg(v).over(w))
        .withColumn("roll_std", F.stddev_samp(v).over(w))
        .withColumn("roll_min", F.min(v).over(w))
        .withColumn("roll_max", F.max(v).over(w))
    )
    return out.where(~F.col("_halo")).drop("_pos", "_blk", "_halo")


def value_days_before(df: DataFrame, keys: list[str], date_col: str, value_col: str, days: int,
                      out_col: str, block_days: int = BLOCK_DAYS) -> DataFrame:
    """The value of the same series exactly ``days`` days earlier, or null when that day is absent.

    Blocks are ranges of ``block_days`` days; each block's halo is the last
    ``days`` days of the previous block. A range frame on the day number holds
    only the wanted day, so no self-join is needed.
    """
    block_days = max(block_days, 2 * days)
    day: Column = F.unix_date(date_col)
    base = df.withColumn("_blk", F.floor(day / block_days)).withColumn("_halo", F.lit(False))
    copies = base.where(F.pmod(day, F.lit(block_days)) >= block_days - days).withColumn(
        "_blk", F.col("_blk") + 1
    ).withColumn("_halo", F.lit(True))
    w = Window.partitionBy(*keys, "_blk").orderBy(day).rangeBetween(-days, -days)
    out = base.unionByName(copies).withColumn(out_col, F.max(value_col).over(w))
    return out.where(~F.col("_halo")).drop("_blk", "_halo")
