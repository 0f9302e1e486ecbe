"""Exact medians per group that never hold a whole group's values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.session import per_group


def exact_median(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """``key, median``: the exact median of the non-null ``value`` of each group.

    For an even count it is the mean of the two middle values (so two opposite
    infinities give NaN). First pass: row count and an approximate bracket
    around the middle per group (``percentile_approx``, whose rank error is at
    most n / ``accuracy``). Second pass: each group counts its values below the
    bracket and counts equal values inside it, a band of about 4n / ``accuracy``
    rows besides repeats, to find the values at the two middle ranks. A group whose
    bracket misses (outside the sketch's guarantee) is counted in full.
    """
    slack = 2.0 / accuracy
    vals = df.select(F.col(key), F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    stats = per_group(vals.groupBy(key).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", [max(0.5 - slack, 0.0), min(0.5 + slack, 1.0)], accuracy).alias("_b"),
    ).select(key, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
             F.floor((F.col("_n") - 1) / 2).alias("_k1"), F.ceil((F.col("_n") - 1) / 2).alias("_k2")))
    tagged = vals.join(stats, key)
    below = tagged.groupBy(key).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_v").between(F.col("_lo"), F.col("_hi"))).alias("_band"),
    )
    checked = stats.join(below, key).withColumn(
        "_ok", (F.col("_below") <= F.col("_k1")) & (F.col("_below") + F.col("_band") > F.col("_k2"))
    )
    band = tagged.join(per_group(checked.select(key, "_below", "_ok")), key).where(
        ~F.col("_ok") | F.col("_v").between(F.col("_lo"), F.col("_hi"))
    )
    start = F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))
    equal = band.groupBy(key, "_v", "_k1", "_k2", start.alias("_start")).agg(F.count("*").alias("_times"))
    upto = F.col("_start") + F.sum("_times").over(Window.partitionBy(key).orderBy("_v"))
    placed = equal.withColumn("_upto", upto)
    at = lambda rank: F.max(F.when((F.col("_upto") > F.col(rank)) & (F.col("_upto") - F.col("_times") <= F.col(rank)), F.col("_v")))
    return placed.groupBy(key).agg((at("_k1") + at("_k2")).alias("_sum")).select(key, (F.col("_sum") / 2).alias("median"))
