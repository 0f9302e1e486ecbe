"""Exact row numbers within groups that stay parallel when one group is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.session import written


def bucketed_row_number(df: DataFrame, partition_cols: list[str], order: list[Column],
                        bucket: Column, out_col: str = "rank") -> DataFrame:
    """``row_number()`` over ``partition_cols`` ordered by ``order``, without one task per group.

    ``bucket`` must be an integer that never decreases along ``order`` (for
    example a coarse floor of the leading sort key). Rows are numbered within
    (group, bucket) in parallel; each bucket then adds the row count of the
    earlier buckets of its group, read from a table with one row per bucket.
    A group holding a third of all rows is thus spread over many tasks.
    """
    keyed = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*partition_cols, "_bkt").orderBy(*order)
    local = keyed.withColumn("_rn", F.row_number().over(w))
    counts = keyed.groupBy(*partition_cols, "_bkt").agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*partition_cols).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    out = local.join(offsets, [*partition_cols, "_bkt"], "left")
    return out.withColumn(out_col, (F.col("_off") + F.col("_rn")).cast("int")).drop("_bkt", "_rn", "_off")


def numbered(df: DataFrame, order: list[Column | str], out_col: str = "position", by: list[str] | None = None) -> DataFrame:
    """Add the place of every row in ``order``, counted from 0, overall or within each group of ``by``.

    No task holds all rows or a whole group: rows are cut into ranges at splitters that
    Spark samples, as many as there are shuffle partitions, and each range counts the
    rows of its group in earlier ranges on top of its own. Equal rows would all fall into
    one range, so end ``order`` with a key that tells rows apart. Rows are written
    once, to the shared folder, so that a repeated task finds them where they were; pass
    only the columns that are needed later.
    """
    by = list(by or [])
    # The upper bits of the id are the number of the range, the lower 33 the place in it.
    placed = written(df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
                     .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
    groups = [f"_by{i}" for i in range(len(by))]
    sizes = placed.groupBy(F.col("_range").alias("_in"), *[F.col(c).alias(g) for c, g in zip(by, groups)]).agg(
        F.count("*").alias("_size"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_in", *groups, (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_range") == F.col("_in")
    for c, g in zip(by, groups):
        same = same & F.col(c).eqNullSafe(F.col(g))
    # Without groups there is one row per range, however many rows there are.
    return placed.join(shifts if by else F.broadcast(shifts), same).withColumn(
        out_col, F.col("_at") + F.col("_shift")).drop("_range", "_at", "_in", "_shift", *groups)
