"""Cross-validation folds of many task folders at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def folder_folds(planned: DataFrame, k: int = 5) -> DataFrame:
    """Every planned folder without sales ``k`` times, as if its train table were all there is.

    A fold is a folder of its own, named ``<fold>:<dataset>``: ``test`` holds the withheld train rows with
    the columns of the real test table, ``train`` and ``labels`` the others and ``actual`` the withheld labels.
    Rows without a label take no part. They are dealt in a fixed random order, class by class, so
    that folds differ by one row at most, also within a class. A fold whose train rows have a single
    label is predicted by it, so its ``method`` is 'mean'; ``planned_method`` keeps the folder's.
    """
    classes = F.transform("labels", lambda v, i: F.when(v.isNotNull(), F.struct(
        F.when(F.col("method") == "classify", v).alias("label"), F.xxhash64(i).alias("draw"), i.alias("at"))))
    dealt = F.transform(F.array_sort(F.filter(classes, lambda c: c.isNotNull())), lambda c, j: F.struct(c["at"].alias("at"), (j % k + 1).alias("fold")))
    # Renamed, as the folds get labels of their own below.
    folds = planned.where("method != 'sales'").withColumn("_dealt", dealt).withColumnRenamed("labels", "_labels").withColumn("_fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    places = lambda keep: F.array_sort(F.transform(F.filter("_dealt", keep), lambda d: d["at"]))
    folds = folds.withColumn("_held", places(lambda d: d["fold"] == F.col("_fold"))).withColumn(
        "_used", places(lambda d: d["fold"] != F.col("_fold"))).where("size(_held) > 0 and size(_used) > 0")

    def part(columns: Column, at: str) -> Column:
        cells = lambda c: F.transform(at, lambda i: F.get(c["cells"], i))
        return F.struct(F.transform(columns, lambda c: F.struct(c["name"].alias("name"), c["data_type"].alias("data_type"), cells(c).alias("cells"))).alias("columns"),
                        F.size(at).cast("bigint").alias("n_rows"))

    asked = F.filter("train.columns", lambda c: F.exists("test.columns", lambda t: t["name"] == c["name"]))
    picked = lambda at: F.transform(at, lambda i: F.get("_labels", i))
    one_label = F.size(F.array_distinct(picked("_used"))) < 2
    return folds.select(
        F.concat_ws(":", "_fold", "dataset").alias("dataset"), part(F.col("train.columns"), "_used").alias("train"), part(asked, "_held").alias("test"),
        "id_col", "target", picked("_used").alias("labels"), picked("_held").alias("actual"),
        F.when(one_label, "mean").otherwise(F.col("method")).alias("method"), F.col("method").alias("planned_method"))


def expanding_sales_folds(sales: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Train and validation rows of ``k`` expanding folds per dataset, each row with its ``fold``.

    The last k blocks of floor(D / (k + 1)) of a dataset's D dates validate one after the other;
    all earlier dates train. Datasets with fewer than k + 1 dates have no folds.
    """
    by_date = Window.partitionBy("dataset").orderBy("date")
    dates = sales.select("dataset", "date").distinct().withColumn("_pos", F.row_number().over(by_date)).withColumn(
        "_days", F.count("*").over(Window.partitionBy("dataset")))
    size = F.floor(F.col("_days") / (k + 1))
    blocks = dates.where(size > 0).select("dataset", "date", (k - F.floor((F.col("_days") - F.col("_pos")) / size)).cast("int").alias("_block"))
    rows = sales.join(blocks, ["dataset", "date"])
    train = rows.where(F.col("_block") < k).withColumn("fold", F.explode(F.sequence(F.greatest("_block", F.lit(0)) + 1, F.lit(k))))
    return train.drop("_block"), rows.where("_block > 0").withColumnRenamed("_block", "fold")
