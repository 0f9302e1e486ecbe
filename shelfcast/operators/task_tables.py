"""From the tables of task folders to models: which files, which columns, which kind of prediction.

A folder is one row that holds its train, test and template tables as arrays of
cells, so choices that need a whole column are made inside that row and all
folders are handled together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import is_infinite
from shelfcast.operators.models import infer_roles
from shelfcast.operators.uploads import id_key
from shelfcast.sources.csv_tables import number_of

SALES_KEYS = ["date", "store_nbr", "family"]
BINS = 32  # values told apart per feature


def column_cells(columns: Column, name: Column | str) -> Column:
    """The cells of the column called ``name``, null if there is none."""
    return F.get(F.filter(columns, lambda c: c["name"] == name), F.lit(0))["cells"]


def _names(columns: Column) -> Column:
    return F.transform(columns, lambda c: c["name"])


def task_folders(tables: DataFrame) -> DataFrame:
    """``dataset, train, test, template``: the readable table with the smallest path per folder and role."""
    table = F.when(F.col("problem").isNull(), F.struct("columns", "n_rows"))
    chosen = lambda role: F.min_by(table, F.when(table.isNotNull() & (F.col("role") == role), F.col("path")))
    return tables.groupBy("dataset").agg(
        chosen("train").alias("train"), chosen("test").alias("test"), chosen("sample_submission").alias("template"))


def plan_predictions(folders: DataFrame) -> DataFrame:
    """Add ``id_col, target, labels, method`` to folders with train and test rows.

    A folder with the columns of daily store sales gets the method 'sales'. Otherwise the
    finite numbers in the target column decide: two distinct ones 'classify' (labels
    become 0 and 1, the larger), more 'regress', else 'mean'.
    """
    train, test = F.col("train.columns"), F.col("test.columns")
    counted = F.transform(test, lambda c: F.struct(c["name"].alias("name"), F.size(F.array_distinct(
        F.filter(c["cells"], lambda v: v.isNotNull()))).cast("bigint").alias("n_distinct")))
    typed = F.transform(train, lambda c: F.struct(c["name"].alias("name"), c["data_type"].alias("dtype")))
    template = F.coalesce(_names(F.col("template.columns")), F.array().cast("array<string>"))
    # The first name of a template of one column counts as well.
    id_col, target = infer_roles(typed, counted, F.concat(template, template))
    has = lambda columns, names: F.size(F.array_except(F.array(*map(F.lit, names)), _names(columns))) == 0
    is_sales = has(train, [*SALES_KEYS, "sales"]) & has(test, SALES_KEYS)
    found = folders.where("train.n_rows > 0 and test.n_rows > 0").select(
        "*", id_col.alias("id_col"), F.when(is_sales, F.lit("sales")).otherwise(target).alias("target"), is_sales.alias("_sales"))
    numbers = F.transform(column_cells(train, F.col("target")), number_of)
    found = found.withColumn("labels", F.transform(numbers, lambda v: F.when(~is_infinite(v), v)))
    found = found.withColumn("_kinds", F.array_sort(F.array_distinct(F.filter("labels", lambda v: v.isNotNull()))))
    method = (
        F.when(F.col("_sales"), "sales").when(F.size("_kinds") == 2, "classify").when(F.size("_kinds") > 2, "regress")
        .otherwise("mean"))
    coded = F.transform("labels", lambda v: (v == F.get("_kinds", F.lit(1))).cast("double"))
    return found.withColumn("method", method).withColumn(
        "labels", F.when(F.col("method") == "classify", coded).otherwise(F.col("labels"))).drop("_sales", "_kinds")


def sales_rows(planned: DataFrame, part: str) -> DataFrame:
    """``dataset, at, date, store_nbr, family, sales`` of the folders with sales, from their ``part`` tables."""
    columns = F.col(f"{part}.columns")
    sales = F.col("labels") if part == "train" else F.transform(column_cells(columns, "date"), lambda _: F.lit(None).cast("double"))
    zipped = planned.where("method = 'sales'").select(
        "dataset", *[column_cells(columns, c).alias(c) for c in SALES_KEYS], sales.alias("sales"))
    rows = zipped.select("dataset", F.posexplode(F.arrays_zip(*SALES_KEYS, "sales")).alias("at", "row"))
    return rows.select("dataset", "at", "row.*").withColumn("store_nbr", id_key(F.col("store_nbr")))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` and the lambdas in it refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _cuts(ordered: Column) -> Column:
    """Up to BINS - 1 values that cut sorted ones into bins: one bin per value if they are few, else equal shares."""
    shares = F.transform(F.sequence(F.lit(1), F.lit(BINS - 1)), lambda i: F.get(ordered, F.floor(i * F.size(ordered) / BINS).cast("int")))
    return _bound(F.array_distinct(ordered), lambda distinct: F.when(F.size(distinct) <= BINS, distinct).otherwise(F.array_distinct(shares)))


def _binned(cells: Column, fitted: Column) -> Column:
    """The bin of each cell, from 1, by cuts fitted on other cells of the column; 0 for a missing one."""
    known = F.array_sort(F.filter(fitted, lambda v: v.isNotNull()))
    return _bound(_bound(known, _cuts), lambda cuts: F.transform(
        cells, lambda v: F.when(v.isNull(), 0).otherwise(1 + F.size(F.filter(cuts, lambda cut: cut < v)))))


def feature_rows(planned: DataFrame) -> DataFrame:
    """``dataset, method, is_test, at, bins, label`` of the folders without sales.

    Features are the columns that train and test share, without id and target. Numbers
    are ordered by value and text by code points; both are cut into bins fitted on train.
    """
    test = F.col("test.columns")
    shared = F.filter("train.columns", lambda c: F.array_contains(_names(test), c["name"]) & ~c["name"].eqNullSafe(
        F.col("id_col")) & ~c["name"].eqNullSafe(F.col("target")))

    def binned(column: Column, cells: Column) -> Column:
        numbers = lambda c: F.transform(c, number_of)
        return F.when(column["data_type"] == "string", _binned(cells, column["cells"])).otherwise(
            _binned(numbers(cells), numbers(column["cells"])))

    def rows(part: str, cells, label) -> DataFrame:
        # Columns turn into rows inside the folder's row: a row that leaves it carries its own cells, not the table.
        places = F.sequence(F.lit(0), F.col(f"{part}.n_rows").cast("int") - 1)
        placed = _bound(F.transform(shared, lambda c: binned(c, cells(c))), lambda columns: F.transform(places, lambda at: F.struct(
            at.alias("at"), F.transform(columns, lambda b: F.get(b, at)).alias("bins"), label(at).alias("label"))))
        return planned.where("method != 'sales'").select("dataset", "method", F.lit(part == "test").alias("is_test"), F.inline(placed))

    return rows("train", lambda c: c["cells"], lambda at: F.get("labels", at)).union(
        rows("test", lambda c: column_cells(test, c["name"]), lambda at: F.lit(None).cast("double")))


def answer_templates(planned: DataFrame, predictions: DataFrame) -> DataFrame:
    """``dataset, at, id, method, prediction``: the rows that each folder's template asks for, in its order.

    ``predictions`` holds ``dataset, at, prediction`` per test row. A template id gets every test
    row of that id, and the folder's mean prediction if there is none. Without a template the
    test rows are the answer.
    """
    ids = lambda columns, name: F.coalesce(column_cells(columns, name), F.transform(columns[0]["cells"], lambda _: F.lit(None).cast("string")))
    tested = planned.select("dataset", "method", F.col("template").isNotNull().alias("has_template"),
                            F.posexplode(ids(F.col("test.columns"), F.col("id_col"))).alias("at", "id"))
    tested = tested.join(predictions, ["dataset", "at"])
    means = tested.groupBy("dataset").agg(F.avg("prediction").alias("mean"))
    asked = planned.where("template is not null").select(
        "dataset", "method", F.posexplode("template.columns")).where("pos = 0").select(
        "dataset", "method", F.posexplode("col.cells").alias("at", "id"))
    answers = tested.select(F.col("dataset").alias("_dataset"), id_key(F.col("id")).alias("_key"), "prediction")
    matched = asked.join(answers, (F.col("dataset") == F.col("_dataset")) & (id_key(F.col("id")) == F.col("_key")), "left").join(means, "dataset")
    return matched.select("dataset", "at", "id", "method", F.coalesce("prediction", "mean").alias("prediction")).union(
        tested.where("not has_template").select("dataset", "at", "id", "method", "prediction"))


def train_test_mismatches(folders: DataFrame) -> DataFrame:
    """``dataset, issue, column_name, n``: where the train and test tables of a folder do not fit together.

    ``no_train`` and ``no_test`` stand alone. ``only_in_train`` and ``only_in_test`` name columns that the other
    table lacks. Shared columns are checked in turn for cells (``no_values``), for text on one side only
    (``data_type``) and for text values that only the test table has (``unseen_values``, ``n`` of them). Of
    columns with one name the first counts.
    """
    absent = [F.when(F.col(part).isNull(), F.lit(f"no_{part}")) for part in ("train", "test")]
    lacking = folders.select("dataset", F.explode(F.array_compact(F.array(*absent))).alias("issue")).select(
        "dataset", "issue", F.lit(None).cast("string").alias("column_name"), F.lit(1).cast("bigint").alias("n"))

    # Both sides of a column are paired inside the folder's row, so each row that leaves it holds one column's cells.
    column = lambda part, name: F.get(F.filter(f"{part}.columns", lambda c: c["name"] == name), F.lit(0))
    names = F.array_union(_names(F.col("train.columns")), _names(F.col("test.columns")))
    pairs = folders.where("train is not null and test is not null").select("dataset", F.inline(F.transform(
        names, lambda n: F.struct(n.alias("column_name"), column("train", n).alias("a"), column("test", n).alias("b")))))
    empty = lambda side: F.forall(f"{side}.cells", lambda c: c.isNull())
    is_text = lambda side: F.col(f"{side}.data_type") == "string"
    unseen = F.size(F.array_except(F.filter("b.cells", lambda c: c.isNotNull()), F.col("a.cells")))
    issue = (
        F.when(F.col("b").isNull(), F.lit("only_in_train"))
        .when(F.col("a").isNull(), F.lit("only_in_test"))
        .when(empty("a") | empty("b"), F.lit("no_values"))
        .when(is_text("a") != is_text("b"), F.lit("data_type"))
        .when(is_text("a"), F.lit("unseen_values"))
    )
    found = pairs.select("dataset", issue.alias("issue"), "column_name", F.when(issue == "unseen_values", unseen).otherwise(1).cast("bigint").alias("n"))
    return lacking.union(found.where("issue is not null and n > 0"))
