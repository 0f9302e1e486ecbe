"""Jobs over task folders: from downloaded train, test and template files to finished submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.boosting import boosted_predictions
from shelfcast.operators.forecast import dow_mean_forecast
from shelfcast.operators.metrics import forecast_errors
from shelfcast.operators.prepare import prepare_sales
from shelfcast.operators.task_folds import expanding_sales_folds, folder_folds
from shelfcast.operators.task_tables import answer_templates, feature_rows, plan_predictions, sales_rows, task_folders
from shelfcast.operators.uploads import quoted, written_number
from shelfcast.session import checkpointed, output_dir, read_table, written
from shelfcast.sources.csv_tables import csv_files, read_tables
from shelfcast.sources.sinks import write_json_lines


def planned_folders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All task folders, and the plan of those that can be predicted; files are read and parsed once.

    A row holds whole tables. Checkpoints are read row by row, while Parquet would load thousands of rows at a time.
    """
    files = csv_files(read_table(spark, data_dir, "bundle_files"))
    folders = checkpointed(task_folders(read_tables(files.where("error is not null or role != 'auxiliary'"))), spark)
    return folders, checkpointed(plan_predictions(folders), spark)


def _submission_lines(planned: DataFrame, answers: DataFrame) -> DataFrame:
    """``dataset, at, value``: the CSV lines of each submission, the header at -1."""
    names = F.when(F.col("template").isNotNull(), F.transform("template.columns", lambda c: c["name"])).otherwise(
        F.array(F.coalesce("id_col", F.lit("id")), F.coalesce("target", F.lit("prediction"))))
    header = planned.select("dataset", names.alias("names"))
    lines = answers.join(header, "dataset").select(
        "dataset", "at", F.concat(
            F.coalesce(quoted(F.col("id")), F.lit("")),
            # A template with more columns asks for the same prediction in each.
            F.repeat(F.concat(F.lit(","), written_number(F.col("prediction"))), F.greatest(F.size("names") - 1, F.lit(1)))).alias("value"))
    return header.select("dataset", F.lit(-1).alias("at"), F.array_join(F.transform("names", quoted), ",").alias("value")).union(lines)


def bundle_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 300) -> DataFrame:
    """Predict what every task folder asks for and write one finished submission per folder.

    The files decide the method: daily store sales are forecast from day-of-week means;
    other tables get boosted trees (a probability for two label values, a number for
    more) or the mean label. All folders go through one job. ``<out>/submissions`` holds a
    folder with one CSV per dataset, with the template's column names and row order,
    ``<out>/means`` the mean prediction per dataset and ``<out>/without_submission`` the
    datasets that lack train or test rows. Returns the predictions.
    """
    out = output_dir(spark, "bundle_submissions", out_dir)
    folders, planned = planned_folders(spark, data_dir)
    sales = dow_mean_forecast(
        prepare_sales(sales_rows(planned, "train")), prepare_sales(sales_rows(planned, "test")).drop("sales"), by=["dataset"])
    rows = written(feature_rows(planned), "task-rows")
    trees = rows.where("is_test").join(boosted_predictions(rows, rounds), ["dataset", "bins"])
    predictions = sales.select("dataset", "at", F.col("sales").alias("prediction")).union(trees.select("dataset", "at", "prediction"))
    answers = written(answer_templates(planned, predictions), "task-answers")

    # A submission is no longer than its template, so one task can write it in order.
    lines = _submission_lines(planned, answers).repartition("dataset").sortWithinPartitions("dataset", "at")
    lines.select("dataset", "value").write.mode("overwrite").partitionBy("dataset").text(f"{out}/submissions")
    write_json_lines(answers.groupBy("dataset", "method").agg(
        F.count("*").alias("n_rows"), F.avg("prediction").alias("mean_prediction")), f"{out}/means")
    lacks = lambda part: F.when(F.coalesce(F.col(f"{part}.n_rows"), F.lit(0)) == 0, F.lit(f"no readable {part} rows"))
    write_json_lines(folders.join(planned.select("dataset"), "dataset", "left_anti").select(
        "dataset", F.concat_ws(", ", lacks("train"), lacks("test")).alias("reason")), f"{out}/without_submission")
    return answers.select("dataset", "id", "method", "prediction")


def bundle_cross_validation(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None, rounds: int = 300) -> DataFrame:
    """Error of every task folder's model on ``k`` folds of its train table, beside that of the mean train label.

    Store sales are validated on ever later blocks of dates and scored by RMSLE where sales are
    not negative, other tables on random folds, stratified by class, by the root mean squared error. Models
    are those of ``bundle_submissions`` and see the train rows of their fold alone. Folders that
    cannot be validated go to ``<out>/not_validated`` with the reason.
    """
    out = output_dir(spark, "bundle_cross_validation", out_dir)
    folders, planned = planned_folders(spark, data_dir)

    sold = prepare_sales(sales_rows(planned, "train")).where("date is not null and sales is not null")
    train, valid = expanding_sales_folds(sold, k)
    key = ["dataset", "fold"]
    means = train.groupBy(*key).agg(F.avg("sales").alias("mean"), F.count("*").alias("n_train"))
    forecast = dow_mean_forecast(train, valid.where("sales >= 0").withColumnRenamed("sales", "actual"), out_col="prediction", by=key).join(means, key)
    columns = [*key, "n_train", "actual", "prediction", "mean"]
    errors = lambda df, column: forecast_errors(df, "actual", column, ["method", *key, "n_train"])
    sales = forecast.select(F.lit("sales").alias("method"), *columns)
    of_sales = errors(sales, "prediction").select("dataset", "method", "fold", "n_train", F.col("n_rows").alias("n_valid"), F.col("rmsle").alias("error")).join(
        errors(sales, "mean").select(*key, F.col("rmsle").alias("baseline_error")), key)

    folds = checkpointed(folder_folds(planned, k), spark)
    rows = written(feature_rows(folds), "fold-rows")
    constant = rows.where("not is_test").groupBy("dataset").agg(F.avg("label").alias("mean"), F.count("label").alias("n_train"))
    actual = folds.select("dataset", "planned_method", F.posexplode("actual").alias("at", "actual"))
    scored = rows.where("is_test").join(boosted_predictions(rows, rounds), ["dataset", "bins"]).select("dataset", "method", "at", "prediction").join(
        actual, ["dataset", "at"]).join(constant, "dataset")
    baseline = F.when(F.col("method") == "mean", F.col("prediction")).otherwise(F.col("mean"))
    rmse = lambda p: F.sqrt(F.avg(F.pow(p - F.col("actual"), 2)))
    of_tables = scored.groupBy("dataset", "planned_method", "n_train").agg(
        F.count("*").alias("n_valid"), rmse(F.col("prediction")).alias("error"), rmse(baseline).alias("baseline_error")).select(
        F.expr("substr(dataset, instr(dataset, ':') + 1)").alias("dataset"), F.col("planned_method").alias("method"),
        F.substring_index("dataset", ":", 1).cast("int").alias("fold"), "n_train", "n_valid", "error", "baseline_error")

    report = written(of_sales.select(*of_tables.columns).union(of_tables), "fold-errors")
    known = planned.select("dataset", F.lit("too few labelled rows").alias("_few"))
    write_json_lines(folders.join(report, "dataset", "left_anti").join(known, "dataset", "left").select(
        "dataset", F.coalesce("_few", F.lit("no readable train or test rows")).alias("reason")), f"{out}/not_validated")
    return report
