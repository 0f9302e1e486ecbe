"""Jobs over the prediction tables uploaded by agent runs (``submissions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.ingest import clean_sales
from shelfcast.operators.leaderboard import rank_by_error, weekday_outcomes
from shelfcast.operators.validate import (
    finalize_submissions,
    repair_submissions,
    run_means,
    summarize_submissions,
    validate_submissions,
)
from shelfcast.plans.ingest import read_raw_sales
from shelfcast.session import ORDER_COL, output_dir, read_ordered, read_table
from shelfcast.sources.sinks import write_json_lines, write_ordered_csv


def submission_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every run's predictions against the request ids; write issues and a validity flag per run.

    ``<out>/issues`` holds one row per (run, check) with n not 0; ``<out>/validity``
    one row per run, valid exactly when it has no issue row.
    """
    out = output_dir(spark, "submission_validation", out_dir)
    subs = read_table(spark, data_dir, "submissions")
    template = read_table(spark, data_dir, "sales_requests").select("id")
    issues = validate_submissions(subs, template)
    issues.write.mode("overwrite").partitionBy("run_id").parquet(f"{out}/issues")
    written = spark.read.schema(issues.schema).parquet(f"{out}/issues").select(
        F.col("run_id").cast("bigint").alias("run_id"), "check", "n"
    )
    validity = (
        subs.select("run_id").distinct()
        .join(written.select("run_id").distinct().withColumn("_bad", F.lit(True)), "run_id", "left")
        .select("run_id", F.col("_bad").isNull().alias("valid"))
    )
    write_json_lines(validity, f"{out}/validity")
    return written


def submission_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill each run's missing predictions with its median and clip infinities to its finite extremes.

    Writes one CSV folder per run (``<out>/run_id=<r>``) with columns id, sales.
    """
    out = output_dir(spark, "submission_repair", out_dir)
    subs = read_ordered(spark, data_dir, "submissions")
    repaired = repair_submissions(subs).select("run_id", "id", "sales", ORDER_COL)
    write_ordered_csv(repaired, out, ORDER_COL, ["id", "sales"], partition_by=["run_id"])
    return repaired.drop(ORDER_COL)


def summarize_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values and spread of every run's predictions."""
    return summarize_submissions(read_table(spark, data_dir, "submissions"))


def finalize_run_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Align each run to the request template, fill gaps with the run's mean, write one CSV per run.

    Each run's CSV (``<out>/submissions/run_id=<r>``) is in request order; the
    mean after filling per run goes to ``<out>/final_means``.
    """
    out = output_dir(spark, "finalize_run_submissions", out_dir)
    subs = read_table(spark, data_dir, "submissions")
    template = read_ordered(spark, data_dir, "sales_requests").select("id", ORDER_COL)
    final = finalize_submissions(subs, template, order_col=ORDER_COL)
    write_ordered_csv(final, f"{out}/submissions", ORDER_COL, ["id", "sales"], partition_by=["run_id"])
    written = spark.read.schema("id bigint, sales double, run_id bigint").option("header", True).csv(
        f"{out}/submissions"
    )
    write_json_lines(run_means(written), f"{out}/final_means")
    return written.select("run_id", "id", "sales")


def submission_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by the error of their repaired and aligned predictions against the sales that followed.

    The sales of the latest same weekday stand in for days after the history's end. Every run is
    ranked; ``valid`` tells whether its upload had no issue before the repair.
    """
    subs = read_table(spark, data_dir, "submissions")
    requests = read_table(spark, data_dir, "sales_requests")
    issues = validate_submissions(subs, requests.select("id")).select("run_id").distinct().withColumn("_issue", F.lit(True))
    agents = read_table(spark, data_dir, "agent_runs").groupBy("run_id").agg(F.min("agent_type").alias("agent_type"))
    runs = subs.select("run_id").distinct().join(agents, "run_id", "left").join(issues, "run_id", "left").select(
        "run_id", "agent_type", F.col("_issue").isNull().alias("valid"))
    predictions = finalize_submissions(repair_submissions(subs), requests.select("id"))
    outcomes = weekday_outcomes(requests, clean_sales(read_raw_sales(spark, data_dir)))
    return rank_by_error(predictions, outcomes, runs).select("run_id", "agent_type", "valid", "n_scored", "rmsle", "rank")
