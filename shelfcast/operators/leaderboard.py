"""Accuracy of uploaded prediction tables against the sales that followed, and their ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import is_infinite, parse_date, trim_ws
from shelfcast.operators.metrics import forecast_errors
from shelfcast.operators.ranking import numbered


def weekday_outcomes(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """``id, outcome`` of the requests whose series has sales on their weekday: the latest such day's.

    Stands in for the sales of days that the history does not reach yet. Negative sales
    are no outcome.
    """
    series = ["store_nbr", "family", "dow"]
    latest = clean.groupBy("store_nbr", "family", F.weekday("date").alias("dow")).agg(F.max_by("sales", "date").alias("outcome"))
    asked = requests.select("id", "store_nbr", F.upper(trim_ws("family")).alias("family"), F.weekday(parse_date("date")).alias("dow"))
    return asked.join(latest.where(F.col("outcome") >= 0), series).select("id", "outcome")


def rank_by_error(predictions: DataFrame, outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``n_scored, rmsle, rank`` to every row of ``runs``, one per ``run_id``.

    Scored are predictions (``run_id, id, sales``) with an outcome and a finite value, negative ones
    as 0. The least error ranks first, equal ones (to 9 decimals) by run id; runs without scored rows come last.
    """
    finite = predictions.where(F.col("sales").isNotNull() & ~F.isnan("sales") & ~is_infinite("sales"))
    errors = forecast_errors(finite.join(outcomes, "id"), "outcome", "sales", ["run_id"])
    scored = runs.join(errors.select("run_id", F.col("n_rows").alias("n_scored"), "rmsle"), "run_id", "left").fillna(0, ["n_scored"])
    placed = numbered(scored.withColumn("_error", F.round("rmsle", 9)), [F.col("_error").asc_nulls_last(), F.col("run_id")])
    return placed.withColumn("rank", (F.col("position") + 1).cast("int")).drop("_error", "position")
