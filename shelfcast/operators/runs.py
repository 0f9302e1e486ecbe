"""Scoring of agent runs and roll-up of orchestrated step logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import code_metrics as cm

RUN_METRIC_COLUMNS = [
    "run_id", "agent_type", "competition_name", "success", "submission_valid", "iterations",
    "autonomy_score", "explainability_score", "overall_score", "errors",
]


def code_scores(df: DataFrame, code_col: str = "generated_code") -> DataFrame:
    """Add quality, complexity, comment ratio and model tier of a code column."""
    code = F.col(code_col)
    return (
        df.withColumn("code_quality_score", cm.quality_score(code))
        .withColumn("code_complexity", cm.complexity_score(code))
        .withColumn("comments_ratio", cm.comments_ratio(code))
        .withColumn("model_complexity", cm.model_tier(code))
    )


def score_runs(runs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One metrics row per distinct run record: code scores, success, autonomy, explainability, overall.

    success: a submission path exists (empty counts); valid: no execution error;
    iterations: number of actions; errors: the non-empty error message and
    execution error, in that order.
    """
    df = code_scores(runs.dropDuplicates() if dedupe else runs)
    success = F.col("submission_file_path").isNotNull()
    valid = F.col("execution_error").isNull()
    autonomy = cm.autonomy_score(F.col("error_message"), F.col("submission_file_path"), F.col("llm_calls"))
    explain = cm.explainability_score(F.col("thoughts"), F.col("actions"), F.col("observations"),
                                      F.col("comments_ratio"))
    df = (
        df.withColumn("success", success)
        .withColumn("submission_valid", valid)
        .withColumn("iterations", F.coalesce(F.size("actions"), F.lit(0)).cast("bigint"))
        .withColumn("autonomy_score", autonomy)
        .withColumn("explainability_score", explain)
        .withColumn("thoughts_count", F.coalesce(F.size("thoughts"), F.lit(0)).cast("double"))
    )
    overall = cm.overall_score(F.col("success"), F.col("submission_valid"), F.col("total_time"),
                               F.col("llm_calls"), F.col("code_quality_score"), F.col("autonomy_score"),
                               F.col("explainability_score"))
    errors = F.filter(
        F.array(F.col("error_message"), F.col("execution_error")),
        lambda e: e.isNotNull() & (F.length(e) > 0),
    )
    return df.withColumn("overall_score", overall).withColumn("errors", errors)


STEP_CODE_HEADER = "# ===== Step {} | generated code =====\n"
STEP_LOG_HEADER = "# ===== Step {} | stdout log =====\n"


def rollup_steps(steps: DataFrame) -> DataFrame:
    """One record per run from its step log: step counts, model calls, success and collected code.

    llm_calls is 1 plus the steps with a non-empty step id and a stdout. Code is
    the steps' non-empty code in step order under step headers, else their
    non-empty stdout under log headers, entries joined by a blank line; a null
    step id prints as ``None``. The per-run list holds only those texts, which
    the output contains anyway.
    """
    sid = F.coalesce(F.col("step_id"), F.lit("None"))

    def entry(header: str, text: str):
        head = F.concat(F.lit(header.split("{}")[0]), sid, F.lit(header.split("{}")[1]))
        return F.when(F.col(text).isNotNull() & (F.length(text) > 0),
                      F.struct(F.col("step_no").alias("n"), F.concat(head, F.col(text)).alias("t")))

    agg = steps.groupBy("run_id").agg(
        F.count("*").alias("n_steps"),
        F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("n_failed"),
        (F.lit(1) + F.count_if(
            F.col("step_id").isNotNull() & (F.col("step_id") != "") & F.col("stdout").isNotNull()
        )).cast("bigint").alias("llm_calls"),
        F.coalesce(F.bool_or("success"), F.lit(False)).alias("success"),
        F.array_sort(F.collect_list(entry(STEP_CODE_HEADER, "code"))).alias("_code"),
        F.array_sort(F.collect_list(entry(STEP_LOG_HEADER, "stdout"))).alias("_log"),
    )
    chosen = F.when(F.size("_code") > 0, F.col("_code")).when(F.size("_log") > 0, F.col("_log"))
    code = F.when(chosen.isNotNull(), F.array_join(F.transform(chosen, lambda e: e["t"]), "\n\n"))
    return agg.withColumn("code", code).drop("_code", "_log")


def score_orchestrated_runs(steps: DataFrame) -> DataFrame:
    """Roll steps up to runs, then score the collected code, model calls and total step time."""
    rolled = rollup_steps(steps)
    seconds = steps.groupBy("run_id").agg(F.sum("duration_seconds").alias("total_seconds"))
    df = code_scores(rolled.join(seconds, "run_id", "left"), "code")
    return df.withColumn("efficiency", cm.efficiency_score(F.col("total_seconds"), F.col("llm_calls")))
