"""Comparison of agents per competition: metric table, rankings, best performers, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.functions.parsing import nan_to_null
from shelfcast.operators.ranking import numbered

# The compared metrics, and whether lower values are better.
METRICS = [
    ("total_time", True),
    ("code_generation_time", True),
    ("execution_time", True),
    ("llm_calls", True),
    ("code_lines", False),
    ("code_quality_score", False),
    ("code_complexity", True),
    ("autonomy_score", False),
    ("explainability_score", False),
    ("comments_ratio", False),
    ("thoughts_count", False),
]
LOWER_IS_BETTER = [m for m, low in METRICS if low]
RUN_ORDER = ["started_at", "run_id"]
COMP = "competition_name"
AGENT = "agent_type"


def last_run_per_agent(scored: DataFrame, columns: list[str]) -> DataFrame:
    """Per (competition, agent): ``columns`` of the last run in run order and the agent's position.

    position ranks the agents of a competition by their first run. Both are
    plain aggregates (max/min over a struct led by the run order), combined
    within each task before the shuffle; the position window runs over one row
    per agent.
    """
    order = F.struct(*[F.col(c) for c in RUN_ORDER])
    agg = scored.groupBy(COMP, AGENT).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_last"),
        F.min(order).alias("_first"),
    )
    w = Window.partitionBy(COMP).orderBy("_first", AGENT)
    return agg.select(
        COMP, AGENT, *[F.col(f"_last.{c}").alias(c) for c in columns],
        F.row_number().over(w).cast("int").alias("position"),
    )


def unpivot_metrics(scored: DataFrame) -> DataFrame:
    """Long table ``(competition, metric, agent, value, position)`` of the last run per agent."""
    names = [m for m, _ in METRICS]
    last = last_run_per_agent(scored, names)
    return last.select(
        COMP, AGENT, "position",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names
        ])),
    ).select(COMP, "metric", AGENT, "value", "position")


def _signed(value, metric):
    return F.when(metric.isin(LOWER_IS_BETTER), value).otherwise(-value)


def rank_by_metric(long: DataFrame) -> DataFrame:
    """Rank agents 1..n per (competition, metric): better first, nulls last, ties by position."""
    w = Window.partitionBy(COMP, "metric").orderBy(
        _signed(F.col("value"), F.col("metric")).asc_nulls_last(), "position"
    )
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def rank_overall(scored: DataFrame) -> DataFrame:
    """Rank every run of a competition by overall score, descending, stable in run order.

    A competition may hold a large share of all runs, and many runs one score; the
    ranking is cut by score and run order, so neither falls to one task.
    """
    order = [F.col("overall_score").desc(), *[F.col(c).asc() for c in RUN_ORDER]]
    ranked = numbered(scored, order, "rank", by=[COMP])
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def best_by_metric(ranked: DataFrame) -> DataFrame:
    """The rank-1 agent and value per (competition, metric); all-null metrics give no row."""
    return ranked.where((F.col("rank") == 1) & F.col("value").isNotNull()).select(
        COMP, "metric", AGENT, "value"
    )


def metric_statistics(long: DataFrame) -> DataFrame:
    """Count, min, max, mean and range of the non-null values per (competition, metric)."""
    return (
        long.where(F.col("value").isNotNull())
        .groupBy(COMP, "metric")
        .agg(
            F.count("*").alias("n_agents"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
        .withColumn("range_value", F.col("max_value") - F.col("min_value"))
    )


# Headline findings: name, metric, and whether the smallest value wins.
FINDINGS = [
    ("fastest", "total_time", True),
    ("slowest", "total_time", False),
    ("best_code_quality", "code_quality_score", False),
    ("most_autonomous", "autonomy_score", False),
    ("most_explainable", "explainability_score", False),
]


def comparison_findings(long: DataFrame, overall_ranked: DataFrame) -> DataFrame:
    """Best overall run, fastest, slowest, best quality, most autonomous and most explainable agent."""
    best = overall_ranked.where(F.col("rank") == 1).select(
        COMP, F.lit("best_overall").alias("finding"), AGENT, F.col("overall_score").alias("value")
    )
    parts = [best]
    vals = long.where(F.col("value").isNotNull())
    for name, metric, smallest in FINDINGS:
        key = F.struct((F.col("value") if smallest else -F.col("value")), F.col("position"))
        parts.append(
            vals.where(F.col("metric") == metric)
            .groupBy(COMP)
            .agg(F.min_by(F.struct(AGENT, "value"), key).alias("_w"))
            .select(COMP, F.lit(name).alias("finding"), F.col(f"_w.{AGENT}").alias(AGENT),
                    F.col("_w.value").alias("value"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MATRIX_COLUMNS = [
    "code_quality_score", "autonomy_score", "explainability_score", "overall_score",
    "code_generation_time", "execution_time",
]


def comparison_matrix(scored: DataFrame) -> DataFrame:
    """One row per (competition, agent) with the chart values of its last run; missing as 0."""
    last = last_run_per_agent(scored, MATRIX_COLUMNS)
    return last.select(COMP, AGENT, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                      for c in MATRIX_COLUMNS])


def success_rates(scored: DataFrame) -> DataFrame:
    """Per agent and competition, and per agent over all its runs (null competition): success and mean times.

    Percentages are of all runs; valid runs succeeded and raised no execution error. Times that were
    not recorded take no part in the means.
    """
    percent = lambda condition: F.lit(100.0) * F.count_if(condition) / F.count("*")
    times = [F.avg(nan_to_null(c)).alias(f"mean_{c}") for c in ("total_time", "code_generation_time", "execution_time")]
    return scored.rollup("agent_type", "competition_name").agg(
        F.grouping_id().alias("_level"), F.count("*").alias("n_runs"),
        percent(F.col("success")).alias("success_pct"),
        percent(F.col("success") & F.col("submission_valid")).alias("valid_pct"), *times,
    ).where(F.col("_level") < 3).drop("_level")
