"""Jobs that score agent runs and compare agents per competition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import compare
from shelfcast.operators.runs import RUN_METRIC_COLUMNS, rollup_steps, score_orchestrated_runs, score_runs
from shelfcast.session import output_dir, read_table
from shelfcast.sources.sinks import write_json_lines


def _scored(spark, data_dir):
    return score_runs(read_table(spark, data_dir, "agent_runs"))


def code_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality, complexity, comment ratio and model tier of each run's generated code."""
    return _scored(spark, data_dir).select(
        "run_id", "code_quality_score", "code_complexity", "comments_ratio", "model_complexity"
    )


def run_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every run and save the metric records as JSON Lines (``<out>/metrics``)."""
    out = output_dir(spark, "run_metrics", out_dir)
    metrics = _scored(spark, data_dir).select(*RUN_METRIC_COLUMNS)
    write_json_lines(metrics, f"{out}/metrics")
    return spark.read.schema(metrics.schema).json(f"{out}/metrics")


def rollup_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per orchestrated run from its step log."""
    return rollup_steps(read_table(spark, data_dir, "run_steps")).select(
        "run_id", "n_steps", "n_failed", "llm_calls", "success", "code"
    )


def orchestrated_run_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orchestrated runs scored from their step logs: code scores, calls, time and efficiency."""
    return score_orchestrated_runs(read_table(spark, data_dir, "run_steps")).select(
        "run_id", "llm_calls", "success", "total_seconds", "code_quality_score", "code_complexity",
        "comments_ratio", "model_complexity", "efficiency",
    )


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven comparison metrics per competition and agent, from the agent's last run."""
    return compare.unpivot_metrics(_scored(spark, data_dir))


def rank_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents ranked on each metric within each competition."""
    long = compare.unpivot_metrics(_scored(spark, data_dir))
    return compare.rank_by_metric(long).select("competition_name", "metric", "agent_type", "rank")


def rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run ranked within its competition by overall score."""
    return compare.rank_overall(_scored(spark, data_dir)).select(
        "competition_name", "run_id", "agent_type", "overall_score", "rank"
    )


def best_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best agent on each metric in each competition."""
    long = compare.unpivot_metrics(_scored(spark, data_dir))
    return compare.best_by_metric(compare.rank_by_metric(long))


def metric_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each metric across the agents of each competition."""
    return compare.metric_statistics(compare.unpivot_metrics(_scored(spark, data_dir)))


def comparison_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline findings per competition."""
    scored = _scored(spark, data_dir)
    return compare.comparison_findings(compare.unpivot_metrics(scored), compare.rank_overall(scored))


def comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row of chart values per competition and agent."""
    return compare.comparison_matrix(_scored(spark, data_dir))


def agent_comparison_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole comparison per competition, saved as one report folder ``<out>/report``.

    Sections: ``metrics`` (values and per-metric ranks), ``overall_ranking``
    (every run, partitioned by competition), ``best_performers``,
    ``statistics``, ``findings`` and ``chart``. All come from one scored
    table. The returned summary has one row per competition nesting the
    sections whose size is bounded by agents x metrics; the overall ranking,
    whose size grows with a competition's runs, stays a table of its own and
    is summarised by its run count and best run.
    """
    out = output_dir(spark, "agent_comparison_report", out_dir)
    report = f"{out}/report"
    scored = _scored(spark, data_dir).persist()
    long = compare.unpivot_metrics(scored)
    ranked = compare.rank_by_metric(long)
    overall = compare.rank_overall(scored).select(
        "competition_name", "rank", "run_id", "agent_type", "overall_score"
    )
    sections = {
        "metrics": ranked.select("competition_name", "metric", "agent_type", "value", "position", "rank"),
        "best_performers": compare.best_by_metric(ranked),
        "statistics": compare.metric_statistics(long),
        "findings": compare.comparison_findings(long, overall),
        "chart": compare.comparison_matrix(scored),
    }
    # Each task writes a few competitions instead of a file for every one of them.
    overall.repartitionByRange("competition_name", "rank").write.mode("overwrite").partitionBy("competition_name").parquet(f"{report}/overall_ranking")
    for name, df in sections.items():
        write_json_lines(df, f"{report}/{name}")
    scored.unpersist()

    comp = "competition_name"
    sort_keys = {"metrics": ["metric", "rank"], "best_performers": ["metric"], "statistics": ["metric"],
                 "findings": ["finding"], "chart": ["agent_type"]}
    summary = (
        spark.read.parquet(f"{report}/overall_ranking")
        .groupBy(comp)
        .agg(F.count("*").alias("n_runs"),
             F.min_by(F.struct("run_id", "agent_type", "overall_score"), F.col("rank")).alias("best_run"))
    )
    for name, keys in sort_keys.items():
        df = spark.read.json(f"{report}/{name}", schema=sections[name].schema)
        cols = keys + [c for c in df.columns if c != comp and c not in keys]
        nested = df.groupBy(comp).agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))
        summary = summary.join(nested, comp, "full")
    return summary


def agent_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the runs of each agent succeed and how long they take, per competition and overall."""
    return compare.success_rates(_scored(spark, data_dir))
