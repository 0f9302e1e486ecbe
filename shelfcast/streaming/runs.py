"""Streaming scoring of agent-run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.runs import RUN_METRIC_COLUMNS, score_runs
from shelfcast.session import output_dir

AGENT_RUN_SCHEMA = (
    "run_id bigint, agent_type string, competition_name string, total_time double, "
    "code_generation_time double, execution_time double, llm_calls bigint, code_lines bigint, "
    "generated_code string, submission_file_path string, error_message string, execution_error string, "
    "thoughts array<string>, actions array<string>, observations array<string>, started_at timestamp"
)


def run_metrics_stream(spark: SparkSession, landing: str, out_dir: str | None = None,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Score run records as they land; a record identical to one already seen adds nothing.

    Duplicates are dropped with keyed state over whole records, kept for the
    life of the query because a repeat may arrive arbitrarily late. Metric
    records are appended as JSON Lines to ``<out>/metrics`` by the checkpointed
    file sink, which commits each micro-batch exactly once.
    """
    out = output_dir(spark, "run_metrics_stream", out_dir)
    runs = (spark.readStream.schema(AGENT_RUN_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing).select(*[c.split()[0] for c in AGENT_RUN_SCHEMA.split(", ")]))
    scored = score_runs(runs.dropDuplicates(), dedupe=False).select(*RUN_METRIC_COLUMNS)
    q = (
        scored.writeStream.format("json").option("path", f"{out}/metrics")
        .option("ignoreNullFields", False)
        .option("checkpointLocation", f"{out}/checkpoint").outputMode("append")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.schema(scored.schema).json(f"{out}/metrics")
