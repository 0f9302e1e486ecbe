"""Streaming validation of uploaded prediction tables against a static request template."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.parsing import is_infinite, is_missing
from shelfcast.operators.validate import run_issues
from shelfcast.session import output_dir

SUBMISSION_SCHEMA = "run_id bigint, id bigint, sales double"


def _start_counts(stream: DataFrame, out: str, name: str, count: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Write what ``count`` makes of each micro-batch to a folder of its own, which a replay overwrites."""

    def write(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint_{name}")
            .trigger(availableNow=True).start())


def submission_stream_validation(spark: SparkSession, landing: str, template: DataFrame,
                                 out_dir: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Issue report per run as its rows arrive, equal to a batch check once all have.

    No row is read twice: each micro-batch adds one line of counts per run to ``<out>/rows``,
    and one to ``<out>/ids`` for the ids it brought to a run for the first time. Which ids a run
    had before is the keyed state of the stream, kept in its checkpoint. The report sums up
    these counts, whose number grows with runs and micro-batches, not with rows.
    """
    out = output_dir(spark, "submission_stream_validation", out_dir)
    ids = template.select(F.col("id").alias("_tid")).distinct().withColumn("_in_t", F.lit(True))
    stream = (spark.readStream.schema(SUBMISSION_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing).select("run_id", "id", "sales"))
    queries = [
        _start_counts(stream, out, "rows", lambda batch: batch.groupBy("run_id").agg(
            F.count("*").alias("_rows"), F.count_if(is_missing("sales")).alias("_nulls"),
            F.count_if(is_infinite("sales")).alias("_infs"))),
        _start_counts(stream.select("run_id", "id").dropDuplicates(), out, "ids", lambda batch: batch.join(
            ids, F.col("id") == F.col("_tid"), "left").groupBy("run_id").agg(
            F.count("_in_t").alias("_matched"), F.count_if(F.col("_in_t").isNull()).alias("_extra"))),
    ]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    total = lambda name, *columns: (
        spark.read.schema(", ".join(f"{c} bigint" for c in ("run_id", *columns))).parquet(f"{out}/{name}")
        .groupBy(F.col("run_id").alias("run_id" if name == "rows" else "_run")).agg(*[F.sum(c).alias(c) for c in columns]))
    counts = total("rows", "_rows", "_nulls", "_infs").join(total("ids", "_matched", "_extra"), F.expr("run_id <=> _run")).drop("_run")
    return run_issues(counts, template)
