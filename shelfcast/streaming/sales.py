"""Streaming jobs over raw sales deliveries landing as Parquet files.

Each job reads its landing folder with a declared schema, keeps its progress
in a checkpoint folder, and can be stopped and restarted at any micro-batch:
every write a batch makes is either keyed by the batch id or a merge by key,
so replaying a batch changes nothing.
"""

from __future__ import annotations

import sys
import threading
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfcast.functions.parsing import parse_date
from shelfcast.operators.ingest import RAW_SALES_SCHEMA, accepted_sales
from shelfcast.plans.ingest import merge_sales_batch, read_clean_sales
from shelfcast.session import output_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_S = 86_400


def read_deliveries(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw sales deliveries as a stream, oldest files first."""
    return (
        spark.readStream.schema(RAW_SALES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
        .select(*[c.split()[0] for c in RAW_SALES_SCHEMA.split(", ")])
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sales_stream_ingest(spark: SparkSession, landing: str, out_dir: str | None = None,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Keep the clean sales table (``<out>/clean``) current from deliveries; late rows are never dropped.

    Each micro-batch writes its rejected rows to ``<out>/quarantine/batch=<id>``
    (overwritten on replay) and merges its accepted rows into the clean table
    by (date, store_nbr, family) with the ingest rules, rewriting only the
    dates it touches. Runs until the landing folder is consumed.
    """
    out = output_dir(spark, "sales_stream_ingest", out_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_sales_batch(spark, out, batch, batch_id)

    q = (
        read_deliveries(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return read_clean_sales(spark, f"{out}/clean")


TOTALS_SCHEMA = "store_nbr bigint, date date, total_sales double, n_families bigint"
STATE_SCHEMA = "store_nbr array<bigint>, family array<string>, loaded_us array<bigint>, id array<bigint>, sales array<double>"
# Stores with neighbouring numbers share the state of a day: a group costs far more than a row.
STORES = 64


def _store_day_totals(key, batches: Iterator[pd.DataFrame], state):
    """Survivors per store and family of one (block of stores, day) kept in state; emits the totals of stores with new rows."""
    block, day = key
    if state.hasTimedOut:
        state.remove()
        return
    number = (lambda s: None) if pd.isna(block) else int  # rows without a store have a block of their own
    best, fresh = defaultdict(dict), set()
    if state.exists:
        for s, f, m, i, v in zip(*state.get):
            best[number(s)][f] = (m, i, v)
    deadline = None
    for pdf in batches:
        for s, f, m, i, v, d in zip(*(pdf[c] for c in ("store_nbr", "family", "loaded_us", "id", "sales", "deadline_ms"))):
            kept = best[number(s)]
            cur = kept.get(f)
            if cur is None or (m, i) > (cur[0], cur[1]):
                kept[f] = (int(m), int(i), float(v))
            fresh.add(number(s))
            deadline = int(d)
    rows = [(s, f, *kept[f]) for s, kept in best.items() for f in sorted(kept)]
    state.update(tuple(list(column) for column in zip(*rows)))
    if deadline is not None:
        state.setTimeoutTimestamp(max(deadline, state.getCurrentWatermarkMs() + 1))
    stores = list(fresh)
    yield pd.DataFrame({
        "store_nbr": stores, "date": [day] * len(stores),
        "total_sales": [float(sum(best[s][f][2] for f in sorted(best[s]))) for s in stores],
        "n_families": [len(best[s]) for s in stores],
    })


def on_time(date_col, loaded_col, lateness_days: int):
    """A row is on time if loaded before the start of the day after its date plus the lateness."""
    deadline_s = (F.unix_date(date_col).cast("bigint") + lateness_days + 1) * DAY_S
    return F.unix_seconds(loaded_col) < deadline_s, deadline_s * 1000


def _start_late_counts(deliveries: DataFrame, out: str, lateness_days: int) -> StreamingQuery:
    """Count late rows per date; every micro-batch writes its counts to a folder of its own."""
    day = parse_date("date")
    timely, _ = on_time(day, F.col("loaded_at"), lateness_days)
    late = deliveries.where(day.isNotNull() & ~timely).select(day.alias("date"))

    def write_late(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("date").agg(F.count("*").alias("late_rows")).write.mode("overwrite").parquet(
            f"{out}/late/batch={batch_id}"
        )

    return (late.writeStream.foreachBatch(write_late).option("checkpointLocation", f"{out}/checkpoint_late")
            .trigger(availableNow=True).start())


def late_rows_per_date(spark: SparkSession, landing: str, out_dir: str | None = None,
                       lateness_days: int = 7, max_files_per_trigger: int = 1) -> DataFrame:
    """Deliveries per sales date that the daily totals drop for arriving too late.

    Rows count as delivered: repeats each time, and rows without sales too. A
    replayed micro-batch overwrites its own counts, so a restart counts nothing twice.
    """
    out = output_dir(spark, "late_rows_per_date", out_dir)
    _run(_start_late_counts(read_deliveries(spark, landing, max_files_per_trigger), out, lateness_days))
    counts = spark.read.schema("date date, late_rows bigint").parquet(f"{out}/late")
    return counts.groupBy("date").agg(F.sum("late_rows").alias("late_rows"))


class _Overtaken(StreamingQueryListener):
    """Collects how many rows each micro-batch of a query dropped because the watermark had passed them."""

    def __init__(self) -> None:
        self.batches: dict[tuple[str, int], int] = {}
        self.ended: set[str] = set()
        self.news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        dropped = sum(s.numRowsDroppedByWatermark for s in event.progress.stateOperators)
        self.batches[str(event.progress.runId), event.progress.batchId] = dropped

    def onQueryTerminated(self, event) -> None:
        with self.news:
            self.ended.add(str(event.runId))
            self.news.notify_all()

    def of(self, run_id: str) -> list[tuple[int, int]]:
        """(batch, rows) of a finished query; its last news may arrive a moment after its end."""
        with self.news:
            if not self.news.wait_for(lambda: run_id in self.ended, timeout=60):
                raise TimeoutError("the progress of the stream did not arrive")
        return [(batch, n) for (run, batch), n in sorted(self.batches.items()) if run == run_id and n]


def daily_store_sales_stream(spark: SparkSession, landing: str, out_dir: str | None = None,
                             lateness_days: int = 7, max_files_per_trigger: int = 1,
                             disorder: str = "1 day") -> DataFrame:
    """Daily sales total per store from deliveries, with corrections, dropping rows that arrive too late.

    A row is on time if it was loaded before the start of the day after its
    date plus ``lateness_days``. On-time rows follow the ingest rules and the
    survivors of each day live in state, keyed by day and block of stores, until the day's deadline
    passes the watermark on ``loaded_at``; then the state is released. Each
    micro-batch writes the totals it changed to ``<out>/totals/batch=<id>``, and
    the last batch of each (store_nbr, date) counts. Dropped late rows are
    counted per date into ``<out>/late`` by a second query.

    Files may be read out of order: a row still counts if rows loaded up to ``disorder``
    later were read before it. Rows overtaken by more than that are lost to the
    totals; ``<out>/overtaken/run=<id>`` has their number per micro-batch.
    """
    out = output_dir(spark, "daily_store_sales_stream", out_dir)
    raw = read_deliveries(spark, landing, max_files_per_trigger)
    d = parse_date("date")
    timely, deadline_ms = on_time(d, F.col("loaded_at"), lateness_days)
    q_late = _start_late_counts(raw, out, lateness_days)

    rows = accepted_sales(raw.where(d.isNotNull() & timely)).select(
        F.floor(F.col("store_nbr") / STORES).alias("stores"), "store_nbr", "date", "family", "id", "sales", "loaded_at",
        F.unix_micros("loaded_at").alias("loaded_us"), deadline_ms.alias("deadline_ms"),
    )
    totals = (
        rows.withWatermark("loaded_at", disorder)
        .groupBy("stores", "date")
        .applyInPandasWithState(_store_day_totals, TOTALS_SCHEMA, STATE_SCHEMA, "update",
                                GroupStateTimeout.EventTimeTimeout)
    )

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals/batch={batch_id}")

    overtaken = _Overtaken()
    spark.streams.addListener(overtaken)
    try:
        q = (totals.writeStream.foreachBatch(write_totals).option("checkpointLocation", f"{out}/checkpoint")
             .outputMode("update").trigger(availableNow=True).start())
        _run(q)
        spark.createDataFrame(overtaken.of(str(q.runId)), "batch bigint, n_rows bigint").write.json(f"{out}/overtaken/run={q.runId}")
    finally:
        spark.streams.removeListener(overtaken)
    _run(q_late)
    written = spark.read.schema(f"{TOTALS_SCHEMA}, batch bigint").parquet(f"{out}/totals")
    last = written.groupBy("store_nbr", "date").agg(
        F.max_by(F.struct("total_sales", "n_families"), F.col("batch")).alias("_last"))
    return last.select("store_nbr", "date", "_last.total_sales", "_last.n_families")
