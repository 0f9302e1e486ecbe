"""Session helpers: table loading, the shared work folder and output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COL = "_order"


def build_session(app_name: str = "shelfcast", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution.

    On a cluster, pass no master and let spark-submit decide; ``spark.checkpoint.dir``
    must name a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ordered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with an ``_order`` column that keeps its file order.

    Spark has no row order, so file order is captured at the scan as
    (file path, row index within the file); sorting by ``_order`` restores it.
    """
    df = read_table(spark, data_dir, name)
    return df.withColumn(
        ORDER_COL,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder all nodes share: the session's ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job writes: ``out_dir`` when given, else ``<shared>/shelfcast/<job>``."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/shelfcast/{job}"


def checkpointed(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    The data is written once to ``spark.checkpoint.dir`` (read from the session),
    so later plans read it back instead of recomputing it, and a lost executor
    does not force the recomputation either.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared directory and read it back.

    Like a checkpoint this cuts the lineage, but as compressed Parquet of which later
    steps read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/shelfcast/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists; Spark creates it only when a write commits."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """Subfolders of ``folder`` that hold a committed write."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


# Row bound under which a side computed at run time is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Count ``df`` (cheap on checkpointed data) and tell whether it may be broadcast."""
    return df.count() <= max_rows


def per_group(df: DataFrame) -> DataFrame:
    """``df``, one row per group, computed once and sent to every task when it is small.

    Joined rows then stay where they are; otherwise all rows of a group would meet in one task.
    """
    kept = checkpointed(df, df.sparkSession)
    return F.broadcast(kept) if small_enough(kept) else kept
