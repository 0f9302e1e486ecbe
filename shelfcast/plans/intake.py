"""Jobs over downloaded dataset folders given as a binary-file listing (``dataset_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.text import problem_type
from shelfcast.operators.models import infer_roles as roles_of
from shelfcast.sources import dataset_files as dsf
from shelfcast.session import output_dir, read_table


def _files(spark, data_dir):
    return read_table(spark, data_dir, "dataset_files")


def discover_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of plain CSV files with their roles and the file chosen per role."""
    return dsf.discover_dataset(_files(spark, data_dir)).select(
        "dataset", "path", "file", "role", "aux_kind", "chosen"
    )


def _unzipped(spark, files, out):
    """Unpack archives once into ``<out>/archive_lines``; unreadable ones go to ``<out>/unreadable``."""
    dsf.unzip_csv_lines(files).write.mode("overwrite").parquet(f"{out}/archive_lines")
    lines = spark.read.schema(dsf.LINES_SCHEMA).parquet(f"{out}/archive_lines")
    lines.where(F.col("error").isNotNull()).select(F.col("archive").alias("path"), "error").write.mode(
        "overwrite"
    ).parquet(f"{out}/unreadable")
    return lines


def scan_zipped_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the CSV members of every readable archive; unreadable archives reported."""
    out = output_dir(spark, "scan_zipped_csv", out_dir)
    lines = _unzipped(spark, _files(spark, data_dir), out)
    return lines.where(F.col("line_no").isNotNull()).select("archive", "member", "line_no", "line")


def scan_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every training CSV, plain or archived, parsed under the declared sales-train schema."""
    out = output_dir(spark, "scan_csv", out_dir)
    files = _files(spark, data_dir)
    lines = dsf.train_csv_lines(files, _unzipped(spark, files, out))
    return dsf.parse_csv_tables(dsf.whole_records(lines), dsf.SALES_TRAIN_SCHEMA)


def bundle_readiness(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether each folder holds a usable store-sales bundle, and which key columns are missing."""
    out = output_dir(spark, "bundle_readiness", out_dir)
    files = _files(spark, data_dir)
    return dsf.bundle_readiness(files, _unzipped(spark, files, out))


def _all_lines(files, zip_lines):
    plain = dsf.plain_csv_lines(files)
    return plain.unionByName(dsf.member_lines(zip_lines).drop("_member"))


def profile_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of every CSV table of every folder: columns and types, counts and a short preview."""
    out = output_dir(spark, "profile_dataset", out_dir)
    files = _files(spark, data_dir)
    prof = dsf.profile_csv_tables(_all_lines(files, _unzipped(spark, files, out)))
    return prof.select(
        dsf.folder_of(F.regexp_replace("source", "!.*$", "")).alias("dataset"),
        "source",
        dsf.name_of(F.regexp_replace("source", "^.*!", "")).alias("file"),
        "n_rows", "n_columns", "columns", "preview",
    )


def dataset_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole intake per folder: unpack archives, assign file roles, profile tables, label the task.

    Writes the manifest, profiles and readiness under ``<out>`` and returns one
    row per folder. The task type comes from the keyword rules applied to the
    folder's file names and train columns; a ready store-sales bundle is a
    time-series forecast.
    """
    out = output_dir(spark, "dataset_intake", out_dir)
    files = _files(spark, data_dir)
    zip_lines = _unzipped(spark, files, out)
    members = zip_lines.where(F.col("error").isNull() & (F.col("line_no") == 1)).select(
        F.concat(F.col("archive"), F.lit("!"), F.col("member")).alias("path")
    )
    manifest = dsf.discover_dataset(files.select("path").unionByName(members))
    manifest = manifest.withColumn("dataset", F.regexp_replace("dataset", r"/[^/]*\.zip$", ""))
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    profiles = dsf.profile_csv_tables(_all_lines(files, zip_lines))
    profiles.write.mode("overwrite").parquet(f"{out}/profiles")
    ready = dsf.bundle_readiness(files, zip_lines)
    ready.write.mode("overwrite").parquet(f"{out}/readiness")

    manifest = spark.read.parquet(f"{out}/manifest")
    profiles = spark.read.parquet(f"{out}/profiles")
    ready = spark.read.parquet(f"{out}/readiness")
    tables = profiles.select(
        dsf.folder_of(F.regexp_replace("source", "!.*$", "")).alias("dataset"), "source", "n_rows", "n_columns",
        F.transform("columns", lambda c: c["name"]).alias("_cols"),
    )
    per_tables = tables.groupBy("dataset").agg(
        F.count("*").alias("n_tables"),
        F.sum("n_rows").alias("n_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_cols")))).alias("columns"),
    )
    per_files = manifest.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("file", "role", "aux_kind", "chosen", "path"))).alias("files")
    )
    out_df = ready.join(per_files, "dataset", "left").join(per_tables, "dataset", "left")
    text = F.lower(F.concat_ws(" ", F.transform(F.coalesce("files", F.array()), lambda f: f["file"]),
                               F.array_join(F.coalesce("columns", F.array().cast("array<string>")), " ")))
    label = F.when(F.col("ready"), F.lit("time_series_forecasting")).otherwise(problem_type(text))
    return out_df.select(
        "dataset", "files", F.coalesce("n_tables", F.lit(0)).alias("n_tables"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "columns", "has_train", "has_test",
        "missing_columns", "ready", label.alias("problem_type"),
    )


def infer_roles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Id and target columns of every folder's train, test and template trio.

    Uses the file with the smallest path of each folder and role (plain or
    archived), roles following from the file names as in ``discover_dataset``: header names, inferred train types and distinct
    non-null counts of the test columns, computed for all folders at once.
    """
    out = output_dir(spark, "infer_roles", out_dir)
    files = _files(spark, data_dir)
    lines = _all_lines(files, _unzipped(spark, files, out))
    name = dsf.name_of(F.regexp_replace("source", "^.*!", ""))
    folder = dsf.folder_of(F.regexp_replace("source", "!.*$", ""))
    keyed = lines.withColumn("_role", dsf.file_role(name)).where(F.col("_role") != "auxiliary").withColumn("dataset", folder)
    first = keyed.groupBy("dataset", "_role").agg(F.min("source").alias("source"))
    chosen = keyed.join(first.select("source"), "source", "left_semi")
    prof = dsf.profile_csv_tables(chosen.select("source", "line_no", "line"))
    cells = chosen.where(F.col("line_no") > 1).select(
        "source", F.posexplode(dsf.csv_cells(F.col("line"))).alias("idx", "v")
    ).where(F.col("v").isNotNull())
    distinct = cells.select("source", "idx", "v").distinct().groupBy("source", "idx").agg(
        F.count("*").alias("n_distinct")
    )
    meta = prof.join(first, "source").join(
        distinct.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("idx", "n_distinct"))).alias("_nd")),
        "source", "left",
    )
    per = meta.groupBy("dataset").agg(
        F.max(F.when(F.col("_role") == "train", F.col("columns"))).alias("_train"),
        F.max(F.when(F.col("_role") == "test", F.transform(
            "columns", lambda c, i: F.struct(c["name"].alias("name"),
                                             F.coalesce(F.col("_nd")[i], F.lit(0)).cast("bigint").alias("n_distinct"))
        ))).alias("_test"),
        F.max(F.when(F.col("_role") == "sample_submission", F.transform("columns", lambda c: c["name"]))).alias("_tmpl"),
    )
    train_cols = F.transform(F.coalesce("_train", F.array()), lambda c: F.struct(
        c["name"].alias("name"), c["dtype"].alias("dtype")))
    test_cols = F.coalesce("_test", F.array().cast("array<struct<name:string,n_distinct:bigint>>"))
    tmpl = F.coalesce("_tmpl", F.array().cast("array<string>"))
    id_col, target = roles_of(train_cols, test_cols, tmpl)
    return per.where(F.col("_train").isNotNull() & F.col("_test").isNotNull()).select(
        "dataset", id_col.alias("id_col"), target.alias("target_col"),
    )
