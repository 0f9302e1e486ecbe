"""Knowledge entries from JSON files holding either a list of objects or a map of key to object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.text import STRICT_JSON

ENTRY_SCHEMA = "doc_id bigint, title string, content string, type string, tags array<string>"


def read_knowledge_json(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object item of every JSON file under ``folder``.

    A list item gets title 'Untitled' when it has none; a map item gets its key.
    Missing content is '', type 'general', tags empty; ``source`` is the file
    name. Files that are not valid JSON, and items that are not objects, are
    skipped. Each file is one record, parsed by Spark's JSON functions. A folder
    partitioned as ``source=<name>/`` takes the source from the partition value.
    """
    raw = spark.read.text(folder, wholetext=True)
    if "source" in raw.columns:
        source = F.col("source").cast("string")
    else:
        source = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1)
    files = raw.select(source.alias("source"), F.col("value"))
    as_list = F.from_json("value", "array<string>", STRICT_JSON)
    as_map = F.from_json("value", "map<string,string>", STRICT_JSON)
    listed = files.select("source", F.explode(as_list).alias("item")).select(
        "source", F.lit(None).cast("string").alias("key"), "item"
    )
    mapped = files.select("source", F.explode(as_map).alias("key", "item"))
    items = listed.unionByName(mapped).where(F.regexp_replace("item", r"^\s+", "").startswith("{"))
    obj = F.from_json("item", ENTRY_SCHEMA, STRICT_JSON)
    parsed = items.select("source", "key", obj.alias("o")).where(F.col("o").isNotNull())
    return parsed.select(
        F.col("o.doc_id").alias("doc_id"),
        "source",
        F.coalesce(F.col("o.title"), F.col("key"), F.lit("Untitled")).alias("title"),
        F.coalesce(F.col("o.content"), F.lit("")).alias("content"),
        F.coalesce(F.col("o.type"), F.lit("general")).alias("type"),
        F.coalesce(F.col("o.tags"), F.array().cast("array<string>")).alias("tags"),
    )
