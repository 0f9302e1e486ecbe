"""From raw documents to training sequences: filter, deduplicate, decontaminate, mask secrets, pack.

Each stage takes the documents its predecessor kept and returns documents again;
the last one returns packed sequences. Null and empty texts count as texts without
words: like any other group of copies, one of them stays until packing, which has no
room for it. Rows without a doc_id are treated like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import stored
from shelfcast.llm.jobs import QUALITY_CUT, new_folder
from shelfcast.llm.packing import pack_sequences
from shelfcast.llm.passages import contamination
from shelfcast.llm.quality import fit_quality, score_quality
from shelfcast.llm.secrets import content_address, mask_spans, scan_versions
from shelfcast.llm.simhash import near_duplicates
from shelfcast.session import read_table


def _identified(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): whole rows under an id that also tells apart null and repeated doc_ids by their text."""
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    return docs.select(own.alias("doc_id"), "text", F.struct("*").alias("row"))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, rejects."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = _identified(docs)
    scores = score_quality(rows, fit_quality(docs, labels))
    return rows.join(scores.where(F.col("score") < QUALITY_CUT), "doc_id", "left_anti").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group; repeated rows stay once."""
    rows = _identified(docs)
    first = near_duplicates(rows).where("doc_id = component_id")
    return rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word window of a benchmark item."""
    # The index repeats the id for every word, so it gets a short one.
    rows = _identified(docs).withColumn("doc_id", F.xxhash64("doc_id"))
    found = contamination(rows, read_table(spark, sf_dir, "benchmark"))
    return rows.join(found.where("contaminated"), "doc_id", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark and count ``n_chars`` anew where one was; all documents stay."""
    found = scan_versions(docs.select(F.col("doc_id").alias("path"), "text"), new_folder(spark, "ledger"))
    spans = found.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    rows = docs.select(content_address("text").alias("blob"), F.struct("*").alias("row")).join(spans, "blob", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(mask_spans(F.col("row.text"), F.col("spans")))
    rows = rows.select("row", text.alias("masked"), F.col("spans").isNotNull().alias("changed"))
    n_chars = F.when(F.col("changed"), F.length("masked")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("masked"), "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of up to 1,024 words."""
    return pack_sequences(docs.withColumn("cluster", F.xxhash64("text")))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("sequence packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each result written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
