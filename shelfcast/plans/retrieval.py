"""Retrieval jobs: index the knowledge entries and answer every catalog task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import code_examples
from shelfcast.operators import retrieval as rt
from shelfcast.operators.runs import score_runs
from shelfcast.session import checkpointed, output_dir, read_table


def description(tasks: DataFrame) -> Column:
    return F.coalesce(F.col("description"), F.lit(""))


def task_query(tasks: DataFrame) -> Column:
    """Description, then 'Data columns: ' with the first 10 columns and 'Training files: ', space-joined."""
    cols = F.when(F.size("columns") > 0,
                  F.concat(F.lit("Data columns: "), F.array_join(F.slice("columns", 1, 10), ", ")))
    files = F.when(F.size("train_files") > 0,
                   F.concat(F.lit("Training files: "), F.array_join(F.col("train_files"), ", ")))
    return F.concat_ws(" ", description(tasks), cols, files)


def tfidf_index(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                stop_words: list[str] | None = None) -> DataFrame:
    """Postings of the knowledge entries, with the vocabulary and idf written to ``<out>/vocab``."""
    out = output_dir(spark, "tfidf_index", out_dir)
    postings, vocab = rt.tfidf_index(read_table(spark, data_dir, "knowledge_docs"), stop_words)
    vocab.write.mode("overwrite").parquet(f"{out}/vocab")
    postings.write.mode("overwrite").parquet(f"{out}/postings")
    return spark.read.parquet(f"{out}/postings").select("doc_id", "term", "weight")


def tfidf_topk(spark: SparkSession, data_dir: str, k: int = 5, threshold: float = 0.2,
               stop_words: list[str] | None = None) -> DataFrame:
    """The k most similar knowledge entries of every task description."""
    postings, vocab = rt.tfidf_index(read_table(spark, data_dir, "knowledge_docs"), stop_words)
    tasks = read_table(spark, data_dir, "competitions")
    return rt.tfidf_topk(postings, vocab, tasks, "task_id", description(tasks), k, threshold, stop_words)


def keyword_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Keyword fallback: entries containing the most of each task description's longer words."""
    docs = read_table(spark, data_dir, "knowledge_docs")
    tasks = read_table(spark, data_dir, "competitions")
    return rt.keyword_topk(docs, tasks, "task_id", description(tasks), k)


def knowledge_context(spark: SparkSession, data_dir: str, k: int = 5, threshold: float = 0.2,
                      stop_words: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """One rendered knowledge context per task from its TF-IDF hits.

    The index is built once, written, and read back for every task, so all
    queries share one fitted vocabulary.
    """
    out = output_dir(spark, "knowledge_context", out_dir)
    docs = read_table(spark, data_dir, "knowledge_docs")
    postings, vocab = rt.tfidf_index(docs, stop_words)
    vocab.write.mode("overwrite").parquet(f"{out}/vocab")
    postings.write.mode("overwrite").parquet(f"{out}/postings")
    postings = spark.read.parquet(f"{out}/postings")
    vocab = spark.read.parquet(f"{out}/vocab")
    tasks = read_table(spark, data_dir, "competitions")
    hits = rt.tfidf_topk(postings, vocab, tasks, "task_id", task_query(tasks), k, threshold, stop_words)
    ctx = rt.render_context(hits, docs, "task_id")
    return tasks.select("task_id").join(ctx, "task_id", "left").select(
        "task_id", F.coalesce(F.col("context"), F.lit(rt.NO_KNOWLEDGE)).alias("context")
    )


def knowledge_context_keyword(spark: SparkSession, data_dir: str, k: int = 5, threshold: float = 0.2,
                              stop_words: list[str] | None = None) -> DataFrame:
    """One rendered knowledge context per typed search: TF-IDF hits, or keyword hits where TF-IDF finds none.

    Only searches without a TF-IDF hit reach the keyword step, so the two
    methods' hits are never mixed. ``method`` is 'none' where neither finds
    anything, as for a null or blank search.
    """
    docs = read_table(spark, data_dir, "knowledge_docs")
    searches = read_table(spark, data_dir, "search_queries").select(
        "query_id", F.coalesce("query", F.lit("")).alias("query"))
    postings, vocab = rt.tfidf_index(docs, stop_words)
    similar = checkpointed(rt.tfidf_topk(
        postings, vocab, searches, "query_id", F.col("query"), k, threshold, stop_words), spark)
    unanswered = searches.join(similar.select("query_id").distinct(), "query_id", "left_anti")
    worded = rt.keyword_topk(docs, unanswered, "query_id", F.col("query"), k).drop("score")
    hits = checkpointed(similar.withColumn("method", F.lit("tfidf")).unionByName(
        worded.withColumn("method", F.lit("keyword"))), spark)
    counts = hits.groupBy("query_id").agg(F.first("method").alias("method"), F.count("*").cast("int").alias("n_hits"))
    context = rt.render_context(hits, docs, "query_id")
    return searches.join(counts, "query_id", "left").join(context, "query_id", "left").select(
        "query_id", F.coalesce("method", F.lit("none")).alias("method"), F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
        F.coalesce("context", F.lit(rt.NO_KNOWLEDGE)).alias("context"))


def similar_task_code(spark: SparkSession, data_dir: str, k: int = 5, threshold: float = 0.1) -> DataFrame:
    """For every catalog task the best working code of earlier runs on similarly named competitions."""
    runs = score_runs(read_table(spark, data_dir, "agent_runs"))
    return code_examples.similar_task_code(read_table(spark, data_dir, "competitions"), runs, k, threshold)
