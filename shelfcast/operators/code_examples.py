"""Working code of earlier runs on the same or similarly named tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.functions.parsing import trim_ws


def name_words(name: Column | str) -> Column:
    """The distinct words of a name, lower-cased and sorted: runs of letters or digits of any script."""
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def _first_per_code(df: DataFrame, group: str, k: int, order: list[str]) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, of rows with the same ``code_key`` only the first."""
    best = df.groupBy(group, "code_key").agg(F.min(F.struct(*order, *[c for c in df.columns if c not in (group, "code_key", *order)])).alias("_b"))
    place = F.row_number().over(Window.partitionBy(group).orderBy(*[f"_b.{c}" for c in order]))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select(group, "code_key", "_b.*", "rank")


def similar_task_code(tasks: DataFrame, runs: DataFrame, k: int = 5, threshold: float = 0.1) -> DataFrame:
    """For every task the ``k`` best programs of successful runs on tasks with a similar name.

    ``tasks`` holds ``task_id, title``, ``runs`` scored runs. Similarity is the share of the words of title and
    competition name that both have; it must exceed ``threshold``. More similar runs come first, then better
    ones, then smaller run ids; the same program is shown once.

    A name hands on only its own ``k`` best different programs: any other has ``k`` better ones
    ahead of it for every task. So a task meets few rows per similar name, however many runs that name has.
    """
    usable = runs.where(F.col("success") & F.col("submission_valid") & (F.length(trim_ws("generated_code")) > 0)).select(
        name_words("competition_name").alias("words"), F.sha2(trim_ws("generated_code"), 256).alias("code_key"),
        (-F.round("overall_score", 9)).alias("below"), "run_id", "overall_score", F.col("generated_code").alias("code"))
    programs = _first_per_code(usable.drop("code"), "words", k, ["below", "run_id"]).drop("rank")

    titles = tasks.select("task_id", name_words("title").alias("title_words"))
    wanted = titles.select("title_words").distinct().withColumn("word", F.explode("title_words"))
    names = programs.select("words").distinct().withColumn("word", F.explode("words"))
    shared = wanted.join(names, "word").groupBy("title_words", "words").agg(F.count("*").alias("n"))
    similarity = F.col("n") / (F.size("title_words") + F.size("words") - F.col("n"))
    similar = shared.select("title_words", "words", similarity.alias("similarity")).where(F.col("similarity") > threshold)

    # Tasks are matched with the ids of programs; code is fetched for the chosen ones alone.
    found = titles.join(similar, "title_words").join(programs, "words").withColumn("apart", -F.col("similarity"))
    chosen = _first_per_code(found.drop("words", "title_words"), "task_id", k, ["apart", "below", "run_id"])
    codes = usable.groupBy("run_id", "code_key").agg(F.min("code").alias("code"))
    return chosen.join(codes, ["run_id", "code_key"]).select(
        "task_id", F.col("rank").cast("int").alias("rank"), "run_id", "similarity", "overall_score", "code")
