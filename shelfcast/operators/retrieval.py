"""Knowledge retrieval for a table of queries: TF-IDF cosine ranking and keyword fallback.

The index is a table of postings ``(doc_id, term, weight)`` plus a vocabulary
``(term, idf)`` capped at a fixed number of terms, so the vocabulary is a
bounded broadcast side everywhere it is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.operators.matches import best_matches
from shelfcast.session import written

TOKEN = r"[\p{L}\p{N}_]{2,}"
VOCAB_SIZE = 1000
GRAM = 4


def default_stop_words() -> list[str]:
    """Spark's English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def entry_text(docs: DataFrame) -> Column:
    """Title (null as 'Untitled'), content (null as empty) and tags joined by single spaces."""
    return F.concat_ws(
        " ",
        F.coalesce(F.col("title"), F.lit("Untitled")),
        F.coalesce(F.col("content"), F.lit("")),
        F.array_join(F.coalesce(F.col("tags"), F.array().cast("array<string>")), " "),
    )


def term_counts(df: DataFrame, key: str, text: Column, stop_words: list[str]) -> DataFrame:
    """``(key, term, tf)``: lower-cased maximal runs of 2+ letters, digits or underscores.

    Texts are dealt by ``key`` before they are cut up, so their many terms are counted and weighted where they are.
    """
    texts = df.select(F.col(key), F.lower(text).alias("_text")).repartition(key)
    terms = texts.select(key, F.explode(F.regexp_extract_all("_text", F.lit(TOKEN), 0)).alias("term"))
    if stop_words:
        terms = terms.where(~F.col("term").isin(stop_words))
    return terms.groupBy(key, "term").agg(F.count("*").alias("tf"))


def _normalised(tf: DataFrame, key: str, vocab: DataFrame) -> DataFrame:
    weighted = tf.join(F.broadcast(vocab), "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return weighted.withColumn("weight", F.col("_w") / norm).select(key, "term", "weight")


def tfidf_index(docs: DataFrame, stop_words: list[str] | None = None,
                vocab_size: int = VOCAB_SIZE) -> tuple[DataFrame, DataFrame]:
    """Fit the vocabulary and weight every entry.

    Returns ``(postings, vocab)``: postings ``doc_id, term, weight`` are tf x idf
    divided by the entry's Euclidean norm over vocabulary terms; vocab is the
    ``vocab_size`` terms with the highest total count (ties to the smaller term)
    with ``idf = ln((1 + N) / (1 + df)) + 1``. The vocabulary is written once, postings are
    computed when they are read.
    """
    if stop_words is None:
        stop_words = default_stop_words()
    tf = term_counts(docs, "doc_id", entry_text(docs), stop_words)
    n_docs = docs.agg(F.count("*").alias("_n"))
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count("*").alias("df"))
    top = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size)
    vocab = written(top.crossJoin(F.broadcast(n_docs)).select(
        "term", "df", (F.log((F.lit(1.0) + F.col("_n")) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf")
    ), "vocab")
    return _normalised(tf, "doc_id", vocab.select("term", "idf")), vocab


def promising_pairs(q: DataFrame, postings: DataFrame, key: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Pairs of query and entry that can still score above ``threshold``, and the query terms left to add.

    The terms of a query are taken from the rarest on. What a term and all later ones can add
    at most follows from the largest entry weight of each term, and from the entries'
    length of 1. Terms from where that is no more than the threshold are left aside: an entry
    that shares only these cannot pass. Common terms thus pair up nothing. Then pairs whose score so
    far plus the most that is left stays below the threshold go as well.
    """
    terms = postings.groupBy("term").agg(F.count("*").alias("_df"), F.max("_wd").alias("_most"))
    later = Window.partitionBy(key).orderBy("_df", "term").rowsBetween(0, Window.unboundedFollowing)
    # The vocabulary is capped, so its terms fit every task. The margin covers rounding.
    rest = F.least(F.sum(F.col("_wq") * F.col("_most")).over(later), F.sqrt(F.sum(F.col("_wq") * F.col("_wq")).over(later))) + 1e-9
    ordered = q.join(F.broadcast(terms), "term").withColumn("_rest", rest)
    aside = ordered.where(F.col("_rest") <= threshold)
    left = aside.groupBy(key).agg(F.max("_rest").alias("_left"))
    scored = ordered.where(F.col("_rest") > threshold).join(postings, "term").groupBy(key, "doc_id").agg(
        F.sum(F.col("_wq") * F.col("_wd")).alias("_sum"))
    pairs = scored.join(left, key, "left").where(F.col("_sum") + F.coalesce("_left", F.lit(0.0)) > threshold)
    return pairs.select(key, "doc_id", "_sum"), aside.select(key, "term", "_wq")


def similar_pairs(q: DataFrame, postings: DataFrame, key: str, threshold: float) -> DataFrame:
    """``key, doc_id, similarity`` of all pairs of ``q(key, term, _wq)`` and ``postings(doc_id, term, _wd)``
    whose similarity is above ``threshold``, which must not be negative."""
    pairs, aside = promising_pairs(q, postings, key, threshold)
    rest = pairs.join(aside, key).join(postings, ["doc_id", "term"]).select(key, "doc_id", (F.col("_wq") * F.col("_wd")).alias("_sum"))
    return pairs.union(rest).groupBy(key, "doc_id").agg(F.sum("_sum").alias("similarity")).where(F.col("similarity") > threshold)


def tfidf_topk(postings: DataFrame, vocab: DataFrame, queries: DataFrame, key: str, text: Column,
               k: int = 5, threshold: float = 0.2, stop_words: list[str] | None = None) -> DataFrame:
    """Per query: the k entries with the highest cosine, kept only if strictly above ``threshold``.

    Query weights use the fitted vocabulary and idf; a score is the sum over shared
    terms of query weight x entry weight (see ``best_matches``). Ties, equal to 9
    decimals, go to the smaller doc_id.
    """
    if stop_words is None:
        stop_words = default_stop_words()
    q_tf = term_counts(queries, key, text, stop_words)
    q = _normalised(q_tf, key, vocab.select("term", "idf")).withColumnRenamed("weight", "_wq")
    return best_matches(q, postings.withColumnRenamed("weight", "_wd"), key, k, threshold)


def _grams(text: Column, n: int = GRAM) -> Column:
    """Distinct n-character pieces of a text, found in one left-to-right regex pass."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1))


def keyword_topk(docs: DataFrame, queries: DataFrame, key: str, text: Column, k: int = 5) -> DataFrame:
    """Per query: the k entries containing the most of its words longer than 3 characters.

    Query words are the lower-cased text split on white space, repeats counted;
    an entry's text is its title (null as 'Untitled') and content, lower-cased;
    a word counts when it occurs as a substring. similarity is the score over
    the number of all query words.

    The substring join is not done pair by pair: each distinct word is looked
    up through its rarest 4-character piece in a piece index of the entries,
    and only entries holding that piece are checked with ``contains``.
    """
    words = queries.select(
        F.col(key), F.filter(F.split(F.trim(F.lower(text)), r"\s+"), lambda w: F.length(w) > 0).alias("_w")
    )
    n_words = words.select(key, F.size("_w").alias("_n"))
    long_words = words.select(key, F.explode("_w").alias("word")).where(F.length("word") > 3)
    mult = long_words.groupBy(key, "word").agg(F.count("*").alias("_m"))

    body = docs.select("doc_id", F.lower(F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("Untitled")),
                                                     F.coalesce(F.col("content"), F.lit("")))).alias("_text"))
    pieces = body.select("doc_id", F.explode(_grams(F.col("_text"))).alias("gram"))
    gram_df = pieces.groupBy("gram").agg(F.count("*").alias("_df"))

    distinct_words = mult.select("word").distinct()
    word_grams = distinct_words.select("word", F.explode(_grams(F.col("word"))).alias("gram"))
    rarest = (
        word_grams.join(gram_df, "gram", "left")
        .withColumn("_df", F.coalesce("_df", F.lit(0)))
        .groupBy("word")
        .agg(F.min_by("gram", F.struct("_df", "gram")).alias("gram"), F.min("_df").alias("_df"))
        .where(F.col("_df") > 0)
    )
    candidates = rarest.select("word", "gram").join(pieces, "gram")
    hits = candidates.join(body, "doc_id").where(F.col("_text").contains(F.col("word"))).select("word", "doc_id")
    found = written(hits.select("doc_id", F.col("word").alias("term"), F.lit(1.0).alias("_wd")), "word-hits")
    top = best_matches(mult.select(key, F.col("word").alias("term"), F.col("_m").alias("_wq")), found, key, k, 0.0)
    return top.join(n_words, key).select(
        key, "rank", "doc_id", F.col("similarity").cast("bigint").alias("score"),
        (F.col("similarity") / F.col("_n")).alias("similarity"),
    )


def render_context(hits: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """One context text per query from its ranked hits (rank, type, title, 200 characters, score)."""
    d = docs.select(
        "doc_id",
        F.coalesce(F.col("title"), F.lit("Untitled")).alias("_title"),
        F.coalesce(F.col("type"), F.lit("general")).alias("_type"),
        F.coalesce(F.col("content"), F.lit("")).alias("_content"),
    )
    sim = F.format_string("%.3f", F.round(F.col("similarity"), 3))
    section = F.concat(
        F.col("rank").cast("string"), F.lit(". ["), F.col("_type"), F.lit("] "), F.col("_title"), F.lit("\n"),
        F.lit("   "), F.substring(F.col("_content"), 1, 200), F.lit("...\n"),
        F.lit("   Relevance: "), sim,
    )
    rendered = hits.join(d, "doc_id").select(key, F.struct("rank", section.alias("text")).alias("_s"))
    return rendered.groupBy(key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_s")), lambda s: s["text"]), "\n").alias("context")
    )


NO_KNOWLEDGE = "No relevant knowledge retrieved."
