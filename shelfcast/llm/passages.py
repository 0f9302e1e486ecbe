"""Find benchmark passages in training documents through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import small_side, split_words, stored

# The term of the posting that marks a document's end; no word is empty.
END = ""


def index_words(documents: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings (term, doc_id, pos) of every document word, stored in the shared folder.

    ``terms(term)`` limits the index to the words that will be looked up. Each
    document also gets one posting of the empty term at its word count, so the
    index knows every document and its length. Null and empty texts have length 0.
    """
    postings = documents.select(
        "doc_id",
        F.posexplode_outer(F.concat(split_words(F.col("text")), F.array(F.lit(END)))).alias("pos", "term"),
    ).select("term", "doc_id", "pos")
    if terms is not None:
        wanted = terms.select("term").union(terms.sparkSession.createDataFrame([(END,)], "term string"))
        postings = postings.join(small_side(wanted.distinct()), "term", "left_semi")
    return stored(postings, "word-index")


def item_words(items: DataFrame) -> DataFrame:
    """Distinct (item, item_id, words) of the test items that have words; ``item`` keys the text."""
    return (
        items.select("item_id", split_words(F.col("text")).alias("words")).where(F.size("words") > 0)
        .withColumn("item", F.xxhash64("words")).distinct()
    )


def _item_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """Each word of each distinct item text with its place and its number of postings."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    return (
        items.dropDuplicates(["item"])
        .select("item", F.size("words").alias("length"), F.posexplode("words").alias("at", "term"))
        .join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    )


def find_phrases(
    documents: DataFrame, index: DataFrame, items: DataFrame, window: int = 10, rarest: int = 2
) -> DataFrame:
    """Exact occurrences of the windows of ``items`` in ``documents``.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. For every window the posting lists of its ``rarest`` terms are shifted
    by the terms' places and intersected, which leaves the few (document, offset)
    pairs where the window can stand; their words are then compared. Returns
    (doc_id, item_id, starts, width): the word positions where windows start.
    """
    frame = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    probes = (
        _item_terms(index, items)
        .withColumn("near", F.collect_list(F.struct("n", "at", "term")).over(frame))
        .where((F.col("at") == 0) | (F.col("at") + window <= F.col("length")))
        .select("item", F.slice(F.array_sort("near"), 1, rarest).alias("probe")).distinct()
        .select("item", F.size("probe").alias("needed"), F.xxhash64("probe").alias("key"),
                F.posexplode("probe").alias("i", "p"))
        .select("item", "needed", "key", F.expr("shiftleft(1L, i)").alias("bit"), F.col("p.at").alias("at"), F.col("p.term").alias("term"))
    )
    places = (
        index.where(F.col("term") != END).join(small_side(stored(probes, "probes")), "term")
        .groupBy("item", "key", "needed", "doc_id", (F.col("pos") - F.col("at")).alias("shift"))
        # One bit per term: repeated document rows have each posting several times.
        .agg(F.bit_or("bit").alias("found")).where("bit_count(found) = needed")
        .groupBy("doc_id", "item").agg(F.collect_set("shift").alias("shifts"))
    )
    places = (
        places.join(items.groupBy("item").agg(F.first("words").alias("words"),
                                              F.collect_set("item_id").alias("item_ids")), "item")
        .groupBy("doc_id").agg(F.collect_list(F.struct("item_ids", "words", "shifts")).alias("places"))
    )

    def starts(text: Column, place: Column) -> Column:
        size = F.size(place["words"])
        width = F.least(size, F.lit(window))

        def at_shift(shift: Column) -> Column:
            same = lambda s: F.when(
                shift + s >= 0,
                F.slice(text, shift + s + 1, width) == F.slice(place["words"], s + 1, width),
            ).otherwise(False)
            return F.transform(F.filter(F.sequence(F.lit(0), size - width), same), lambda s: shift + s)

        return F.array_distinct(F.flatten(F.transform(place["shifts"], at_shift)))

    return (
        documents.select("doc_id", "text").join(places, "doc_id")
        .select("doc_id", split_words(F.col("text")).alias("text_words"), "places")
        .select("doc_id", F.transform("places", lambda p: F.struct(
            p["item_ids"].alias("item_ids"),
            starts(F.col("text_words"), p).alias("starts"),
            F.least(F.size(p["words"]), F.lit(window)).alias("width"))).alias("found"))
        .select("doc_id", F.explode_outer(F.filter("found", lambda f: F.size(f["starts"]) > 0)).alias("f"))
        .where("f is not null")
        .select("doc_id", F.explode("f.item_ids").alias("item_id"), "f.starts", "f.width")
    )


def find_near(index: DataFrame, items: DataFrame, terms: int = 3, within: int = 16) -> DataFrame:
    """Proximity matches: places where an item's rarest terms all stand close together.

    Takes the ``terms`` rarest distinct terms of each item, among those that any document
    holds, and returns (item_id, doc_id, pos) for each posting of the rarest one that has
    all others at most ``within`` words away. Items with fewer such terms match nowhere. Lists are matched by blocks of ``within`` words, so only
    neighbouring postings of one document meet.
    """
    by_rarity = Window.partitionBy("item").orderBy("n", "term")
    chosen = (
        _item_terms(index, items).where("n > 0").select("item", "term", "n").distinct()
        .withColumn("rank", F.row_number().over(by_rarity)).where(F.col("rank") <= terms)
    )
    whole = chosen.groupBy("item").agg(F.count("*").alias("found")).where(F.col("found") == terms).select("item")
    chosen = small_side(stored(chosen.join(whole, "item"), "rarest"))
    block = F.floor(F.col("pos") / within)
    hits = index.where(F.col("term") != END).join(chosen, "term")
    first = hits.where("rank = 1").select("item", "doc_id", "pos")
    others = hits.where("rank > 1").select("item", "doc_id", F.col("pos").alias("other"), "rank",
                                           F.floor(F.col("pos") / within).alias("block"))
    near = (
        first.withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
        .join(others, ["item", "doc_id", "block"]).where(F.abs(F.col("pos") - F.col("other")) <= within)
        # One bit per term: repeated document rows have each posting several times.
        .groupBy("item", "doc_id", "pos").agg(F.bit_or(F.expr("shiftleft(1L, rank)")).alias("found"))
        .where(F.bit_count("found") == terms - 1)
    )
    return (
        near.select("item", "doc_id", "pos")
        .join(items.select("item", "item_id"), "item").select("item_id", "doc_id", "pos")
    )


def contamination(documents: DataFrame, items: DataFrame, window: int = 10, near: bool = False) -> DataFrame:
    """One row per document: its words, how many lie in benchmark windows, and of which items.

    Columns: doc_id, n_words, n_hit, n_items, item_ids (sorted as text), contaminated. With
    ``near`` also near_ids: the items whose rarest words stand close together (see
    ``find_near``), which shows reworded passages as well. Null and empty texts have no words; items without words never
    match; an item id given twice counts once. With no items every document is clean.
    """
    items = stored(item_words(items), "items")
    index = index_words(documents, items.select(F.explode("words").alias("term")))
    covered = lambda starts, width: F.flatten(
        F.transform(starts, lambda s: F.sequence(s, s + width - 1)))
    hits = (
        find_phrases(documents, index, items, window)
        .groupBy("doc_id").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list(covered(F.col("starts"), F.col("width")))))).alias("n_hit"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    lengths = index.where(F.col("term") == END).select("doc_id", F.col("pos").cast("long").alias("n_words"))
    found = lengths.join(hits, "doc_id", "left")
    if near:
        found = found.join(find_near(index, items).groupBy("doc_id").agg(
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("near_ids")), "doc_id", "left")
    return found.select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        *([F.coalesce("near_ids", F.array().cast("array<string>")).alias("near_ids")] if near else []),
    )
